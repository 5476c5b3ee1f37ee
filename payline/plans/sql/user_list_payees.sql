WITH parts AS (SELECT string_split(line, chr(9)) AS f FROM user_list),
users AS (
  SELECT DISTINCT CAST(trim(f[1]) AS BIGINT) AS user_id, trim(f[2]) AS first_name, trim(f[3]) AS last_name
  FROM parts
  WHERE len(f) = 3 AND regexp_full_match(trim(f[1]), '[0-9]{1,18}') AND trim(f[2]) <> '' AND trim(f[3]) <> ''
)
SELECT user_id, first_name, last_name, d.id_payee, count(d.id_payee) OVER (PARTITION BY user_id, first_name, last_name) AS matches
FROM users
LEFT JOIN (SELECT DISTINCT lower(trim(firstname)) AS f, lower(trim(lastname)) AS l, id_payee FROM review_dataset) d
  ON d.f = lower(first_name) AND d.l = lower(last_name)
