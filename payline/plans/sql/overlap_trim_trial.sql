WITH l AS (SELECT * FROM compensation WHERE payroll_type = '1600'),
h AS (SELECT * FROM compensation WHERE payroll_type = '2020'),
ov AS (
  SELECT l.compensation_id AS lid, l.id_payee, count(h.compensation_id) AS n,
         max(h.award_date) AS hs, max(h.end_date) AS he
  FROM l LEFT JOIN h ON h.id_payee = l.id_payee AND h.award_date <= l.end_date AND h.end_date >= l.award_date
  GROUP BY l.compensation_id, l.id_payee
),
bad AS (SELECT DISTINCT id_payee FROM ov WHERE n >= 2),
scope AS (SELECT * FROM compensation c WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.id_payee = c.id_payee)),
after_rows AS (
  SELECT * FROM scope WHERE payroll_type IS DISTINCT FROM '1600'
  UNION ALL
  SELECT c.* REPLACE (
           CASE WHEN o.n = 1 AND o.hs <= c.award_date THEN o.he + 1 ELSE c.award_date END AS award_date,
           CASE WHEN o.n = 1 THEN o.hs - 1 ELSE c.end_date END AS end_date)
  FROM scope c JOIN ov o ON o.lid = c.compensation_id
  WHERE c.payroll_type = '1600' AND NOT (o.n = 1 AND o.hs <= c.award_date AND o.he >= c.end_date)
)
SELECT 'before' AS state, compensation_id, id_payee, payroll_type, award_date, end_date,
       (SELECT count(*) FROM scope) AS table_rows_before, (SELECT count(*) FROM after_rows) AS table_rows_after
FROM scope WHERE payroll_type IN ('1600', '2020')
UNION ALL
SELECT 'after', compensation_id, id_payee, payroll_type, award_date, end_date, (SELECT count(*) FROM scope), (SELECT count(*) FROM after_rows)
FROM after_rows WHERE payroll_type IN ('1600', '2020')
