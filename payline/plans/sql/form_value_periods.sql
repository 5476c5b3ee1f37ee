WITH counted AS (
  SELECT * FROM form_history
  QUALIFY row_number() OVER (PARTITION BY id_ind, id_field, id_step, input_date ORDER BY id_histo DESC) = 1
),
flagged AS (
  SELECT *, CASE WHEN row_number() OVER cell = 1 OR input_value IS DISTINCT FROM lag(input_value) OVER cell THEN 1 ELSE 0 END AS starts
  FROM counted WINDOW cell AS (PARTITION BY id_ind, id_field, id_step ORDER BY input_date)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY id_ind, id_field, id_step ORDER BY input_date) AS period FROM flagged
),
periods AS (
  SELECT id_ind, id_field, id_step, period, min(input_date) AS valid_from, min(input_value) AS value, count(*) AS versions
  FROM numbered GROUP BY ALL
)
SELECT id_ind, id_field, id_step, valid_from, lead(valid_from) OVER (PARTITION BY id_ind, id_field, id_step ORDER BY valid_from) AS valid_to, value, versions
FROM periods
