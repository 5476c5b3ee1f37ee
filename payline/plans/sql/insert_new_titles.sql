WITH added AS (
  SELECT rd.id_payee, rd.personnel_number, v.input_value AS title_code
  FROM review_dataset rd
  JOIN plan_steps s ON s.id_plan = 31 AND s.id_payee = rd.id_payee
  JOIN form_values v ON v.id_step = s.id_step
  JOIN form_fields f ON f.id_field = v.id_field AND f.code_field = 'NEW_TITLE_2025'
  WHERE rd.id_plan = 31 AND v.input_value IS NOT NULL AND v.input_value <> ''
    AND NOT EXISTS (SELECT 1 FROM job_titles t WHERE t.id_payee = rd.id_payee AND t.effective_date = DATE '2025-04-01')
),
all_titles AS (
  SELECT title_id, id_payee, personnel_number, title_code, effective_date, end_date, id_user, parent_id,
         created_date, modification_date
  FROM job_titles
  UNION ALL
  SELECT (SELECT max(title_id) FROM job_titles) + row_number() OVER (ORDER BY id_payee, title_code),
         id_payee, personnel_number, title_code, DATE '2025-04-01', DATE '2999-01-01', 7, 1,
         TIMESTAMP '2026-05-04 10:00:00', NULL::TIMESTAMP
  FROM added
),
dates AS (
  SELECT personnel_number, effective_date,
         lead(effective_date) OVER (PARTITION BY personnel_number ORDER BY effective_date) AS next_date
  FROM (SELECT DISTINCT personnel_number, effective_date FROM all_titles WHERE effective_date IS NOT NULL)
)
SELECT t.* REPLACE (
         CASE WHEN t.effective_date IS NULL THEN t.end_date
              ELSE COALESCE(d.next_date - 1, DATE '2999-01-01') END AS end_date)
FROM all_titles t
LEFT JOIN dates d ON d.personnel_number = t.personnel_number AND d.effective_date = t.effective_date
