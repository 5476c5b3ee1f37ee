WITH titles AS (
  SELECT id_payee, effective_date AS d, title_id, title_code FROM job_titles
  QUALIFY row_number() OVER (PARTITION BY id_payee, effective_date ORDER BY title_id DESC) = 1
),
pay AS (
  SELECT id_payee, award_date AS d, compensation_id, paid_value AS salary, currency FROM compensation WHERE payroll_type = '2200'
  QUALIFY row_number() OVER (PARTITION BY id_payee, award_date ORDER BY compensation_id DESC) = 1
),
starts AS (SELECT id_payee, d FROM titles UNION SELECT id_payee, d FROM pay),
days AS (SELECT id_payee, d, coalesce(lead(d) OVER (PARTITION BY id_payee ORDER BY d) - 1, DATE '2999-01-01') AS end_date FROM starts)
SELECT days.id_payee, days.d AS start_date, end_date, title_id, title_code, compensation_id, salary, currency
FROM days
ASOF LEFT JOIN titles t ON t.id_payee = days.id_payee AND t.d <= days.d
ASOF LEFT JOIN pay p ON p.id_payee = days.id_payee AND p.d <= days.d
