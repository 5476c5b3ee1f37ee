SELECT compensation_id, id_payee, payroll_type, award_date, end_date, target_value, paid_value, currency,
       count(*) OVER (PARTITION BY id_payee, payroll_type) >= 2 AS overlapping
FROM compensation
WHERE award_date <= DATE '2025-12-31' AND DATE '2025-12-31' <= end_date
