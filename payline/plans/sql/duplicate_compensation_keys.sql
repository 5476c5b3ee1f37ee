SELECT id_payee, payroll_type, award_date, count(*) AS rows,
       list(compensation_id ORDER BY compensation_id) AS ids,
       count(DISTINCT (target_value, paid_value, currency, end_date)) = 1 AS identical_values
FROM compensation
WHERE id_payee IS NOT NULL AND payroll_type IS NOT NULL AND award_date IS NOT NULL
GROUP BY id_payee, payroll_type, award_date
HAVING count(*) >= 2
