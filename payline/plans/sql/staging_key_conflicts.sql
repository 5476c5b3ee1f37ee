WITH src AS (
  SELECT p.id_payee, s.compensation_type, CAST(s.award_date AS DATE) AS award_date,
         CAST(s.target_value AS DECIMAL(18,2)) AS target_value,
         CAST(s.paid_value AS DECIMAL(18,2)) AS paid_value, s.currency
  FROM comp_staging s
  JOIN payees p ON p.code_payee = s.personnel_number
  JOIN payroll_types t ON t.payroll_type_code = s.compensation_type AND t.is_active
  WHERE s.qc_status_code IS NOT NULL AND strpos(s.qc_status_code, '1') = 0
)
SELECT id_payee, compensation_type, award_date,
       count(*) AS lines,
       count(DISTINCT (target_value, paid_value, currency)) AS distinct_values,
       EXISTS (SELECT 1 FROM compensation c
               WHERE c.id_payee = src.id_payee AND c.payroll_type = src.compensation_type
                 AND c.award_date = src.award_date) AS matches_existing
FROM src
GROUP BY id_payee, compensation_type, award_date
HAVING count(*) >= 2
