SELECT id_payee, payroll_type, fiscal_year, compensation_id, award_date
FROM (
  SELECT c.*, fy.fiscal_year,
         row_number() OVER (PARTITION BY c.id_payee, c.payroll_type, fy.fiscal_year
                            ORDER BY c.award_date DESC, c.compensation_id DESC) AS rn
  FROM compensation c,
       LATERAL (SELECT CASE WHEN month(c.award_date) >= 4 THEN year(c.award_date)
                            ELSE year(c.award_date) - 1 END AS fiscal_year) fy
  WHERE c.award_date IS NOT NULL
)
WHERE fiscal_year > 2023 AND rn = 1
