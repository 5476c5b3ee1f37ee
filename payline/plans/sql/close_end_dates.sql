WITH proposed AS (
  SELECT c.compensation_id,
         greatest(c.award_date,
                  COALESCE(lead(c.award_date) OVER (
                             PARTITION BY c.personnel_number, t.technical_code
                             ORDER BY c.award_date ASC, c.modification_date ASC NULLS FIRST, c.compensation_id ASC) - 1,
                           DATE '2999-01-01')) AS new_end
  FROM compensation c
  JOIN payroll_types t ON t.payroll_type_code = c.payroll_type AND t.is_active
)
SELECT c.* REPLACE (CASE WHEN p.compensation_id IS NOT NULL THEN p.new_end ELSE c.end_date END AS end_date)
FROM compensation c
LEFT JOIN proposed p ON p.compensation_id = c.compensation_id
