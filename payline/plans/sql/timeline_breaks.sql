WITH t AS (
  SELECT c.personnel_number, p.technical_code, c.compensation_id, c.award_date, c.end_date,
         lag(c.end_date) OVER w AS prev_end,
         lag(c.compensation_id) OVER w AS prev_id
  FROM compensation c
  JOIN payroll_types p ON p.payroll_type_code = c.payroll_type AND p.is_active
  WINDOW w AS (PARTITION BY c.personnel_number, p.technical_code
               ORDER BY c.award_date ASC, c.modification_date ASC NULLS FIRST, c.compensation_id ASC)
)
SELECT personnel_number, technical_code, prev_id AS earlier_id, compensation_id AS later_id,
       CASE WHEN award_date <= prev_end THEN 'overlap' ELSE 'gap' END AS kind,
       CAST(CASE WHEN award_date <= prev_end THEN least(prev_end, end_date) - award_date + 1
                 ELSE award_date - prev_end - 1 END AS INTEGER) AS days
FROM t
WHERE prev_id IS NOT NULL AND prev_end IS NOT NULL AND end_date IS NOT NULL
  AND (award_date <= prev_end OR award_date > prev_end + 1)
