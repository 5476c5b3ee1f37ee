WITH t AS (
  SELECT c.personnel_number, p.technical_code, c.award_date, c.end_date,
         lag(c.end_date) OVER w AS prev_end,
         row_number() OVER w AS pos
  FROM compensation c
  JOIN payroll_types p ON p.payroll_type_code = c.payroll_type AND p.is_active
  WINDOW w AS (PARTITION BY c.personnel_number, p.technical_code
               ORDER BY c.award_date ASC, c.modification_date ASC NULLS FIRST, c.compensation_id ASC)
)
SELECT personnel_number, technical_code,
       count(*) AS rows,
       count(*) FILTER (WHERE end_date = DATE '2999-01-01') AS open_rows,
       count(*) FILTER (WHERE end_date IS NULL) AS null_end_rows,
       count(*) FILTER (WHERE end_date < award_date) AS inverted_rows,
       count(*) FILTER (WHERE pos > 1 AND prev_end IS NOT NULL AND end_date IS NOT NULL AND award_date <= prev_end) AS overlaps,
       count(*) FILTER (WHERE pos > 1 AND prev_end IS NOT NULL AND end_date IS NOT NULL AND award_date > prev_end + 1) AS gaps,
       (count(*) FILTER (WHERE pos > 1 AND prev_end IS NOT NULL AND end_date IS NOT NULL AND award_date <= prev_end) = 0
        AND count(*) FILTER (WHERE pos > 1 AND prev_end IS NOT NULL AND end_date IS NOT NULL AND award_date > prev_end + 1) = 0
        AND count(*) FILTER (WHERE end_date < award_date) = 0
        AND count(*) FILTER (WHERE end_date IS NULL) = 0
        AND count(*) FILTER (WHERE end_date = DATE '2999-01-01') <= 1) AS ok
FROM t
GROUP BY personnel_number, technical_code
