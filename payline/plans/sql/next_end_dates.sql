SELECT c.compensation_id,
       c.personnel_number,
       t.technical_code,
       c.award_date,
       COALESCE(
         lead(c.award_date) OVER (
           PARTITION BY c.personnel_number, t.technical_code
           ORDER BY c.award_date ASC, c.modification_date ASC NULLS FIRST, c.compensation_id ASC) - 1,
         DATE '2999-01-01') AS proposed_end_date
FROM compensation c
JOIN payroll_types t ON t.payroll_type_code = c.payroll_type AND t.is_active
