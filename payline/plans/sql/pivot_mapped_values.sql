WITH fv AS (
  SELECT f.code_field, v.input_value, s.id_payee, v.id_step, v.id_field
  FROM review_plans p
  JOIN plan_steps s ON s.id_plan = p.id_plan
  JOIN form_values v ON v.id_step = s.id_step
  JOIN form_fields f ON f.id_field = v.id_field
  WHERE p.id_plan = 31 AND f.type_value = 2 AND v.input_value IS NOT NULL
),
pp AS (
  SELECT DISTINCT fv.id_payee, m.payroll_type_code, m.id AS mapping_id
  FROM fv
  JOIN pay_mapping m ON fv.code_field IN (m.paid_field_code, m.target_field_code, m.target_min_field_code, m.target_max_field_code) AND m.plan_id = 31
  WHERE fv.id_payee IS NOT NULL AND m.payroll_type_code IS NOT NULL
)
SELECT pp.id_payee, rd.personnel_number, pp.payroll_type_code, m.year,
       max(f_paid.input_value) AS paid_value,
       max(f_target.input_value) AS target_value,
       max(f_min.input_value) AS target_value_min,
       max(f_max.input_value) AS target_value_max,
       max(rd.target_bonus_currency) AS currency
FROM pp
JOIN pay_mapping m ON m.id = pp.mapping_id
JOIN review_dataset rd ON rd.id_plan = 31 AND rd.id_payee = pp.id_payee
LEFT JOIN fv f_paid ON f_paid.code_field = m.paid_field_code AND f_paid.id_payee = pp.id_payee
LEFT JOIN fv f_target ON f_target.code_field = m.target_field_code AND f_target.id_payee = pp.id_payee
LEFT JOIN fv f_min ON f_min.code_field = m.target_min_field_code AND f_min.id_payee = pp.id_payee
LEFT JOIN fv f_max ON f_max.code_field = m.target_max_field_code AND f_max.id_payee = pp.id_payee
GROUP BY pp.id_payee, rd.personnel_number, pp.payroll_type_code, m.year
