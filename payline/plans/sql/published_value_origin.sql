WITH vals AS (
  SELECT v.id_value, v.id_ind, v.id_field, v.id_step, v.input_value, s.id_payee, f.code_field
  FROM form_values v JOIN plan_steps s ON s.id_step = v.id_step AND s.id_plan = 31 JOIN form_fields f ON f.id_field = v.id_field AND f.type_value = 2
  WHERE v.input_value IS NOT NULL AND s.id_payee IN (SELECT id_payee FROM review_dataset WHERE id_plan = 31)
    AND 31 IN (SELECT id_plan FROM review_plans)
),
codes AS (
  SELECT id, year, payroll_type_code, 'paid' AS role, paid_field_code AS code FROM pay_mapping WHERE plan_id = 31
  UNION ALL SELECT id, year, payroll_type_code, 'target', target_field_code FROM pay_mapping WHERE plan_id = 31
  UNION ALL SELECT id, year, payroll_type_code, 'min', target_min_field_code FROM pay_mapping WHERE plan_id = 31
  UNION ALL SELECT id, year, payroll_type_code, 'max', target_max_field_code FROM pay_mapping WHERE plan_id = 31
),
origin AS (
  SELECT vals.*, codes.* FROM vals JOIN codes ON codes.code = vals.code_field
  QUALIFY row_number() OVER (PARTITION BY id_payee, payroll_type_code, year, role ORDER BY input_value DESC, id_value, id) = 1
),
newest AS (
  SELECT * FROM form_history
  QUALIFY row_number() OVER (PARTITION BY id_ind, id_field, id_step ORDER BY input_date DESC, id_histo DESC) = 1
)
SELECT o.id_payee, payroll_type_code, year, role, o.input_value AS value, o.id_value, o.id AS mapping_id, n.id_histo,
       coalesce(n.input_value = o.input_value, false) AS confirmed
FROM origin o LEFT JOIN newest n USING (id_ind, id_field, id_step)
