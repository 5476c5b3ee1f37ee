WITH fv AS (
  SELECT f.code_field, v.input_value, s.id_payee, v.id_step, v.id_field, v.id_value
  FROM review_plans p
  JOIN plan_steps s ON s.id_plan = p.id_plan
  JOIN form_values v ON v.id_step = s.id_step
  JOIN form_fields f ON f.id_field = v.id_field
  WHERE p.id_plan = 31 AND f.type_value = 2 AND v.input_value IS NOT NULL
),
mv AS (
  SELECT fv.id_value, fv.id_payee, m.id AS mapping_id
  FROM fv JOIN pay_mapping m ON fv.code_field IN (m.paid_field_code, m.target_field_code, m.target_min_field_code, m.target_max_field_code) AND m.plan_id = 31
)
SELECT id_payee, count(DISTINCT id_value) AS mapped_values, count(DISTINCT mapping_id) AS mapping_rows
FROM mv
WHERE NOT EXISTS (SELECT 1 FROM review_dataset rd WHERE rd.id_plan = 31 AND rd.id_payee = mv.id_payee)
GROUP BY id_payee
