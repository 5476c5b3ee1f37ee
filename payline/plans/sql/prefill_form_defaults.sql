WITH pay AS (
  SELECT *, year(award_date) - CASE WHEN month(award_date) < 4 THEN 1 ELSE 0 END AS fy FROM compensation
  QUALIFY row_number() OVER (PARTITION BY id_payee, payroll_type, fy ORDER BY award_date DESC, compensation_id DESC) = 1
),
named AS (
  SELECT id, year, payroll_type_code, 1 AS place, paid_field_code AS code FROM pay_mapping WHERE plan_id = 31
  UNION ALL SELECT id, year, payroll_type_code, 2, target_field_code FROM pay_mapping WHERE plan_id = 31
  UNION ALL SELECT id, year, payroll_type_code, 3, target_min_field_code FROM pay_mapping WHERE plan_id = 31
  UNION ALL SELECT id, year, payroll_type_code, 4, target_max_field_code FROM pay_mapping WHERE plan_id = 31
),
found AS (
  SELECT s.id_step, f.id_field, s.id_payee, n.year, n.id, n.place,
         CASE place WHEN 1 THEN paid_value WHEN 2 THEN target_value WHEN 3 THEN target_value_min ELSE target_value_max END AS amount
  FROM plan_steps s
  JOIN pay p ON p.id_payee = s.id_payee
  JOIN named n ON n.payroll_type_code = p.payroll_type AND n.year = p.fy
  JOIN form_fields f ON f.code_field = n.code AND f.type_value = 2
  WHERE s.id_plan = 31
)
SELECT id_step, id_field, 0 AS id_ind, id_payee, CAST(amount AS VARCHAR) AS input_value, amount AS input_value_numeric
FROM found
WHERE amount IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM form_values v WHERE v.id_ind = 0 AND v.id_step = found.id_step AND v.id_field = found.id_field)
QUALIFY row_number() OVER (PARTITION BY id_step, id_field ORDER BY year DESC, id DESC, place) = 1
