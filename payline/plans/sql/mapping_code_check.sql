WITH codes AS (
  SELECT id AS mapping_id, 'target' AS role, target_field_code AS code, plan_id FROM pay_mapping WHERE target_field_code IS NOT NULL
  UNION ALL SELECT id, 'paid', paid_field_code, plan_id FROM pay_mapping WHERE paid_field_code IS NOT NULL
  UNION ALL SELECT id, 'target_min', target_min_field_code, plan_id FROM pay_mapping WHERE target_min_field_code IS NOT NULL
  UNION ALL SELECT id, 'target_max', target_max_field_code, plan_id FROM pay_mapping WHERE target_max_field_code IS NOT NULL
)
SELECT c.mapping_id, c.role, c.code, c.plan_id,
       (SELECT count(*) FROM form_fields f WHERE f.code_field = c.code) AS exact_fields,
       (SELECT count(*) FROM form_fields f WHERE lower(rtrim(f.code_field)) = lower(rtrim(c.code))) AS loose_fields,
       (SELECT count(*) FROM form_fields f WHERE f.code_field = c.code AND f.type_value = 2) AS numeric_fields
FROM codes c
