SELECT id, year, payroll_type_code, target_field_code, paid_field_code, target_min_field_code,
       target_max_field_code, plan_id
FROM pay_mapping
UNION ALL
SELECT (SELECT max(id) FROM pay_mapping) + row_number() OVER (), year, payroll_type_code, target_field_code,
       paid_field_code, target_min_field_code, target_max_field_code, 33
FROM (SELECT DISTINCT year, payroll_type_code, target_field_code, paid_field_code, target_min_field_code,
                      target_max_field_code
      FROM pay_mapping WHERE plan_id = 31)
