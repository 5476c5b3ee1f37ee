SELECT id, year, payroll_type_code,
       CASE WHEN hit THEN 'PAID_PSP_POINTS_2024' ELSE target_field_code END AS target_field_code,
       CASE WHEN hit THEN 'PAID_PSP_VALUE_2024' ELSE paid_field_code END AS paid_field_code,
       CASE WHEN hit THEN 'TGT_PSP_MIN_2025' ELSE target_min_field_code END AS target_min_field_code,
       CASE WHEN hit THEN 'TGT_PSP_MAX_2025' ELSE target_max_field_code END AS target_max_field_code,
       plan_id
FROM (SELECT *, COALESCE(year = 2024 AND paid_field_code = 'PAID_PSP_POINTS_2024', false) AS hit FROM pay_mapping)
