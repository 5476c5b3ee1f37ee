WITH mapping_after AS (
  SELECT id, year, payroll_type_code, target_field_code, paid_field_code, target_min_field_code,
         target_max_field_code, plan_id
  FROM pay_mapping
  UNION ALL
  SELECT (SELECT max(id) FROM pay_mapping) + 1, 2025,
         (SELECT min(payroll_type_code) FROM payroll_types WHERE description = 'LTIS'),
         NULL, 'LTI_UNITS_2025', NULL, NULL,
         (SELECT min(id_plan) FROM review_plans WHERE name_plan = 'Pay Review 2024')
),
results AS (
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
    JOIN mapping_after m ON fv.code_field IN (m.paid_field_code, m.target_field_code, m.target_min_field_code, m.target_max_field_code) AND m.plan_id = 31
    WHERE fv.id_payee IS NOT NULL AND m.payroll_type_code IS NOT NULL
  )
  SELECT pp.id_payee, rd.personnel_number, pp.payroll_type_code, m.year,
         max(f_paid.input_value) AS paid_value,
         max(f_target.input_value) AS target_value,
         max(f_min.input_value) AS target_value_min,
         max(f_max.input_value) AS target_value_max,
         max(rd.target_bonus_currency) AS currency
  FROM pp
  JOIN mapping_after m ON m.id = pp.mapping_id
  JOIN review_dataset rd ON rd.id_plan = 31 AND rd.id_payee = pp.id_payee
  LEFT JOIN fv f_paid ON f_paid.code_field = m.paid_field_code AND f_paid.id_payee = pp.id_payee
  LEFT JOIN fv f_target ON f_target.code_field = m.target_field_code AND f_target.id_payee = pp.id_payee
  LEFT JOIN fv f_min ON f_min.code_field = m.target_min_field_code AND f_min.id_payee = pp.id_payee
  LEFT JOIN fv f_max ON f_max.code_field = m.target_max_field_code AND f_max.id_payee = pp.id_payee
  GROUP BY pp.id_payee, rd.personnel_number, pp.payroll_type_code, m.year
),
typed AS (
  SELECT id_payee, personnel_number, payroll_type_code, year,
         CAST(trim(paid_value) AS DECIMAL(18,2)) AS paid_value,
         CAST(trim(target_value) AS DECIMAL(18,2)) AS target_value,
         CAST(trim(target_value_min) AS DECIMAL(18,2)) AS target_value_min,
         CAST(trim(target_value_max) AS DECIMAL(18,2)) AS target_value_max,
         currency
  FROM results
),
ranked AS (
  SELECT c.compensation_id, c.id_payee, c.payroll_type,
         CASE WHEN month(c.award_date) >= 4 THEN year(c.award_date) ELSE year(c.award_date) - 1 END AS fy,
         row_number() OVER (
           PARTITION BY c.id_payee, c.payroll_type,
                        CASE WHEN month(c.award_date) >= 4 THEN year(c.award_date) ELSE year(c.award_date) - 1 END
           ORDER BY c.award_date DESC, c.compensation_id DESC) AS rn
  FROM compensation c
  WHERE c.award_date IS NOT NULL
),
tgt AS (SELECT * FROM ranked WHERE rn = 1 AND fy > 2023),
hits AS (
  SELECT t.compensation_id, count(*) AS n, any_value(r.year) AS year,
         any_value(r.paid_value) AS paid_value, any_value(r.target_value) AS target_value,
         any_value(r.target_value_min) AS target_value_min, any_value(r.target_value_max) AS target_value_max,
         any_value(r.currency) AS currency
  FROM tgt t
  JOIN typed r ON r.id_payee = t.id_payee AND r.payroll_type_code = t.payroll_type AND r.year = t.fy
  GROUP BY t.compensation_id
),
checked AS (SELECT * FROM hits WHERE CASE WHEN n > 1 THEN error('two results update one row') ELSE true END)
SELECT c.compensation_id, c.id_payee, c.personnel_number, c.payroll_type, c.award_date, c.end_date,
       COALESCE(h.target_value, c.target_value) AS target_value,
       COALESCE(h.target_value_min, c.target_value_min) AS target_value_min,
       COALESCE(h.target_value_max, c.target_value_max) AS target_value_max,
       CASE WHEN h.paid_value IS NOT NULL THEN make_date(CAST(h.year + 1 AS INTEGER), 4, 1) ELSE c.paid_date END AS paid_date,
       COALESCE(h.paid_value, c.paid_value) AS paid_value,
       COALESCE(h.currency, c.currency) AS currency,
       c.id_user, c.parent_id, c.created_date,
       CASE WHEN h.compensation_id IS NULL THEN c.modification_date ELSE TIMESTAMP '2026-05-04 00:00:00' END AS modification_date,
       c.pipeline_processing_id, c.file_processing_id
FROM compensation c
LEFT JOIN checked h ON h.compensation_id = c.compensation_id
UNION ALL
SELECT (SELECT max(compensation_id) FROM compensation)
         + row_number() OVER (ORDER BY r.id_payee, r.payroll_type_code, r.year, r.personnel_number),
       r.id_payee, r.personnel_number, r.payroll_type_code, make_date(CAST(r.year AS INTEGER), 4, 1), DATE '2999-01-01',
       r.target_value, r.target_value_min, r.target_value_max,
       CASE WHEN r.paid_value IS NOT NULL THEN make_date(CAST(r.year + 1 AS INTEGER), 4, 1) END,
       r.paid_value, r.currency, -1, 1, TIMESTAMP '2026-05-04 00:00:00', NULL::TIMESTAMP, NULL::BIGINT, NULL::BIGINT
FROM typed r
WHERE NOT EXISTS (SELECT 1 FROM tgt t
                  WHERE t.id_payee = r.id_payee AND t.payroll_type = r.payroll_type_code AND t.fy = r.year)
