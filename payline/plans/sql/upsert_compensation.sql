WITH src AS (
  SELECT p.id_payee, s.personnel_number, s.compensation_type AS payroll_type,
         CAST(s.award_date AS DATE) AS award_date,
         CAST(s.target_value AS DECIMAL(18,2)) AS target_value,
         CAST(s.paid_value AS DECIMAL(18,2)) AS paid_value,
         s.currency, s.pipeline_processing_id, s.file_processing_id
  FROM comp_staging s
  JOIN payees p ON p.code_payee = s.personnel_number
  JOIN payroll_types t ON t.payroll_type_code = s.compensation_type AND t.is_active
  WHERE s.qc_status_code IS NOT NULL AND strpos(s.qc_status_code, '1') = 0
),
hits AS (
  SELECT c.compensation_id, count(*) AS n,
         any_value(s.target_value) AS target_value, any_value(s.paid_value) AS paid_value,
         any_value(s.currency) AS currency, any_value(s.pipeline_processing_id) AS pipeline_processing_id,
         any_value(s.file_processing_id) AS file_processing_id
  FROM compensation c
  JOIN src s ON s.id_payee = c.id_payee AND s.payroll_type = c.payroll_type AND s.award_date = c.award_date
  GROUP BY c.compensation_id
),
checked AS (
  SELECT * FROM hits WHERE CASE WHEN n > 1 THEN error('two staged lines update one row') ELSE true END
)
SELECT c.compensation_id, c.id_payee, c.personnel_number, c.payroll_type, c.award_date, c.end_date,
       CASE WHEN h.compensation_id IS NULL THEN c.target_value ELSE h.target_value END AS target_value,
       c.target_value_min, c.target_value_max, c.paid_date,
       CASE WHEN h.compensation_id IS NULL THEN c.paid_value ELSE h.paid_value END AS paid_value,
       CASE WHEN h.compensation_id IS NULL THEN c.currency ELSE h.currency END AS currency,
       c.id_user, c.parent_id, c.created_date,
       CASE WHEN h.compensation_id IS NULL THEN c.modification_date ELSE TIMESTAMP '2026-05-04 10:00:00' END AS modification_date,
       CASE WHEN h.compensation_id IS NULL THEN c.pipeline_processing_id ELSE h.pipeline_processing_id END AS pipeline_processing_id,
       CASE WHEN h.compensation_id IS NULL THEN c.file_processing_id ELSE h.file_processing_id END AS file_processing_id
FROM compensation c LEFT JOIN checked h ON h.compensation_id = c.compensation_id
UNION ALL
SELECT (SELECT max(compensation_id) FROM compensation) + row_number() OVER (ORDER BY s.id_payee, s.payroll_type, s.award_date, s.target_value, s.paid_value, s.currency, s.file_processing_id),
       s.id_payee, s.personnel_number, s.payroll_type, s.award_date, NULL::DATE,
       s.target_value, NULL::DECIMAL(18,2), NULL::DECIMAL(18,2), NULL::DATE, s.paid_value, s.currency,
       -1, NULL::BIGINT, TIMESTAMP '2026-05-04 10:00:00', TIMESTAMP '2026-05-04 10:00:00',
       s.pipeline_processing_id, s.file_processing_id
FROM src s
WHERE NOT EXISTS (SELECT 1 FROM compensation c
                  WHERE c.id_payee = s.id_payee AND c.payroll_type = s.payroll_type AND c.award_date = s.award_date)
