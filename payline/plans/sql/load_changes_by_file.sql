WITH after_load AS (
WITH merged AS (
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
),
closed AS (
  SELECT m.* REPLACE (
           CASE WHEN t.is_active THEN greatest(m.award_date,
                  COALESCE(lead(m.award_date) OVER (
                             PARTITION BY m.personnel_number, t.technical_code, t.is_active
                             ORDER BY m.award_date ASC, m.modification_date ASC NULLS FIRST, m.compensation_id ASC) - 1,
                           DATE '2999-01-01'))
                ELSE m.end_date END AS end_date)
  FROM merged m LEFT JOIN payroll_types t ON t.payroll_type_code = m.payroll_type
),
l AS (SELECT * FROM closed WHERE payroll_type = '1600'),
h AS (SELECT * FROM closed WHERE payroll_type = '2020'),
cover AS (SELECT l.compensation_id, max(h.end_date) AS cover_end
          FROM l JOIN h ON h.id_payee = l.id_payee
                       AND h.award_date <= l.award_date AND l.award_date <= h.end_date
          GROUP BY l.compensation_id),
inner_rows AS (SELECT l.compensation_id, min(h.award_date) AS inner_start
               FROM l JOIN h ON h.id_payee = l.id_payee
                            AND l.award_date <= h.award_date AND h.award_date <= l.end_date
               GROUP BY l.compensation_id)
SELECT c.* REPLACE (
         CASE WHEN c.payroll_type = '1600' AND cv.cover_end IS NOT NULL THEN cv.cover_end + 1 ELSE c.award_date END AS award_date,
         CASE WHEN c.payroll_type = '1600' AND ir.inner_start IS NOT NULL THEN ir.inner_start - 1 ELSE c.end_date END AS end_date)
FROM closed c
LEFT JOIN cover cv ON cv.compensation_id = c.compensation_id
LEFT JOIN inner_rows ir ON ir.compensation_id = c.compensation_id
WHERE NOT (cv.cover_end IS NOT NULL AND ir.inner_start IS NOT NULL)
),
d AS (
  SELECT CASE WHEN b.compensation_id IS NULL THEN 'inserted'
              WHEN a.compensation_id IS NULL THEN 'deleted'
              ELSE 'updated' END AS change,
         CASE WHEN a.compensation_id IS NULL THEN b.file_processing_id ELSE a.file_processing_id END AS file_processing_id
  FROM compensation b FULL OUTER JOIN after_load a ON a.compensation_id = b.compensation_id
  WHERE b.compensation_id IS NULL OR a.compensation_id IS NULL
     OR (b.id_payee, b.personnel_number, b.payroll_type, b.award_date, b.end_date, b.target_value,
         b.target_value_min, b.target_value_max, b.paid_date, b.paid_value, b.currency, b.id_user,
         b.parent_id, b.created_date, b.modification_date, b.pipeline_processing_id, b.file_processing_id)
        IS DISTINCT FROM
        (a.id_payee, a.personnel_number, a.payroll_type, a.award_date, a.end_date, a.target_value,
         a.target_value_min, a.target_value_max, a.paid_date, a.paid_value, a.currency, a.id_user,
         a.parent_id, a.created_date, a.modification_date, a.pipeline_processing_id, a.file_processing_id)
)
SELECT file_processing_id,
       count(*) FILTER (WHERE change = 'inserted') AS inserted,
       count(*) FILTER (WHERE change = 'updated') AS updated,
       count(*) FILTER (WHERE change = 'deleted') AS deleted
FROM d
GROUP BY file_processing_id
