WITH kept AS (
  SELECT * FROM comp_staging WHERE qc_status_code IS NOT NULL AND strpos(qc_status_code, '1') = 0
),
labelled AS (
  SELECT k.personnel_number, k.compensation_type, k.award_date, k.file_processing_id,
         CASE WHEN NOT EXISTS (SELECT 1 FROM payees p WHERE p.code_payee = k.personnel_number) THEN 'unknown_payee'
              WHEN NOT EXISTS (SELECT 1 FROM payroll_types t WHERE t.payroll_type_code = k.compensation_type) THEN 'unknown_type'
              WHEN NOT EXISTS (SELECT 1 FROM payroll_types t WHERE t.payroll_type_code = k.compensation_type AND t.is_active) THEN 'inactive_type'
         END AS reason,
         EXISTS (SELECT 1 FROM payees p WHERE trim(p.code_payee) = trim(k.personnel_number)) AS loose_payee_match,
         EXISTS (SELECT 1 FROM payroll_types t WHERE trim(t.payroll_type_code) = trim(k.compensation_type)) AS loose_type_match
  FROM kept k
)
SELECT * FROM labelled WHERE reason IS NOT NULL
