SELECT p.id_payee,
       s.personnel_number,
       s.compensation_type,
       CAST(s.award_date AS DATE) AS award_date,
       CAST(s.target_value AS DECIMAL(18,2)) AS target_value,
       CAST(s.paid_value AS DECIMAL(18,2)) AS paid_value,
       s.currency,
       s.pipeline_processing_id,
       s.file_processing_id
FROM comp_staging s
JOIN payees p ON p.code_payee = s.personnel_number
JOIN payroll_types t ON t.payroll_type_code = s.compensation_type AND t.is_active
WHERE s.qc_status_code IS NOT NULL AND strpos(s.qc_status_code, '1') = 0
