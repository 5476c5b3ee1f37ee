SELECT s.*,
       CASE WHEN s.qc_status_code IS NULL THEN 'null_status'
            WHEN strpos(s.qc_status_code, '1') > 0 THEN 'failed_check'
            ELSE 'kept' END AS verdict,
       CASE WHEN s.qc_status_code IS NOT NULL AND strpos(s.qc_status_code, '1') = 0
            THEN CAST(s.award_date AS DATE) END AS award_date_value,
       CASE WHEN s.qc_status_code IS NOT NULL AND strpos(s.qc_status_code, '1') = 0
            THEN CAST(s.target_value AS DECIMAL(18,2)) END AS target_amount,
       CASE WHEN s.qc_status_code IS NOT NULL AND strpos(s.qc_status_code, '1') = 0
            THEN CAST(s.paid_value AS DECIMAL(18,2)) END AS paid_amount
FROM comp_staging s
