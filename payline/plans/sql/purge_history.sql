SELECT * FROM form_history
WHERE date_histo IS NULL OR date_histo <= TIMESTAMP '2026-04-01 00:00:00'
