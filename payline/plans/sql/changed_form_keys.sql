SELECT id_ind, id_field, id_step, count(*) AS versions_after, max(date_histo) AS last_date_histo
FROM form_history
WHERE date_histo > TIMESTAMP '2026-04-01 00:00:00'
GROUP BY id_ind, id_field, id_step
