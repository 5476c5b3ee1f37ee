WITH ordered AS (
  SELECT *, lag(input_value) OVER cell AS old_value, row_number() OVER cell AS nth
  FROM form_history
  WINDOW cell AS (PARTITION BY id_ind, id_field, id_step ORDER BY input_date, id_histo)
)
SELECT id_histo, id_ind, id_field, id_step,
       CASE WHEN nth = 1 THEN 'first' WHEN old_value IS NULL THEN 'set' WHEN input_value IS NULL THEN 'cleared' ELSE 'changed' END AS change,
       old_value, input_value AS new_value, user_histo, date_histo
FROM ordered
WHERE nth = 1 OR old_value IS DISTINCT FROM input_value
