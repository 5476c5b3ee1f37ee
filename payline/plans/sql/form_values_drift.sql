WITH newest AS (
  SELECT * FROM (
    SELECT h.*, row_number() OVER (PARTITION BY id_ind, id_field, id_step ORDER BY input_date DESC, id_histo DESC) AS rn
    FROM form_history h
  ) WHERE rn = 1
)
SELECT COALESCE(v.id_ind, h.id_ind) AS id_ind, COALESCE(v.id_field, h.id_field) AS id_field,
       COALESCE(v.id_step, h.id_step) AS id_step, COALESCE(v.id_value, h.id_value) AS id_value,
       CASE WHEN h.id_histo IS NULL THEN 'no_history'
            WHEN v.id_value IS NULL THEN 'no_live_row'
            ELSE 'differs' END AS status,
       v.input_value AS live_value, h.input_value AS history_value,
       v.input_date AS live_input_date, h.input_date AS history_input_date
FROM form_values v
FULL OUTER JOIN newest h ON h.id_ind = v.id_ind AND h.id_field = v.id_field AND h.id_step = v.id_step
WHERE h.id_histo IS NULL OR v.id_value IS NULL
   OR v.input_value IS DISTINCT FROM h.input_value OR v.input_date IS DISTINCT FROM h.input_date
