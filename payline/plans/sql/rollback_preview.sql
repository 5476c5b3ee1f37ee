WITH changed AS (
  SELECT DISTINCT id_ind, id_field, id_step FROM form_history WHERE date_histo > TIMESTAMP '2026-04-01 00:00:00'
),
candidates AS (
  SELECT h.*, row_number() OVER (PARTITION BY id_ind, id_field, id_step ORDER BY input_date DESC, id_histo DESC) AS rn
  FROM form_history h
  WHERE h.date_histo < TIMESTAMP '2026-04-01 00:00:00'
),
restore AS (
  SELECT c.* FROM candidates c
  JOIN changed k ON k.id_ind = c.id_ind AND k.id_field = c.id_field AND k.id_step = c.id_step
  WHERE c.rn = 1
)
SELECT v.id_value, v.id_ind, v.id_field, v.id_step,
       CASE WHEN h.id_histo IS NOT NULL THEN 'restore' ELSE 'delete' END AS action,
       v.input_value AS input_value_before, h.input_value AS input_value_after,
       v.input_date AS input_date_before, h.input_date AS input_date_after,
       h.id_histo AS restored_from,
       CASE WHEN h.id_histo IS NULL THEN true ELSE (v.input_value IS DISTINCT FROM h.input_value OR v.input_value_int IS DISTINCT FROM h.input_value_int OR v.input_value_numeric IS DISTINCT FROM h.input_value_numeric OR v.input_value_date IS DISTINCT FROM h.input_value_date OR v.input_date IS DISTINCT FROM h.input_date OR v.id_user IS DISTINCT FROM h.id_user OR v.comment_value IS DISTINCT FROM h.comment_value OR v.source_value IS DISTINCT FROM h.source_value OR v.type_modification IS DISTINCT FROM h.type_modification OR v.id_org IS DISTINCT FROM h.id_org) END AS differs
FROM form_values v
JOIN changed k ON k.id_ind = v.id_ind AND k.id_field = v.id_field AND k.id_step = v.id_step
LEFT JOIN restore h ON h.id_ind = v.id_ind AND h.id_field = v.id_field AND h.id_step = v.id_step
