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
SELECT v.id_value,
       v.id_ind,
       v.id_field,
       v.id_step,
       CASE WHEN h.id_histo IS NOT NULL THEN h.input_value ELSE v.input_value END AS input_value,
       CASE WHEN h.id_histo IS NOT NULL THEN h.input_value_int ELSE v.input_value_int END AS input_value_int,
       CASE WHEN h.id_histo IS NOT NULL THEN h.input_value_numeric ELSE v.input_value_numeric END AS input_value_numeric,
       CASE WHEN h.id_histo IS NOT NULL THEN h.input_value_date ELSE v.input_value_date END AS input_value_date,
       CASE WHEN h.id_histo IS NOT NULL THEN h.input_date ELSE v.input_date END AS input_date,
       CASE WHEN h.id_histo IS NOT NULL THEN h.id_user ELSE v.id_user END AS id_user,
       CASE WHEN h.id_histo IS NOT NULL THEN h.comment_value ELSE v.comment_value END AS comment_value,
       CASE WHEN h.id_histo IS NOT NULL THEN h.source_value ELSE v.source_value END AS source_value,
       CASE WHEN h.id_histo IS NOT NULL THEN h.type_modification ELSE v.type_modification END AS type_modification,
       CASE WHEN h.id_histo IS NOT NULL THEN h.id_org ELSE v.id_org END AS id_org,
       v.value_type,
       v.id_sim,
       v.input_value_plaintext
FROM form_values v
LEFT JOIN restore h ON h.id_ind = v.id_ind AND h.id_field = v.id_field AND h.id_step = v.id_step
WHERE h.id_histo IS NOT NULL
   OR NOT EXISTS (SELECT 1 FROM changed k WHERE k.id_ind = v.id_ind AND k.id_field = v.id_field AND k.id_step = v.id_step)
