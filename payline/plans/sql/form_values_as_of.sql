WITH keys AS (SELECT DISTINCT id_ind, id_field, id_step FROM form_history),
candidates AS (
  SELECT h.*, row_number() OVER (PARTITION BY id_ind, id_field, id_step ORDER BY input_date DESC, id_histo DESC) AS rn
  FROM form_history h
  WHERE h.date_histo < TIMESTAMP '2026-02-15 00:00:00'
)
SELECT k.id_ind, k.id_field, k.id_step, c.id_histo, c.id_value, c.input_value, c.input_value_numeric,
       c.input_date, c.date_histo
FROM keys k
LEFT JOIN candidates c ON c.rn = 1 AND c.id_ind = k.id_ind AND c.id_field = k.id_field AND c.id_step = k.id_step
