SELECT * EXCLUDE (rn)
FROM (
  SELECT h.*, row_number() OVER (PARTITION BY id_ind, id_field, id_step ORDER BY input_date DESC, id_histo DESC) AS rn
  FROM form_history h
)
WHERE rn = 1
