WITH arrivals AS (
  SELECT *, row_number() OVER cell AS place, lead(date_histo) OVER cell AS next_arrival
  FROM form_history WHERE date_histo IS NOT NULL
  WINDOW cell AS (PARTITION BY id_ind, id_field, id_step ORDER BY date_histo, id_histo)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id_ind, id_field, id_step ORDER BY input_date, id_histo) AS age FROM arrivals
),
known AS (
  SELECT *, max(age) OVER (PARTITION BY id_ind, id_field, id_step ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM ranked
)
SELECT l.id_histo, l.id_ind, l.id_field, l.id_step, n.id_histo AS newest_id_histo, l.input_value AS wrong_value, n.input_value AS right_value,
       l.date_histo AS wrong_from, l.next_arrival AS wrong_until
FROM known l JOIN ranked n ON n.id_ind = l.id_ind AND n.id_field = l.id_field AND n.id_step = l.id_step AND n.age = l.newest
WHERE l.newest > l.age AND l.input_value IS DISTINCT FROM n.input_value
