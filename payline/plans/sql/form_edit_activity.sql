SELECT a.id_field, f.code_field, a.day, a.versions, a.cells, a.editors
FROM (
  SELECT id_field, CAST(date_histo AS DATE) AS day, count(*) AS versions,
         count(DISTINCT (id_ind, id_field, id_step)) AS cells, count(DISTINCT user_histo) AS editors
  FROM form_history
  GROUP BY id_field, CAST(date_histo AS DATE)
) a
LEFT JOIN form_fields f ON f.id_field = a.id_field
