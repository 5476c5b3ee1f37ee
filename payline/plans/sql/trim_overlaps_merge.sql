WITH h AS (SELECT id_payee, award_date AS hs, end_date AS he FROM compensation WHERE payroll_type = '2020'),
met AS (
  SELECT l.compensation_id, bool_or(hs <= l.award_date AND he >= l.end_date) AS covered, min(hs) AS first_start,
         max(he) FILTER (hs <= l.award_date) AS cover_end
  FROM compensation l JOIN h ON h.id_payee = l.id_payee AND hs <= l.end_date AND he >= l.award_date
  WHERE l.payroll_type = '1600'
  GROUP BY l.compensation_id
)
SELECT c.* REPLACE (coalesce(cover_end + 1, award_date) AS award_date, coalesce(first_start - 1, end_date) AS end_date)
FROM compensation c LEFT JOIN met USING (compensation_id)
WHERE NOT coalesce(covered, false)
