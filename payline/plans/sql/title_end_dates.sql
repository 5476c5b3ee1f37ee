WITH dates AS (
  SELECT personnel_number, effective_date,
         lead(effective_date) OVER (PARTITION BY personnel_number ORDER BY effective_date) AS next_date
  FROM (SELECT DISTINCT personnel_number, effective_date FROM job_titles WHERE effective_date IS NOT NULL)
)
SELECT t.* REPLACE (
         CASE WHEN t.effective_date IS NULL THEN t.end_date
              ELSE COALESCE(d.next_date - 1, DATE '2999-01-01') END AS end_date)
FROM job_titles t
LEFT JOIN dates d ON d.personnel_number = t.personnel_number AND d.effective_date = t.effective_date
