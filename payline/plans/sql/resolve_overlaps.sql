WITH l AS (SELECT * FROM compensation WHERE payroll_type = '1600'),
     h AS (SELECT * FROM compensation WHERE payroll_type = '2020'),
     cover AS (SELECT l.compensation_id, max(h.end_date) AS cover_end
               FROM l JOIN h ON h.id_payee = l.id_payee
                            AND h.award_date <= l.award_date AND l.award_date <= h.end_date
               GROUP BY l.compensation_id),
     inner_rows AS (SELECT l.compensation_id, min(h.award_date) AS inner_start
                    FROM l JOIN h ON h.id_payee = l.id_payee
                                 AND l.award_date <= h.award_date AND h.award_date <= l.end_date
                    GROUP BY l.compensation_id)
SELECT c.* REPLACE (
         CASE WHEN c.payroll_type = '1600' AND cv.cover_end IS NOT NULL THEN cv.cover_end + 1 ELSE c.award_date END AS award_date,
         CASE WHEN c.payroll_type = '1600' AND ir.inner_start IS NOT NULL THEN ir.inner_start - 1 ELSE c.end_date END AS end_date)
FROM compensation c
LEFT JOIN cover cv ON cv.compensation_id = c.compensation_id
LEFT JOIN inner_rows ir ON ir.compensation_id = c.compensation_id
WHERE NOT (cv.cover_end IS NOT NULL AND ir.inner_start IS NOT NULL)
