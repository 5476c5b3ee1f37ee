WITH l AS (SELECT * FROM compensation WHERE payroll_type = '1600'),
     h AS (SELECT * FROM compensation WHERE payroll_type = '2020'),
     a AS (SELECT l.compensation_id AS lid, h.compensation_id AS hid, h.end_date AS h_end
           FROM l JOIN h ON h.id_payee = l.id_payee
                        AND h.award_date <= l.award_date AND l.award_date <= h.end_date),
     b AS (SELECT l.compensation_id AS lid, h.compensation_id AS hid, h.award_date AS h_start
           FROM l JOIN h ON h.id_payee = l.id_payee
                        AND l.award_date <= h.award_date AND h.award_date <= l.end_date)
SELECT a.lid AS compensation_id, a.hid AS covering_id, b.hid AS inner_id,
       a.h_end + 1 AS new_award_date, b.h_start - 1 AS new_end_date
FROM a JOIN b ON a.lid = b.lid
UNION ALL
SELECT a.lid, a.hid, NULL, a.h_end + 1, NULL FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.lid = a.lid)
UNION ALL
SELECT b.lid, NULL, b.hid, NULL, b.h_start - 1 FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.lid = b.lid)
