SELECT l.compensation_id AS low_id,
       h.compensation_id AS high_id,
       l.id_payee,
       greatest(l.award_date, h.award_date) AS overlap_start,
       least(l.end_date, h.end_date) AS overlap_end,
       CAST(least(l.end_date, h.end_date) - greatest(l.award_date, h.award_date) + 1 AS INTEGER) AS overlap_days,
       CASE WHEN h.award_date <= l.award_date AND h.end_date >= l.end_date THEN 'covers'
            WHEN h.award_date <= l.award_date THEN 'start'
            WHEN h.end_date > l.end_date THEN 'end'
            ELSE 'inside' END AS kind
FROM compensation l
JOIN compensation h ON h.id_payee = l.id_payee AND h.payroll_type = '2020'
                   AND h.award_date <= l.end_date AND h.end_date >= l.award_date
WHERE l.payroll_type = '1600' AND l.end_date >= l.award_date AND h.end_date >= h.award_date
