SELECT id_payee, count(*) AS rows
FROM compensation
WHERE payroll_type IN ('2020', '1600')
GROUP BY id_payee
ORDER BY rows DESC, id_payee ASC
