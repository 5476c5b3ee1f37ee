SELECT CASE WHEN month(award_date) >= 4 THEN year(award_date) ELSE year(award_date) - 1 END AS fiscal_year,
       payroll_type, currency,
       count(*) AS rows, count(DISTINCT id_payee) AS payees,
       sum(target_value) AS target_total, sum(paid_value) AS paid_total, count(paid_value) AS paid_rows
FROM compensation
GROUP BY 1, payroll_type, currency
