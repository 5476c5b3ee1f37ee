SELECT id_plan, id_payee, count(*) AS rows, sum(bonus_year) AS bonus_year_sum,
       sum(target_bonus_year) AS target_bonus_year_sum, count(*) > 1 AS repeated
FROM review_dataset
GROUP BY id_plan, id_payee
