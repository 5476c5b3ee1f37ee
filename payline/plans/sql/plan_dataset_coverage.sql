WITH planned AS (
  SELECT id_plan, id_payee, count(*) AS steps FROM plan_steps
  WHERE id_plan IN (31, 32) AND id_payee IS NOT NULL GROUP BY id_plan, id_payee
),
listed AS (
  SELECT id_plan, id_payee, count(*) AS dataset_rows FROM review_dataset
  WHERE id_plan IN (31, 32) GROUP BY id_plan, id_payee
)
SELECT p.id_plan, p.id_payee, p.steps, 0 AS dataset_rows, 'missing_from_dataset' AS status
FROM planned p
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.id_plan = p.id_plan AND l.id_payee = p.id_payee)
UNION ALL
SELECT l.id_plan, l.id_payee, 0, l.dataset_rows, 'missing_from_steps'
FROM listed l
WHERE NOT EXISTS (SELECT 1 FROM planned p WHERE p.id_plan = l.id_plan AND p.id_payee = l.id_payee)
