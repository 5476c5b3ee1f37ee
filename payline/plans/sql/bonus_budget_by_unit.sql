WITH letters AS (
  SELECT org_legal_entity_code AS e, org_department_code AS d, org_cost_center_code AS c, total_bonus_ccy AS total,
         -- Whole cents: half a unit is added before the floor, on integers, so nothing is lost to binary fractions.
         sign(total_bonus_ccy) * ((2 * abs(CAST(total_bonus_ccy * 100 AS HUGEINT)) * 1000000 + CAST(fxrate_ccy_chf * 1000000 AS HUGEINT))
           // nullif(2 * CAST(fxrate_ccy_chf * 1000000 AS HUGEINT), 0)) AS cents
  FROM review_dataset WHERE id_plan = 31
  QUALIFY row_number() OVER (PARTITION BY id_payee ORDER BY id_histo, org_legal_entity_code NULLS FIRST, org_department_code NULLS FIRST,
    org_cost_center_code NULLS FIRST, total_bonus_ccy NULLS FIRST, fxrate_ccy_chf NULLS FIRST) = 1
),
levels AS (
  SELECT 'total' AS level, NULL AS entity_code, NULL AS department_code, NULL AS cost_centre_code, total, cents FROM letters
  UNION ALL SELECT 'entity', e, NULL, NULL, total, cents FROM letters
  UNION ALL SELECT 'department', e, d, NULL, total, cents FROM letters
  UNION ALL SELECT 'cost_centre', e, d, c, total, cents FROM letters
)
SELECT level, entity_code, department_code, cost_centre_code, count(*) AS employees,
       CAST(CAST(sum(cents) AS DECIMAL(28,0)) / 100 AS DECIMAL(28,2)) AS bonus_chf,
       count(*) FILTER (total IS NOT NULL AND cents IS NULL) AS unconverted
FROM levels
GROUP BY ALL
