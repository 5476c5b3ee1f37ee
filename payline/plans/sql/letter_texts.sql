WITH letters AS (
  SELECT *, year(freeze_date) AS freeze_year FROM review_dataset WHERE id_plan IN (31, 32)
  QUALIFY row_number() OVER (PARTITION BY id_plan, id_payee ORDER BY id_histo) = 1
),
greeted AS (SELECT *, 'Dear ' || coalesce(firstname, '') || ' ' || coalesce(lastname, '') AS greeting FROM letters)
SELECT id_plan, id_payee, 'regular' AS kind,
       [greeting,
        CASE WHEN ref_regulatory_region_code = 'USA' THEN 'Thank you for your work in ' ELSE 'Thank you for ' END || bonus_year || '.',
        'Your pay for ' || target_bonus_year || ' follows.',
        CASE WHEN ref_regulatory_region_code = 'USA' THEN 'Regional Head of Pay' ELSE 'Head of Pay' END] AS paragraphs
FROM greeted WHERE id_plan = 31
UNION ALL
SELECT id_plan, id_payee, 'identified',
       [greeting, 'Part of your ' || bonus_year || ' bonus is deferred.', 'Your pay for ' || target_bonus_year || ' follows.',
        CASE WHEN is_usa = 1 THEN 'Regional Head of Pay' ELSE 'Head of Pay' END]
FROM greeted WHERE id_plan = 31
UNION ALL
SELECT id_plan, id_payee, 'promotion',
       [greeting, 'You become ' || coalesce(new_title_desc, '') || ' on 1 April ' || freeze_year || '.',
        CASE WHEN is_usa = 1 THEN 'Regional Head of Pay' ELSE 'Head of Pay' END]
FROM greeted WHERE id_plan = 32
