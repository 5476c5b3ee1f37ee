WITH letters AS (
  SELECT * FROM review_dataset WHERE id_plan = 31
  QUALIFY row_number() OVER (PARTITION BY id_payee ORDER BY id_histo) = 1
),
pay AS (
  SELECT *, year(award_date) - CASE WHEN month(award_date) < 4 THEN 1 ELSE 0 END AS fy FROM compensation
  QUALIFY row_number() OVER (PARTITION BY id_payee, payroll_type, fy ORDER BY award_date DESC, compensation_id DESC) = 1
),
items AS (
  SELECT id_payee, 'rev_tb_prof_staff' AS item, bonus_year AS fiscal_year, '2020' AS payroll_type, 'paid_value' AS pay_column, rev_tb_prof_staff AS letter_value FROM letters
  UNION ALL SELECT id_payee, 'rev_bonus_admin_staff' AS item, bonus_year AS fiscal_year, '2030' AS payroll_type, 'paid_value' AS pay_column, rev_bonus_admin_staff AS letter_value FROM letters
  UNION ALL SELECT id_payee, 'rev_discr_bonus' AS item, bonus_year AS fiscal_year, '2070' AS payroll_type, 'paid_value' AS pay_column, coalesce(rev_discr_bonus, 0) + coalesce(rev_perf_bonus, 0) AS letter_value FROM letters
  UNION ALL SELECT id_payee, 'rev_target_exi_bonus' AS item, bonus_year AS fiscal_year, '2071' AS payroll_type, 'paid_value' AS pay_column, rev_target_exi_bonus AS letter_value FROM letters
  UNION ALL SELECT id_payee, 'rev_sales_comm' AS item, bonus_year AS fiscal_year, '2080' AS payroll_type, 'paid_value' AS pay_column, rev_sales_comm AS letter_value FROM letters
  UNION ALL SELECT id_payee, 'rev_pep' AS item, bonus_year AS fiscal_year, '2100' AS payroll_type, 'paid_value' AS pay_column, rev_pep AS letter_value FROM letters
  UNION ALL SELECT id_payee, 'rev_new_base_salary' AS item, target_bonus_year AS fiscal_year, '2200' AS payroll_type, 'paid_value' AS pay_column, rev_new_base_salary AS letter_value FROM letters
  UNION ALL SELECT id_payee, 'rev_ltis_y1' AS item, target_bonus_year AS fiscal_year, '2300' AS payroll_type, 'paid_value' AS pay_column, rev_ltis_y1 AS letter_value FROM letters
  UNION ALL SELECT id_payee, 'rev_target_tb_prof_staff' AS item, target_bonus_year AS fiscal_year, '2020' AS payroll_type, 'target_value' AS pay_column, rev_target_tb_prof_staff AS letter_value FROM letters
  UNION ALL SELECT id_payee, 'rev_target_pe_min' AS item, target_bonus_year AS fiscal_year, '2100' AS payroll_type, 'target_value_min' AS pay_column, rev_target_pe_min AS letter_value FROM letters
  UNION ALL SELECT id_payee, 'rev_target_pe_max' AS item, target_bonus_year AS fiscal_year, '2100' AS payroll_type, 'target_value_max' AS pay_column, rev_target_pe_max AS letter_value FROM letters
),
compared AS (
  SELECT i.*, p.compensation_id,
         CASE pay_column WHEN 'paid_value' THEN paid_value WHEN 'target_value' THEN target_value
           WHEN 'target_value_min' THEN target_value_min ELSE target_value_max END AS pay_value
  FROM items i LEFT JOIN pay p ON p.id_payee = i.id_payee AND p.payroll_type = i.payroll_type AND p.fy = i.fiscal_year
  WHERE letter_value <> 0
)
SELECT id_payee, item, fiscal_year, payroll_type,
       CASE WHEN compensation_id IS NULL THEN 'no_pay_row' WHEN pay_value IS NULL THEN 'no_value' ELSE 'differs' END AS status,
       letter_value, pay_value
FROM compared WHERE letter_value IS DISTINCT FROM pay_value
