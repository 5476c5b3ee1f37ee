WITH pay AS (
  SELECT *, year(award_date) - CASE WHEN month(award_date) < 4 THEN 1 ELSE 0 END AS fy FROM compensation
  QUALIFY row_number() OVER (PARTITION BY id_payee, payroll_type, fy ORDER BY award_date DESC, compensation_id DESC) = 1
)
SELECT id_histo, id_plan, d.id_payee, bonus_year, target_bonus_year,
       (SELECT paid_value FROM pay p WHERE p.id_payee = d.id_payee AND payroll_type = '2020' AND fy = bonus_year) AS rev_tb_prof_staff,
       (SELECT paid_value FROM pay p WHERE p.id_payee = d.id_payee AND payroll_type = '2030' AND fy = bonus_year) AS rev_bonus_admin_staff,
       (SELECT paid_value FROM pay p WHERE p.id_payee = d.id_payee AND payroll_type = '2070' AND fy = bonus_year) AS rev_discr_bonus,
       NULL AS rev_perf_bonus,
       (SELECT paid_value FROM pay p WHERE p.id_payee = d.id_payee AND payroll_type = '2071' AND fy = bonus_year) AS rev_target_exi_bonus,
       (SELECT paid_value FROM pay p WHERE p.id_payee = d.id_payee AND payroll_type = '2080' AND fy = bonus_year) AS rev_sales_comm,
       (SELECT paid_value FROM pay p WHERE p.id_payee = d.id_payee AND payroll_type = '2100' AND fy = bonus_year) AS rev_pep,
       (SELECT paid_value FROM pay p WHERE p.id_payee = d.id_payee AND payroll_type = '2200' AND fy = target_bonus_year) AS rev_new_base_salary,
       (SELECT paid_value FROM pay p WHERE p.id_payee = d.id_payee AND payroll_type = '2300' AND fy = target_bonus_year) AS rev_ltis_y1,
       (SELECT target_value FROM pay p WHERE p.id_payee = d.id_payee AND payroll_type = '2020' AND fy = target_bonus_year) AS rev_target_tb_prof_staff,
       (SELECT target_value_min FROM pay p WHERE p.id_payee = d.id_payee AND payroll_type = '2100' AND fy = target_bonus_year) AS rev_target_pe_min,
       (SELECT target_value_max FROM pay p WHERE p.id_payee = d.id_payee AND payroll_type = '2100' AND fy = target_bonus_year) AS rev_target_pe_max
FROM review_dataset d WHERE id_plan = 31
