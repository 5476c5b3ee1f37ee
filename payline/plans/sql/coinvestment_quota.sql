WITH first_rows AS (
  SELECT * FROM (
    SELECT rd.*, count(*) OVER (PARTITION BY id_plan, id_payee) AS rows_in_dataset,
           row_number() OVER (PARTITION BY id_plan, id_payee ORDER BY id_histo, freeze_date ASC NULLS FIRST, lastname ASC NULLS FIRST, firstname ASC NULLS FIRST, gender ASC NULLS FIRST, org_cost_center_desc ASC NULLS FIRST, org_department_desc ASC NULLS FIRST, org_legal_entity_code ASC NULLS FIRST, is_usa ASC NULLS FIRST, ref_regulatory_region_code ASC NULLS FIRST, ref_location ASC NULLS FIRST, process ASC NULLS FIRST, new_title_desc ASC NULLS FIRST, base_salary_currency ASC NULLS FIRST, bonus_currency ASC NULLS FIRST, target_bonus_currency ASC NULLS FIRST, bonus_year ASC NULLS FIRST, target_bonus_year ASC NULLS FIRST, rev_tb_prof_staff ASC NULLS FIRST, rev_bonus_admin_staff ASC NULLS FIRST, rev_discr_bonus ASC NULLS FIRST, rev_perf_bonus ASC NULLS FIRST, rev_sales_comm ASC NULLS FIRST, rev_pep ASC NULLS FIRST, rev_target_exi_bonus ASC NULLS FIRST, rev_new_base_salary ASC NULLS FIRST, rev_target_tb_prof_staff ASC NULLS FIRST, rev_target_pe_min ASC NULLS FIRST, rev_target_pe_max ASC NULLS FIRST, rev_ltis_y1 ASC NULLS FIRST, target_bonus_prof_staff ASC NULLS FIRST, target_bonus_admin_staff ASC NULLS FIRST, target_pe_point_min ASC NULLS FIRST, target_pe_point_max ASC NULLS FIRST, pe_value_current_ccy ASC NULLS FIRST, total_bonus_ccy ASC NULLS FIRST, deferred_amount_ym1 ASC NULLS FIRST, deferred_amount_ym2 ASC NULLS FIRST, net_variable_income ASC NULLS FIRST, deferred_amount_ym1_2third ASC NULLS FIRST, deferred_amount_ym2_1third ASC NULLS FIRST, deferral_3y_pct ASC NULLS FIRST, coinv_overall_pct ASC NULLS FIRST, pe_point_value_chf ASC NULLS FIRST, deferred_cash_bonus_amount ASC NULLS FIRST, coinv_quota_amount ASC NULLS FIRST, total_restricted_y ASC NULLS FIRST, fxrate_ccy_chf ASC NULLS FIRST) AS rn
    FROM review_dataset rd
    WHERE id_plan IN (31)
  ) WHERE rn = 1
)
SELECT id_plan, id_payee,
       CAST(round(CAST(coinv_overall_pct AS DECIMAL(38,10)) * net_variable_income / 100, 2) AS DECIMAL(18,2)) AS quota,
       coinv_quota_amount AS stored_quota
FROM first_rows
