WITH first_rows AS (
  SELECT * FROM (
    SELECT rd.*, count(*) OVER (PARTITION BY id_plan, id_payee) AS rows_in_dataset,
           row_number() OVER (PARTITION BY id_plan, id_payee ORDER BY id_histo, freeze_date ASC NULLS FIRST, lastname ASC NULLS FIRST, firstname ASC NULLS FIRST, gender ASC NULLS FIRST, org_cost_center_desc ASC NULLS FIRST, org_department_desc ASC NULLS FIRST, org_legal_entity_code ASC NULLS FIRST, is_usa ASC NULLS FIRST, ref_regulatory_region_code ASC NULLS FIRST, ref_location ASC NULLS FIRST, process ASC NULLS FIRST, new_title_desc ASC NULLS FIRST, base_salary_currency ASC NULLS FIRST, bonus_currency ASC NULLS FIRST, target_bonus_currency ASC NULLS FIRST, bonus_year ASC NULLS FIRST, target_bonus_year ASC NULLS FIRST, rev_tb_prof_staff ASC NULLS FIRST, rev_bonus_admin_staff ASC NULLS FIRST, rev_discr_bonus ASC NULLS FIRST, rev_perf_bonus ASC NULLS FIRST, rev_sales_comm ASC NULLS FIRST, rev_pep ASC NULLS FIRST, rev_target_exi_bonus ASC NULLS FIRST, rev_new_base_salary ASC NULLS FIRST, rev_target_tb_prof_staff ASC NULLS FIRST, rev_target_pe_min ASC NULLS FIRST, rev_target_pe_max ASC NULLS FIRST, rev_ltis_y1 ASC NULLS FIRST, target_bonus_prof_staff ASC NULLS FIRST, target_bonus_admin_staff ASC NULLS FIRST, target_pe_point_min ASC NULLS FIRST, target_pe_point_max ASC NULLS FIRST, pe_value_current_ccy ASC NULLS FIRST, total_bonus_ccy ASC NULLS FIRST, deferred_amount_ym1 ASC NULLS FIRST, deferred_amount_ym2 ASC NULLS FIRST, net_variable_income ASC NULLS FIRST, deferred_amount_ym1_2third ASC NULLS FIRST, deferred_amount_ym2_1third ASC NULLS FIRST, deferral_3y_pct ASC NULLS FIRST, coinv_overall_pct ASC NULLS FIRST, pe_point_value_chf ASC NULLS FIRST, deferred_cash_bonus_amount ASC NULLS FIRST, coinv_quota_amount ASC NULLS FIRST, total_restricted_y ASC NULLS FIRST, fxrate_ccy_chf ASC NULLS FIRST) AS rn
    FROM review_dataset rd
    WHERE id_plan IN (31)
  ) WHERE rn = 1
)
SELECT id_plan, id_payee,
       (CASE WHEN ((COALESCE(rev_tb_prof_staff, 0) = 0) AND (COALESCE(rev_bonus_admin_staff, 0) = 0) AND (COALESCE(rev_discr_bonus, 0) = 0) AND (COALESCE(rev_perf_bonus, 0) = 0) AND (COALESCE(rev_sales_comm, 0) = 0) AND (COALESCE(rev_pep, 0) = 0) AND (COALESCE(rev_target_exi_bonus, 0) = 0)) THEN list_filter(list_transform(list_filter([{'show': NOT (COALESCE(rev_tb_prof_staff, 0) = 0), 'l': {'line': 'B1', 'amount': CAST(rev_tb_prof_staff AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(rev_tb_prof_staff AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(rev_tb_prof_staff AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(rev_tb_prof_staff AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(rev_tb_prof_staff AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': NOT (COALESCE(rev_bonus_admin_staff, 0) = 0), 'l': {'line': 'B2', 'amount': CAST(rev_bonus_admin_staff AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(rev_bonus_admin_staff AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(rev_bonus_admin_staff AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(rev_bonus_admin_staff AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(rev_bonus_admin_staff AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': NOT ((COALESCE(rev_discr_bonus, 0) = 0) AND (COALESCE(rev_perf_bonus, 0) = 0)), 'l': {'line': 'B3', 'amount': CAST((COALESCE(rev_discr_bonus, 0) + COALESCE(rev_perf_bonus, 0)) AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST((COALESCE(rev_discr_bonus, 0) + COALESCE(rev_perf_bonus, 0)) AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST((COALESCE(rev_discr_bonus, 0) + COALESCE(rev_perf_bonus, 0)) AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST((COALESCE(rev_discr_bonus, 0) + COALESCE(rev_perf_bonus, 0)) AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST((COALESCE(rev_discr_bonus, 0) + COALESCE(rev_perf_bonus, 0)) AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': NOT (COALESCE(rev_sales_comm, 0) = 0), 'l': {'line': 'B4', 'amount': CAST(rev_sales_comm AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(rev_sales_comm AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(rev_sales_comm AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(rev_sales_comm AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(rev_sales_comm AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': NOT (COALESCE(rev_pep, 0) = 0), 'l': {'line': 'B5', 'amount': CAST(pe_value_current_ccy AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(pe_value_current_ccy AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(pe_value_current_ccy AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(pe_value_current_ccy AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(pe_value_current_ccy AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': NOT (COALESCE(rev_target_exi_bonus, 0) = 0), 'l': {'line': 'B6', 'amount': CAST(rev_target_exi_bonus AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(rev_target_exi_bonus AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(rev_target_exi_bonus AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(rev_target_exi_bonus AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(rev_target_exi_bonus AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': NOT (COALESCE(total_bonus_ccy, 0) = 0), 'l': {'line': 'B7', 'amount': CAST(total_bonus_ccy AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(total_bonus_ccy AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(total_bonus_ccy AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(total_bonus_ccy AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(total_bonus_ccy AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}], lambda x: x.show), lambda x: x.l), lambda x: false) ELSE list_transform(list_filter([{'show': NOT (COALESCE(rev_tb_prof_staff, 0) = 0), 'l': {'line': 'B1', 'amount': CAST(rev_tb_prof_staff AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(rev_tb_prof_staff AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(rev_tb_prof_staff AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(rev_tb_prof_staff AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(rev_tb_prof_staff AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': NOT (COALESCE(rev_bonus_admin_staff, 0) = 0), 'l': {'line': 'B2', 'amount': CAST(rev_bonus_admin_staff AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(rev_bonus_admin_staff AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(rev_bonus_admin_staff AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(rev_bonus_admin_staff AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(rev_bonus_admin_staff AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': NOT ((COALESCE(rev_discr_bonus, 0) = 0) AND (COALESCE(rev_perf_bonus, 0) = 0)), 'l': {'line': 'B3', 'amount': CAST((COALESCE(rev_discr_bonus, 0) + COALESCE(rev_perf_bonus, 0)) AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST((COALESCE(rev_discr_bonus, 0) + COALESCE(rev_perf_bonus, 0)) AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST((COALESCE(rev_discr_bonus, 0) + COALESCE(rev_perf_bonus, 0)) AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST((COALESCE(rev_discr_bonus, 0) + COALESCE(rev_perf_bonus, 0)) AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST((COALESCE(rev_discr_bonus, 0) + COALESCE(rev_perf_bonus, 0)) AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': NOT (COALESCE(rev_sales_comm, 0) = 0), 'l': {'line': 'B4', 'amount': CAST(rev_sales_comm AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(rev_sales_comm AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(rev_sales_comm AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(rev_sales_comm AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(rev_sales_comm AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': NOT (COALESCE(rev_pep, 0) = 0), 'l': {'line': 'B5', 'amount': CAST(pe_value_current_ccy AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(pe_value_current_ccy AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(pe_value_current_ccy AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(pe_value_current_ccy AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(pe_value_current_ccy AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': NOT (COALESCE(rev_target_exi_bonus, 0) = 0), 'l': {'line': 'B6', 'amount': CAST(rev_target_exi_bonus AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(rev_target_exi_bonus AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(rev_target_exi_bonus AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(rev_target_exi_bonus AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(rev_target_exi_bonus AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': NOT (COALESCE(total_bonus_ccy, 0) = 0), 'l': {'line': 'B7', 'amount': CAST(total_bonus_ccy AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(total_bonus_ccy AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(total_bonus_ccy AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(total_bonus_ccy AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(total_bonus_ccy AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}], lambda x: x.show), lambda x: x.l) END) AS bonus_lines,
       ((COALESCE(rev_tb_prof_staff, 0) = 0) AND (COALESCE(rev_bonus_admin_staff, 0) = 0) AND (COALESCE(rev_discr_bonus, 0) = 0) AND (COALESCE(rev_perf_bonus, 0) = 0) AND (COALESCE(rev_sales_comm, 0) = 0) AND (COALESCE(rev_pep, 0) = 0) AND (COALESCE(rev_target_exi_bonus, 0) = 0)) AS bonus_notice
FROM first_rows
