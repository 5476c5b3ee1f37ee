WITH first_rows AS (
  SELECT * FROM (
    SELECT rd.*, count(*) OVER (PARTITION BY id_plan, id_payee) AS rows_in_dataset,
           row_number() OVER (PARTITION BY id_plan, id_payee ORDER BY id_histo, freeze_date ASC NULLS FIRST, lastname ASC NULLS FIRST, firstname ASC NULLS FIRST, gender ASC NULLS FIRST, org_cost_center_desc ASC NULLS FIRST, org_department_desc ASC NULLS FIRST, org_legal_entity_code ASC NULLS FIRST, is_usa ASC NULLS FIRST, ref_regulatory_region_code ASC NULLS FIRST, ref_location ASC NULLS FIRST, process ASC NULLS FIRST, new_title_desc ASC NULLS FIRST, base_salary_currency ASC NULLS FIRST, bonus_currency ASC NULLS FIRST, target_bonus_currency ASC NULLS FIRST, bonus_year ASC NULLS FIRST, target_bonus_year ASC NULLS FIRST, rev_tb_prof_staff ASC NULLS FIRST, rev_bonus_admin_staff ASC NULLS FIRST, rev_discr_bonus ASC NULLS FIRST, rev_perf_bonus ASC NULLS FIRST, rev_sales_comm ASC NULLS FIRST, rev_pep ASC NULLS FIRST, rev_target_exi_bonus ASC NULLS FIRST, rev_new_base_salary ASC NULLS FIRST, rev_target_tb_prof_staff ASC NULLS FIRST, rev_target_pe_min ASC NULLS FIRST, rev_target_pe_max ASC NULLS FIRST, rev_ltis_y1 ASC NULLS FIRST, target_bonus_prof_staff ASC NULLS FIRST, target_bonus_admin_staff ASC NULLS FIRST, target_pe_point_min ASC NULLS FIRST, target_pe_point_max ASC NULLS FIRST, pe_value_current_ccy ASC NULLS FIRST, total_bonus_ccy ASC NULLS FIRST, deferred_amount_ym1 ASC NULLS FIRST, deferred_amount_ym2 ASC NULLS FIRST, net_variable_income ASC NULLS FIRST, deferred_amount_ym1_2third ASC NULLS FIRST, deferred_amount_ym2_1third ASC NULLS FIRST, deferral_3y_pct ASC NULLS FIRST, coinv_overall_pct ASC NULLS FIRST, pe_point_value_chf ASC NULLS FIRST, deferred_cash_bonus_amount ASC NULLS FIRST, coinv_quota_amount ASC NULLS FIRST, total_restricted_y ASC NULLS FIRST, fxrate_ccy_chf ASC NULLS FIRST) AS rn
    FROM review_dataset rd
    WHERE id_plan IN (31)
  ) WHERE rn = 1
)
SELECT id_plan, id_payee,
       (CASE WHEN gender = 'M' THEN 'Mr ' WHEN gender = 'F' THEN 'Ms ' ELSE '' END || COALESCE(firstname, '') || ' ' || COALESCE(lastname, '')) AS addressee,
       org_department_desc AS org_line,
       (COALESCE(ref_location, '') || ', 1 April ' || CAST(target_bonus_year AS VARCHAR)) AS dateline,
       ('Compensation letter ' || CAST(bonus_year AS VARCHAR) || '/' || CAST(target_bonus_year AS VARCHAR)) AS title,
       (CASE WHEN COALESCE(is_usa, 0) = 1 THEN 'usa' ELSE 'standard' END) AS signer_key,
       (CASE WHEN COALESCE(org_legal_entity_code IN ('E410', 'E420'), false) THEN list_filter(list_transform(list_filter([{'show': NOT (COALESCE(rev_tb_prof_staff, 0) = 0), 'l': {'line': 'B1', 'amount': CAST(rev_tb_prof_staff AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(rev_tb_prof_staff AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(rev_tb_prof_staff AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(rev_tb_prof_staff AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(rev_tb_prof_staff AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': NOT (COALESCE(rev_bonus_admin_staff, 0) = 0), 'l': {'line': 'B2', 'amount': CAST(rev_bonus_admin_staff AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(rev_bonus_admin_staff AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(rev_bonus_admin_staff AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(rev_bonus_admin_staff AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(rev_bonus_admin_staff AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': NOT ((COALESCE(rev_discr_bonus, 0) = 0) AND (COALESCE(rev_perf_bonus, 0) = 0)), 'l': {'line': 'B3', 'amount': CAST((COALESCE(rev_discr_bonus, 0) + COALESCE(rev_perf_bonus, 0)) AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST((COALESCE(rev_discr_bonus, 0) + COALESCE(rev_perf_bonus, 0)) AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST((COALESCE(rev_discr_bonus, 0) + COALESCE(rev_perf_bonus, 0)) AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST((COALESCE(rev_discr_bonus, 0) + COALESCE(rev_perf_bonus, 0)) AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST((COALESCE(rev_discr_bonus, 0) + COALESCE(rev_perf_bonus, 0)) AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': NOT (COALESCE(rev_sales_comm, 0) = 0), 'l': {'line': 'B4', 'amount': CAST(rev_sales_comm AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(rev_sales_comm AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(rev_sales_comm AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(rev_sales_comm AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(rev_sales_comm AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': NOT (COALESCE(rev_pep, 0) = 0), 'l': {'line': 'B5', 'amount': CAST(pe_value_current_ccy AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(pe_value_current_ccy AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(pe_value_current_ccy AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(pe_value_current_ccy AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(pe_value_current_ccy AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': NOT (COALESCE(rev_target_exi_bonus, 0) = 0), 'l': {'line': 'B6', 'amount': CAST(rev_target_exi_bonus AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(rev_target_exi_bonus AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(rev_target_exi_bonus AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(rev_target_exi_bonus AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(rev_target_exi_bonus AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': true, 'l': {'line': 'B7', 'amount': CAST(total_bonus_ccy AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(total_bonus_ccy AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(total_bonus_ccy AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(total_bonus_ccy AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(total_bonus_ccy AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': true, 'l': {'line': 'B8', 'amount': CAST(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': NOT ((COALESCE(total_bonus_ccy, 0) = 0) AND (COALESCE(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)), 0) = 0)), 'l': {'line': 'B9', 'amount': CAST((COALESCE(total_bonus_ccy, 0) - COALESCE(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST((COALESCE(total_bonus_ccy, 0) - COALESCE(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST((COALESCE(total_bonus_ccy, 0) - COALESCE(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST((COALESCE(total_bonus_ccy, 0) - COALESCE(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST((COALESCE(total_bonus_ccy, 0) - COALESCE(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}], lambda x: x.show), lambda x: x.l), lambda x: false) ELSE list_transform(list_filter([{'show': NOT (COALESCE(rev_tb_prof_staff, 0) = 0), 'l': {'line': 'B1', 'amount': CAST(rev_tb_prof_staff AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(rev_tb_prof_staff AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(rev_tb_prof_staff AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(rev_tb_prof_staff AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(rev_tb_prof_staff AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': NOT (COALESCE(rev_bonus_admin_staff, 0) = 0), 'l': {'line': 'B2', 'amount': CAST(rev_bonus_admin_staff AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(rev_bonus_admin_staff AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(rev_bonus_admin_staff AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(rev_bonus_admin_staff AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(rev_bonus_admin_staff AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': NOT ((COALESCE(rev_discr_bonus, 0) = 0) AND (COALESCE(rev_perf_bonus, 0) = 0)), 'l': {'line': 'B3', 'amount': CAST((COALESCE(rev_discr_bonus, 0) + COALESCE(rev_perf_bonus, 0)) AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST((COALESCE(rev_discr_bonus, 0) + COALESCE(rev_perf_bonus, 0)) AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST((COALESCE(rev_discr_bonus, 0) + COALESCE(rev_perf_bonus, 0)) AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST((COALESCE(rev_discr_bonus, 0) + COALESCE(rev_perf_bonus, 0)) AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST((COALESCE(rev_discr_bonus, 0) + COALESCE(rev_perf_bonus, 0)) AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': NOT (COALESCE(rev_sales_comm, 0) = 0), 'l': {'line': 'B4', 'amount': CAST(rev_sales_comm AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(rev_sales_comm AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(rev_sales_comm AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(rev_sales_comm AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(rev_sales_comm AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': NOT (COALESCE(rev_pep, 0) = 0), 'l': {'line': 'B5', 'amount': CAST(pe_value_current_ccy AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(pe_value_current_ccy AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(pe_value_current_ccy AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(pe_value_current_ccy AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(pe_value_current_ccy AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': NOT (COALESCE(rev_target_exi_bonus, 0) = 0), 'l': {'line': 'B6', 'amount': CAST(rev_target_exi_bonus AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(rev_target_exi_bonus AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(rev_target_exi_bonus AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(rev_target_exi_bonus AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(rev_target_exi_bonus AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': true, 'l': {'line': 'B7', 'amount': CAST(total_bonus_ccy AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(total_bonus_ccy AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(total_bonus_ccy AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(total_bonus_ccy AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(total_bonus_ccy AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': true, 'l': {'line': 'B8', 'amount': CAST(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': NOT ((COALESCE(total_bonus_ccy, 0) = 0) AND (COALESCE(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)), 0) = 0)), 'l': {'line': 'B9', 'amount': CAST((COALESCE(total_bonus_ccy, 0) - COALESCE(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST((COALESCE(total_bonus_ccy, 0) - COALESCE(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST((COALESCE(total_bonus_ccy, 0) - COALESCE(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST((COALESCE(total_bonus_ccy, 0) - COALESCE(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST((COALESCE(total_bonus_ccy, 0) - COALESCE(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}], lambda x: x.show), lambda x: x.l) END) AS bonus_lines,
       COALESCE(org_legal_entity_code IN ('E410', 'E420'), false) AS bonus_suppressed,
       (CASE WHEN (COALESCE(rev_new_base_salary, 0) = 0) THEN list_filter(list_transform(list_filter([{'show': true, 'l': {'line': 'N1', 'amount': CAST(rev_new_base_salary AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(rev_new_base_salary AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(rev_new_base_salary AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(rev_new_base_salary AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(rev_new_base_salary AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), ''), 'currency': base_salary_currency}}, {'show': NOT (COALESCE(rev_target_tb_prof_staff, 0) = 0), 'l': {'line': 'N2', 'amount': CAST(rev_target_tb_prof_staff AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(rev_target_tb_prof_staff AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(rev_target_tb_prof_staff AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(rev_target_tb_prof_staff AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(rev_target_tb_prof_staff AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), ''), 'currency': target_bonus_currency}}, {'show': NOT ((COALESCE(rev_target_pe_min, 0) = 0) AND (COALESCE(rev_target_pe_max, 0) = 0)), 'l': {'line': 'N3', 'amount': CAST(rev_target_pe_max AS DECIMAL(18,2)), 'amount_text': (COALESCE(CAST(CAST(round(rev_target_pe_min, 0) AS BIGINT) AS VARCHAR), '') || ' - ' || COALESCE(CAST(CAST(round(rev_target_pe_max, 0) AS BIGINT) AS VARCHAR), '')), 'currency': CAST(NULL AS VARCHAR)}}, {'show': NOT (COALESCE(rev_ltis_y1, 0) = 0), 'l': {'line': 'N4', 'amount': CAST(rev_ltis_y1 AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(rev_ltis_y1 AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(rev_ltis_y1 AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(rev_ltis_y1 AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(rev_ltis_y1 AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), ''), 'currency': CAST(NULL AS VARCHAR)}}], lambda x: x.show), lambda x: x.l), lambda x: false) ELSE list_transform(list_filter([{'show': true, 'l': {'line': 'N1', 'amount': CAST(rev_new_base_salary AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(rev_new_base_salary AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(rev_new_base_salary AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(rev_new_base_salary AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(rev_new_base_salary AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), ''), 'currency': base_salary_currency}}, {'show': NOT (COALESCE(rev_target_tb_prof_staff, 0) = 0), 'l': {'line': 'N2', 'amount': CAST(rev_target_tb_prof_staff AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(rev_target_tb_prof_staff AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(rev_target_tb_prof_staff AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(rev_target_tb_prof_staff AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(rev_target_tb_prof_staff AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), ''), 'currency': target_bonus_currency}}, {'show': NOT ((COALESCE(rev_target_pe_min, 0) = 0) AND (COALESCE(rev_target_pe_max, 0) = 0)), 'l': {'line': 'N3', 'amount': CAST(rev_target_pe_max AS DECIMAL(18,2)), 'amount_text': (COALESCE(CAST(CAST(round(rev_target_pe_min, 0) AS BIGINT) AS VARCHAR), '') || ' - ' || COALESCE(CAST(CAST(round(rev_target_pe_max, 0) AS BIGINT) AS VARCHAR), '')), 'currency': CAST(NULL AS VARCHAR)}}, {'show': NOT (COALESCE(rev_ltis_y1, 0) = 0), 'l': {'line': 'N4', 'amount': CAST(rev_ltis_y1 AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(rev_ltis_y1 AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(rev_ltis_y1 AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(rev_ltis_y1 AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(rev_ltis_y1 AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), ''), 'currency': CAST(NULL AS VARCHAR)}}], lambda x: x.show), lambda x: x.l) END) AS forward_lines,
       (CASE WHEN COALESCE(org_legal_entity_code IN ('E410', 'E420'), false) THEN list_filter(list_transform(list_filter([{'show': NOT (COALESCE(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)), 0) = 0), 'l': {'line': 'R1', 'amount': CAST(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': NOT (COALESCE(deferred_amount_ym1_2third, 0) = 0), 'l': {'line': 'R2', 'amount': CAST(deferred_amount_ym1_2third AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(deferred_amount_ym1_2third AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(deferred_amount_ym1_2third AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(deferred_amount_ym1_2third AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(deferred_amount_ym1_2third AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': NOT (COALESCE(deferred_amount_ym2_1third, 0) = 0), 'l': {'line': 'R3', 'amount': CAST(deferred_amount_ym2_1third AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(deferred_amount_ym2_1third AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(deferred_amount_ym2_1third AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(deferred_amount_ym2_1third AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(deferred_amount_ym2_1third AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': true, 'l': {'line': 'R4', 'amount': CAST(CAST(round(total_restricted_y, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(CAST(round(total_restricted_y, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(CAST(round(total_restricted_y, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(CAST(round(total_restricted_y, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(CAST(round(total_restricted_y, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}], lambda x: x.show), lambda x: x.l), lambda x: false) ELSE list_transform(list_filter([{'show': NOT (COALESCE(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)), 0) = 0), 'l': {'line': 'R1', 'amount': CAST(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(CAST(round(deferred_cash_bonus_amount, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': NOT (COALESCE(deferred_amount_ym1_2third, 0) = 0), 'l': {'line': 'R2', 'amount': CAST(deferred_amount_ym1_2third AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(deferred_amount_ym1_2third AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(deferred_amount_ym1_2third AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(deferred_amount_ym1_2third AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(deferred_amount_ym1_2third AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': NOT (COALESCE(deferred_amount_ym2_1third, 0) = 0), 'l': {'line': 'R3', 'amount': CAST(deferred_amount_ym2_1third AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(deferred_amount_ym2_1third AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(deferred_amount_ym2_1third AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(deferred_amount_ym2_1third AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(deferred_amount_ym2_1third AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}, {'show': true, 'l': {'line': 'R4', 'amount': CAST(CAST(round(total_restricted_y, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)), 'amount_text': COALESCE((CASE WHEN CAST(CAST(round(total_restricted_y, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)) IS NULL THEN NULL WHEN round(CAST(CAST(round(total_restricted_y, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)), 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(CAST(CAST(round(total_restricted_y, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(CAST(CAST(round(total_restricted_y, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)), 0)) AS HUGEINT)), ',', '’') END), '')}}], lambda x: x.show), lambda x: x.l) END) AS restricted_lines,
       deferral_3y_pct AS deferral_pct,
       coinv_overall_pct AS coinv_pct,
       (COALESCE(bonus_currency, '') || ' ' || COALESCE((CASE WHEN coinv_quota_amount IS NULL THEN NULL WHEN round(coinv_quota_amount, 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(coinv_quota_amount, 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(coinv_quota_amount, 0)) AS HUGEINT)), ',', '’') END), '')) AS coinv_amount_text,
       ('(Target: ' || COALESCE(bonus_currency, '') || ' ' || COALESCE((CASE WHEN target_bonus_prof_staff IS NULL THEN NULL WHEN round(target_bonus_prof_staff, 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(target_bonus_prof_staff, 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(target_bonus_prof_staff, 0)) AS HUGEINT)), ',', '’') END), 'undefined') || ')') AS prof_target_note,
       (CASE WHEN target_pe_point_min IS NULL AND target_pe_point_min IS NULL THEN 'undefined' WHEN target_pe_point_min IS NULL THEN CAST(CAST(round_even(target_pe_point_min, 0) AS BIGINT) AS VARCHAR) WHEN target_pe_point_min IS NULL THEN CAST(CAST(round_even(target_pe_point_min, 0) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(round_even(target_pe_point_min, 0) AS BIGINT) AS VARCHAR) || ' - ' || CAST(CAST(round_even(target_pe_point_min, 0) AS BIGINT) AS VARCHAR) END) AS points_range,
       ((CASE WHEN COALESCE(ref_regulatory_region_code = 'CHE', false) THEN '' ELSE 'Exchange rate: CHF to ' || COALESCE(bonus_currency, '') || ': ' END) || (CASE WHEN COALESCE(ref_regulatory_region_code = 'CHE', false) THEN '' ELSE COALESCE((CASE WHEN fxrate_ccy_chf IS NULL THEN NULL WHEN round(fxrate_ccy_chf, 6) < 0 THEN '(' || CAST(CAST(abs(round(fxrate_ccy_chf, 6)) AS DECIMAL(38,6)) AS VARCHAR) || ')' ELSE CAST(CAST(abs(round(fxrate_ccy_chf, 6)) AS DECIMAL(38,6)) AS VARCHAR) END), '') END)) AS fx_note
FROM first_rows
