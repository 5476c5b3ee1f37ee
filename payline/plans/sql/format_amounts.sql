WITH long AS (
SELECT id_histo, id_plan, id_payee, 'rev_tb_prof_staff' AS column_name, CAST(rev_tb_prof_staff AS DECIMAL(24,6)) AS v FROM review_dataset
UNION ALL
SELECT id_histo, id_plan, id_payee, 'rev_bonus_admin_staff' AS column_name, CAST(rev_bonus_admin_staff AS DECIMAL(24,6)) AS v FROM review_dataset
UNION ALL
SELECT id_histo, id_plan, id_payee, 'rev_discr_bonus' AS column_name, CAST(rev_discr_bonus AS DECIMAL(24,6)) AS v FROM review_dataset
UNION ALL
SELECT id_histo, id_plan, id_payee, 'rev_perf_bonus' AS column_name, CAST(rev_perf_bonus AS DECIMAL(24,6)) AS v FROM review_dataset
UNION ALL
SELECT id_histo, id_plan, id_payee, 'rev_sales_comm' AS column_name, CAST(rev_sales_comm AS DECIMAL(24,6)) AS v FROM review_dataset
UNION ALL
SELECT id_histo, id_plan, id_payee, 'rev_pep' AS column_name, CAST(rev_pep AS DECIMAL(24,6)) AS v FROM review_dataset
UNION ALL
SELECT id_histo, id_plan, id_payee, 'rev_target_exi_bonus' AS column_name, CAST(rev_target_exi_bonus AS DECIMAL(24,6)) AS v FROM review_dataset
UNION ALL
SELECT id_histo, id_plan, id_payee, 'rev_new_base_salary' AS column_name, CAST(rev_new_base_salary AS DECIMAL(24,6)) AS v FROM review_dataset
UNION ALL
SELECT id_histo, id_plan, id_payee, 'rev_target_tb_prof_staff' AS column_name, CAST(rev_target_tb_prof_staff AS DECIMAL(24,6)) AS v FROM review_dataset
UNION ALL
SELECT id_histo, id_plan, id_payee, 'rev_target_pe_min' AS column_name, CAST(rev_target_pe_min AS DECIMAL(24,6)) AS v FROM review_dataset
UNION ALL
SELECT id_histo, id_plan, id_payee, 'rev_target_pe_max' AS column_name, CAST(rev_target_pe_max AS DECIMAL(24,6)) AS v FROM review_dataset
UNION ALL
SELECT id_histo, id_plan, id_payee, 'rev_ltis_y1' AS column_name, CAST(rev_ltis_y1 AS DECIMAL(24,6)) AS v FROM review_dataset
UNION ALL
SELECT id_histo, id_plan, id_payee, 'target_bonus_prof_staff' AS column_name, CAST(target_bonus_prof_staff AS DECIMAL(24,6)) AS v FROM review_dataset
UNION ALL
SELECT id_histo, id_plan, id_payee, 'target_bonus_admin_staff' AS column_name, CAST(target_bonus_admin_staff AS DECIMAL(24,6)) AS v FROM review_dataset
UNION ALL
SELECT id_histo, id_plan, id_payee, 'target_pe_point_min' AS column_name, CAST(target_pe_point_min AS DECIMAL(24,6)) AS v FROM review_dataset
UNION ALL
SELECT id_histo, id_plan, id_payee, 'target_pe_point_max' AS column_name, CAST(target_pe_point_max AS DECIMAL(24,6)) AS v FROM review_dataset
UNION ALL
SELECT id_histo, id_plan, id_payee, 'pe_point_value_ccy' AS column_name, CAST(pe_point_value_ccy AS DECIMAL(24,6)) AS v FROM review_dataset
UNION ALL
SELECT id_histo, id_plan, id_payee, 'pe_value_current_ccy' AS column_name, CAST(pe_value_current_ccy AS DECIMAL(24,6)) AS v FROM review_dataset
UNION ALL
SELECT id_histo, id_plan, id_payee, 'total_bonus_ccy' AS column_name, CAST(total_bonus_ccy AS DECIMAL(24,6)) AS v FROM review_dataset
UNION ALL
SELECT id_histo, id_plan, id_payee, 'deferred_amount_ym1' AS column_name, CAST(deferred_amount_ym1 AS DECIMAL(24,6)) AS v FROM review_dataset
UNION ALL
SELECT id_histo, id_plan, id_payee, 'deferred_amount_ym2' AS column_name, CAST(deferred_amount_ym2 AS DECIMAL(24,6)) AS v FROM review_dataset
UNION ALL
SELECT id_histo, id_plan, id_payee, 'net_variable_income' AS column_name, CAST(net_variable_income AS DECIMAL(24,6)) AS v FROM review_dataset
UNION ALL
SELECT id_histo, id_plan, id_payee, 'deferred_amount_ym1_2third' AS column_name, CAST(deferred_amount_ym1_2third AS DECIMAL(24,6)) AS v FROM review_dataset
UNION ALL
SELECT id_histo, id_plan, id_payee, 'deferred_amount_ym2_1third' AS column_name, CAST(deferred_amount_ym2_1third AS DECIMAL(24,6)) AS v FROM review_dataset
UNION ALL
SELECT id_histo, id_plan, id_payee, 'deferral_3y_pct' AS column_name, CAST(deferral_3y_pct AS DECIMAL(24,6)) AS v FROM review_dataset
UNION ALL
SELECT id_histo, id_plan, id_payee, 'coinv_overall_pct' AS column_name, CAST(coinv_overall_pct AS DECIMAL(24,6)) AS v FROM review_dataset
UNION ALL
SELECT id_histo, id_plan, id_payee, 'fxrate_ccy_chf' AS column_name, CAST(fxrate_ccy_chf AS DECIMAL(24,6)) AS v FROM review_dataset
)
SELECT id_histo, id_plan, id_payee, column_name, 'whole' AS pattern, (CASE WHEN v IS NULL THEN NULL WHEN round(v, 0) < 0 THEN '(' || replace(format('{:,}', CAST(abs(round(v, 0)) AS HUGEINT)), ',', '’') || ')' ELSE replace(format('{:,}', CAST(abs(round(v, 0)) AS HUGEINT)), ',', '’') END) AS text FROM long
UNION ALL
SELECT id_histo, id_plan, id_payee, column_name, 'plain' AS pattern, (CASE WHEN v IS NULL THEN NULL WHEN round(v, 0) < 0 THEN '(' || CAST(CAST(abs(round(v, 0)) AS HUGEINT) AS VARCHAR) || ')' ELSE CAST(CAST(abs(round(v, 0)) AS HUGEINT) AS VARCHAR) END) AS text FROM long
UNION ALL
SELECT id_histo, id_plan, id_payee, column_name, 'cents' AS pattern, (CASE WHEN v IS NULL THEN NULL WHEN round(v, 2) < 0 THEN '(' || replace(format('{:,.2f}', CAST(abs(round(v, 2)) AS DOUBLE)), ',', '’') || ')' ELSE replace(format('{:,.2f}', CAST(abs(round(v, 2)) AS DOUBLE)), ',', '’') END) AS text FROM long
UNION ALL
SELECT id_histo, id_plan, id_payee, column_name, 'n0' AS pattern, (CASE WHEN v IS NULL THEN NULL WHEN round(v, 0) < 0 THEN '-' || replace(format('{:,}', CAST(abs(round(v, 0)) AS HUGEINT)), ',', '’') ELSE replace(format('{:,}', CAST(abs(round(v, 0)) AS HUGEINT)), ',', '’') END) AS text FROM long
UNION ALL
SELECT id_histo, id_plan, id_payee, column_name, 'rate6' AS pattern, (CASE WHEN v IS NULL THEN NULL WHEN round(v, 6) < 0 THEN '(' || CAST(CAST(abs(round(v, 6)) AS DECIMAL(38,6)) AS VARCHAR) || ')' ELSE CAST(CAST(abs(round(v, 6)) AS DECIMAL(38,6)) AS VARCHAR) END) AS text FROM long
