"""Pay columns of the review dataset, taken anew from the pay table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.functions.amounts import MONEY
from payline.operators.letter_review import PAY_VALUES, PROMISED_AMOUNTS, latest_pay

# The performance bonus is paid as part of the discretionary one, so it has no pay row of its own.
COVERED_ELSEWHERE = "rev_perf_bonus"
PAY_COLUMNS = [
    "rev_tb_prof_staff",
    "rev_bonus_admin_staff",
    "rev_discr_bonus",
    COVERED_ELSEWHERE,
    "rev_target_exi_bonus",
    "rev_sales_comm",
    "rev_pep",
    "rev_new_base_salary",
    "rev_ltis_y1",
    "rev_target_tb_prof_staff",
    "rev_target_pe_min",
    "rev_target_pe_max",
]


def refreshed(dataset: DataFrame, compensation: DataFrame, plan: int) -> DataFrame:
    """``dataset`` with every pay column of the plan's rows set to the payee's latest pay of its type and year.

    Without such a pay row, or if it holds no value, the column becomes NULL.
    Other columns and plans stay as they are. The pay table shrinks to one
    row a payee before the join.
    """
    types = sorted({pay_type for _, _, pay_type, _ in PROMISED_AMOUNTS})
    latest = latest_pay(compensation.where(F.col("payroll_type").isin(types)))
    key = F.concat_ws("/", "payroll_type", "fiscal_year")
    amounts = F.map_from_entries(F.collect_list(F.struct(key.alias("key"), F.struct(*PAY_VALUES).alias("value"))))
    pay = latest.groupBy(F.col("id_payee").alias("__payee")).agg(amounts.alias("__pay"))
    in_plan = F.col("id_plan") == plan
    new = {
        column: F.when(in_plan, F.try_element_at("__pay", F.concat_ws("/", F.lit(pay_type), year))[value]).otherwise(F.col(column)).cast(MONEY)
        for column, year, pay_type, value in PROMISED_AMOUNTS
    }
    new[COVERED_ELSEWHERE] = F.when(~F.coalesce(in_plan, F.lit(False)), F.col(COVERED_ELSEWHERE))
    joined = dataset.join(pay, in_plan & (F.col("id_payee") == F.col("__payee")), "left")
    return joined.withColumns(new).select(*dataset.columns)
