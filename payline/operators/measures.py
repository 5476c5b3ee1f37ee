"""Letter measures derived from printed labels: point values, totals, deferrals, balances.

The letters receive these already computed; the formulas here are read
from their labels and serve as checks of the stored figures, not as a
definition of them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payline.functions.amounts import MONEY, zero_if_null

BONUS_COMPONENTS = [
    "rev_tb_prof_staff",
    "rev_bonus_admin_staff",
    "rev_discr_bonus",
    "rev_perf_bonus",
    "rev_sales_comm",
    "pe_value_current_ccy",
    "rev_target_exi_bonus",
]


def point_valuation() -> Column:
    """Points x franc value per point x rate, exact, rounded half away from zero to cents."""
    points_chf = (F.col("rev_pep") * F.col("pe_point_value_chf").cast("decimal(10,0)")).cast("decimal(19,2)")
    return F.round(points_chf * F.col("fxrate_ccy_chf"), 2).cast(MONEY)


def computed_total() -> Column:
    """Sum of the printed bonus components, NULL as 0, prepayments with their stored sign."""
    total = zero_if_null(BONUS_COMPONENTS[0])
    for name in BONUS_COMPONENTS[1:]:
        total = total + zero_if_null(name)
    return total.cast("decimal(22,2)")


def percentage_of_net_variable(pct: str) -> Column:
    """``pct`` percent of net variable income, exact, rounded half away from zero to cents."""
    return F.round(F.col(pct) * F.col("net_variable_income") / F.lit(100), 2).cast(MONEY)


def restricted_balance() -> dict[str, Column]:
    """This year's deferral plus two thirds of last year's and one third of the year before."""
    d = F.col("deferred_cash_bonus_amount")
    ym1 = F.col("deferred_amount_ym1").cast("double")
    ym2 = F.col("deferred_amount_ym2").cast("double")
    two_thirds = F.lit(2.0) / F.lit(3.0) * ym1
    one_third = F.lit(1.0) / F.lit(3.0) * ym2
    balance = F.when(
        d.isNull() & ym1.isNull() & ym2.isNull(), F.lit(None).cast("double")
    ).otherwise(F.coalesce(d, F.lit(0.0)) + F.coalesce(two_thirds, F.lit(0.0)) + F.coalesce(one_third, F.lit(0.0)))
    return {"balance": balance, "two_thirds_ym1": two_thirds, "one_third_ym2": one_third}
