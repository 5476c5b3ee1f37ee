"""Building blocks shared by the operators: checked broadcasts, guards, ids, diffs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup table (pay types, form fields, plans, mappings) that is broadcast.
BROADCAST_ROW_LIMIT = 100_000
# Plans whose optimizer estimate is at most this many bytes are broadcast without a count.
BROADCAST_ESTIMATE_LIMIT = 1 << 20


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes (from file sizes), or None if unavailable."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(size) if isinstance(size, int) else int(size.toString())
    except Exception:
        return None


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when its size is known to be small, else leave the join to the planner.

    The optimizer's estimate (file sizes, never below the real size for the
    scans and filters used here) decides without running anything when it is
    at most 1 MiB; otherwise a count of at most ``max_rows + 1`` rows decides.
    Beyond the bound the join shuffles, and AQE may still broadcast at run time.
    """
    estimate = estimated_bytes(df)
    if estimate is not None and estimate <= BROADCAST_ESTIMATE_LIMIT:
        return F.broadcast(df)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def guard(df: DataFrame, bad: Column, message: str) -> DataFrame:
    """Fail the job when any row satisfies ``bad``; otherwise pass rows through.

    The test sits in a filter so the optimizer cannot prune it away.
    """
    return df.where(F.when(F.coalesce(bad, F.lit(False)), F.raise_error(F.lit(message))).otherwise(F.lit(True)))


def next_id_base(existing: DataFrame, id_col: str) -> int:
    """Largest id in ``existing`` (0 when empty): a one-value aggregate."""
    row = existing.agg(F.max(id_col).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def assign_ids(df: DataFrame, id_col: str, base: int) -> DataFrame:
    """Give each row a unique id above ``base`` without a global sort.

    Ids are ``base + 1 + monotonically_increasing_id()``: unique, with gaps
    between partitions. The caller writes the result once, so the ids are
    fixed from then on.
    """
    return df.withColumn(id_col, F.lit(base + 1).cast("bigint") + F.monotonically_increasing_id())


def null_safe_differs(left: str, right: str, columns: Sequence[str]) -> Column:
    """True when any of ``columns`` differs between two aliases, NULL equal to NULL."""
    tests = [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns]
    out = F.lit(False)
    for t in tests:
        out = out | t
    return out


def exact_in(c: Column, values: Sequence[str]) -> Column:
    """Membership with NULL counted as not a member."""
    return F.coalesce(c.isin(list(values)), F.lit(False))


def dry_run_diff(before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compare two states of a table on ``key``.

    Returns the full outer join of both states as ``b.*`` and ``a.*`` with a
    ``change`` column: ``inserted``, ``deleted``, ``updated`` (any of
    ``columns`` differs, NULL equal to NULL) or NULL for unchanged rows.
    """
    b = before.alias("b")
    a = after.alias("a")
    joined = b.join(a, F.col(f"b.{key}") == F.col(f"a.{key}"), "full_outer")
    change = (
        F.when(F.col(f"b.{key}").isNull(), F.lit("inserted"))
        .when(F.col(f"a.{key}").isNull(), F.lit("deleted"))
        .when(null_safe_differs("b", "a", columns), F.lit("updated"))
    )
    return joined.withColumn("change", change)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Used where a later step reads the same intermediate several times (a
    self-join, a union of filtered branches): without it each branch would
    recompute the whole upstream plan. It also cuts the lineage, so a lost
    executor costs a re-read, not a recomputation.
    """
    return df.checkpoint(eager=True)
