"""Load steps against DuckDB statements over the same tables."""

import pytest

from payline.plans import load
from payline.plans.sql import statement
from tests.compare import assert_agree, duck

DIRECT = [
    "resolve_staging",
    "staging_quality_gate",
    "next_end_dates",
    "close_end_dates",
    "overlap_candidates",
    "resolve_overlaps",
    "interval_overlap_pairs",
    "unresolved_staging_lines",
    "staging_key_conflicts",
    "compensation_backup",
    "trim_overlaps_merge",
    "overlap_trim_trial",
    "load_changes_by_file",
]


@pytest.mark.parametrize("name", DIRECT)
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_duckdb(spark, name, dataset):
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    assert_agree(lambda: getattr(load, name)(spark, base), duck(base), statement(name))


NO_IDS = ["id_payee", "personnel_number", "payroll_type", "award_date", "end_date", "target_value",
          "target_value_min", "target_value_max", "paid_date", "paid_value", "currency", "id_user",
          "parent_id", "created_date", "modification_date", "pipeline_processing_id", "file_processing_id"]


def _max_id(con):
    return con.sql("SELECT max(compensation_id) FROM compensation").fetchall()[0][0]
