"""Form-history views and rollback against DuckDB statements over the same tables, and the trail of changes by hand."""

import datetime as dt
import os

import pytest
from payline.operators.history import change_trail
from payline.plans import rollback
from tests.builders import history

NAMES = ["changed_form_keys", "latest_form_version", "form_values_as_of", "restore_to_cutoff", "purge_history",
         "rollback_preview", "form_values_drift", "form_edit_activity", "rollback_form_values"]


def test_trail_shuffles_the_history_once(spark):
    result = rollback.form_change_trail(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    assert result._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
