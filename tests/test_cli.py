"""The command-line entry runs jobs against a store folder."""

import os

from payline.__main__ import parser, run
from payline.sinks.workspace import Workspace


def test_cli_runs_a_load_and_letters(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    ws = Workspace.new_run(spark)
    args = parser().parse_args(["load", "--base", base, "--workspace", ws.root, "--now", "2026-05-04T10:00:00"])
    assert run(args, spark).count() > 0
    assert ws.latest_path("compensation") is not None
    args = parser().parse_args(["letters", "--base", base, "--workspace", ws.root, "--letters", "promotion", "--plan", "32"])
    assert run(args, spark).count() > 0
