"""Run a job from the command line: ``python -m payline <job> --base <folder> [options]``.

On a cluster, ship the package and submit this file, e.g.
``spark-submit --py-files payline.zip payline/__main__.py load --base /shared/compensation_store``.

Each job reads the store under ``--base`` and writes into ``--workspace``
(default: a fresh folder under the session's ``spark.checkpoint.dir``).
The row count of the job's result is printed when it finishes.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from payline.config import configure
from payline.plans import letters, load, maintenance, publish, rollback
from payline.sinks.workspace import Workspace
from payline.sources.tables import Tables, read_staging


def _time(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="payline", description=__doc__.splitlines()[0])
    p.add_argument("job", choices=["load", "publish", "publish-overwrite", "rollback", "letters", "seed-mapping"])
    p.add_argument("--base", required=True, help="folder holding the store's tables")
    p.add_argument("--workspace", help="output folder (default: new folder under spark.checkpoint.dir)")
    p.add_argument("--now", type=_time, default=None, help="run time, ISO format (default: now)")
    p.add_argument("--plan", type=int, default=publish.PUBLISH_PLAN, help="review plan to publish or write letters for")
    p.add_argument("--staged", help="staged upload to load instead of the store's staging table")
    p.add_argument("--staged-format", default="parquet", choices=["parquet", "csv"])
    p.add_argument("--cutoff", type=_time, default=rollback.ROLLBACK_CUTOFF, help="rollback cutoff, ISO format")
    p.add_argument("--letters", default="regular", choices=["regular", "identified", "promotion", "compensation"])
    p.add_argument("--script", default=maintenance.SEED_SCRIPT, help="release-log name of a mapping seed")
    p.add_argument("--to-plan", type=int, default=maintenance.SEED_TO_PLAN, help="plan a mapping seed is for")
    return p


def run(args: argparse.Namespace, spark: SparkSession):
    tables = Tables(spark, args.base)
    ws = Workspace(spark, args.workspace) if args.workspace else Workspace.new_run(spark)
    now = args.now or dt.datetime.now().replace(microsecond=0)
    if args.job == "load":
        staged = read_staging(spark, args.staged, args.staged_format) if args.staged else None
        return load.run_load(tables, ws, now, staged=staged)
    if args.job in ("publish", "publish-overwrite"):
        day = dt.datetime(now.year, now.month, now.day)
        return publish.run_publish(tables, ws, args.plan, day, keep_old_values=args.job == "publish")
    if args.job == "rollback":
        return rollback.run_rollback(tables, ws, args.cutoff)
    if args.job == "seed-mapping":
        return maintenance.run_seed(tables, ws, args.script, args.plan, args.to_plan, now)
    if args.letters == "compensation":
        written = letters.run_compensation_letters(tables, ws, args.plan)
        return written["regular_letters"].unionByName(written["identified_letters"], allowMissingColumns=True)
    content = {
        "regular": letters.regular_content,
        "identified": letters.identified_content,
        "promotion": letters.promotion_content,
    }[args.letters]
    columns = {
        "regular": [letters.PERSON, letters.HEADER, letters.REGION, letters.BONUS, letters.FORWARD, letters.TARGETS,
                    letters.RANGES, letters.FX],
        "identified": [letters.PERSON, letters.HEADER, letters.REGION, letters.BONUS, letters.FORWARD, letters.TARGETS,
                       letters.RANGES, letters.FX, letters.IDENTIFIED],
        "promotion": [letters.PERSON, letters.HEADER, letters.PROMOTION],
    }[args.letters]
    rows = letters.rows(spark, args.base, [args.plan], *columns)
    return letters.write_letters(ws, f"{args.letters}_letters", content(rows), args.plan)


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"payline-{args.job}")).getOrCreate()
    result = run(args, spark)
    print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
