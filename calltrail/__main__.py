"""Run one job over a folder of Parquet tables and write its result.

    spark-submit --py-files calltrail.zip calltrail/__main__.py subscriber_profile \\
        --tables /data/tables --out /data/out/profile

Every ``run_<name>`` function of the job modules is a job. The session comes from
the submitting environment (master, memory, ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from calltrail.plans import (
    accounts, archive, capacity, cells, churn, churn_backtest, circles, deliveries, erasure, influence, profile, raw_files, tenure, trips, usage,
)

MODULES = [profile, raw_files, deliveries, archive, usage, cells, accounts, churn, churn_backtest, influence, trips, erasure, capacity, circles, tenure]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job by name: the ``run_<name>`` functions of the job modules."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr.removeprefix("run_")] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="calltrail", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet, or for files_to_features the export files")
    parser.add_argument("--out", required=True, help="where to write the result (Parquet)")
    parser.add_argument("--mode", default="error", help="save mode: error, overwrite, ...")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"calltrail-{args.job}").getOrCreate()
    known[args.job](spark, args.tables).write.mode(args.mode).parquet(args.out)


if __name__ == "__main__":
    main()
