"""Command line: run one batch job over a folder of tables.

    python -m sparkfolio vaccination_coverage /data/panel --output /data/out/coverage
    spark-submit --py-files sparkfolio.zip sparkfolio/__main__.py clean_housing /data/sales

Jobs that store results write them under ``--output`` (or a new folder under
``spark.checkpoint.dir``); every job prints its row count and, with ``--show``, its first rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from sparkfolio.plans import accounts, blog, brokerage, covid, housing, market, profiles, salaries, trends
from sparkfolio.session import DEFAULT_CONF, checkpoint_root

MODULES = [covid, housing, salaries, trends, market, brokerage, blog, accounts, profiles]


def available_jobs() -> dict:
    """Every ``<name>_job(spark, folder, ...)`` of the batch modules, by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                jobs[name[:-4]] = fn
    return jobs


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="sparkfolio", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder", help="folder holding one Parquet dataset per table")
    parser.add_argument("--output", help="where to store the job's results, for jobs that store them")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    if spark is None:
        builder = SparkSession.builder.appName(f"sparkfolio-{args.job}")
        for key, value in DEFAULT_CONF.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
    checkpoint_root(spark)
    fn = jobs[args.job]
    kwargs = {"output": args.output} if args.output and "output" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.folder, **kwargs)
    print(f"{args.job}: {result.count()} rows")
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
