"""Run one job over a folder of tables and write its result as parquet.

    python -m casefeed <job> <tables_dir> <output_path> [--format parquet|json|csv]

<job> is any function name in `casefeed.jobs` (daily_panel, feed_profile, ...).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from casefeed import jobs
from casefeed.session import apply_recommended_conf


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="casefeed", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir")
    parser.add_argument("output_path")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"casefeed-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    result = known[args.job](spark, args.tables_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.output_path)


if __name__ == "__main__":
    main()
