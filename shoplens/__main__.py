"""Run one named query from the command line.

    python -m shoplens monthly_trend /data/shop/raw --show 20
    python -m shoplens monthly_trend /data/shop/raw --from-csv /data/shop/exports
    spark-submit -m shoplens full_refresh s3://bucket/shop/raw --output s3://bucket/out/refresh

Under spark-submit the cluster's session settings apply; run directly, a
local session is started. ``--output`` writes the result as headed CSV into a
new folder (it must not exist). ``--from-csv`` first imports the shop's CSV
exports into the raw folder, which must not hold those tables yet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark import SparkConf
from pyspark.sql import SparkSession

from . import queries
from .plans.imports import import_exports
from .session import local_session
from .sources.files import write_csv_table


def _query_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    )


def _session() -> SparkSession:
    """The active session, the one spark-submit configured, or a local one."""
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    if SparkConf().contains("spark.master"):
        return SparkSession.builder.appName("shoplens").getOrCreate()
    return local_session()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shoplens", description="Run a shoplens query.")
    parser.add_argument("query", choices=_query_names(), metavar="query", help="query name, e.g. monthly_trend")
    parser.add_argument("raw_dir", help="folder holding the raw_*.parquet tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", help="write the full result as CSV into this new folder")
    parser.add_argument("--from-csv", metavar="FOLDER", help="import raw_*.csv from this folder into raw_dir first")
    args = parser.parse_args(argv)

    spark = _session()
    if args.from_csv:
        import_exports(spark, args.from_csv, args.raw_dir).orderBy("table", "column_name").show(100, truncate=False)
    result = getattr(queries, args.query)(spark, args.raw_dir)
    if args.output:
        write_csv_table(result, args.output)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
