"""Import of the shop's CSV exports into typed raw tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import profile_columns
from ..session import checkpoint_base, shuffle_partitions
from ..sources.raw import RAW_SCHEMAS, read_raw_csv

#: Bytes of CSV whose distinct values one task counts.
PROFILED_BYTES = 64 << 20


def import_exports(spark: SparkSession, csv_dir: str, raw_dir: str) -> DataFrame:
    """Read ``<csv_dir>/<table>.csv`` and write ``<raw_dir>/<table>.parquet``; returns a profile of every column.

    The profile is made first and reads every value, so an export with a
    missing column or an unreadable value fails before any table is written.
    Queries then run on ``raw_dir``.
    """
    checkpoint_base(spark)
    paths = {name: f"{csv_dir.rstrip('/')}/{name}.csv" for name in RAW_SCHEMAS}
    tables = {name: read_raw_csv(spark, path, name) for name, path in paths.items()}
    # Lists the files; their content is not read for it.
    size = spark.read.format("binaryFile").load(list(paths.values())).agg(F.sum("length")).first()[0] or 0
    with shuffle_partitions(spark, math.ceil(size / PROFILED_BYTES)):
        profile = profile_columns(tables).checkpoint(eager=True)
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{raw_dir.rstrip('/')}/{name}.parquet")
    return profile
