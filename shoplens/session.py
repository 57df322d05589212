"""Session helpers: a tuned session for local runs and the shared work folder.

Jobs that cut lineage (``DataFrame.checkpoint``) or write their outputs use
the folder the cluster names in ``spark.checkpoint.dir``. Only when that is
unset does the library fall back to a folder under the SQL warehouse
directory, which is shared storage on a cluster as well.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_KEY = "shoplens.output.dir"


def local_session(app_name: str = "shoplens", cores: int | str = "*", **conf: str) -> SparkSession:
    """A session tuned for single-machine runs of the library's jobs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for checkpoints; set on the context if still unset."""
    base = _conf(spark, "spark.checkpoint.dir")
    if base is None:
        warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
        base = warehouse.rstrip("/") + "/_shoplens_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


@contextmanager
def shuffle_partitions(spark: SparkSession, needed: int) -> Iterator[None]:
    """Jobs run in this context deal rows into at least ``needed`` partitions.

    For groupings, which cannot be given a number of their own without losing
    the counting before the shuffle.
    """
    key = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(key)
    spark.conf.set(key, str(max(needed, int(usual))))
    try:
        yield
    finally:
        spark.conf.set(key, usual)


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write tables and reports."""
    explicit = _conf(spark, OUTPUT_DIR_KEY)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_base(spark).rstrip("/") + "/shoplens-output"


def dataset_output_dir(spark: SparkSession, raw_dir: str, job: str) -> str:
    """A stable output folder for one job over one input folder."""
    raw = os.path.normpath(raw_dir)
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(raw)) or "data"
    digest = hashlib.sha1(raw.encode("utf-8")).hexdigest()[:10]
    return f"{output_root(spark)}/{tag}-{digest}/{job}"


def new_run_dir(spark: SparkSession, raw_dir: str, job: str) -> str:
    """A fresh, time-ordered folder for one run of a job over one input folder.

    Each run writes a complete new version here. It becomes the current one
    with :func:`publish_run`; earlier runs are left in place.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{dataset_output_dir(spark, raw_dir, job)}/run-{stamp}-{uuid.uuid4().hex[:12]}"


def publish_run(spark: SparkSession, raw_dir: str, job: str, run_dir: str) -> None:
    """Make a completely written run the current one of its job.

    Runs are published by adding a line to a log, so a run that failed
    half-way is never current and readers never see a mixture.
    """
    log = f"{dataset_output_dir(spark, raw_dir, job)}/_published"
    entry = spark.createDataFrame([(time.time_ns(), run_dir)], "published_at bigint, run string")
    entry.coalesce(1).write.mode("append").parquet(log)


def current_run(spark: SparkSession, raw_dir: str, job: str) -> str | None:
    """Folder of the run published last, or None before the first."""
    log = f"{dataset_output_dir(spark, raw_dir, job)}/_published"
    try:
        entries = spark.read.parquet(log)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return entries.agg(F.max_by("run", "published_at")).first()[0]
