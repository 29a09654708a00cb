"""Spark session settings and the shared folders that jobs write to.

Every job in this package computes calendar days in UTC, so the session zone
is pinned to UTC.  Day arithmetic that must not depend on the zone at all
(``functions.exprs.utc_date``) is written on epoch microseconds instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings applied by :func:`get_session`.  AQE re-plans joins and coalesces
#: small shuffle partitions at run time; skew-join splitting handles the hot
#: market-maker address and the hot market that the fills lake carries.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.mergeSchema": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}

#: Setting that names a folder for output tables; defaults under the
#: checkpoint folder.
TABLES_DIR_CONF = "spark.tidemark.tables.dir"


def get_session(app_name: str = "tidemark", conf: dict[str, str] | None = None) -> SparkSession:
    """Return the active session, or build one with :data:`DEFAULT_CONF`.

    The master is left to ``spark-submit`` (or ``conf``), so the same code runs
    in local mode and on a cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and lineage cuts.

    Read from ``spark.checkpoint.dir``, which a cluster must name.  Only in
    local mode, where all tasks see the same disk, the folder defaults to
    ``_tidemark`` under ``spark.sql.warehouse.dir``.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if root is None:
        root = spark.sparkContext.getCheckpointDir()
    if root is None:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
        root = warehouse.rstrip("/") + "/_tidemark"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable; returns the folder used."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def tables_root(spark: SparkSession) -> str:
    """The folder that holds tables written by the jobs in :mod:`tidemark.plans`."""
    root = _conf(spark, TABLES_DIR_CONF)
    return root.rstrip("/") if root else checkpoint_root(spark) + "/tables"


def table_dir(spark: SparkSession, name: str) -> str:
    """The fixed folder of a table that each run of its job replaces."""
    return f"{tables_root(spark)}/{name}"


def fresh_dir(spark: SparkSession, name: str, under: str | None = None) -> str:
    """A new, unused folder path for one run of a job.

    Each run gets its own folder, so a job only ever rewrites files that it
    wrote itself in the same run.
    """
    base = (under or tables_root(spark)).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
