"""Table writers: full rebuilds, upserts, incremental loads, schema alignment, mirroring.

Tables are plain Parquet folders partitioned by a date column.  An upsert
rewrites only the partitions that hold batch rows or stored rows with a
batch key, using Spark's dynamic partition overwrite, so every other
partition is left untouched.  Stored rows that stay in those partitions are
first written to a staging folder of the same run, so the final write never
reads the files it replaces.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.keys import common_keys, keys_where, split_by_keys
from tidemark.session import checkpoint_root, fresh_dir


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                mode: str = "overwrite") -> None:
    """Rebuild a table in full (``overwrite``, old partitions included) or add to it (``append``)."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write a table and return it read back, which also cuts the lineage."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself, in the same run."""
    folder, fs = _hadoop_path(spark, path)
    fs.delete(folder, True)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders in ``path`` whose writing was completed."""
    folder, fs = _hadoop_path(spark, path)
    if not fs.exists(folder):
        return []
    found = [f"{path}/{s.getPath().getName()}" for s in fs.listStatus(folder) if s.isDirectory()]
    return [name for name in found if fs.exists(_hadoop_path(spark, f"{name}/_SUCCESS")[0])]


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a written table (data files or partition folders)."""
    hpath, fs = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return False
    return any(not s.getPath().getName().startswith((".", "_")) for s in fs.listStatus(hpath))


def read_stored(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """A stored table, or None when it has not been written yet."""
    if not table_exists(spark, path):
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def sync_columns(stored: DataFrame, schema: StructType) -> DataFrame:
    """Align stored rows to a new schema: new columns as NULL, removed ones dropped, types recast."""
    have = {f.name: f.dataType for f in stored.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in have:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif have[field.name] != field.dataType:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return stored.select(*cols)


def _partition_folder(path: str, column: str, value) -> str:
    text = value.isoformat() if isinstance(value, dt.date) else str(value)
    return f"{path.rstrip('/')}/{column}={text}"


def _partition_values(spark: SparkSession, path: str, column: str) -> set[str]:
    """Partition values present under a table folder, read from the folder names."""
    hpath, fs = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return set()
    prefix = column + "="
    return {s.getPath().getName()[len(prefix):] for s in fs.listStatus(hpath)
            if s.isDirectory() and s.getPath().getName().startswith(prefix)}


def _as_text(value) -> str:
    return value.isoformat() if isinstance(value, dt.date) else str(value)


def rows_with_keys(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows without NULL in any of the columns."""
    return rows.where(reduce(and_, [F.col(c).isNotNull() for c in columns]))


def _in_last_partition(rows: DataFrame, keys: Sequence[str], partition_col: str) -> DataFrame:
    """For each key, its rows in the latest partition; only keys in several partitions are shuffled whole."""
    rows = rows_with_keys(rows, [*keys, partition_col])
    spread = keys_where(rows, keys, F.min(partition_col) < F.max(partition_col))
    some, others = split_by_keys(rows, spread, keys)
    latest = some.groupBy(*keys).agg(F.max(partition_col).alias("_last"))
    last = some.join(latest, list(keys)).where(F.col(partition_col) == F.col("_last"))
    return others.unionByName(last.select(*rows.columns))


def upsert(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
           partition_col: str, last_partition_per_key: bool = False) -> int:
    """Replace stored rows whose key is in ``batch`` and append the batch; returns batch rows.

    Repeated rows inside the batch all stay.  With ``last_partition_per_key``,
    a key that occurs in several partitions of the batch keeps only the rows
    of its latest partition, as if the partitions had been upserted one by
    one in order.  Replaying the same batch gives the same table.

    Only partitions that receive rows or lose rows are rewritten.  A change
    of schema rewrites the whole table with the stored rows aligned to the
    batch's columns.  A partition whose rows all moved elsewhere is removed
    from the table folder.

    A re-delivered row may sit in any partition, so stored rows with a batch
    key are looked for in the whole table, within the range of the batch's
    first key column: Parquet statistics skip the files outside it.  The
    batch is read several times, so it should be stored or cheap to compute.
    """
    if last_partition_per_key:
        batch = _in_last_partition(batch, keys, partition_col)
    stored = read_stored(spark, path)
    if stored is None:
        rows = batch.count()
        if rows:
            write_table(batch, path, [partition_col])
        return rows
    same_schema = ({f.name: f.dataType for f in stored.schema.fields if f.name != partition_col}
                   == {f.name: f.dataType for f in batch.schema.fields if f.name != partition_col})
    stored = sync_columns(stored, batch.schema)
    stats = batch.groupBy(partition_col).agg(
        F.count(F.lit(1)).alias("_n"), F.min(keys[0]).alias("_low"), F.max(keys[0]).alias("_high")).collect()
    rows = sum(r["_n"] for r in stats)
    if rows == 0:
        return 0
    filled = {r[partition_col] for r in stats}
    known = [r for r in stats if r["_low"] is not None]
    if partition_col not in keys and known:
        searched = stored.where(F.col(keys[0]).between(
            F.lit(min(r["_low"] for r in known)), F.lit(max(r["_high"] for r in known))))
    else:  # a stored row sharing a batch key lies in a partition that the batch touches
        searched = stored.where(F.col(partition_col).isin(sorted(filled)))
    common = common_keys(searched, batch, keys)
    replaced = split_by_keys(batch, common, keys)[0].select(*keys).distinct()
    if same_schema:
        hit = split_by_keys(searched, common, keys)[0].join(replaced, list(keys), "left_semi")
        touched = sorted(filled | {r[0] for r in hit.select(partition_col).distinct().collect()})
        scope = stored.where(F.col(partition_col).isin(touched))
    else:
        touched = sorted(r[0] for r in stored.select(partition_col).distinct().collect())
        scope = stored
    some, others = split_by_keys(scope, common, keys)
    staying = others.unionByName(some.join(replaced, list(keys), "left_anti"))
    staging = fresh_dir(spark, "upsert-staging", under=checkpoint_root(spark) + "/staging")
    write_table(staying, staging, [partition_col])
    kept = _partition_values(spark, staging, partition_col) | {_as_text(value) for value in filled}
    (batch.unionByName(spark.read.schema(batch.schema).parquet(staging)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))
    for value in touched:
        if _as_text(value) not in kept:
            folder, fs = _hadoop_path(spark, _partition_folder(path, partition_col, value))
            fs.delete(folder, True)
    remove_folder(spark, staging)
    return rows


def high_water_mark(spark: SparkSession, path: str, column: str, partition_col: str):
    """The greatest ``column`` value, in epoch microseconds, and partition of a stored table.

    None for a missing or empty table.  Microseconds keep the value exact in
    any time zone, also in the hour that repeats when clocks go back.
    """
    stored = read_stored(spark, path)
    if stored is None:
        return None
    mark = stored.agg(F.unix_micros(F.max(column)), F.max(partition_col)).first()
    return None if mark[0] is None else tuple(mark)


def load_increment(spark: SparkSession, source: DataFrame, target: str, run_day, stage,
                   keys: Sequence[str] = ("trade_id", "trader"),
                   partition_col: str = "partition_date", days: int = 30,
                   lookback_days: int | None = None, time_col: str = "timestamp") -> int:
    """One daily run of an incremental load; returns the number of batch rows.

    The run sees day folders dated on or before ``run_day``.  An empty target
    takes the trailing ``days`` window.  Otherwise the batch is every row
    whose ``time_col`` is strictly newer than the target's latest value (the
    high-water mark), so a late row at or before the mark is not loaded;
    with ``lookback_days`` it is instead every row of the folders dated
    ``run_day - lookback_days`` or later, whatever its time.  The batch is
    staged with ``stage`` and upserted on ``keys``.  Earlier runs have seen
    all folders before the target's newest partition, so those are skipped.
    """
    run_day = run_day if isinstance(run_day, dt.date) else dt.date.fromisoformat(str(run_day))
    visible = source.where(F.col("date") <= F.lit(run_day))
    mark = high_water_mark(spark, target, time_col, partition_col)
    if mark is None:
        raw = visible.where(F.col("date") >= F.lit(run_day - dt.timedelta(days=days)))
    elif lookback_days is not None:
        raw = visible.where(F.col("date") >= F.lit(run_day - dt.timedelta(days=lookback_days)))
    else:
        micros, newest = mark
        raw = visible.where((F.col("date") >= F.lit(newest)) & (F.col(time_col) > F.timestamp_micros(F.lit(micros))))
    return upsert(spark, target, stage(raw), keys, partition_col)


def folder_dates(df: DataFrame, column: str = "date") -> list[dt.date]:
    """The distinct folder dates of a dataset, ascending (a calendar-bounded list)."""
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)


def backfill(spark: SparkSession, source: DataFrame, target: str, stage, **load_args) -> list[int]:
    """Replay the daily incremental load once per source folder date, in date order."""
    return [load_increment(spark, source, target, day, stage, **load_args)
            for day in folder_dates(source)]


def replay_loads(staged: DataFrame, keys: Sequence[str] = ("trade_id", "trader"),
                 folder_col: str = "partition_date", lookback_days: int | None = None,
                 time_col: str = "timestamp", dates: Sequence[dt.date] | None = None) -> DataFrame:
    """The table that daily loads over every folder, in date order, would leave.

    ``staged`` holds every staged row with its folder date in ``folder_col``;
    ``dates`` are its distinct folder dates when the caller already has them.
    Computed in one pass instead of one job per day.  Without a lookback, a
    folder's rows are loaded when they are newer than every row of the
    earlier folders (the high-water mark each run reads back), and a key
    keeps the rows of the last folder that loaded it.  With a lookback of L
    days, a key keeps its rows from the folders inside the window of the
    last run that reached it: the latest run dated at most L days after the
    key's newest folder.  The first run sees only the first folder either
    way.  The per-folder tables have one row per date, so they are broadcast;
    per-key facts come from an aggregation joined back, so a key with a huge
    group of copies is combined map-side and split by adaptive skew handling
    rather than sorted in one task.
    """
    cols = staged.columns
    dates = sorted(dates) if dates is not None else folder_dates(staged, folder_col)
    if not dates:
        return staged
    if lookback_days is None:
        folder_max = staged.groupBy(folder_col).agg(F.max(time_col).alias("_newest"))
        before = Window.orderBy(folder_col).rowsBetween(Window.unboundedPreceding, -1)
        marks = folder_max.select(folder_col, F.max("_newest").over(before).alias("_mark"))
        rows = staged.join(F.broadcast(marks), folder_col)
        loaded = rows.where(F.col("_mark").isNull() | (F.col(time_col) > F.col("_mark")))
        last = loaded.groupBy(*keys).agg(F.max(folder_col).alias("_last"))
        kept = loaded.join(last, list(keys))
        return kept.where(F.col(folder_col) == F.col("_last")).select(*cols)
    last_run = {d: max(r for r in dates if r <= d + dt.timedelta(days=lookback_days))
                for d in dates}
    runs = staged.sparkSession.createDataFrame(list(last_run.items()), "_newest date, _run date")
    newest = staged.groupBy(*keys).agg(F.max(folder_col).alias("_newest"))
    reach = newest.join(F.broadcast(runs), "_newest")
    tagged = staged.join(reach, list(keys))
    start = F.when(F.col("_run") == F.lit(dates[0]), F.col("_run")).otherwise(
        F.date_sub(F.col("_run"), lookback_days))
    return tagged.where(F.col(folder_col).between(start, F.col("_run"))).select(*cols)


def mirror_partitions(spark: SparkSession, source: DataFrame, target: str,
                      column: str = "date", latest: int | None = None) -> list[dt.date]:
    """Copy into ``target`` only the source partitions it lacks; returns the dates copied.

    Present partitions are never rewritten: the missing ones are appended,
    one partition folder each.  With ``latest``, only the missing dates among
    the latest ``latest`` source dates are copied.
    """
    have = set()
    stored = read_stored(spark, target)
    if stored is not None:
        have = set(folder_dates(stored, column))
    dates = folder_dates(source, column)
    if latest is not None:
        dates = dates[-latest:] if latest > 0 else []
    missing = [d for d in dates if d not in have]
    if missing:
        rows = source.where(F.col(column).isin(missing))
        write_table(rows, target, [column], mode="append")
    return missing


#: Names under which the dashboard reads the model tables.
DASHBOARD_VIEWS = {"fills_daily": "trader_daily", "trader_summary": "trader_summary",
                   "cohort_retention": "cohort_retention"}


def register_views(tables: dict[str, DataFrame], names: dict[str, str] = DASHBOARD_VIEWS) -> list[str]:
    """Expose model tables as temporary views under the dashboard's names, without copying."""
    made = []
    for view, table in names.items():
        if table in tables:
            tables[table].createOrReplaceTempView(view)
            made.append(view)
    return made
