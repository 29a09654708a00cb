"""Readers for the exchange lake.

A dataset is Parquet under ``date=YYYY-MM-DD`` folders, or one exported
Parquet table carrying ``date`` as a column; both read the same way with an
explicit schema.  ``date`` stays a partition column, so a filter on it prunes
whole folders before any file is opened, and a missing day is simply absent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.schemas import schema as declared_schema

DateLike = dt.date | str


def as_date(value: DateLike) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime, a date (midnight UTC) or ISO text."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    parsed = dt.datetime.fromisoformat(str(value))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def table_path(root: str, dataset: str) -> str:
    """Location of a dataset under a lake root (``{root}/{dataset}.parquet``)."""
    return f"{root.rstrip('/')}/{dataset}.parquet"


def read_table(spark: SparkSession, path: str, dataset: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one dataset with its declared schema.

    Columns absent from older files read as NULL; partition folders and a
    ``date`` data column are both exposed as ``date``.
    """
    return spark.read.schema(schema or declared_schema(dataset)).parquet(path)


#: Session setting choosing how a lake root is laid out: ``tables`` (one
#: ``{dataset}.parquet`` per dataset, the default) or ``raw`` (the exchange's
#: own ``global/...`` and ``by_dex/{dex}/...`` folders).
LAYOUT_CONF = "spark.tidemark.lake.layout"


def read_lake(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """Read a dataset from a lake root, in the layout the session names."""
    if (spark.conf.get(LAYOUT_CONF, None) or "tables") == "raw":
        from tidemark.sources.layout import read_raw_lake

        return read_raw_lake(spark, root, dataset)
    return read_table(spark, table_path(root, dataset), dataset)


def scan_day(spark: SparkSession, path: str, dataset: str, day: DateLike,
             dex: str | None = None) -> DataFrame:
    """One day folder of a dataset, optionally one venue."""
    df = read_table(spark, path, dataset).where(F.col("date") == F.lit(as_date(day)))
    return df.where(F.col("dex") == dex) if dex is not None else df


def scan_partitioned(spark: SparkSession, path: str, dataset: str,
                     start: DateLike | None = None, end: DateLike | None = None,
                     dexes: Iterable[str] | None = None) -> DataFrame:
    """Day folders from ``start`` to ``end`` inclusive; missing days contribute nothing."""
    df = read_table(spark, path, dataset)
    if start is not None:
        df = df.where(F.col("date") >= F.lit(as_date(start)))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(as_date(end)))
    if dexes is not None:
        df = df.where(F.col("dex").isin(list(dexes)))
    return df


def scan_venues(spark: SparkSession, paths: Mapping[str, str], dataset: str) -> DataFrame:
    """A dataset across venues kept in separate folders, one read per venue.

    Venue folders are not ``key=value`` folders, so a single wildcard read
    would fail partition discovery; each venue is read on its own and the
    results are unioned, with ``dex`` taken from the mapping.
    """
    frames = [read_table(spark, p, dataset).withColumn("dex", F.lit(dex))
              for dex, p in paths.items()]
    if not frames:
        raise ValueError("no venue paths given")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _without_file_name(dataset: str) -> StructType:
    return StructType([f for f in declared_schema(dataset).fields if f.name != "file_name"])


def with_stored_file_name(df: DataFrame, dataset: str) -> DataFrame:
    """Add ``file_name`` from Spark's hidden ``_metadata``, as the name lies on storage.

    Spark reports names URL-encoded, so a stored ``%2F`` is decoded once
    (with ``+`` protected) to give the name exactly as stored.
    """
    cols = [c for c in declared_schema(dataset).fieldNames() if c != "file_name"]
    stored = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return df.select(*cols, stored.alias("file_name"))


def scan_with_filename(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """A dataset with each row's source file name in ``file_name``.

    Snapshot captures and order books carry meaning in their file names
    (capture time, coin).
    """
    return with_stored_file_name(spark.read.schema(_without_file_name(dataset)).parquet(path), dataset)


def read_stream(spark: SparkSession, path: str, dataset: str, files_per_batch: int | None = None,
                file_names_from_storage: bool = False) -> DataFrame:
    """A dataset as a file stream with its declared schema.

    Files are taken oldest first; ``files_per_batch`` bounds each micro-batch.
    With ``file_names_from_storage`` the ``file_name`` column comes from the
    files' own names instead of the data.
    """
    schema = _without_file_name(dataset) if file_names_from_storage else declared_schema(dataset)
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    df = reader.parquet(path)
    return with_stored_file_name(df, dataset) if file_names_from_storage else df
