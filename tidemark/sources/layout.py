"""The exchange lake's own folder layout, read into the table forms the jobs use.

The raw lake keeps each dataset under ``date=YYYY-MM-DD`` folders, either
globally or per venue (``by_dex/{dex}/...``).  Snapshot and order-book
files carry meaning in their names (capture time, coin), and order-book
rows carry neither coin nor venue, so those come from the path.  The readers
here return the same columns as the exported tables, so every operator and
job works on either.

Venue folders are not ``key=value`` folders, so a read spanning venues is one
read per venue folder, unioned.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.lake import read_stream, read_table, scan_with_filename

#: Global fill folders by subset.
GLOBAL_FILLS = {
    "all": "global/fills/raw",
    "spot": "global/fills/spot/all",
    "spot_builder_fills": "global/fills/spot/builder_fills",
}

#: Per-venue perp fill subsets (each a subset of ``all``).
VENUE_FILL_SUBSETS = ("all", "liquidations", "adl", "builder_fills", "twap_fills")

_NAMED_BY_FILE = ("perp_positions", "spot_balances", "account_values", "order_books")


def lake_path(root: str, dataset: str, dex: str | None = None, subset: str = "all",
              asset_class: str = "perps") -> str:
    """Folder of one dataset in the raw lake (above its ``date=`` folders)."""
    root = root.rstrip("/")
    if dataset == "fills":
        if dex is None:
            return f"{root}/{GLOBAL_FILLS[subset]}"
        if subset not in VENUE_FILL_SUBSETS:
            raise ValueError(f"unknown venue fill subset {subset!r}")
        return f"{root}/by_dex/{dex}/fills/perp/{subset}"
    if dataset == "candles":
        return f"{root}/global/candles/1s" if dex is None else f"{root}/by_dex/{dex}/candles/1s"
    if dataset == "perp_positions":
        return f"{root}/global/snapshots/perp/all" if dex is None else f"{root}/by_dex/{dex}/snapshots/perp"
    if dataset == "spot_balances":
        return f"{root}/global/snapshots/spot"
    if dataset == "account_values":
        return f"{root}/global/snapshots/account_values"
    if dataset == "order_books":
        if dex is None:
            raise ValueError("order books are stored per venue; pass dex")
        return f"{root}/by_dex/{dex}/orderbook/1m/{asset_class}"
    raise ValueError(f"unknown dataset {dataset!r}")


def read_raw(spark: SparkSession, root: str, dataset: str, dex: str | None = None,
             subset: str = "all") -> DataFrame:
    """One dataset of the raw lake in its exported table form.

    Snapshot and order-book rows get ``file_name`` from the file they came
    from; order-book rows get ``dex`` from the venue folder.
    """
    path = lake_path(root, dataset, dex, subset)
    if dataset not in _NAMED_BY_FILE:
        return read_table(spark, path, dataset)
    df = scan_with_filename(spark, path, dataset)
    if dataset == "order_books":
        df = df.withColumn("dex", F.lit(dex))
    return df


def read_raw_venues(spark: SparkSession, root: str, dataset: str, dexes: Iterable[str],
                    subset: str = "all") -> DataFrame:
    """One dataset across venue folders: one read per venue, unioned by name."""
    frames = [read_raw(spark, root, dataset, dex, subset) for dex in dexes]
    if not frames:
        raise ValueError("no venues given")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def read_raw_stream(spark: SparkSession, root: str, dataset: str, dex: str | None = None,
                    subset: str = "all", files_per_batch: int | None = None) -> DataFrame:
    """One dataset of the raw lake as a file stream, in its exported table form."""
    named = dataset in _NAMED_BY_FILE
    df = read_stream(spark, lake_path(root, dataset, dex, subset), dataset, files_per_batch,
                     file_names_from_storage=named)
    if dataset == "order_books":
        df = df.withColumn("dex", F.lit(dex))
    return df


def venues_with(spark: SparkSession, root: str, dataset: str) -> list[str]:
    """Venue folders under ``{root}/by_dex`` that hold ``dataset`` (a short directory listing)."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/by_dex")
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    found = []
    for status in fs.listStatus(base):
        dex = status.getPath().getName()
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(lake_path(root, dataset, dex))):
            found.append(dex)
    return sorted(found)


def read_raw_lake(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """A whole dataset of the raw lake: the global folder, or every venue's for order books.

    Fills, candles and snapshots are read from their global folders; order
    books exist only per venue, so every venue folder holding them is read.
    """
    if dataset != "order_books":
        return read_raw(spark, root, dataset)
    return read_raw_venues(spark, root, dataset, venues_with(spark, root, dataset))
