"""Staging: typed, renamed views of raw fills and position snapshots.

Staged fills feed every trader model; staged positions feed open interest.
Both keep only a trailing window of day folders, filtered on the partition
column so the scan reads nothing older.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.exprs import snapshot_ms, to_double, utc_date
from tidemark.sources.lake import DateLike, as_date

#: Columns of the staged fills table, in order.
STAGED_FILL_COLUMNS = (
    "trade_id", "tx_hash", "trader", "coin", "base_symbol", "quote_symbol", "side",
    "direction", "price", "size", "volume_usd", "realized_pnl", "fee", "fee_token",
    "start_position", "is_liquidation", "liquidation_method", "liquidation_mark_px",
    "crossed", "builder", "timestamp", "trade_date", "partition_date",
)

#: Columns of the staged positions table, in order.
STAGED_POSITION_COLUMNS = (
    "trader", "market", "size", "notional", "entry_price", "liquidation_price",
    "leverage_type", "leverage", "funding_pnl", "account_value", "account_mode",
    "snapshot_date",
)

_SNAPSHOT_VALUES = (
    "size", "notional", "entry_price", "liquidation_price", "leverage_type",
    "leverage", "funding_pnl", "account_value", "account_mode",
)


def latest_date(df: DataFrame, column: str = "date") -> dt.date | None:
    """The greatest date in a column (one value to the driver)."""
    return df.agg(F.max(column)).first()[0]


def default_as_of(df: DataFrame, column: str = "date") -> dt.date:
    """The day after the latest date: the default as-of day of a run."""
    last = latest_date(df, column)
    if last is None:
        raise ValueError("cannot derive a as-of day from an empty table")
    return last + dt.timedelta(days=1)


def trailing_window(df: DataFrame, as_of: DateLike, days: int = 30, column: str = "date") -> DataFrame:
    """Rows dated ``as_of - days`` or later (``days + 1`` dates up to ``as_of``, no upper bound)."""
    start = as_date(as_of) - dt.timedelta(days=days)
    return df.where(F.col(column) >= F.lit(start))


def stage_fills(fills: DataFrame) -> DataFrame:
    """Rename ``address`` to ``trader``, cast amounts to double, add volume and UTC day."""
    price, size = to_double("price"), to_double("size")
    return fills.select(
        "trade_id", "tx_hash", F.col("address").alias("trader"), "coin", "base_symbol",
        "quote_symbol", "side", "direction",
        price.alias("price"), size.alias("size"), (price * size).alias("volume_usd"),
        to_double("realized_pnl").alias("realized_pnl"), to_double("fee").alias("fee"),
        "fee_token", to_double("start_position").alias("start_position"),
        "is_liquidation", "liquidation_method",
        to_double("liquidation_mark_px").alias("liquidation_mark_px"),
        "crossed", "builder", "timestamp",
        utc_date("timestamp").alias("trade_date"), F.col("date").alias("partition_date"),
    )


def venue_perp_fills(fills: DataFrame, dex: str = "core") -> DataFrame:
    """Perp fills of one venue: the input of the trader pipeline."""
    return fills.where((F.col("asset_class") == "perp") & (F.col("dex") == dex))


def staged_fills(fills: DataFrame, as_of: DateLike, dex: str = "core", days: int = 30) -> DataFrame:
    """Staged perp fills of one venue over the trailing window; repeated rows stay."""
    return stage_fills(trailing_window(venue_perp_fills(fills, dex), as_of, days))


def _position_row(df: DataFrame) -> DataFrame:
    return df.select(F.col("user").alias("trader"), "market", *_SNAPSHOT_VALUES,
                     F.col("date").alias("snapshot_date"))


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` tuple (NULLs lowest).

    Written as ``max`` of a struct rather than a ranking window, so each task
    reduces its rows per key before the shuffle: a key that holds a large
    share of the rows never lands whole in one task.
    """
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return agg.select(*keys, *[F.col("_latest").getField(c).alias(c) for c in values])


def stage_positions(snapshots: DataFrame, as_of: DateLike, days: int = 30) -> DataFrame:
    """Latest capture of each position per day over the trailing window.

    A position is taken from the capture with the greatest time in its file
    name (untimed files lowest, ties by the greater file name), so a position
    closed before the day's last capture survives from an earlier file.
    """
    recent = trailing_window(snapshots, as_of, days).withColumn("_ms", snapshot_ms("file_name"))
    latest = latest_per_key(recent, ["date", "user", "market"], ["_ms", "file_name"],
                            list(_SNAPSHOT_VALUES))
    return _position_row(latest).select(*STAGED_POSITION_COLUMNS)


def last_capture_files(df: DataFrame) -> DataFrame:
    """Per date, the day's last capture file: greatest time, untimed files only as a fallback.

    One row per date, so it is small whatever the data volume.
    """
    files = df.select("date", "file_name").distinct()
    latest = files.groupBy("date").agg(
        F.max(F.struct(snapshot_ms("file_name").alias("ms"), F.col("file_name"))).alias("_last"))
    return latest.select("date", F.col("_last.file_name").alias("file_name"))


def last_capture_rows(df: DataFrame) -> DataFrame:
    """Rows of each day's last capture file only; a broadcast semi-join on the per-day file."""
    return df.join(F.broadcast(last_capture_files(df)), ["date", "file_name"], "left_semi")


def stage_positions_last_file(snapshots: DataFrame, as_of: DateLike, days: int = 30) -> DataFrame:
    """Staged positions from each day's last capture only; positions closed earlier drop out."""
    recent = trailing_window(snapshots, as_of, days)
    rows = latest_per_key(last_capture_rows(recent), ["date", "user", "market"], [],
                          list(_SNAPSHOT_VALUES))
    return _position_row(rows).select(*STAGED_POSITION_COLUMNS)
