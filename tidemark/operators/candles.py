"""Candle queries: per-market reads, resampling to coarser bars, top markets.

Resampling groups on (venue, coin, bucket start); the bucket is epoch
arithmetic on the timestamp, so it is independent of the session zone and
stays inside code generation.  Open and close come from ``min``/``max`` of a
(timestamp, price) struct, which is order-independent and combines inside
each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.exprs import time_bucket, utc_date
from tidemark.sources.lake import DateLike, as_date, as_timestamp

CANDLE_VALUES = ("timestamp", "open", "high", "low", "close", "volume", "trade_count")


def candles_for_coin(candles: DataFrame, day: DateLike, coin: str) -> DataFrame:
    """One market's bars in one day folder, in time order."""
    rows = candles.where((F.col("date") == F.lit(as_date(day))) & (F.col("coin") == coin))
    return rows.select(*CANDLE_VALUES).orderBy("timestamp")


def candles_between(candles: DataFrame, coin: str, start, end) -> DataFrame:
    """One market's bars with ``start <= timestamp < end``, whatever folder holds them."""
    return candles.where((F.col("coin") == coin)
                         & (F.col("timestamp") >= F.lit(as_timestamp(start)))
                         & (F.col("timestamp") < F.lit(as_timestamp(end))))


def resample_candles(candles: DataFrame, seconds: int, time_col: str = "timestamp") -> DataFrame:
    """Roll bars up to ``seconds``-wide epoch-aligned buckets per venue and coin.

    Open is the earliest bar's open and close the latest bar's close (ties:
    the least value), high and low are the extremes, and volumes and trade
    counts are summed; repeated rows count each time.  The output can be
    resampled again to any multiple of ``seconds`` with the same result as
    one step, by passing ``time_col="bucket_start"``.
    """
    first = F.min(F.struct(F.col(time_col).alias("t"), F.col("open").alias("v")))
    last = F.max(F.struct(F.col(time_col).alias("t"), (-F.col("close")).alias("v")))
    out = candles.groupBy("dex", "coin", time_bucket(time_col, seconds).alias("bucket_start")).agg(
        first.alias("_first"), last.alias("_last"),
        F.max("high").alias("high"), F.min("low").alias("low"),
        F.sum("volume").alias("volume"), F.sum("volume_quote").alias("volume_quote"),
        F.sum("trade_count").alias("trade_count"))
    return out.select(
        "dex", "coin", "bucket_start",
        F.col("_first.v").alias("open"), "high", "low",
        (-F.col("_last.v")).cast(candles.schema["close"].dataType).alias("close"),
        "volume", "volume_quote", "trade_count")


def top_markets(candles: DataFrame, n: int = 20) -> DataFrame:
    """Per day folder, the ``n`` (symbol, venue) pairs with the most quote volume.

    The ranking window runs per date over one row per pair, so its groups are
    bounded by the number of markets; Spark keeps only the top rows per date
    while sorting.
    """
    totals = candles.groupBy("date", "base_symbol", "dex").agg(
        F.sum("volume_quote").alias("total_volume"))
    by_date = Window.partitionBy("date").orderBy(
        F.col("total_volume").desc_nulls_last(), "base_symbol", "dex")
    ranked = totals.withColumn("rank", F.row_number().over(by_date).cast("long"))
    return ranked.where(F.col("rank") <= n).select("date", "rank", "base_symbol", "dex",
                                                   "total_volume")


def reconcile_candles(fills: DataFrame, candles: DataFrame) -> DataFrame:
    """Per day and market, where the 1-second bars and the fills that they sum up disagree.

    Each trade counts once, through its taker's fill, and rows delivered again in another
    folder count once.  Fills are summed by price within a second before they meet their bar.
    """
    second = ["dex", "coin", "second"]
    starts = F.floor(F.unix_micros("timestamp") / 1_000_000).alias("second")
    traded = fills.where("crossed").drop("date").distinct().groupBy("dex", "coin", starts, "price").agg(
        F.count(F.lit(1)).alias("fills"), F.sum("size").alias("fill_volume"))
    bars = candles.drop("date").distinct().groupBy("dex", "coin", starts).agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.sum("volume").alias("bar_volume"),
        F.lit(1).alias("bars"))
    met = traded.join(bars.drop("bar_volume"), second, "full").select(
        *second, "fills", "fill_volume", F.when(F.col("bars").isNull(), F.col("fills")).alias("fills_without_bar"),
        F.when(F.col("fills").isNull(), 1).alias("bars_without_fills"),
        F.when((F.col("price") < F.col("low")) | (F.col("price") > F.col("high")), F.col("fills"))
        .alias("fills_out_of_range"))
    rows = met.unionByName(bars.select(*second, "bars", "bar_volume"), allowMissingColumns=True)

    def total(name: str, kind: str = "long"):
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)

    return rows.groupBy(utc_date(F.timestamp_seconds("second")).alias("trade_date"), "dex", "coin").agg(
        total("fills"), total("bars"), total("fills_without_bar"), total("bars_without_fills"),
        total("fills_out_of_range"), total("fill_volume", "decimal(30,10)"), total("bar_volume", "decimal(30,10)"))
