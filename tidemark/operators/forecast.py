"""What is known before something happens: market features by hour, and who trades again."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.exprs import MICROS_PER_DAY, notional, time_bucket, utc_date, utc_midnight, week_start
from tidemark.operators.candles import resample_candles
from tidemark.operators.flow import taker_flow
from tidemark.operators.orderbook import top_of_book
from tidemark.session import ensure_checkpoint_dir

HOUR = 3600
MARKET_HOUR = ["dex", "coin", "bucket_start"]


def _symbol() -> Column:
    """A coin without its venue's name and colon, as order books have it."""
    prefixed = F.startswith("coin", F.concat("dex", F.lit(":")))
    return F.when(prefixed, F.expr("substring(coin, length(dex) + 2)")).otherwise(F.col("coin"))


def _with_latest(bars: DataFrame, facts: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``bars`` with the greatest ``name`` of ``facts`` up to and in each bar's hour."""
    so_far = Window.partitionBy(*keys).orderBy("bucket_start")  # with all rows of the same hour
    return bars.unionByName(facts, allowMissingColumns=True).withColumn(
        name, F.max(name).over(so_far)).where("micros IS NOT NULL")


def market_features(candles: DataFrame, fills: DataFrame, books: DataFrame, rates: DataFrame) -> DataFrame:
    """Per perp market and hour what was known at the hour's end, and the next hour's return.

    Books and rates are reduced to the last one of each market and hour before they meet the
    bars, so what a window holds of one market is bounded by the calendar.
    """
    bars = resample_candles(candles.where("asset_class = 'perp'"), HOUR).select(
        *MARKET_HOUR, "close", "volume_quote", F.unix_micros("bucket_start").alias("micros"))
    by_time = Window.partitionBy("dex", "coin").orderBy("micros")

    def close_at(hours: int) -> Column:
        there = hours * HOUR * 1_000_000
        return F.max(F.col("close").cast("double")).over(by_time.rangeBetween(there, there))

    close = F.col("close").cast("double")
    bars = bars.withColumns({"return_1h": F.try_divide(close, close_at(-1)) - 1,
                             "return_24h": F.try_divide(close, close_at(-24)) - 1,
                             "next_return": F.try_divide(close_at(1), close) - 1})

    hour = time_bucket("timestamp", HOUR).alias("bucket_start")
    quoted = top_of_book(books).where("mid IS NOT NULL").select(
        "dex", F.replace("coin", F.lit("%2F"), F.lit("/")).alias("symbol"), "block_time_ms", "block_number",
        (F.try_divide("spread", "mid") * 10_000).alias("spread_bps"),
        time_bucket(F.timestamp_millis("block_time_ms"), HOUR).alias("bucket_start"))
    quotes = quoted.groupBy("dex", "symbol", "bucket_start").agg(
        F.max(F.struct("block_time_ms", "block_number", "spread_bps")).alias("quote"))
    paid = rates.groupBy(F.col("market").alias("coin"), hour).agg(
        F.max(F.struct("timestamp", F.col("funding_rate").cast("double").alias("funding_rate"))).alias("rate"))
    known = _with_latest(bars.withColumn("symbol", _symbol()), quotes, ["dex", "symbol"], "quote")
    known = _with_latest(known, paid, ["coin"], "rate")

    flow = taker_flow(fills, HOUR).select(*MARKET_HOUR, F.col("net_usd").cast("double").alias("net_taker_usd"))
    liquidated = fills.where("is_liquidation").groupBy("dex", "coin", hour).agg(
        F.sum(notional("price", "size")).alias("liquidated_usd"))
    return known.join(flow, MARKET_HOUR, "left").join(liquidated, MARKET_HOUR, "left").select(
        *MARKET_HOUR, "close", "volume_quote", "return_1h", "return_24h",
        *[F.coalesce(name, F.lit(0.0)).alias(name) for name in ("net_taker_usd", "liquidated_usd")],
        F.col("quote.spread_bps").alias("spread_bps"), F.col("rate.funding_rate").alias("funding_rate"), "next_return")


def churn_forecast(fills: DataFrame, target_week: dt.date | None = None) -> DataFrame:
    """Chance that each of last week's traders trades again in ``target_week`` (a Monday).

    A logistic regression learns from all earlier weeks how the next week depends on a trader's
    fills, trading days and time since the last fill.  Without earlier weeks the score is 0.5.
    By default the target is the week of the latest fill.
    """
    perps = fills.where("asset_class = 'perp'")
    day = utc_date("timestamp")
    if target_week is None:
        target_week = perps.agg(F.max(week_start(day))).first()[0]
    target = F.lit(target_week).cast("date")
    weeks = perps.where(week_start(day) <= target).groupBy(
        F.col("address").alias("trader"), week_start(day).alias("week")).agg(
        F.max("timestamp").alias("last_fill_at"), F.log(F.count(F.lit(1))).alias("log_fills"),
        F.count_distinct(day).alias("days"))
    by_week = Window.partitionBy("trader").orderBy(F.unix_date("week"))  # a trader has at most one row a week
    ended = F.unix_micros(utc_midnight(F.date_add("week", 7)))
    ensure_checkpoint_dir(fills.sparkSession)
    seen = VectorAssembler(inputCols=["log_fills", "days", "idle_days"], outputCol="known").transform(weeks.withColumns({
        "returned": F.count(F.lit(1)).over(by_week.rangeBetween(7, 7)) > 0,
        "idle_days": (ended - F.unix_micros("last_fill_at")) / MICROS_PER_DAY})).checkpoint()

    last = seen.where(F.col("week") == F.date_sub(target, 7))
    past = seen.where(F.col("week") < F.date_sub(target, 7)).select("known", F.col("returned").cast("double").alias("label"))
    if past.isEmpty():
        return last.select("trader", "last_fill_at", F.lit(0.5).alias("return_score"), "returned")
    model = LogisticRegression(featuresCol="known", regParam=0.001).fit(past)
    return model.transform(last).select(
        "trader", "last_fill_at", vector_to_array("probability")[1].alias("return_score"), "returned")
