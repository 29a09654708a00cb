"""What funding costs: per market from day to day, and per trader beside profit and fees."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.exprs import snapshot_ms, utc_date
from tidemark.operators.risk import capture_days, captured_positions

HOURS = 24


def funding_attribution(snapshots: DataFrame, rates: DataFrame) -> DataFrame:
    """Why a market's funding changed since the capture day before: its rates or its positions.

    Each change is split at the mean of the two days, so the two effects add up to it.  A day
    without rates leaves every amount that needs them NULL.
    """
    side = F.when(F.col("size") > 0, "long").otherwise("short")
    held = captured_positions(snapshots).groupBy("date", "market", side.alias("side")).agg(
        F.sum("notional").alias("notional")).join(F.broadcast(capture_days(snapshots)), "date")
    nothing = F.lit(0.0)
    placed = held.select("market", "side", F.inline(F.array(
        F.struct("date", F.col("before").alias("previous_date"), F.col("notional").alias("now"), nothing.alias("was")),
        F.struct(F.col("after").alias("date"), F.col("date").alias("previous_date"), nothing.alias("now"),
                 F.col("notional").alias("was")))))
    both = placed.where("date IS NOT NULL AND previous_date IS NOT NULL").groupBy(
        "date", "market", "side", "previous_date").agg(F.sum("now").alias("now"), F.sum("was").alias("was"))

    daily = rates.drop("date").distinct().groupBy("market", utc_date("timestamp").alias("date")).agg(
        (F.avg(F.col("funding_rate").cast("double")) * HOURS).alias("daily_rate"))
    earlier = daily.select("market", F.col("date").alias("previous_date"), F.col("daily_rate").alias("previous_rate"))
    now, was, rate, before = (F.col(name) for name in ("now", "was", "daily_rate", "previous_rate"))
    return both.join(daily, ["market", "date"], "left").join(earlier, ["market", "previous_date"], "left").select(
        "date", "market", "side", "previous_date", now.alias("notional_usd"), "daily_rate",
        (now * rate).alias("funding_usd"), (now * rate - was * before).alias("change_usd"),
        ((rate - before) * (now + was) / 2).alias("rate_effect_usd"),
        ((now - was) * (rate + before) / 2).alias("position_effect_usd"))


def _rates_by_capture(snapshots: DataFrame, rates: DataFrame) -> DataFrame:
    """(``file_name``, ``market``, ``date``, ``rate``): what a position in a capture pays on a day, per notional.

    A capture holds from its time to the next one's.  Captures and funding times are put in
    order together; both are bounded by the calendar.
    """
    captures = snapshots.select("file_name").distinct().select(
        (snapshot_ms("file_name") * 1000).alias("micros"), "file_name").where("micros IS NOT NULL")
    once = rates.drop("date").distinct().select("market", "timestamp", F.unix_micros("timestamp").alias("micros"),
                                                "funding_rate")
    so_far = Window.orderBy("micros", F.col("file_name").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    holding = captures.unionByName(once.select("micros").distinct(), allowMissingColumns=True).select(
        "micros", F.col("file_name").isNull().alias("paid"), F.last("file_name", True).over(so_far).alias("file_name"))
    return once.join(F.broadcast(holding.where("paid AND file_name IS NOT NULL")), "micros").groupBy(
        "file_name", "market", utc_date("timestamp").alias("date")).agg(
        F.sum("funding_rate").cast("double").alias("rate"))


def trader_statement(fills: DataFrame, snapshots: DataFrame, rates: DataFrame) -> DataFrame:
    """Each trader's day: perp fills, realized profit, fees, funding, and what is left.

    Funding is paid on the position in the latest capture before each funding time.  Rates are
    added up per capture, market and day first, so every position meets them once a day.
    """
    amount = "decimal(30,10)"
    traded = fills.where("asset_class = 'perp'").drop("date").distinct().groupBy(
        utc_date("timestamp").alias("date"), F.col("address").alias("trader")).agg(
        F.count(F.lit(1)).alias("fills"), F.sum("realized_pnl").cast(amount).alias("realized_pnl"),
        F.sum("fee").cast(amount).alias("fees"))
    funded = snapshots.drop("date").distinct().join(_rates_by_capture(snapshots, rates), ["file_name", "market"]).groupBy(
        "date", F.col("user").alias("trader")).agg(F.sum(F.col("notional") * F.col("rate")).alias("funding_paid"))

    def total(name: str, kind: str):
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)

    out = traded.unionByName(funded, allowMissingColumns=True).groupBy("date", "trader").agg(
        total("fills", "long"), total("realized_pnl", amount), total("fees", amount), total("funding_paid", "double"))
    return out.withColumn("net_pnl", (F.col("realized_pnl") - F.col("fees")).cast("double") - F.col("funding_paid"))
