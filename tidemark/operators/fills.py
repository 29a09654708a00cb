"""Fill queries: per-market reads, lake subsets and daily venue and market reports.

Every report is one ``groupBy`` over the raw fills, so Spark combines rows
inside each task before the shuffle; a hot market or a market-maker address
holding a large share of the rows is reduced to one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.exprs import notional, to_double, utc_date
from tidemark.sources.lake import DateLike, as_date, as_timestamp

ADL = "Auto-Deleveraging"

#: Predicates of the lake's pre-split fill subsets.
SUBSETS = {
    "spot": lambda: F.col("asset_class") == "spot",
    "liquidations": lambda: (F.col("asset_class") == "perp") & F.col("is_liquidation"),
    "adl": lambda: F.col("direction") == ADL,
    "builder": lambda: F.col("builder").isNotNull(),
    "twap": lambda: F.col("twap_id").isNotNull(),
}


def fills_for_coin(fills: DataFrame, day: DateLike, coin: str) -> DataFrame:
    """All fills of one market in one day folder, in time order."""
    return (fills.where((F.col("date") == F.lit(as_date(day))) & (F.col("coin") == coin))
            .orderBy("timestamp"))


def first_fills(fills: DataFrame, day: DateLike, coin: str, n: int = 20) -> DataFrame:
    """The earliest ``n`` fills of a market in a day folder (ties: trade, address, side)."""
    rows = fills.where((F.col("date") == F.lit(as_date(day))) & (F.col("coin") == coin))
    return (rows.orderBy("timestamp", "trade_id", "address", "side").limit(n)
            .select("coin", "side", "price", "size", "timestamp"))


def liquidations_between(fills: DataFrame, start, end) -> DataFrame:
    """Perp liquidation fills of every venue with ``start <= timestamp < end``.

    The range is on event time, so a late row stored in a later folder counts.
    """
    return fills.where(SUBSETS["liquidations"]()
                       & (F.col("timestamp") >= F.lit(as_timestamp(start)))
                       & (F.col("timestamp") < F.lit(as_timestamp(end))))


def fill_subset(fills: DataFrame, kind: str) -> DataFrame:
    """One of the lake's subsets: spot, liquidations, adl, builder or twap fills."""
    try:
        predicate = SUBSETS[kind]()
    except KeyError:
        raise ValueError(f"unknown subset {kind!r}; known: {sorted(SUBSETS)}") from None
    return fills.where(predicate)


def volume_by_market(fills: DataFrame) -> DataFrame:
    """Daily perp volume (exact decimal, both sides of a trade) and fills per symbol and venue."""
    perp = fills.where(F.col("asset_class") == "perp")
    out = perp.groupBy("date", "base_symbol", "dex").agg(
        F.sum(notional("price", "size", exact=True)).alias("volume_usd"),
        F.count(F.lit(1)).alias("trades"))
    return out.orderBy("date", F.col("volume_usd").desc(), "base_symbol", "dex")


def spot_activity(fills: DataFrame) -> DataFrame:
    """Daily spot fills and exact total size per base and quote symbol."""
    spot = fills.where(F.col("asset_class") == "spot")
    out = spot.groupBy("date", "base_symbol", "quote_symbol").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("size").alias("total_size"))
    return out.orderBy("date", F.col("trades").desc(), "base_symbol", "quote_symbol")


def market_volume(fills: DataFrame) -> DataFrame:
    """Volume counted once per trade: taker-side sum and half the two-sided total."""
    vol = notional("price", "size")
    out = fills.groupBy(utc_date("timestamp").alias("trade_date"), "dex", "asset_class",
                        "base_symbol").agg(
        F.sum(F.when(F.col("crossed"), vol)).alias("taker_volume_usd"),
        (F.sum(vol) / 2).alias("half_total_usd"),
        F.count_if(F.col("crossed")).alias("trades"))
    return out


def venue_daily_volume(fills: DataFrame) -> DataFrame:
    """Daily fills, distinct traders, taker volume, fees, liquidations and spot fills per venue."""
    vol = notional("price", "size")
    return fills.groupBy(utc_date("timestamp").alias("trade_date"), "dex").agg(
        F.count(F.lit(1)).alias("fills"),
        F.count_distinct("address").alias("traders"),
        F.sum(F.when(F.col("crossed"), vol)).alias("taker_volume_usd"),
        F.sum(to_double("fee")).alias("fees"),
        F.count_if(F.col("is_liquidation")).alias("liquidations"),
        F.count_if(F.col("asset_class") == "spot").alias("spot_fills"))


def daily_liquidations(fills: DataFrame) -> DataFrame:
    """Daily liquidation and auto-deleveraging activity per venue and market.

    Only liquidation and ADL rows are read into the aggregation, since every
    measure counts nothing else.
    """
    liq = F.coalesce(F.col("is_liquidation"), F.lit(False))
    rows = fills.where((F.col("asset_class") == "perp") & (liq | (F.col("direction") == ADL)))
    return rows.groupBy(utc_date("timestamp").alias("trade_date"), "dex", "coin").agg(
        F.count_if(liq).alias("liquidation_fills"),
        F.count_distinct(F.when(liq, F.col("address"))).alias("liquidated_traders"),
        F.sum(F.when(liq, notional("price", "size"))).alias("liquidated_usd"),
        F.sum(F.when(liq, to_double("realized_pnl"))).alias("realized_pnl"),
        F.count_if(F.col("direction") == ADL).alias("adl_fills"))


def self_trade_fills(fills: DataFrame) -> DataFrame:
    """(trade_id, address) keys with both a buy and a sell row: one address on both sides."""
    out = fills.groupBy("trade_id", "address").agg(
        F.count_if(F.col("side") == "buy").alias("_buys"),
        F.count_if(F.col("side") == "sell").alias("_sells"),
        F.min("dex").alias("dex"), F.min("coin").alias("coin"),
        F.min("timestamp").alias("timestamp"), F.count(F.lit(1)).alias("rows"))
    return out.where((F.col("_buys") > 0) & (F.col("_sells") > 0)).drop("_buys", "_sells")


def builder_activity(fills: DataFrame) -> DataFrame:
    """Daily fills routed through each builder: fills, traders, volume and builder fees."""
    rows = fills.where(F.col("builder").isNotNull())
    return rows.groupBy(utc_date("timestamp").alias("trade_date"), "builder", "dex").agg(
        F.count(F.lit(1)).alias("fills"),
        F.count_distinct("address").alias("traders"),
        F.sum(notional("price", "size")).alias("volume_usd"),
        F.sum(to_double("builder_fee")).alias("builder_fees"))


def twap_executions(fills: DataFrame) -> DataFrame:
    """Per TWAP order, address and coin: fills, size, volume-weighted price and time span."""
    rows = fills.where(F.col("twap_id").isNotNull())
    out = rows.groupBy("twap_id", "address", "coin").agg(
        F.count(F.lit(1)).alias("fills"),
        F.sum("size").alias("total_size"),
        F.sum(notional("price", "size")).alias("volume_usd"),
        F.min("timestamp").alias("first_fill_at"),
        F.max("timestamp").alias("last_fill_at"),
        F.count_distinct("side").alias("sides"))
    return out.select("twap_id", "address", "coin", "fills", "total_size", "volume_usd",
                      F.try_divide(F.col("volume_usd"), to_double("total_size")).alias("vwap"),
                      "first_fill_at", "last_fill_at", "sides")


def late_fills(fills: DataFrame) -> DataFrame:
    """Fills whose day folder differs from their UTC trade day, with the days of delay."""
    tagged = fills.select("trade_id", "address", "dex", "coin", "timestamp", "date",
                          utc_date("timestamp").alias("trade_date"))
    return tagged.where(F.col("date") != F.col("trade_date")).withColumn(
        "days_late", F.datediff("date", "trade_date").cast("long"))
