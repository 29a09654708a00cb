"""Fill query jobs over a lake root.

Jobs that read one day and one market default to the middle day folder of
the table and the busiest coin of that day; range jobs default to a week
starting on the middle day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import fills as ops
from tidemark.plans.common import busiest, fills, middle_date, save
from tidemark.sources.lake import DateLike, as_date, as_timestamp


def _day_and_coin(raw: DataFrame, day: DateLike | None, coin: str | None) -> tuple[dt.date, str]:
    d = as_date(day) if day is not None else middle_date(raw)
    c = coin if coin is not None else busiest(raw.where(F.col("date") == F.lit(d)), "coin")
    return d, c


def fills_for_coin(spark: SparkSession, root: str, day: DateLike | None = None,
                   coin: str | None = None) -> DataFrame:
    """All fills of one market in one day folder, in time order."""
    raw = fills(spark, root)
    d, c = _day_and_coin(raw, day, coin)
    return ops.fills_for_coin(raw, d, c)


def first_fills(spark: SparkSession, root: str, day: DateLike | None = None,
                coin: str | None = None, n: int = 20) -> DataFrame:
    """The earliest ``n`` fills of one market in one day folder."""
    raw = fills(spark, root)
    d, c = _day_and_coin(raw, day, coin)
    return ops.first_fills(raw, d, c, n)


def fills_in_range(spark: SparkSession, root: str, start: DateLike | None = None,
                   end: DateLike | None = None, dexes: list[str] | None = None) -> DataFrame:
    """Fills of the day folders from ``start`` to ``end`` inclusive; missing days add nothing."""
    raw = fills(spark, root)
    start = as_date(start) if start is not None else middle_date(raw)
    end = as_date(end) if end is not None else start + dt.timedelta(days=6)
    rows = raw.where(F.col("date").between(F.lit(start), F.lit(end)))
    return rows if dexes is None else rows.where(F.col("dex").isin(dexes))


def liquidations_between(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Liquidation fills of all venues in ``[start, end)`` on event time."""
    raw = fills(spark, root)
    start = as_timestamp(start if start is not None else middle_date(raw))
    end = as_timestamp(end) if end is not None else start + dt.timedelta(days=7)
    return ops.liquidations_between(raw, start, end)


def fill_subset(spark: SparkSession, root: str, kind: str = "liquidations") -> DataFrame:
    """One lake subset of the fills, written partitioned by venue and day folder."""
    out = ops.fill_subset(fills(spark, root), kind)
    return save(spark, out, f"fills_{kind}", partition_by=["dex", "date"])


def volume_by_market(spark: SparkSession, root: str) -> DataFrame:
    """Daily perp volume (exact decimal, both sides) and fills per base symbol and venue."""
    return ops.volume_by_market(fills(spark, root))


def spot_activity(spark: SparkSession, root: str) -> DataFrame:
    """Daily spot fills and exact total size per base and quote symbol."""
    return ops.spot_activity(fills(spark, root))


def market_volume(spark: SparkSession, root: str) -> DataFrame:
    """Volume counted once per trade: taker-side and half of the two-sided total."""
    return ops.market_volume(fills(spark, root))


def venue_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Daily fills, traders, taker volume, fees, liquidations and spot fills per venue."""
    return ops.venue_daily_volume(fills(spark, root))


def daily_liquidations(spark: SparkSession, root: str) -> DataFrame:
    """Daily liquidation and auto-deleveraging activity per venue and market."""
    return ops.daily_liquidations(fills(spark, root))


def self_trade_fills(spark: SparkSession, root: str) -> DataFrame:
    """Trades in which one address is on both sides."""
    return ops.self_trade_fills(fills(spark, root))


def builder_activity(spark: SparkSession, root: str) -> DataFrame:
    """Daily fills routed through each builder, with traders, volume and fees."""
    return ops.builder_activity(fills(spark, root))


def twap_executions(spark: SparkSession, root: str) -> DataFrame:
    """Per TWAP order: fills, executed size, volume-weighted price and time span."""
    return ops.twap_executions(fills(spark, root))


def late_fills(spark: SparkSession, root: str) -> DataFrame:
    """Fills delivered in a day folder other than their UTC trade day."""
    return ops.late_fills(fills(spark, root))


def middle_date_sql(table: str) -> str:
    """DuckDB text of a CTE ``mid(day)``: the middle distinct date of a table."""
    return f"""mid_dates AS (
  SELECT date, row_number() OVER (ORDER BY date) AS rn, count(*) OVER () AS n
  FROM (SELECT DISTINCT date FROM {table} WHERE date IS NOT NULL)),
mid AS (SELECT date AS day FROM mid_dates WHERE rn = (n - 1) // 2 + 1)"""


#: The middle day folder of fills and its busiest coin.
FILL_DAY_COIN_SQL = middle_date_sql("fills") + """,
pick AS (SELECT day, coin FROM fills, mid WHERE date = day AND coin IS NOT NULL
         GROUP BY day, coin ORDER BY count(*) DESC, coin LIMIT 1)"""

#: All fills of the busiest coin in the middle day folder.
FILLS_FOR_COIN_SQL = f"""WITH {FILL_DAY_COIN_SQL}
SELECT fills.* FROM fills, pick WHERE fills.date = pick.day AND fills.coin = pick.coin
ORDER BY "timestamp" """

#: The 20 earliest fills of the busiest coin in the middle day folder.
FIRST_FILLS_SQL = f"""WITH {FILL_DAY_COIN_SQL}
SELECT fills.coin, side, price, size, "timestamp" FROM fills, pick
WHERE fills.date = pick.day AND fills.coin = pick.coin
ORDER BY "timestamp", trade_id, address, side LIMIT 20"""

#: Fills of the seven day folders starting on the middle one.
FILLS_IN_RANGE_SQL = f"""WITH {middle_date_sql("fills")}
SELECT fills.* FROM fills, mid WHERE date BETWEEN day AND CAST(day + INTERVAL 6 DAY AS DATE)"""

#: Perp liquidations in the week starting at midnight UTC of the middle day folder.
LIQUIDATIONS_BETWEEN_SQL = f"""WITH {middle_date_sql("fills")}
SELECT fills.* FROM fills, mid
WHERE asset_class = 'perp' AND is_liquidation
  AND timezone('UTC', "timestamp") >= CAST(day AS TIMESTAMP)
  AND timezone('UTC', "timestamp") < CAST(day AS TIMESTAMP) + INTERVAL 7 DAY"""

#: The liquidations subset of the fills.
FILL_SUBSET_SQL = "SELECT * FROM fills WHERE asset_class = 'perp' AND is_liquidation"

#: Daily perp volume (exact) and fills per base symbol and venue.
VOLUME_BY_MARKET_SQL = """
SELECT date, base_symbol, dex, sum(price * size) AS volume_usd, count(*) AS trades
FROM fills WHERE asset_class = 'perp' GROUP BY date, base_symbol, dex
ORDER BY date, volume_usd DESC"""

#: Daily spot fills and exact size per base and quote symbol.
SPOT_ACTIVITY_SQL = """
SELECT date, base_symbol, quote_symbol, count(*) AS trades, sum(size) AS total_size
FROM fills WHERE asset_class = 'spot' GROUP BY date, base_symbol, quote_symbol
ORDER BY date, trades DESC"""

_TRADE_DATE = """CAST(timezone('UTC', "timestamp") AS DATE)"""
_VOL = "(CAST(price AS DOUBLE) * CAST(size AS DOUBLE))"

#: Taker-side and half two-sided volume per day, venue, class and symbol.
MARKET_VOLUME_SQL = f"""
SELECT {_TRADE_DATE} AS trade_date, dex, asset_class, base_symbol,
       sum({_VOL}) FILTER (WHERE crossed) AS taker_volume_usd,
       sum({_VOL}) / 2 AS half_total_usd, count(*) FILTER (WHERE crossed) AS trades
FROM fills GROUP BY ALL"""

#: Daily activity per venue.
VENUE_DAILY_VOLUME_SQL = f"""
SELECT {_TRADE_DATE} AS trade_date, dex, count(*) AS fills, count(DISTINCT address) AS traders,
       sum({_VOL}) FILTER (WHERE crossed) AS taker_volume_usd,
       sum(CAST(fee AS DOUBLE)) AS fees,
       count(*) FILTER (WHERE is_liquidation) AS liquidations,
       count(*) FILTER (WHERE asset_class = 'spot') AS spot_fills
FROM fills GROUP BY ALL"""

#: Daily liquidation and ADL activity per venue and market.
DAILY_LIQUIDATIONS_SQL = f"""
SELECT {_TRADE_DATE} AS trade_date, dex, coin,
       count(*) FILTER (WHERE is_liquidation) AS liquidation_fills,
       count(DISTINCT address) FILTER (WHERE is_liquidation) AS liquidated_traders,
       sum({_VOL}) FILTER (WHERE is_liquidation) AS liquidated_usd,
       sum(CAST(realized_pnl AS DOUBLE)) FILTER (WHERE is_liquidation) AS realized_pnl,
       count(*) FILTER (WHERE direction = 'Auto-Deleveraging') AS adl_fills
FROM fills WHERE asset_class = 'perp' GROUP BY ALL
HAVING count(*) FILTER (WHERE is_liquidation) > 0
    OR count(*) FILTER (WHERE direction = 'Auto-Deleveraging') > 0"""

#: Keys with both a buy and a sell row.
SELF_TRADE_FILLS_SQL = """
SELECT trade_id, address, min(dex) AS dex, min(coin) AS coin, min("timestamp") AS "timestamp",
       count(*) AS rows
FROM fills GROUP BY trade_id, address
HAVING count(*) FILTER (WHERE side = 'buy') > 0 AND count(*) FILTER (WHERE side = 'sell') > 0"""

#: Daily builder-routed fills.
BUILDER_ACTIVITY_SQL = f"""
SELECT {_TRADE_DATE} AS trade_date, builder, dex, count(*) AS fills,
       count(DISTINCT address) AS traders, sum({_VOL}) AS volume_usd,
       sum(CAST(builder_fee AS DOUBLE)) AS builder_fees
FROM fills WHERE builder IS NOT NULL GROUP BY ALL"""

#: Per TWAP order execution summary.
TWAP_EXECUTIONS_SQL = f"""
SELECT twap_id, address, coin, count(*) AS fills, sum(size) AS total_size,
       sum({_VOL}) AS volume_usd,
       CASE WHEN sum(size) = 0 THEN NULL ELSE sum({_VOL}) / CAST(sum(size) AS DOUBLE) END AS vwap,
       min("timestamp") AS first_fill_at, max("timestamp") AS last_fill_at,
       count(DISTINCT side) AS sides
FROM fills WHERE twap_id IS NOT NULL GROUP BY twap_id, address, coin"""

#: Fills delivered in a folder other than their UTC day.
LATE_FILLS_SQL = f"""
SELECT trade_id, address, dex, coin, "timestamp", date, {_TRADE_DATE} AS trade_date,
       CAST(date - {_TRADE_DATE} AS BIGINT) AS days_late
FROM fills WHERE date <> {_TRADE_DATE}"""
