"""Shared pieces of the jobs: reading a lake root, run parameters and outputs.

A job takes a lake root (the folder holding ``fills.parquet``,
``candles.parquet`` and so on), resolves defaults that depend on the data
(the as-of day, a busy market) to literal values first, so the filters
that use them reach the Parquet scan as pruning predicates, then runs
operators.  Jobs that maintain a table replace it in its fixed folder and
return it read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.staging import default_as_of, staged_fills
from tidemark.session import table_dir
from tidemark.sources.lake import DateLike, as_date, read_lake
from tidemark.sources.tables import folder_dates, write_and_read


def fills(spark: SparkSession, root: str) -> DataFrame:
    return read_lake(spark, root, "fills")


def resolve_as_of(df: DataFrame, as_of: DateLike | None) -> dt.date:
    """``as_of``, or the day after the latest date of a dataset."""
    return default_as_of(df) if as_of is None else as_date(as_of)


def staged(spark: SparkSession, root: str, dex: str = "core", as_of: DateLike | None = None,
           days: int = 30) -> DataFrame:
    """Staged perp fills of one venue over the trailing window of ``days``."""
    raw = fills(spark, root)
    return staged_fills(raw, resolve_as_of(raw, as_of), dex, days)


def middle_date(df: DataFrame, column: str = "date") -> dt.date:
    """The middle of the distinct dates (the earlier of the two middle ones).

    Only the list of dates reaches the driver; it is bounded by the calendar.
    No column of a partitioned dataset is read for it.
    """
    dates = folder_dates(df, column)
    if not dates:
        raise ValueError("no dates to choose from")
    return dates[(len(dates) - 1) // 2]


def busiest(df: DataFrame, column: str) -> str:
    """The value of ``column`` with the most rows (ties: the least value)."""
    row = (df.where(F.col(column).isNotNull()).groupBy(column).count()
           .orderBy(F.col("count").desc(), F.col(column)).first())
    if row is None:
        raise ValueError(f"no values in {column}")
    return row[0]


def save(spark: SparkSession, df: DataFrame, name: str,
         partition_by: list[str] | None = None) -> DataFrame:
    """Replace a job's output table, in its fixed folder, and return it read back."""
    return write_and_read(df, table_dir(spark, name), partition_by)


#: DuckDB text of the staging projection of a fills row.
STAGE_FILL_COLUMNS_SQL = """trade_id, tx_hash, address AS trader, coin, base_symbol, quote_symbol, side,
         direction, CAST(price AS DOUBLE) AS price, CAST(size AS DOUBLE) AS size,
         CAST(price AS DOUBLE) * CAST(size AS DOUBLE) AS volume_usd,
         CAST(realized_pnl AS DOUBLE) AS realized_pnl, CAST(fee AS DOUBLE) AS fee, fee_token,
         CAST(start_position AS DOUBLE) AS start_position, is_liquidation, liquidation_method,
         CAST(liquidation_mark_px AS DOUBLE) AS liquidation_mark_px, crossed, builder,
         "timestamp", CAST(timezone('UTC', "timestamp") AS DATE) AS trade_date,
         date AS partition_date"""

#: DuckDB text of the staged fills of venue 'core' over the trailing 30 days
#: (the as-of day is the day after the latest folder date).
STAGED_FILLS_SQL = f"""
params AS (SELECT CAST(max(date) + INTERVAL 1 DAY AS DATE) AS as_of FROM fills),
staged AS (
  SELECT {STAGE_FILL_COLUMNS_SQL}
  FROM fills, params
  WHERE asset_class = 'perp' AND dex = 'core'
    AND date >= CAST(params.as_of - INTERVAL 30 DAY AS DATE)
)"""

#: DuckDB text of every perp fill of venue 'core', staged, with no date window.
VENUE_STAGED_FILLS_SQL = f"""
venue_staged AS (
  SELECT {STAGE_FILL_COLUMNS_SQL}
  FROM fills WHERE asset_class = 'perp' AND dex = 'core'
)"""

#: DuckDB text of the daily per-trader, per-symbol aggregates of the staged fills.
TRADER_DAILY_CTE_SQL = STAGED_FILLS_SQL + """,
daily AS (
  SELECT trade_date, trader, base_symbol,
         count(*) AS trade_count, sum(volume_usd) AS volume_usd,
         sum(realized_pnl) AS realized_pnl, sum(fee) AS fees_paid,
         count(*) FILTER (WHERE is_liquidation) AS liquidations,
         count(*) FILTER (WHERE side = 'buy') AS buys,
         count(*) FILTER (WHERE side = 'sell') AS sells,
         avg(volume_usd) AS avg_trade_size_usd,
         count(*) FILTER (WHERE crossed) AS taker_fills,
         count(*) FILTER (WHERE NOT crossed) AS maker_fills
  FROM staged GROUP BY trade_date, trader, base_symbol
)"""

#: DuckDB text of the lifetime per-trader summary with its NTILE(100) percentile.
TRADER_SUMMARY_CTE_SQL = TRADER_DAILY_CTE_SQL + """,
summary AS (
  SELECT trader, CAST(date_trunc('week', min(trade_date)) AS DATE) AS cohort_week,
         min(trade_date) AS first_trade_date, count(DISTINCT trade_date) AS active_days,
         CAST(sum(trade_count) AS BIGINT) AS total_trades,
         sum(volume_usd) AS lifetime_volume_usd, sum(realized_pnl) AS lifetime_pnl,
         sum(fees_paid) AS lifetime_fees, CAST(sum(liquidations) AS BIGINT) AS total_liquidations,
         CAST(sum(taker_fills) AS BIGINT) AS total_taker_fills,
         CAST(sum(maker_fills) AS BIGINT) AS total_maker_fills,
         avg(avg_trade_size_usd) AS avg_trade_size_usd
  FROM daily GROUP BY trader
),
ranked AS (
  SELECT *, CAST(ntile(100) OVER (ORDER BY lifetime_volume_usd, trader) AS BIGINT)
         AS volume_percentile
  FROM summary
)"""

#: DuckDB text of the traders active in each week, by the week of their first trade.  The
#: size of a cohort is the number of its traders in that first week.
RETENTION_CTE_SQL = """
trader_weeks AS (SELECT DISTINCT trader, CAST(date_trunc('week', trade_date) AS DATE) AS active_week
                 FROM daily),
since_first AS (SELECT active_week, min(active_week) OVER (PARTITION BY trader) AS cohort_week
                FROM trader_weeks),
retained AS (SELECT cohort_week, active_week, count(*) AS retained_traders
             FROM since_first GROUP BY ALL),
sized AS (SELECT *, first_value(retained_traders) OVER (
            PARTITION BY cohort_week ORDER BY active_week) AS cohort_size FROM retained),
retention AS (SELECT *, retained_traders / cohort_size AS retention_rate FROM sized)"""

#: DuckDB text of the dashboard range: the 30 days up to the latest trade day.
DASHBOARD_RANGE_SQL = TRADER_DAILY_CTE_SQL + """,
range_end AS (SELECT CAST(max(trade_date) + INTERVAL 1 DAY AS DATE) AS end_day FROM daily),
ranged AS (
  SELECT daily.* FROM daily, range_end
  WHERE trade_date >= CAST(end_day - INTERVAL 30 DAY AS DATE) AND trade_date < end_day
)"""
