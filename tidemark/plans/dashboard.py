"""Metrics views and dashboard widget jobs over a lake root.

All start from the staged perp fills of one venue (default ``core``) over
the trailing 30 days.  The dashboard range is the 30 days up to the latest
trade day, or those before ``end``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import metrics as ops
from tidemark.operators.traders import cohort_retention, trader_daily, trader_summary
from tidemark.plans.common import (
    DASHBOARD_RANGE_SQL,
    STAGED_FILLS_SQL,
    TRADER_DAILY_CTE_SQL,
    TRADER_SUMMARY_CTE_SQL,
    fills,
    staged,
)
from tidemark.plans.traders import COHORT_RETENTION_SQL
from tidemark.sources.lake import DateLike, as_date


def _daily(spark: SparkSession, root: str, dex: str, as_of: DateLike | None) -> DataFrame:
    return trader_daily(staged(spark, root, dex, as_of))


def _daily_and_end(spark: SparkSession, root: str, dex: str, as_of: DateLike | None,
                   end: DateLike | None) -> tuple[DataFrame, dt.date]:
    """Daily rows and the day after the dashboard range, found without aggregating twice.

    A range that ends on a given day is staged as of that day, unless ``as_of`` says otherwise.
    """
    rows = staged(spark, root, dex, as_of if as_of is not None else end)
    return trader_daily(rows), as_date(end) if end is not None else ops.range_end_of_fills(rows)


def fill_metrics(spark: SparkSession, root: str, dex: str = "core",
                 as_of: DateLike | None = None) -> DataFrame:
    """All eight daily-fills measures per trade date and base symbol."""
    return ops.fill_metrics(_daily(spark, root, dex, as_of))


def trader_metrics(spark: SparkSession, root: str, dex: str = "core",
                   as_of: DateLike | None = None) -> DataFrame:
    """Trader counts and lifetime totals per cohort week, volume tier and PnL cohort."""
    return ops.trader_metrics(trader_summary(_daily(spark, root, dex, as_of)))


def retention_metrics(spark: SparkSession, root: str, dex: str = "core",
                      as_of: DateLike | None = None) -> DataFrame:
    """Summed retained traders and cohort sizes and mean retention per cohort week."""
    return ops.retention_metrics(cohort_retention(_daily(spark, root, dex, as_of)))


def trader_tiers(spark: SparkSession, root: str, dex: str = "core",
                 as_of: DateLike | None = None) -> DataFrame:
    """Volume tier and PnL cohort of every trader."""
    return ops.trader_tiers(trader_summary(_daily(spark, root, dex, as_of)))


def metric_series(spark: SparkSession, root: str, dex: str = "core",
                  as_of: DateLike | None = None, days: int = 30,
                  end: DateLike | None = None) -> DataFrame:
    """Daily headline measures over the dashboard range."""
    daily, end = _daily_and_end(spark, root, dex, as_of, end)
    return ops.metric_series(daily, end, days)


def kpi_comparison(spark: SparkSession, root: str, dex: str = "core",
                   as_of: DateLike | None = None, days: int = 30,
                   end: DateLike | None = None) -> DataFrame:
    """Headline measures of the range against the period before, with percent change."""
    daily, end = _daily_and_end(spark, root, dex, as_of, end)
    return ops.kpi_comparison(daily, end, days)


def volume_share_by_symbol(spark: SparkSession, root: str, dex: str = "core",
                           as_of: DateLike | None = None, days: int = 30,
                           end: DateLike | None = None) -> DataFrame:
    """Each base symbol's share of the range's volume."""
    daily, end = _daily_and_end(spark, root, dex, as_of, end)
    return ops.volume_share_by_symbol(daily, end, days)


def measure_shares(spark: SparkSession, root: str, dex: str = "core",
                   as_of: DateLike | None = None, days: int = 30,
                   end: DateLike | None = None) -> DataFrame:
    """Each group's share of every measure of the three metrics views that can be shared out."""
    daily, end = _daily_and_end(spark, root, dex, as_of, end)
    traders = trader_summary(daily).where(ops.in_range("first_trade_date", end, days)).withColumns({
        "volume_tier": ops.volume_tier(F.col("volume_percentile")),
        "pnl_cohort": ops.pnl_cohort(F.col("lifetime_pnl"))})
    views = [
        ("fills_daily", daily.where(ops.in_range("trade_date", end, days)), "base_symbol", ops.FILL_MEASURES),
        ("trader_summary", traders, "volume_tier", ops.TRADER_MEASURES),
        ("trader_summary", traders, "pnl_cohort", ops.TRADER_MEASURES),
        ("cohort_retention", cohort_retention(daily), "cohort_week", ops.RETENTION_MEASURES),
    ]
    return reduce(DataFrame.unionByName, [
        ops.measure_shares(rows, dim, measures).select(F.lit(view).alias("metrics_view"), "*")
        for view, rows, dim, measures in views])


def top_coin_series(spark: SparkSession, root: str, dex: str = "core",
                    as_of: DateLike | None = None, days: int = 30,
                    end: DateLike | None = None) -> DataFrame:
    """Daily volume of the five largest base symbols of the range."""
    daily, end = _daily_and_end(spark, root, dex, as_of, end)
    return ops.top_coin_series(daily, end, days)


def coin_leaderboard(spark: SparkSession, root: str, dex: str = "core",
                     as_of: DateLike | None = None, days: int = 30,
                     end: DateLike | None = None) -> DataFrame:
    """The ten base symbols with the most volume in the range."""
    daily, end = _daily_and_end(spark, root, dex, as_of, end)
    return ops.coin_leaderboard(daily, end, days)


def daily_pnl(spark: SparkSession, root: str, dex: str = "core",
              as_of: DateLike | None = None, days: int = 30,
              end: DateLike | None = None) -> DataFrame:
    """Realized PnL per day of the range."""
    daily, end = _daily_and_end(spark, root, dex, as_of, end)
    return ops.daily_pnl(daily, end, days)


def daily_active_traders(spark: SparkSession, root: str, dex: str = "core",
                         as_of: DateLike | None = None, days: int = 30,
                         end: DateLike | None = None) -> DataFrame:
    """Distinct traders per day of the range."""
    daily, end = _daily_and_end(spark, root, dex, as_of, end)
    return ops.daily_active_traders(daily, end, days)


def traders_by_volume_tier(spark: SparkSession, root: str, dex: str = "core",
                           as_of: DateLike | None = None, days: int = 30,
                           end: DateLike | None = None) -> DataFrame:
    """Traders who started in the range, counted per volume tier."""
    daily, end = _daily_and_end(spark, root, dex, as_of, end)
    return ops.traders_by_volume_tier(trader_summary(daily), end, days)


def traders_by_pnl_cohort(spark: SparkSession, root: str, dex: str = "core",
                          as_of: DateLike | None = None, days: int = 30,
                          end: DateLike | None = None) -> DataFrame:
    """Traders who started in the range, counted per lifetime-PnL cohort."""
    daily, end = _daily_and_end(spark, root, dex, as_of, end)
    return ops.traders_by_pnl_cohort(trader_summary(daily), end, days)


def retention_curve(spark: SparkSession, root: str, dex: str = "core",
                    as_of: DateLike | None = None, days: int = 30,
                    end: DateLike | None = None) -> DataFrame:
    """Unweighted mean retention per week offset over cohorts of the range."""
    daily, end = _daily_and_end(spark, root, dex, as_of, end)
    return ops.retention_curve(cohort_retention(daily), end, days)


def approx_daily_active_traders(spark: SparkSession, root: str, dex: str = "core",
                                as_of: DateLike | None = None) -> DataFrame:
    """Approximate distinct traders per day and symbol (HyperLogLog++)."""
    return ops.approx_daily_active_traders(staged(spark, root, dex, as_of))


def approx_volume_percentile_bounds(spark: SparkSession, root: str, dex: str = "core",
                                    as_of: DateLike | None = None) -> DataFrame:
    """Approximate lifetime-volume cut points of the 100 percentile buckets."""
    return ops.approx_volume_percentile_bounds(staged(spark, root, dex, as_of))


_FILL_MEASURES_SQL = """count(DISTINCT trader) AS unique_traders,
       CAST(sum(trade_count) AS BIGINT) AS total_trades, sum(volume_usd) AS total_volume_usd,
       sum(realized_pnl) AS total_pnl, sum(fees_paid) AS total_fees,
       CAST(sum(liquidations) AS BIGINT) AS total_liquidations,
       CASE WHEN sum(trade_count) = 0 THEN NULL ELSE sum(volume_usd) / sum(trade_count) END
         AS avg_trade_size,
       CASE WHEN sum(taker_fills) + sum(maker_fills) = 0 THEN NULL
            ELSE sum(taker_fills) / (sum(taker_fills) + sum(maker_fills)) END AS taker_ratio"""

_VOLUME_TIER_SQL = """CASE WHEN volume_percentile >= 99 THEN 'Top 1%'
            WHEN volume_percentile >= 90 THEN 'Top 10%'
            WHEN volume_percentile >= 50 THEN 'Mid (50–90%)'
            ELSE 'Low (<50%)' END AS volume_tier"""

_PNL_COHORT_SQL = """CASE WHEN lifetime_pnl < -10000 THEN '< -10k'
            WHEN lifetime_pnl < -1000 THEN '-10k to -1k'
            WHEN lifetime_pnl < 0 THEN '-1k to 0'
            WHEN lifetime_pnl < 1000 THEN '0 to 1k'
            WHEN lifetime_pnl < 10000 THEN '1k to 10k'
            ELSE '>= 10k' END AS pnl_cohort"""

_TIERS_SQL = _VOLUME_TIER_SQL + ",\n       " + _PNL_COHORT_SQL

#: All eight daily-fills measures per trade date and base symbol.
FILL_METRICS_SQL = f"""WITH {TRADER_DAILY_CTE_SQL}
SELECT trade_date, base_symbol, {_FILL_MEASURES_SQL} FROM daily GROUP BY trade_date, base_symbol"""

#: Trader measures per cohort week, volume tier and PnL cohort.
TRADER_METRICS_SQL = f"""WITH {TRADER_SUMMARY_CTE_SQL},
tiered AS (SELECT *, {_TIERS_SQL} FROM ranked)
SELECT cohort_week, volume_tier, pnl_cohort, count(*) AS trader_count,
       sum(lifetime_volume_usd) AS total_volume, sum(lifetime_pnl) AS total_pnl,
       sum(lifetime_fees) AS total_fees, CAST(sum(total_liquidations) AS BIGINT) AS total_liquidations,
       avg(active_days) AS avg_active_days, avg(avg_trade_size_usd) AS avg_trade_size
FROM tiered GROUP BY ALL"""

#: Per trader tiers.
TRADER_TIERS_SQL = f"""WITH {TRADER_SUMMARY_CTE_SQL}
SELECT trader, volume_percentile, {_VOLUME_TIER_SQL}, lifetime_pnl, {_PNL_COHORT_SQL}
FROM ranked"""

#: Retention measures per cohort week.
RETENTION_METRICS_SQL = f"""
SELECT cohort_week, CAST(sum(retained_traders) AS BIGINT) AS retained_traders,
       CAST(sum(cohort_size) AS BIGINT) AS cohort_size, avg(retention_rate) AS avg_retention_rate
FROM ({COHORT_RETENTION_SQL}) GROUP BY cohort_week"""

#: Daily headline measures over the dashboard range.
METRIC_SERIES_SQL = f"""WITH {DASHBOARD_RANGE_SQL}
SELECT trade_date, sum(volume_usd) AS total_volume_usd, count(DISTINCT trader) AS unique_traders,
       sum(realized_pnl) AS total_pnl, CAST(sum(liquidations) AS BIGINT) AS total_liquidations
FROM ranged GROUP BY trade_date"""

#: Realized PnL per day of the range.
DAILY_PNL_SQL = f"""WITH {DASHBOARD_RANGE_SQL}
SELECT trade_date, sum(realized_pnl) AS total_pnl FROM ranged GROUP BY trade_date"""

#: Distinct traders per day of the range.
DAILY_ACTIVE_TRADERS_SQL = f"""WITH {DASHBOARD_RANGE_SQL}
SELECT trade_date, count(DISTINCT trader) AS unique_traders FROM ranged GROUP BY trade_date"""

#: Headline KPIs of the last 30 days against the 30 before.
KPI_COMPARISON_SQL = f"""WITH {TRADER_DAILY_CTE_SQL},
e AS (SELECT CAST(max(trade_date) + INTERVAL 1 DAY AS DATE) AS end_day FROM daily),
t AS (SELECT daily.*, trade_date >= CAST(end_day - INTERVAL 30 DAY AS DATE) AS cur FROM daily, e
      WHERE trade_date >= CAST(end_day - INTERVAL 60 DAY AS DATE) AND trade_date < end_day),
a AS (SELECT coalesce(sum(volume_usd) FILTER (WHERE cur), 0) AS v1,
             coalesce(sum(volume_usd) FILTER (WHERE NOT cur), 0) AS v0,
             count(DISTINCT trader) FILTER (WHERE cur) AS u1,
             count(DISTINCT trader) FILTER (WHERE NOT cur) AS u0,
             coalesce(sum(realized_pnl) FILTER (WHERE cur), 0) AS p1,
             coalesce(sum(realized_pnl) FILTER (WHERE NOT cur), 0) AS p0,
             coalesce(sum(liquidations) FILTER (WHERE cur), 0) AS l1,
             coalesce(sum(liquidations) FILTER (WHERE NOT cur), 0) AS l0 FROM t),
k AS (SELECT 'total_volume_usd' AS measure, CAST(v1 AS DOUBLE) AS current, CAST(v0 AS DOUBLE) AS previous FROM a
      UNION ALL SELECT 'unique_traders', u1, u0 FROM a
      UNION ALL SELECT 'total_pnl', p1, p0 FROM a
      UNION ALL SELECT 'total_liquidations', l1, l0 FROM a)
SELECT measure, current, previous,
       CASE WHEN previous = 0 THEN NULL ELSE (current - previous) / previous END AS percent_change
FROM k"""

#: Each symbol's share of range volume.
VOLUME_SHARE_BY_SYMBOL_SQL = f"""WITH {DASHBOARD_RANGE_SQL},
s AS (SELECT base_symbol, sum(volume_usd) AS total_volume_usd FROM ranged GROUP BY base_symbol)
SELECT base_symbol, total_volume_usd,
       CASE WHEN sum(total_volume_usd) OVER () = 0 THEN NULL
            ELSE total_volume_usd / sum(total_volume_usd) OVER () END AS percent_of_total
FROM s"""

#: Daily volume of the five largest symbols of the range.
TOP_COIN_SERIES_SQL = f"""WITH {DASHBOARD_RANGE_SQL},
top AS (SELECT base_symbol FROM ranged GROUP BY base_symbol
        ORDER BY sum(volume_usd) DESC, base_symbol LIMIT 5)
SELECT trade_date, base_symbol, sum(volume_usd) AS total_volume_usd
FROM ranged WHERE base_symbol IN (SELECT base_symbol FROM top) GROUP BY trade_date, base_symbol"""

#: The ten largest symbols of the range.
COIN_LEADERBOARD_SQL = f"""WITH {DASHBOARD_RANGE_SQL},
s AS (SELECT base_symbol, sum(volume_usd) AS total_volume_usd,
             CAST(sum(trade_count) AS BIGINT) AS total_trades,
             count(DISTINCT trader) AS unique_traders FROM ranged GROUP BY base_symbol)
SELECT CAST(row_number() OVER (ORDER BY total_volume_usd DESC, base_symbol) AS BIGINT) AS rank,
       base_symbol, total_volume_usd, total_trades, unique_traders
FROM s ORDER BY rank LIMIT 10"""

_SUMMARY_IN_RANGE_SQL = TRADER_SUMMARY_CTE_SQL + """,
e AS (SELECT CAST(max(trade_date) + INTERVAL 1 DAY AS DATE) AS end_day FROM daily),
started AS (SELECT ranked.* FROM ranked, e
            WHERE first_trade_date >= CAST(end_day - INTERVAL 30 DAY AS DATE)
              AND first_trade_date < end_day)"""

#: Trader counts per volume tier, lowest first.
TRADERS_BY_VOLUME_TIER_SQL = f"""WITH {_SUMMARY_IN_RANGE_SQL}
SELECT volume_tier, count(*) AS trader_count FROM (SELECT *, {_TIERS_SQL} FROM started)
GROUP BY volume_tier
ORDER BY list_position(['Low (<50%)', 'Mid (50–90%)', 'Top 10%', 'Top 1%'], volume_tier)"""

#: Trader counts per PnL cohort, biggest loss first.
TRADERS_BY_PNL_COHORT_SQL = f"""WITH {_SUMMARY_IN_RANGE_SQL}
SELECT pnl_cohort, count(*) AS trader_count FROM (SELECT *, {_TIERS_SQL} FROM started)
GROUP BY pnl_cohort
ORDER BY list_position(['< -10k', '-10k to -1k', '-1k to 0', '0 to 1k', '1k to 10k', '>= 10k'],
                       pnl_cohort)"""

#: Mean retention per week offset over cohorts of the range.
RETENTION_CURVE_SQL = f"""WITH {TRADER_DAILY_CTE_SQL},
e AS (SELECT CAST(max(trade_date) + INTERVAL 1 DAY AS DATE) AS end_day FROM daily)
SELECT weeks_since_first_trade, avg(retention_rate) AS avg_retention_rate, count(*) AS cohorts
FROM ({COHORT_RETENTION_SQL}) r, e
WHERE r.cohort_week >= CAST(end_day - INTERVAL 30 DAY AS DATE) AND r.cohort_week < end_day
GROUP BY weeks_since_first_trade ORDER BY weeks_since_first_trade"""

#: Exact distinct traders per day and symbol (the approximate query's target).
EXACT_DAILY_ACTIVE_TRADERS_SQL = f"""WITH {STAGED_FILLS_SQL}
SELECT trade_date, base_symbol, count(DISTINCT trader) AS approx_traders
FROM staged GROUP BY trade_date, base_symbol"""


def taker_share_by_volume_tier(spark: SparkSession, root: str, dex: str = "core",
                               as_of: DateLike | None = None) -> DataFrame:
    """Daily taker share of fills per volume tier."""
    daily = _daily(spark, root, dex, as_of)
    return ops.taker_share_by_volume_tier(daily, trader_summary(daily))


#: Daily taker share per volume tier.
TAKER_SHARE_BY_VOLUME_TIER_SQL = f"""WITH {TRADER_SUMMARY_CTE_SQL},
tiers AS (SELECT trader, {_VOLUME_TIER_SQL} FROM ranked)
SELECT trade_date, volume_tier, CAST(sum(trade_count) AS BIGINT) AS fills,
       CAST(sum(taker_fills) AS BIGINT) AS taker_fills, CAST(sum(maker_fills) AS BIGINT) AS maker_fills,
       CASE WHEN sum(taker_fills) + sum(maker_fills) = 0 THEN NULL
            ELSE sum(taker_fills) / (sum(taker_fills) + sum(maker_fills)) END AS taker_share
FROM daily JOIN tiers USING (trader) GROUP BY trade_date, volume_tier"""


def metric_cube(spark: SparkSession, root: str) -> DataFrame:
    """The fill measures of all venues for every mix of day, venue and symbol, totals included."""
    return ops.metric_cube(fills(spark, root))


METRIC_CUBE_SQL = """
WITH perps AS (
  SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS trade_date, CAST(price AS DOUBLE) * CAST(size AS DOUBLE) AS usd
  FROM fills WHERE asset_class = 'perp')
SELECT trade_date, dex, base_symbol, count(DISTINCT address) AS unique_traders, count(*) AS total_trades,
       sum(usd) AS total_volume_usd, sum(realized_pnl) AS total_pnl, sum(fee) AS total_fees,
       count(*) FILTER (WHERE is_liquidation) AS total_liquidations, sum(usd) / count(*) AS avg_trade_size,
       count(*) FILTER (WHERE crossed) / count(*) AS taker_ratio
FROM perps GROUP BY CUBE (trade_date, dex, base_symbol)"""
