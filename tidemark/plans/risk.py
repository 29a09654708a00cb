"""Jobs on changes of positions, liquidation risk and candle checks over a lake root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import candles as candle_ops
from tidemark.operators import funding
from tidemark.operators import risk as ops
from tidemark.plans.common import fills
from tidemark.plans.positions import CAPTURE_MS_SQL
from tidemark.sources.lake import read_lake


def position_changes(spark: SparkSession, root: str) -> DataFrame:
    """Positions that differ from one capture day to the next, and how."""
    return ops.position_changes(read_lake(spark, root, "perp_positions"))


def liquidation_distance(spark: SparkSession, root: str) -> DataFrame:
    """Open notional by distance to liquidation, to see what a price move would liquidate."""
    return ops.liquidation_distance(read_lake(spark, root, "perp_positions"), read_lake(spark, root, "mark_prices"))


def reconcile_candles(spark: SparkSession, root: str) -> DataFrame:
    """Daily faults of the 1-second candles, found by comparing them with the fills."""
    return candle_ops.reconcile_candles(fills(spark, root), read_lake(spark, root, "candles"))


def value_at_risk(spark: SparkSession, root: str) -> DataFrame:
    """What each account could lose in a day if any past day's market moves came again."""
    return ops.value_at_risk(read_lake(spark, root, "perp_positions"), read_lake(spark, root, "mark_prices"))


def funding_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Whether a market's funding costs changed through its rates or through its positions."""
    return funding.funding_attribution(read_lake(spark, root, "perp_positions"), read_lake(spark, root, "funding_rates"))


def trader_statement(spark: SparkSession, root: str) -> DataFrame:
    """Daily account statement per trader: profit, fees, funding and what is left."""
    return funding.trader_statement(fills(spark, root), read_lake(spark, root, "perp_positions"),
                                    read_lake(spark, root, "funding_rates"))


#: DuckDB text of the positions in each day's last capture, and of the days with the one before.
CAPTURES_CTE_SQL = f"""
timed AS (SELECT *, {CAPTURE_MS_SQL} AS ms FROM perp_positions),
files AS (SELECT date, arg_max(file_name, (ms IS NOT NULL, coalesce(ms, 0), file_name)) AS file_name
          FROM timed GROUP BY date),
days AS (SELECT date, lag(date) OVER (ORDER BY date) AS previous_date FROM files),
held AS (SELECT DISTINCT date, "user", market, size, notional
         FROM perp_positions JOIN files USING (date, file_name) WHERE size <> 0)"""

POSITION_CHANGES_SQL = f"""
WITH {CAPTURES_CTE_SQL},
earlier AS (SELECT days.date, "user", market, size, notional FROM held JOIN days ON held.date = previous_date),
compared AS (
  SELECT date, "user", market, coalesce(e.size, 0) AS previous_size, coalesce(h.size, 0) AS size,
         coalesce(e.notional, 0) AS previous_notional, coalesce(h.notional, 0) AS notional
  FROM held h FULL JOIN earlier e USING (date, "user", market))
SELECT date, "user", market, previous_date,
       CASE WHEN previous_size = 0 THEN 'opened' WHEN size = 0 THEN 'closed'
            WHEN sign(size) <> sign(previous_size) THEN 'flipped'
            WHEN abs(size) > abs(previous_size) THEN 'increased' ELSE 'reduced' END AS change,
       previous_size, size, previous_notional, notional
FROM compared JOIN days USING (date) WHERE previous_date IS NOT NULL AND size <> previous_size"""

LIQUIDATION_DISTANCE_SQL = f"""
WITH timed AS (SELECT *, {CAPTURE_MS_SQL} AS ms FROM perp_positions),
latest AS (SELECT * FROM timed QUALIFY row_number() OVER (
             PARTITION BY date, "user", market ORDER BY ms DESC NULLS LAST, file_name DESC) = 1),
marks AS (SELECT DISTINCT market, epoch_ms("timestamp") AS ms, CAST(mark_price AS DOUBLE) AS mark FROM mark_prices),
priced AS (SELECT l.*, CASE WHEN mark > 0 THEN (mark - liquidation_price) / mark * CASE WHEN size < 0 THEN -1 ELSE 1 END
                       END AS distance
           FROM latest l ASOF LEFT JOIN marks m ON l.market = m.market AND l.ms >= m.ms)
SELECT date, market,
       CASE WHEN distance IS NULL THEN 'unknown' WHEN distance < 0 THEN 'past' WHEN distance < 0.05 THEN '0-5%'
            WHEN distance < 0.1 THEN '5-10%' WHEN distance < 0.25 THEN '10-25%' WHEN distance < 0.5 THEN '25-50%'
            ELSE '50%+' END AS distance_bucket,
       count(*) AS positions, sum(abs(notional)) AS open_notional_usd
FROM priced GROUP BY ALL"""

RECONCILE_CANDLES_SQL = """
WITH taken AS (SELECT DISTINCT * EXCLUDE (date) FROM fills WHERE crossed),
f AS (SELECT dex, coin, epoch_ms("timestamp") // 1000 AS s, price, size FROM taken),
b AS (SELECT dex, coin, epoch_ms("timestamp") // 1000 AS s, min(low) AS low, max(high) AS high, sum(volume) AS volume
      FROM (SELECT DISTINCT * EXCLUDE (date) FROM candles) GROUP BY ALL),
checked AS (
  SELECT f.dex, f.coin, f.s, 1 AS fill, 0 AS bar, CAST(b.s IS NULL AS INT) AS no_bar, 0 AS no_fill,
         CAST(coalesce(price < low OR price > high, false) AS INT) AS outside, size AS sold, 0 AS volume
  FROM f LEFT JOIN b USING (dex, coin, s)
  UNION ALL
  SELECT dex, coin, s, 0, 1, 0, CAST(NOT EXISTS (
           SELECT 1 FROM f WHERE f.dex = b.dex AND f.coin = b.coin AND f.s = b.s) AS INT), 0, 0, volume FROM b)
SELECT CAST(to_timestamp(s) AS DATE) AS trade_date, dex, coin, CAST(sum(fill) AS BIGINT) AS fills,
       CAST(sum(bar) AS BIGINT) AS bars, CAST(sum(no_bar) AS BIGINT) AS fills_without_bar,
       CAST(sum(no_fill) AS BIGINT) AS bars_without_fills, CAST(sum(outside) AS BIGINT) AS fills_out_of_range,
       CAST(sum(sold) AS DECIMAL(30,10)) AS fill_volume, CAST(sum(volume) AS DECIMAL(30,10)) AS bar_volume
FROM checked GROUP BY ALL"""


VALUE_AT_RISK_SQL = f"""
WITH {CAPTURES_CTE_SQL},
m AS (SELECT market, CAST(timezone('UTC', "timestamp") AS DATE) AS d, arg_max(CAST(mark_price AS DOUBLE), "timestamp") AS p
      FROM mark_prices GROUP BY ALL),
calendar AS (SELECT CAST(unnest(range(min(d), max(d) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS d FROM m),
closes AS (SELECT c.d, k.market, (SELECT arg_max(p, m.d) FROM m WHERE m.market = k.market AND m.d <= c.d) AS p
           FROM calendar c, (SELECT DISTINCT market FROM m) k),
moves AS (SELECT d, market, p, lag(p) OVER (PARTITION BY market ORDER BY d) AS q FROM closes),
mine AS (SELECT * FROM held WHERE date = (SELECT max(date) FROM held)),
losses AS (SELECT "user", c.d, sum(-notional * CASE WHEN q > 0 AND p IS NOT NULL THEN p / q - 1 ELSE 0 END) AS loss
           FROM mine CROSS JOIN (SELECT d FROM calendar WHERE d > (SELECT min(d) FROM calendar)) c
           LEFT JOIN moves ON moves.market = mine.market AND moves.d = c.d GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY loss DESC, d) AS r,
                  CAST(floor(0.05 * count(*) OVER (PARTITION BY "user")) AS INT) + 1 AS k FROM losses),
tails AS (SELECT "user", count(*) AS scenarios, max(loss) FILTER (WHERE r = k) AS var_95_usd,
                 avg(loss) FILTER (WHERE r <= k) AS expected_shortfall_usd, max(loss) AS worst_loss_usd,
                 max(d) FILTER (WHERE r = 1) AS worst_day FROM ranked GROUP BY "user")
SELECT "user", count(*) AS positions, sum(abs(notional)) AS gross_notional_usd, any_value(scenarios) AS scenarios,
       any_value(var_95_usd), any_value(expected_shortfall_usd), any_value(worst_loss_usd), any_value(worst_day)
FROM mine JOIN tails USING ("user") GROUP BY "user" """

FUNDING_ATTRIBUTION_SQL = f"""
WITH {CAPTURES_CTE_SQL},
sides AS (SELECT date, market, CASE WHEN size > 0 THEN 'long' ELSE 'short' END AS side, sum(notional) AS n
          FROM held GROUP BY ALL),
once AS (SELECT DISTINCT * EXCLUDE (date) FROM funding_rates),
rates AS (SELECT market, CAST(timezone('UTC', "timestamp") AS DATE) AS date, 24 * avg(CAST(funding_rate AS DOUBLE)) AS r
          FROM once GROUP BY ALL),
keys AS (SELECT date, previous_date, market, side FROM sides JOIN days USING (date)
         UNION SELECT days.date, previous_date, market, side FROM sides JOIN days ON previous_date = sides.date),
filled AS (
  SELECT k.*, coalesce(a.n, 0) AS n, coalesce(b.n, 0) AS m, r.r, p.r AS q
  FROM keys k LEFT JOIN sides a ON (a.date, a.market, a.side) = (k.date, k.market, k.side)
  LEFT JOIN sides b ON (b.date, b.market, b.side) = (k.previous_date, k.market, k.side)
  LEFT JOIN rates r ON (r.date, r.market) = (k.date, k.market)
  LEFT JOIN rates p ON (p.date, p.market) = (k.previous_date, k.market)
  WHERE previous_date IS NOT NULL)
SELECT date, market, side, previous_date, n AS notional_usd, r AS daily_rate, n * r AS funding_usd,
       n * r - m * q AS change_usd, (r - q) * (n + m) / 2 AS rate_effect_usd, (n - m) * (r + q) / 2 AS position_effect_usd
FROM filled"""

TRADER_STATEMENT_SQL = f"""
WITH traded AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, address AS trader, count(*) AS fills,
         sum(realized_pnl) AS pnl, sum(fee) AS fees
  FROM (SELECT DISTINCT * EXCLUDE (date) FROM fills WHERE asset_class = 'perp') GROUP BY ALL),
files AS (SELECT {CAPTURE_MS_SQL} AS ms, max(file_name) AS file_name FROM perp_positions GROUP BY 1 HAVING ms IS NOT NULL),
rates AS (SELECT *, epoch_ms("timestamp") AS at FROM (SELECT DISTINCT * EXCLUDE (date) FROM funding_rates)),
due AS (SELECT rates.*, files.file_name FROM rates ASOF JOIN files ON rates.at >= files.ms),
paid AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS date, "user" AS trader,
         sum(notional * CAST(funding_rate AS DOUBLE)) AS funding
  FROM due JOIN (SELECT DISTINCT * EXCLUDE (date) FROM perp_positions) USING (file_name, market) GROUP BY ALL)
SELECT date, trader, coalesce(fills, 0) AS fills, coalesce(pnl, 0) AS realized_pnl, coalesce(fees, 0) AS fees,
       coalesce(funding, 0) AS funding_paid,
       CAST(coalesce(pnl, 0) - coalesce(fees, 0) AS DOUBLE) - coalesce(funding, 0) AS net_pnl
FROM traded FULL JOIN paid USING (date, trader)"""
