"""Jobs that prepare or make forecasts from a lake root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import forecast as ops
from tidemark.plans.common import fills
from tidemark.sources.lake import read_lake


def market_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature table for price forecasts: what was known at each hour's end, and the next return."""
    return ops.market_features(read_lake(spark, root, "candles"), fills(spark, root), read_lake(spark, root, "order_books"),
                               read_lake(spark, root, "funding_rates"))


def churn_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Who of last week's traders is about to leave, by what earlier weeks show."""
    return ops.churn_forecast(fills(spark, root))


MARKET_FEATURES_SQL = """
WITH bars AS (
  SELECT dex, coin, epoch_ms("timestamp") // 3600000 AS h, sum(volume_quote) AS volume_quote,
         arg_max(close, ("timestamp", -close)) AS close
  FROM candles WHERE asset_class = 'perp' GROUP BY ALL),
named AS (SELECT *, CASE WHEN starts_with(coin, dex || ':') THEN substr(coin, length(dex) + 2) ELSE coin END AS symbol,
                 (h + 1) * 3600000 - 1 AS until FROM bars),
flow AS (
  SELECT dex, coin, epoch_ms("timestamp") // 3600000 AS h,
         sum(CASE WHEN crossed THEN CASE side WHEN 'buy' THEN 1 WHEN 'sell' THEN -1 END * CAST(price AS DOUBLE) * CAST(size AS DOUBLE)
             END) AS net,
         sum(CAST(price AS DOUBLE) * CAST(size AS DOUBLE)) FILTER (WHERE is_liquidation) AS liquidated
  FROM fills GROUP BY ALL),
sided AS (
  SELECT dex, replace(regexp_replace(file_name, '\\.parquet$', ''), '%2F', '/') AS symbol, block_time_ms AS ms,
         block_number, CAST(bids[1].px AS DOUBLE) AS b, CAST(asks[1].px AS DOUBLE) AS a
  FROM order_books WHERE len(bids) > 0 AND len(asks) > 0),
quotes AS (SELECT dex, symbol, ms, arg_max((a - b) / ((a + b) / 2) * 10000, block_number) AS bps FROM sided GROUP BY ALL),
rates AS (SELECT DISTINCT market, epoch_ms("timestamp") AS ms, CAST(funding_rate AS DOUBLE) AS rate FROM funding_rates),
quoted AS (SELECT n.*, q.bps FROM named n ASOF LEFT JOIN quotes q
           ON n.dex = q.dex AND n.symbol = q.symbol AND n.until >= q.ms),
rated AS (SELECT n.*, r.rate FROM quoted n ASOF LEFT JOIN rates r ON n.coin = r.market AND n.until >= r.ms)
SELECT n.dex, n.coin, to_timestamp(n.h * 3600) AS bucket_start, n.close, n.volume_quote,
       CAST(n.close AS DOUBLE) / nullif(CAST(p.close AS DOUBLE), 0) - 1 AS return_1h,
       CAST(n.close AS DOUBLE) / nullif(CAST(d.close AS DOUBLE), 0) - 1 AS return_24h,
       coalesce(net, 0) AS net_taker_usd, coalesce(liquidated, 0) AS liquidated_usd, bps AS spread_bps, rate AS funding_rate,
       CAST(f.close AS DOUBLE) / nullif(CAST(n.close AS DOUBLE), 0) - 1 AS next_return
FROM rated n LEFT JOIN bars p ON (p.dex, p.coin, p.h) = (n.dex, n.coin, n.h - 1)
LEFT JOIN bars d ON (d.dex, d.coin, d.h) = (n.dex, n.coin, n.h - 24)
LEFT JOIN bars f ON (f.dex, f.coin, f.h) = (n.dex, n.coin, n.h + 1)
LEFT JOIN flow ON (flow.dex, flow.coin, flow.h) = (n.dex, n.coin, n.h)"""
