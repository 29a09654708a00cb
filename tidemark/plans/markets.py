"""Candle and order-book jobs over a lake root.

Single-market jobs default to the middle day folder and the busiest market
of the table; time ranges default to two days starting on the middle day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.exprs import coin_from_file
from tidemark.operators import candles as candle_ops
from tidemark.operators import orderbook as book_ops
from tidemark.plans.common import busiest, middle_date
from tidemark.plans.fills import middle_date_sql
from tidemark.sources.lake import DateLike, as_date, as_timestamp, read_lake


def _candles(spark: SparkSession, root: str) -> DataFrame:
    return read_lake(spark, root, "candles")


def _book(spark: SparkSession, root: str) -> DataFrame:
    return read_lake(spark, root, "order_books")


def candles_for_coin(spark: SparkSession, root: str, day: DateLike | None = None,
                     coin: str | None = None) -> DataFrame:
    """One market's 1-second bars in one day folder, in time order."""
    raw = _candles(spark, root)
    d = as_date(day) if day is not None else middle_date(raw)
    c = coin if coin is not None else busiest(raw.where(F.col("date") == F.lit(d)), "coin")
    return candle_ops.candles_for_coin(raw, d, c)


def candles_between(spark: SparkSession, root: str, coin: str | None = None,
                    start=None, end=None) -> DataFrame:
    """One market's bars in ``[start, end)`` on bar time, from any folder."""
    raw = _candles(spark, root)
    c = coin if coin is not None else busiest(raw, "coin")
    start = as_timestamp(start if start is not None else middle_date(raw))
    end = as_timestamp(end) if end is not None else start + dt.timedelta(days=2)
    return candle_ops.candles_between(raw, c, start, end)


def resample_candles_1m(spark: SparkSession, root: str) -> DataFrame:
    """1-minute OHLCV bars per venue and coin."""
    return candle_ops.resample_candles(_candles(spark, root), 60)


def resample_candles_1h(spark: SparkSession, root: str) -> DataFrame:
    """1-hour OHLCV bars per venue and coin."""
    return candle_ops.resample_candles(_candles(spark, root), 3600)


def top_markets(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Per day folder, the ``n`` symbol and venue pairs with the most quote volume."""
    return candle_ops.top_markets(_candles(spark, root), n)


def top_of_book(spark: SparkSession, root: str) -> DataFrame:
    """Best bid, best ask, spread and mid of every snapshot."""
    return book_ops.top_of_book(_book(spark, root))


def depth_within_10bps(spark: SparkSession, root: str) -> DataFrame:
    """Mid and the notional within 10 basis points of it on each side, per snapshot."""
    return book_ops.depth_within(_book(spark, root), 10.0)


def explode_book_levels(spark: SparkSession, root: str) -> DataFrame:
    """One row per price level of each snapshot side, prices kept as text."""
    return book_ops.explode_levels(_book(spark, root))


def spread_by_coin(spark: SparkSession, root: str) -> DataFrame:
    """Mean spread and mid per venue, day and coin."""
    return book_ops.spread_by_coin(_book(spark, root))


def depth_by_coin_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily spread in basis points and mean 10-bps depth per venue and coin."""
    return book_ops.depth_by_coin_daily(_book(spark, root), 10.0)


def book_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repeated, empty, crossed, unordered and too-deep snapshots per book file."""
    return book_ops.book_quality(_book(spark, root))


def quotes_between(spark: SparkSession, root: str, dex: str | None = None,
                   coin: str | None = None, start_ms: int | None = None,
                   end_ms: int | None = None) -> DataFrame:
    """Best bid and ask text of one coin within an inclusive millisecond range.

    Defaults: the venue and coin with the most snapshots, and the two days
    starting at midnight UTC of the middle day folder.
    """
    raw = _book(spark, root)
    if dex is None or coin is None:
        pair = (raw.groupBy("dex", coin_from_file("file_name").alias("coin")).count()
                .orderBy(F.col("count").desc(), "dex", "coin").first())
        dex, coin = dex or pair["dex"], coin or pair["coin"]
    if start_ms is None:
        start_ms = int(as_timestamp(middle_date(raw)).timestamp() * 1000)
    if end_ms is None:
        end_ms = start_ms + 2 * 86_400_000 - 1
    return book_ops.quotes_between(raw, dex, coin, start_ms, end_ms)


#: Middle candle folder and its busiest coin.
_CANDLE_PICK = middle_date_sql("candles") + """,
pick AS (SELECT day, coin FROM candles, mid WHERE date = day GROUP BY day, coin
         ORDER BY count(*) DESC, coin LIMIT 1)"""

#: Bars of the busiest coin in the middle folder.
CANDLES_FOR_COIN_SQL = f"""WITH {_CANDLE_PICK}
SELECT "timestamp", open, high, low, close, volume, trade_count FROM candles, pick
WHERE candles.date = pick.day AND candles.coin = pick.coin ORDER BY "timestamp" """

#: Bars of the busiest coin over two days from midnight of the middle folder.
CANDLES_BETWEEN_SQL = f"""WITH {middle_date_sql("candles")},
pick AS (SELECT coin FROM candles GROUP BY coin ORDER BY count(*) DESC, coin LIMIT 1)
SELECT candles.* FROM candles, pick, mid
WHERE candles.coin = pick.coin
  AND timezone('UTC', "timestamp") >= CAST(day AS TIMESTAMP)
  AND timezone('UTC', "timestamp") < CAST(day AS TIMESTAMP) + INTERVAL 2 DAY"""


def resample_sql(seconds: int) -> str:
    """DuckDB text of bars rolled up to ``seconds``-wide epoch-aligned buckets."""
    return f"""
WITH b AS (
  SELECT *, epoch_us("timestamp") - epoch_us("timestamp") % {seconds * 1_000_000} AS bucket_us
  FROM candles)
SELECT dex, coin, make_timestamp(bucket_us) AS bucket_start,
       arg_min(open, ("timestamp", open)) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, ("timestamp", -close)) AS close,
       sum(volume) AS volume, sum(volume_quote) AS volume_quote,
       CAST(sum(trade_count) AS BIGINT) AS trade_count
FROM b GROUP BY dex, coin, bucket_us"""


#: 1-minute bars.
RESAMPLE_CANDLES_1M_SQL = resample_sql(60)
#: 1-hour bars.
RESAMPLE_CANDLES_1H_SQL = resample_sql(3600)

#: Top 20 (symbol, venue) pairs by quote volume per folder date.
TOP_MARKETS_SQL = """
WITH t AS (SELECT date, base_symbol, dex, sum(volume_quote) AS total_volume
           FROM candles GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY date
                ORDER BY total_volume DESC NULLS LAST, base_symbol, dex) AS rank FROM t)
SELECT date, CAST(rank AS BIGINT) AS rank, base_symbol, dex, total_volume FROM r WHERE rank <= 20"""

_BOOK_COLS = """dex, regexp_replace(file_name, '\\.parquet$', '') AS coin, date, block_time_ms"""
_BID = "CAST(bids[1].px AS DOUBLE)"
_ASK = "CAST(asks[1].px AS DOUBLE)"

#: Best bid and ask, spread and mid per snapshot.
TOP_OF_BOOK_SQL = f"""
SELECT {_BOOK_COLS}, block_number, {_BID} AS best_bid, {_ASK} AS best_ask,
       {_ASK} - {_BID} AS spread, ({_BID} + {_ASK}) / 2 AS mid
FROM order_books"""

_DEPTH = f"""
  SELECT {_BOOK_COLS}, mid,
         CASE WHEN len(bids) > 0 THEN coalesce(list_sum(list_transform(
              list_filter(bids, lambda x:CAST(x.px AS DOUBLE) >= mid * (1 - 0.001)),
              lambda x:CAST(x.px AS DOUBLE) * CAST(x.sz AS DOUBLE))), 0.0) END AS bid_10bps_usd,
         CASE WHEN len(asks) > 0 THEN coalesce(list_sum(list_transform(
              list_filter(asks, lambda x:CAST(x.px AS DOUBLE) <= mid * (1 + 0.001)),
              lambda x:CAST(x.px AS DOUBLE) * CAST(x.sz AS DOUBLE))), 0.0) END AS ask_10bps_usd
  FROM (SELECT *, ({_BID} + {_ASK}) / 2 AS mid FROM order_books)"""

#: Mid and 10-bps depth per snapshot.
DEPTH_WITHIN_10BPS_SQL = _DEPTH

#: One row per level of each side; empty sides give one NULL row.
EXPLODE_BOOK_LEVELS_SQL = f"""
WITH sides AS (
  SELECT {_BOOK_COLS}, 'bids' AS side, bids AS levels FROM order_books
  UNION ALL
  SELECT {_BOOK_COLS}, 'asks' AS side, asks AS levels FROM order_books)
SELECT dex, coin, date, block_time_ms, side, CAST(i AS INTEGER) AS level,
       levels[i].px AS px, levels[i].sz AS sz, levels[i].n AS n
FROM sides, LATERAL (SELECT unnest(range(1, len(levels) + 1)) AS i)
UNION ALL
SELECT dex, coin, date, block_time_ms, side, NULL, NULL, NULL, NULL
FROM sides WHERE len(levels) = 0"""

#: Mean spread and mid per venue, day and coin.
SPREAD_BY_COIN_SQL = f"""
SELECT dex, date, coin, avg(spread) AS avg_spread, avg(mid) AS avg_mid, count(*) AS snapshots
FROM ({TOP_OF_BOOK_SQL}) GROUP BY dex, date, coin ORDER BY dex, date, avg_mid DESC"""

#: Daily liquidity profile per venue and coin.
DEPTH_BY_COIN_DAILY_SQL = f"""
WITH t AS (
  SELECT dex, date, regexp_replace(file_name, '\\.parquet$', '') AS coin,
         len(bids) = 0 OR len(asks) = 0 AS empty,
         ({_ASK} - {_BID}) / (({_BID} + {_ASK}) / 2) AS rel_spread,
         CASE WHEN len(bids) > 0 THEN coalesce(list_sum(list_transform(
              list_filter(bids, lambda x:CAST(x.px AS DOUBLE) >= ({_BID} + {_ASK}) / 2 * (1 - 0.001)),
              lambda x:CAST(x.px AS DOUBLE) * CAST(x.sz AS DOUBLE))), 0.0) END AS bid_depth,
         CASE WHEN len(asks) > 0 THEN coalesce(list_sum(list_transform(
              list_filter(asks, lambda x:CAST(x.px AS DOUBLE) <= ({_BID} + {_ASK}) / 2 * (1 + 0.001)),
              lambda x:CAST(x.px AS DOUBLE) * CAST(x.sz AS DOUBLE))), 0.0) END AS ask_depth
  FROM order_books)
SELECT dex, date, coin, count(*) AS snapshots, count(*) FILTER (WHERE empty) AS empty_sides,
       avg(rel_spread * 10000) AS avg_spread_bps, avg(bid_depth) AS avg_bid_10bps_usd,
       avg(ask_depth) AS avg_ask_10bps_usd
FROM t GROUP BY dex, date, coin"""

#: Per file quality counts.
BOOK_QUALITY_SQL = f"""
WITH f AS (
  SELECT dex, date, file_name, block_number, len(bids) = 0 AS no_bids, len(asks) = 0 AS no_asks,
         len(bids) > 0 AND len(asks) > 0 AND {_BID} >= {_ASK} AS crossed,
         (len(bids) > 1 AND list_bool_or(list_transform(range(2, len(bids) + 1),
              lambda i:CAST(bids[i].px AS DOUBLE) >= CAST(bids[i - 1].px AS DOUBLE))))
         OR (len(asks) > 1 AND list_bool_or(list_transform(range(2, len(asks) + 1),
              lambda i:CAST(asks[i].px AS DOUBLE) <= CAST(asks[i - 1].px AS DOUBLE)))) AS unordered,
         len(bids) > 20 OR len(asks) > 20 AS deep
  FROM order_books)
SELECT dex, date, file_name, count(*) AS snapshots,
       count(*) - count(DISTINCT block_number) AS repeated,
       count(*) FILTER (WHERE no_bids) AS empty_bids, count(*) FILTER (WHERE no_asks) AS empty_asks,
       count(*) FILTER (WHERE crossed) AS crossed, count(*) FILTER (WHERE unordered) AS unordered,
       count(*) FILTER (WHERE deep) AS too_deep
FROM f GROUP BY dex, date, file_name"""

#: Best quotes of the busiest venue and coin over two days from the middle folder.
QUOTES_BETWEEN_SQL = f"""WITH {middle_date_sql("order_books")},
pick AS (SELECT dex, regexp_replace(file_name, '\\.parquet$', '') AS coin FROM order_books
         GROUP BY ALL ORDER BY count(*) DESC, dex, coin LIMIT 1),
lim AS (SELECT epoch_ms(CAST(day AS TIMESTAMP)) AS s FROM mid)
SELECT block_time_ms, bids[1].px AS best_bid, asks[1].px AS best_ask
FROM order_books, pick, lim
WHERE order_books.dex = pick.dex AND regexp_replace(file_name, '\\.parquet$', '') = pick.coin
  AND block_time_ms BETWEEN s AND s + 2 * 86400000 - 1
ORDER BY block_time_ms"""


def book_imbalance_daily(spark: SparkSession, root: str) -> DataFrame:
    """Mean near-touch depth imbalance per venue, day and coin."""
    return book_ops.book_imbalance_daily(_book(spark, root), 10.0)


#: Mean 10-bps depth imbalance per venue, day and coin.
BOOK_IMBALANCE_DAILY_SQL = f"""
WITH d AS ({_DEPTH})
SELECT dex, date, coin, count(*) AS snapshots,
       count(CASE WHEN bid_10bps_usd + ask_10bps_usd <> 0
                  THEN 1 END) AS measured,
       avg(CASE WHEN bid_10bps_usd + ask_10bps_usd <> 0
                THEN (bid_10bps_usd - ask_10bps_usd) / (bid_10bps_usd + ask_10bps_usd) END)
         AS avg_imbalance
FROM d GROUP BY dex, date, coin"""


def book_changes(spark: SparkSession, root: str) -> DataFrame:
    """Liquidity added to and removed from each order book between one snapshot and the next."""
    return book_ops.book_changes(read_lake(spark, root, "order_books"))


BOOK_CHANGES_SQL = """
WITH once AS (SELECT DISTINCT ON (dex, file_name, block_number) * FROM order_books),
paired AS (
  SELECT dex, regexp_replace(file_name, '\\.parquet$', '') AS coin, block_number, block_time_ms, bids, asks,
         lag(block_time_ms) OVER book AS previous_ms, lag(bids) OVER book AS old_bids, lag(asks) OVER book AS old_asks
  FROM once WINDOW book AS (PARTITION BY dex, file_name ORDER BY block_number)),
sides AS (
  SELECT dex, coin, block_number, 1 AS up, old_bids AS old, bids AS new FROM paired WHERE previous_ms IS NOT NULL
  UNION ALL
  SELECT dex, coin, block_number, -1, old_asks, asks FROM paired WHERE previous_ms IS NOT NULL),
levels AS (
  SELECT * EXCLUDE (level), CAST(level.px AS DOUBLE) AS px, sign * CAST(level.sz AS DECIMAL(38, 18)) AS sz
  FROM (SELECT *, -1 AS sign, unnest(old) AS level FROM sides UNION ALL SELECT *, 1, unnest(new) FROM sides)),
changes AS (
  SELECT dex, coin, block_number, up, px, px * CAST(sum(sz) AS DOUBLE) AS usd
  FROM levels
  WHERE (len(old) < 20 OR up * px >= up * CAST(old[-1].px AS DOUBLE))
    AND (len(new) < 20 OR up * px >= up * CAST(new[-1].px AS DOUBLE))
  GROUP BY dex, coin, block_number, up, px)
SELECT p.dex, p.coin, p.block_number, p.block_time_ms, p.previous_ms AS previous_block_time_ms,
       coalesce(sum(usd) FILTER (WHERE up = 1 AND usd > 0), 0) AS bids_added_usd,
       coalesce(sum(-usd) FILTER (WHERE up = 1 AND usd < 0), 0) AS bids_removed_usd,
       coalesce(sum(usd) FILTER (WHERE up = -1 AND usd > 0), 0) AS asks_added_usd,
       coalesce(sum(-usd) FILTER (WHERE up = -1 AND usd < 0), 0) AS asks_removed_usd
FROM paired p LEFT JOIN changes c USING (dex, coin, block_number)
WHERE previous_ms IS NOT NULL GROUP BY ALL"""
