"""Data-quality jobs over a lake root: duplicate keys, missing values, freshness, coverage."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.exprs import utc_midnight
from tidemark.operators import quality as ops
from tidemark.plans.common import STAGED_FILLS_SQL, fills, save, staged
from tidemark.schemas import OPTIONAL_FILL_COLUMNS, REQUIRED_FILL_COLUMNS, SCHEMAS
from tidemark.sources.lake import DateLike, as_timestamp, read_lake

SOURCES = ("fills", "candles", "perp_positions", "spot_balances", "account_values", "order_books")


def fill_key_duplicates(spark: SparkSession, root: str, dex: str = "core",
                        as_of: DateLike | None = None) -> DataFrame:
    """Repeated (trade_id, trader) keys of staged fills, with versions and sides."""
    return ops.fill_key_duplicates(staged(spark, root, dex, as_of))


def fill_required_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Fills rows missing a required value, written to a quarantine table."""
    return save(spark, ops.fill_required_nulls(fills(spark, root)), "fills_quarantine")


def snapshot_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Positions repeated within one capture file, with versions."""
    return ops.snapshot_key_duplicates(read_lake(spark, root, "perp_positions"))


def fill_column_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per day folder and venue, how many rows fill each optional column."""
    return ops.fill_column_coverage(fills(spark, root))


def newest_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Newest data time per source table: event time, or midnight UTC of the latest day."""
    def newest(name: str, expr) -> DataFrame:
        return read_lake(spark, root, name).agg(F.max(expr).alias("newest")).select(
            F.lit(name).alias("source"), "newest")

    parts = [newest("fills", F.col("timestamp")), newest("candles", F.col("timestamp")),
             newest("perp_positions", utc_midnight("date")),
             newest("spot_balances", utc_midnight("date")),
             newest("account_values", utc_midnight("date")),
             newest("order_books", F.timestamp_millis("block_time_ms"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_freshness(spark: SparkSession, root: str, now=None, warn_h: float = 12,
                     error_h: float = 36) -> DataFrame:
    """Age of the newest data in each source as pass, warn or error.

    ``now`` defaults to the start of the day after the latest fills folder.
    """
    if now is None:
        last = fills(spark, root).agg(F.max("date")).first()[0]
        now = as_timestamp(last + dt.timedelta(days=1))
    return ops.source_freshness(newest_by_source(spark, root), as_timestamp(now), warn_h, error_h)


#: Repeated (trade_id, trader) keys of staged fills.
FILL_KEY_DUPLICATES_SQL = f"""WITH {STAGED_FILLS_SQL}
SELECT trade_id, trader, count(*) AS row_count, count(DISTINCT staged) AS versions,
       count(DISTINCT side) AS sides
FROM staged GROUP BY trade_id, trader HAVING count(*) > 1"""

#: Fills missing required values, with the names of the missing columns.
FILL_REQUIRED_NULLS_SQL = f"""
SELECT *, concat_ws(',', {", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END"
                                   for c in ['"timestamp"' if c == "timestamp" else c
                                             for c in REQUIRED_FILL_COLUMNS])}) AS failed_columns
FROM fills WHERE {" OR ".join(('"timestamp"' if c == "timestamp" else c) + " IS NULL"
                              for c in REQUIRED_FILL_COLUMNS)}"""

#: Positions repeated within one capture file.
SNAPSHOT_KEY_DUPLICATES_SQL = """
SELECT file_name, "user", market, min(date) AS date, count(*) AS row_count,
       count(DISTINCT perp_positions) AS versions
FROM perp_positions GROUP BY file_name, "user", market HAVING count(*) > 1"""

#: Filled counts of the optional fill columns per folder date and venue.
FILL_COLUMN_COVERAGE_SQL = f"""
SELECT date, dex, count(*) AS rows, {", ".join(f"count({c}) AS filled_{c}" for c in OPTIONAL_FILL_COLUMNS)}
FROM fills GROUP BY date, dex"""

#: Freshness of each source against midnight after the latest fills folder.
SOURCE_FRESHNESS_SQL = """
WITH n AS (SELECT CAST(max(date) + INTERVAL 1 DAY AS TIMESTAMP) AS now FROM fills),
s AS (SELECT 'fills' AS source, max(timezone('UTC', "timestamp")) AS newest FROM fills
      UNION ALL SELECT 'candles', max(timezone('UTC', "timestamp")) FROM candles
      UNION ALL SELECT 'perp_positions', CAST(max(date) AS TIMESTAMP) FROM perp_positions
      UNION ALL SELECT 'spot_balances', CAST(max(date) AS TIMESTAMP) FROM spot_balances
      UNION ALL SELECT 'account_values', CAST(max(date) AS TIMESTAMP) FROM account_values
      UNION ALL SELECT 'order_books', make_timestamp(max(block_time_ms) * 1000) FROM order_books)
SELECT source, newest, (epoch_us(now) - epoch_us(newest)) / 3600000000.0 AS age_hours,
       CASE WHEN (epoch_us(now) - epoch_us(newest)) / 3600000000.0 > 36 THEN 'error'
            WHEN (epoch_us(now) - epoch_us(newest)) / 3600000000.0 > 12 THEN 'warn'
            ELSE 'pass' END AS status
FROM s, n"""


#: Tables whose amounts are watched for drift.
DRIFT_SOURCES = ("fills", "candles", "perp_positions", "spot_balances", "account_values", "mark_prices", "funding_rates")


def column_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each amount in the lake moved from the week before, to catch broken deliveries.

    The profiles of the days are stored, one row per column and day.
    """
    profiles = []
    for name in DRIFT_SOURCES:
        amounts = [f.name for f in SCHEMAS[name].fields if f.dataType.simpleString() in ("decimal(20,10)", "double")]
        profiles.append(ops.column_profiles(read_lake(spark, root, name), amounts).withColumn("table_name", F.lit(name)))
    stored = save(spark, reduce(DataFrame.unionByName, profiles), "column_profiles")
    return ops.column_drift(stored)
