"""Position, balance and account snapshot queries.

Snapshots arrive as several capture files a day.  Open interest works on
staged positions (latest capture per position); the long/short report and
the top-k lists read every capture of the day as stored; the venue and token
totals use only each day's last capture file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.exprs import magnitude, snapshot_ms
from tidemark.operators.staging import last_capture_rows
from tidemark.sources.lake import DateLike, as_date


def open_interest(staged: DataFrame) -> DataFrame:
    """Per day and market: positions, traders, gross/long/short open interest and leverage.

    Long and short sums are NULL for a side with no positions.  The median is
    exact; its state per group is one count per distinct leverage value, so
    a market holding a large share of positions still aggregates in bounded
    memory.
    """
    absn = magnitude("notional")
    return staged.groupBy("snapshot_date", "market").agg(
        F.count(F.lit(1)).alias("open_positions"),
        F.count_distinct("trader").alias("traders"),
        F.sum(absn).alias("gross_oi_usd"),
        F.sum(F.when(F.col("size") > 0, absn)).alias("long_oi_usd"),
        F.sum(F.when(F.col("size") < 0, absn)).alias("short_oi_usd"),
        F.avg("leverage").alias("avg_leverage"),
        F.median("leverage").cast("double").alias("median_leverage"),
        F.max("leverage").alias("max_leverage"),
        F.count_if(F.col("leverage_type") == "isolated").alias("isolated_positions"),
        F.count_if(F.col("leverage_type") == "cross").alias("cross_positions"))


def approx_leverage_quantiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day and market: exact position count and approximate median and p90 leverage.

    ``percentile_approx`` keeps a bounded sketch per group and returns values
    present in the group, with rank error about ``1 / accuracy``.
    """
    return staged.groupBy(F.col("snapshot_date").alias("date"), "market").agg(
        F.count(F.lit(1)).alias("positions"),
        F.percentile_approx("leverage", 0.5, accuracy).alias("p50_leverage"),
        F.percentile_approx("leverage", 0.9, accuracy).alias("p90_leverage"))


def long_short_notional(snapshots: DataFrame) -> DataFrame:
    """Per day and market over every capture: long and short notional as stored, and rows."""
    out = snapshots.groupBy("date", "market").agg(
        F.sum(F.when(F.col("size") > 0, F.col("notional")).otherwise(F.lit(0.0)))
        .alias("long_notional"),
        F.sum(F.when(F.col("size") < 0, F.col("notional")).otherwise(F.lit(0.0)))
        .alias("short_notional"),
        F.count(F.lit(1)).alias("positions"))
    return out.orderBy("date", (F.col("long_notional") + F.abs("short_notional")).desc(), "market")


def top_positions(snapshots: DataFrame, day: DateLike, market: str, n: int = 20) -> DataFrame:
    """The ``n`` largest positions by absolute size in one market on one day, every capture."""
    rows = snapshots.where((F.col("date") == F.lit(as_date(day))) & (F.col("market") == market))
    return (rows.orderBy(F.abs("size").desc_nulls_last(), "user", "file_name").limit(n)
            .select("user", "size", "notional", "entry_price", "liquidation_price",
                    "leverage_type", "leverage"))


def top_accounts(account_values: DataFrame, day: DateLike, n: int = 20) -> DataFrame:
    """The ``n`` largest user and venue accounts by value on one day, every capture."""
    rows = account_values.where(F.col("date") == F.lit(as_date(day)))
    return (rows.orderBy(F.col("account_value").desc_nulls_last(), "user", "dex", "file_name")
            .limit(n)
            .select("user", "dex", "account_value", "total_long_notional", "total_short_notional"))


def top_balances(spot_balances: DataFrame, day: DateLike, token: str, n: int = 20) -> DataFrame:
    """The ``n`` largest holders of a token on one day; the token matches exactly as stored."""
    rows = spot_balances.where((F.col("date") == F.lit(as_date(day))) & (F.col("token") == token))
    return (rows.orderBy(F.col("balance").desc_nulls_last(), "user", "file_name").limit(n)
            .select("user", "balance"))


def account_exposure_by_venue(account_values: DataFrame) -> DataFrame:
    """Per day and venue from the day's last capture: accounts, equity and exposure."""
    rows = last_capture_rows(account_values).distinct()
    out = rows.groupBy("date", "dex").agg(
        F.count_distinct("user").alias("accounts"),
        F.sum("account_value").alias("total_account_value"),
        F.count_if(F.col("account_value") < 0).alias("underwater_accounts"),
        F.sum("total_long_notional").alias("long_notional"),
        F.sum("total_short_notional").alias("short_notional"))
    return out.withColumn("net_notional", F.col("long_notional") - F.col("short_notional"))


def spot_holdings_by_token(spot_balances: DataFrame) -> DataFrame:
    """Per day and token from the day's last capture: holders and balance totals."""
    rows = last_capture_rows(spot_balances).distinct()
    return rows.groupBy("date", "token").agg(
        F.count_distinct("user").alias("holders"),
        F.sum("balance").alias("total_balance"),
        F.sum("entry_value").alias("total_entry_value"),
        F.max("balance").alias("max_balance"))


def snapshot_file_times(snapshots: DataFrame) -> DataFrame:
    """Each capture file: capture time from its name, rows, positions and whether it is the day's last."""
    files = snapshots.groupBy("date", "file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user", "market").alias("positions"))
    files = files.withColumn("snapshot_ms", snapshot_ms("file_name"))
    order = F.struct(F.col("snapshot_ms"), F.col("file_name"))
    last = F.max(order).over(Window.partitionBy("date"))
    return files.select(
        "date", "file_name", "snapshot_ms",
        F.timestamp_millis("snapshot_ms").alias("snapshot_at"), "rows", "positions",
        (order == last).alias("is_last"))


def oi_concentration(staged: DataFrame) -> DataFrame:
    """Per day and market: how concentrated open interest is among positions.

    ``hhi`` is the Herfindahl index of the positions' shares of gross open
    interest (sum of squared shares, 1 = one position holds everything) and
    ``effective_positions`` its inverse.  Both come from two sums per group,
    so no ranking of a market's positions is needed.
    """
    absn = magnitude("notional")
    out = staged.groupBy("snapshot_date", "market").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum(absn).alias("gross_oi_usd"),
        F.sum(absn * absn).alias("_squares"))
    hhi = F.try_divide(F.col("_squares"), F.col("gross_oi_usd") * F.col("gross_oi_usd"))
    return out.select("snapshot_date", "market", "positions", "gross_oi_usd", hhi.alias("hhi"),
                      F.try_divide(F.lit(1.0), hhi).alias("effective_positions"))


def funding_by_market(staged: DataFrame) -> DataFrame:
    """Per day and market: cumulative funding PnL carried by open long and short positions.

    Snapshots report each position's cumulative funding; summing them over the
    latest capture of each position shows which side of a market has been
    paying to hold it.
    """
    long = F.col("size") > 0
    short = F.col("size") < 0
    return staged.groupBy("snapshot_date", "market").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if(long).alias("long_positions"),
        F.count_if(short).alias("short_positions"),
        F.coalesce(F.sum(F.when(long, F.col("funding_pnl"))), F.lit(0.0)).alias("long_funding_pnl"),
        F.coalesce(F.sum(F.when(short, F.col("funding_pnl"))), F.lit(0.0)).alias("short_funding_pnl"),
        F.sum("funding_pnl").alias("net_funding_pnl"))
