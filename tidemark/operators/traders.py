"""Trader models: daily aggregates, cohorts, lifetime summary, retention, PnL tiers.

Each model aggregates before it joins or ranks, so the wide fills table is
shuffled once, already reduced per task by partial aggregation; everything
after that works on one row per trader or per (trader, week).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.exprs import safe_ratio, tier, utc_date, week_start, weeks_between

DAILY_KEYS = ("trade_date", "trader", "base_symbol")

#: Realized-PnL tiers of the PnL distribution, tested in this order; the
#: spacing and the en dashes are part of the labels.
PNL_BUCKETS = (
    (lambda p: p > 1000, "Big winner   (>$1k)"),
    (lambda p: p > 100, "Winner       ($100–$1k)"),
    (lambda p: p > 0, "Small winner  ($0–$100)"),
    (lambda p: p == 0, "Breakeven"),
    (lambda p: p > -100, "Small loser   ($0–-$100)"),
    (lambda p: p > -1000, "Loser        (-$100–-$1k)"),
)
PNL_BUCKET_ELSE = "Big loser    (<-$1k)"
PNL_BUCKET_LABELS = tuple(label for _, label in PNL_BUCKETS) + (PNL_BUCKET_ELSE,)


def trader_daily(staged: DataFrame) -> DataFrame:
    """Per day, trader and symbol: fills, volume, PnL, fees, flags and mean fill size.

    A NULL flag counts as neither liquidation/non-liquidation nor taker/maker.
    """
    return staged.groupBy(*DAILY_KEYS).agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("volume_usd").alias("volume_usd"),
        F.sum("realized_pnl").alias("realized_pnl"),
        F.sum("fee").alias("fees_paid"),
        F.count_if(F.col("is_liquidation")).alias("liquidations"),
        F.count_if(F.col("side") == "buy").alias("buys"),
        F.count_if(F.col("side") == "sell").alias("sells"),
        F.avg("volume_usd").alias("avg_trade_size_usd"),
        F.count_if(F.col("crossed")).alias("taker_fills"),
        F.count_if(~F.col("crossed")).alias("maker_fills"),
    )


def trader_cohorts(staged: DataFrame) -> DataFrame:
    """Per trader: first trade day in the loaded window, its Monday, first trade time."""
    first = staged.groupBy("trader").agg(
        F.min("trade_date").alias("first_trade_date"),
        F.min("timestamp").alias("first_trade_at"))
    return first.select("trader", "first_trade_date",
                        week_start("first_trade_date").alias("cohort_week"), "first_trade_at")


def ntile_bucket(rank0: Column, rows: Column, buckets: int) -> Column:
    """``NTILE(buckets)`` of a zero-based global rank among ``rows`` rows.

    Buckets differ in size by at most one and the larger ones come first.
    """
    q = F.floor(rows / buckets)
    m = rows - q * buckets
    big = m * (q + 1)
    first_part = F.floor(rank0 / (q + 1)) + 1
    second_part = m + F.floor((rank0 - big) / F.greatest(q, F.lit(1))) + 1
    return F.when(rank0 < big, first_part).otherwise(second_part).cast("long")


def global_rank(df: DataFrame, order: list[str], rows_per_range: int = 1_000_000) -> DataFrame:
    """Add ``_rank0``, the zero-based position of each row in a total order, plus ``_rows``.

    A ranking window without PARTITION BY would sort every row in one task.
    Instead Spark deals the rows into ranges of the whole order tuple (so ties
    on a leading column are split by the later ones), and each row's range is
    kept in a checkpoint.  Rows are numbered within their range, and a
    range's offset is the row count of the ranges before it: a table with one
    row per range, broadcast back.  ``order`` must be a total order (end in a
    unique column).
    """
    from tidemark.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    base = df.checkpoint(eager=True)
    rows = base.count()
    n_ranges = max(1, -(-rows // rows_per_range))
    keyed = base.withColumn("_range", F.lit(0))
    if n_ranges > 1:
        keyed = (base.repartitionByRange(n_ranges, *order)
                 .withColumn("_range", F.spark_partition_id()).checkpoint())
    within = Window.partitionBy("_range").orderBy(*order)
    local = keyed.withColumn("_local", F.row_number().over(within) - 1)
    counts = keyed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = local.join(F.broadcast(offsets), "_range")
    return ranked.select(*df.columns, (F.col("_offset") + F.col("_local")).alias("_rank0"),
                         F.lit(rows).alias("_rows"))


def volume_percentile(totals: DataFrame, volume: str = "lifetime_volume_usd",
                      key: str = "trader", buckets: int = 100,
                      rows_per_range: int = 1_000_000) -> DataFrame:
    """Add ``volume_percentile``: equal-count buckets by ascending volume, ties by key.

    Bucket ``buckets`` holds the largest volumes; with fewer rows than
    buckets, the buckets are 1..n.
    """
    ranked = global_rank(totals, [volume, key], rows_per_range)
    return ranked.withColumn(
        "volume_percentile", ntile_bucket(F.col("_rank0"), F.col("_rows"), buckets)
    ).drop("_rank0", "_rows")


def trader_summary(daily: DataFrame) -> DataFrame:
    """Lifetime statistics per trader over the loaded window, with cohort and percentile.

    The cohort comes from the same aggregation (its first trade day is the
    least daily ``trade_date``), so no join back to the cohort table is needed.
    Active days are the size of the trader's set of days, bounded by the
    calendar, which keeps the whole summary to one shuffle by trader.
    """
    totals = daily.groupBy("trader").agg(
        F.min("trade_date").alias("first_trade_date"),
        F.size(F.collect_set("trade_date")).cast("long").alias("active_days"),
        F.sum("trade_count").alias("total_trades"),
        F.sum("volume_usd").alias("lifetime_volume_usd"),
        F.sum("realized_pnl").alias("lifetime_pnl"),
        F.sum("fees_paid").alias("lifetime_fees"),
        F.sum("liquidations").alias("total_liquidations"),
        F.sum("taker_fills").alias("total_taker_fills"),
        F.sum("maker_fills").alias("total_maker_fills"),
        F.avg("avg_trade_size_usd").alias("avg_trade_size_usd"),
    ).withColumn("cohort_week", week_start("first_trade_date"))
    ranked = volume_percentile(totals)
    return ranked.select(
        "trader", "cohort_week", "first_trade_date", "active_days", "total_trades",
        "lifetime_volume_usd", "lifetime_pnl", "lifetime_fees", "total_liquidations",
        "total_taker_fills", "total_maker_fills", "avg_trade_size_usd", "volume_percentile")


def active_weeks(daily: DataFrame) -> DataFrame:
    """Distinct (trader, Monday) pairs with any activity."""
    return daily.select("trader", week_start("trade_date").alias("active_week")).distinct()


def cohort_retention(daily: DataFrame) -> DataFrame:
    """Share of each first-trade-week cohort active in each later week.

    Each trader's set of active Mondays is gathered in one aggregation (a set
    bounded by the calendar, combined inside each task, so a trader holding a
    large share of the fills never lands whole in one task); the cohort is the
    least of them.  Exploding the sets gives one row per (cohort, active week,
    trader), counted per cell.  The cohort size is the week-0 count, which is
    every trader of the cohort.  Weeks with nobody active have no row.
    """
    weeks = daily.groupBy("trader").agg(F.collect_set(week_start("trade_date")).alias("_weeks"))
    pairs = weeks.select(F.array_min("_weeks").alias("cohort_week"),
                         F.explode("_weeks").alias("active_week"))
    cells = pairs.groupBy("cohort_week", "active_week").agg(
        F.count(F.lit(1)).alias("retained_traders"))
    by_cohort = Window.partitionBy("cohort_week")
    size = F.max(F.when(F.col("active_week") == F.col("cohort_week"),
                        F.col("retained_traders"))).over(by_cohort)
    return cells.select(
        "cohort_week", "active_week",
        weeks_between("cohort_week", "active_week").alias("weeks_since_first_trade"),
        "retained_traders", size.alias("cohort_size"),
    ).withColumn("retention_rate", safe_ratio("retained_traders", "cohort_size")
                 ).orderBy("cohort_week", "active_week")


def pnl_bucket(pnl: Column) -> Column:
    return tier(pnl, [(rule(pnl), label) for rule, label in PNL_BUCKETS], PNL_BUCKET_ELSE)


def pnl_distribution(daily: DataFrame) -> DataFrame:
    """Traders in seven realized-PnL tiers: count, volume and mean/min/max PnL, best tier first."""
    per_trader = daily.groupBy("trader").agg(
        F.sum("realized_pnl").alias("total_pnl"), F.sum("volume_usd").alias("total_volume"))
    tiered = per_trader.withColumn("pnl_bucket", pnl_bucket(F.col("total_pnl")))
    return tiered.groupBy("pnl_bucket").agg(
        F.count(F.lit(1)).alias("trader_count"),
        F.sum("total_volume").alias("bucket_volume_usd"),
        F.avg("total_pnl").alias("avg_pnl"),
        F.min("total_pnl").alias("min_pnl"),
        F.max("total_pnl").alias("max_pnl"),
    ).orderBy(F.col("avg_pnl").desc_nulls_last(), "pnl_bucket")


def attach_cohort(daily: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Daily rows with each trader's cohort week and first trade day (cohorts: one row per trader)."""
    return daily.join(cohorts.select("trader", "cohort_week", "first_trade_date"), "trader")


def cohort_value(daily: DataFrame, cohorts: DataFrame) -> DataFrame:
    """What each weekly cohort traded and paid in each week since its first trade, in all and per trader.

    ``fees_per_trader`` divides by the whole cohort, so its sum over the weeks is what a new
    trader has been worth so far.
    """
    weeks = attach_cohort(daily, cohorts).groupBy("cohort_week", week_start("trade_date").alias("active_week")).agg(
        F.count_distinct("trader").alias("active_traders"), F.sum("volume_usd").alias("volume_usd"),
        F.sum("fees_paid").alias("fees_paid"), F.sum("realized_pnl").alias("realized_pnl"))
    # One row per cohort week, bounded by the calendar.
    return weeks.join(F.broadcast(cohort_sizes(cohorts)), "cohort_week").select(
        "cohort_week", "active_week", weeks_between("cohort_week", "active_week").alias("weeks_since_first_trade"),
        "cohort_size", "active_traders", "volume_usd", "fees_paid", "realized_pnl",
        safe_ratio("fees_paid", "cohort_size").alias("fees_per_trader"))


def cohort_sizes(cohorts: DataFrame) -> DataFrame:
    """Distinct traders per cohort week; one row per week, so it is small."""
    return cohorts.groupBy("cohort_week").agg(F.count_distinct("trader").alias("cohort_size"))


def cohort_activity(cohorts: DataFrame, weeks: DataFrame) -> DataFrame:
    """Retained traders per (cohort week, active week) from stored cohorts and active weeks."""
    joined = weeks.join(cohorts.select("trader", "cohort_week"), "trader").where(
        F.col("active_week") >= F.col("cohort_week"))
    return joined.groupBy("cohort_week", "active_week").agg(
        F.count_distinct("trader").alias("retained_traders"))


def attach_cohort_size(cells: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add the fixed cohort size and the retention rate to each cohort-week cell.

    The size table has one row per cohort week, bounded by the calendar, so
    it is broadcast.
    """
    out = cells.join(F.broadcast(sizes), "cohort_week")
    return out.select(
        "cohort_week", "active_week",
        weeks_between("cohort_week", "active_week").alias("weeks_since_first_trade"),
        "retained_traders", "cohort_size",
        safe_ratio("retained_traders", "cohort_size").alias("retention_rate"),
    ).orderBy("cohort_week", "active_week")


def cohort_retention_from_tables(daily: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Cohort retention from stored daily and cohort tables, by joins instead of a window."""
    cells = cohort_activity(cohorts, active_weeks(daily))
    return attach_cohort_size(cells, cohort_sizes(cohorts))


def trader_churn_weekly(daily: DataFrame) -> DataFrame:
    """Per week: active traders, and how they relate to the week before.

    ``new`` traders start that week, ``retained`` were also active the week
    before, ``returning`` come back after a gap, and ``churned`` were active
    the week before but not this week.  Each trader's set of active Mondays
    (bounded by the calendar) is gathered once; each of its weeks and the
    week after each is then classified, so one shuffle by trader suffices.
    Weeks with nobody active (after the data ends, or a quiet week) have no row.
    """
    sets = daily.groupBy("trader").agg(F.collect_set(week_start("trade_date")).alias("_weeks"))
    candidates = sets.select(
        "_weeks", F.array_min("_weeks").alias("_first"),
        F.explode(F.array_distinct(F.concat(
            "_weeks", F.transform("_weeks", lambda w: F.date_add(w, 7))))).alias("week"))
    active = F.array_contains("_weeks", F.col("week"))
    before = F.array_contains("_weeks", F.date_sub(F.col("week"), 7))
    return candidates.groupBy("week").agg(
        F.count_if(active).alias("active_traders"),
        F.count_if(active & (F.col("week") == F.col("_first"))).alias("new_traders"),
        F.count_if(active & before).alias("retained_traders"),
        F.count_if(active & ~before & (F.col("week") > F.col("_first"))).alias("returning_traders"),
        F.count_if(~active & before).alias("churned_traders"),
    ).where(F.col("active_traders") > 0).orderBy("week")


def retention_survival(fills: DataFrame) -> DataFrame:
    """Chance that a trader of perps is still active n weeks after the week of the first trade.

    Traders with a fill in the latest week haven't left yet: they count as at risk up to their
    last week, not as leaving.  After the first aggregation there is at most one row per first
    and last week, so the windows that follow are bounded by the calendar.
    """
    day = utc_date("timestamp")
    lives = fills.where("asset_class = 'perp'").groupBy("address").agg(
        week_start(F.min(day)).alias("first"), week_start(F.max(day)).alias("last"))
    spans = lives.groupBy("first", "last").agg(F.count(F.lit(1)).alias("traders"))
    everything = Window.partitionBy(F.lit(0))
    active = F.col("last") == F.max("last").over(everything)
    ended = spans.select("traders", weeks_between("first", "last").alias("n"), active.alias("active")).groupBy("n").agg(
        F.sum(F.when(~F.col("active"), F.col("traders"))).alias("left_traders"),
        F.sum(F.when(F.col("active"), F.col("traders"))).alias("still_active"))
    weeks = ended.agg(F.max("n").alias("longest")).where("longest IS NOT NULL").select(
        F.explode(F.sequence(F.lit(0).cast("long"), "longest")).alias("n"))
    counts = weeks.join(ended, "n", "left").fillna(0)
    onward = everything.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = everything.orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counts.withColumn("at_risk", F.sum(F.col("left_traders") + F.col("still_active")).over(onward))
    return at_risk.select(
        F.col("n").alias("weeks_since_first_trade"), "at_risk", "left_traders", "still_active",
        F.product(1 - F.col("left_traders") / F.col("at_risk")).over(so_far).alias("survival"))
