"""Metrics views and dashboard queries over the trader models.

A metrics view is a table plus named dimensions and named measures; a query
picks dimensions and measures and becomes one ``groupBy().agg()``.  Distinct
counts and ratios are recomputed at each grain from the underlying rows,
never summed from a finer grain.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.exprs import notional, safe_ratio, tier, utc_date

Measure = Callable[[], Column]

#: Measures of the daily fills view (rows of trader_daily).
FILL_MEASURES: Mapping[str, Measure] = {
    "unique_traders": lambda: F.count_distinct("trader"),
    "total_trades": lambda: F.sum("trade_count"),
    "total_volume_usd": lambda: F.sum("volume_usd"),
    "total_pnl": lambda: F.sum("realized_pnl"),
    "total_fees": lambda: F.sum("fees_paid"),
    "total_liquidations": lambda: F.sum("liquidations"),
    "avg_trade_size": lambda: safe_ratio(F.sum("volume_usd"), F.sum("trade_count")),
    "taker_ratio": lambda: safe_ratio(F.sum("taker_fills"),
                                      F.sum("taker_fills") + F.sum("maker_fills")),
}

#: Measures of the trader summary view (rows of trader_summary).
TRADER_MEASURES: Mapping[str, Measure] = {
    "trader_count": lambda: F.count(F.lit(1)),
    "total_volume": lambda: F.sum("lifetime_volume_usd"),
    "total_pnl": lambda: F.sum("lifetime_pnl"),
    "total_fees": lambda: F.sum("lifetime_fees"),
    "total_liquidations": lambda: F.sum("total_liquidations"),
    "avg_active_days": lambda: F.avg("active_days"),
    "avg_trade_size": lambda: F.avg("avg_trade_size_usd"),
}

#: Measures of the cohort retention view (rows of cohort_retention).
RETENTION_MEASURES: Mapping[str, Measure] = {
    "retained_traders": lambda: F.sum("retained_traders"),
    "cohort_size": lambda: F.sum("cohort_size"),
    "avg_retention_rate": lambda: F.avg("retention_rate"),
}

#: Volume tiers by percentile bucket, highest first; "Top 1%" holds buckets 99 and 100.
VOLUME_TIERS = (
    (99, "Top 1%"),
    (90, "Top 10%"),
    (50, "Mid (50–90%)"),
)
VOLUME_TIER_ELSE = "Low (<50%)"
#: Display order of the volume tiers, lowest first.
VOLUME_TIER_ORDER = ("Low (<50%)", "Mid (50–90%)", "Top 10%", "Top 1%")

#: Lifetime-PnL cohorts by upper bound (exclusive); NULL falls to the last label.
PNL_COHORTS = (
    (-10000, "< -10k"),
    (-1000, "-10k to -1k"),
    (0, "-1k to 0"),
    (1000, "0 to 1k"),
    (10000, "1k to 10k"),
)
PNL_COHORT_ELSE = ">= 10k"
#: Display order of the PnL cohorts, biggest loss first.
PNL_COHORT_ORDER = tuple(label for _, label in PNL_COHORTS) + (PNL_COHORT_ELSE,)

HEADLINE_MEASURES = ("total_volume_usd", "unique_traders", "total_pnl", "total_liquidations")


def metrics_view(df: DataFrame, dims: Sequence[str], measures: Mapping[str, Measure],
                 names: Sequence[str] | None = None, where: Column | None = None) -> DataFrame:
    """Group a view's rows by ``dims`` and compute the named measures."""
    rows = df.where(where) if where is not None else df
    chosen = list(names) if names is not None else list(measures)
    aggs = [measures[n]().alias(n) for n in chosen]
    return rows.groupBy(*dims).agg(*aggs) if dims else rows.agg(*aggs)


def volume_tier(percentile: Column) -> Column:
    return tier(percentile, [(percentile >= bound, label) for bound, label in VOLUME_TIERS],
                VOLUME_TIER_ELSE)


def pnl_cohort(pnl: Column) -> Column:
    return tier(pnl, [(pnl < bound, label) for bound, label in PNL_COHORTS], PNL_COHORT_ELSE)


def trader_tiers(summary: DataFrame) -> DataFrame:
    """Per trader: volume tier from the percentile and PnL cohort from lifetime PnL."""
    return summary.select("trader", "volume_percentile",
                          volume_tier(F.col("volume_percentile")).alias("volume_tier"),
                          "lifetime_pnl", pnl_cohort(F.col("lifetime_pnl")).alias("pnl_cohort"))


def fill_metrics(daily: DataFrame) -> DataFrame:
    """All eight daily-fills measures per trade date and base symbol."""
    return metrics_view(daily, ["trade_date", "base_symbol"], FILL_MEASURES)


def trader_metrics(summary: DataFrame) -> DataFrame:
    """Trader counts and lifetime totals per cohort week, volume tier and PnL cohort."""
    tagged = summary.withColumns({
        "volume_tier": volume_tier(F.col("volume_percentile")),
        "pnl_cohort": pnl_cohort(F.col("lifetime_pnl"))})
    return metrics_view(tagged, ["cohort_week", "volume_tier", "pnl_cohort"], TRADER_MEASURES)


def retention_metrics(retention: DataFrame) -> DataFrame:
    """Summed retained traders and cohort sizes and mean retention rate per cohort week."""
    return metrics_view(retention, ["cohort_week"], RETENTION_MEASURES)


def range_end(daily: DataFrame, column: str = "trade_date") -> dt.date:
    """The day after the latest date: the exclusive end of the dashboard range."""
    last = daily.agg(F.max(column)).first()[0]
    if last is None:
        raise ValueError("no rows to place a dashboard range on")
    return last + dt.timedelta(days=1)


def range_end_of_fills(staged: DataFrame) -> dt.date:
    """The day after the UTC day of the newest staged fill: the dashboard range's end.

    The same day as :func:`range_end` over the daily rows, found with a
    one-column maximum instead of the daily aggregation.  Without fills every
    range is empty, and the first day of the epoch stands for its end.
    """
    micros = staged.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    if micros is None:
        return dt.date(1970, 1, 1)
    return dt.date(1970, 1, 1) + dt.timedelta(days=micros // 86_400_000_000 + 1)


def in_range(column: str, end: dt.date, days: int) -> Column:
    """``end - days <= column < end``."""
    start = end - dt.timedelta(days=days)
    return (F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end))


def metric_series(view: DataFrame, end: dt.date, days: int = 30, grain: str = "day",
                  names: Sequence[str] = HEADLINE_MEASURES, time_col: str = "trade_date",
                  measures: Mapping[str, Measure] = FILL_MEASURES) -> DataFrame:
    """Measures per time grain (day, week, month, ...) over ``[end - days, end)``.

    Works on any metrics view: daily rows by ``trade_date`` (the default),
    trader rows by ``first_trade_date`` with :data:`TRADER_MEASURES`, or
    retention rows by ``cohort_week`` (week grain or coarser) with
    :data:`RETENTION_MEASURES`.  Distinct counts are recomputed per bucket.
    """
    bucket = F.col(time_col) if grain == "day" else F.trunc(time_col, grain)
    rows = view.where(in_range(time_col, end, days)).withColumn(time_col, bucket)
    return metrics_view(rows, [time_col], measures, names)


def kpi_comparison(daily: DataFrame, end: dt.date, days: int = 30) -> DataFrame:
    """Headline measures for ``[end - days, end)`` against the period just before.

    One conditional aggregation over the two periods gives both values of
    every measure; percent change is NULL when the previous value is 0.
    """
    split = end - dt.timedelta(days=days)
    rows = daily.where(in_range("trade_date", end, 2 * days))
    cur = F.col("trade_date") >= F.lit(split)
    prev = ~cur

    def both(name: str, value: Callable[[Column], Column]) -> list[Column]:
        return [value(cur).alias(f"{name}__current"), value(prev).alias(f"{name}__previous")]

    aggs = (both("total_volume_usd", lambda p: F.coalesce(F.sum(F.when(p, F.col("volume_usd"))), F.lit(0.0)))
            + both("unique_traders", lambda p: F.count_distinct(F.when(p, F.col("trader"))).cast("double"))
            + both("total_pnl", lambda p: F.coalesce(F.sum(F.when(p, F.col("realized_pnl"))), F.lit(0.0)))
            + both("total_liquidations",
                   lambda p: F.coalesce(F.sum(F.when(p, F.col("liquidations"))), F.lit(0)).cast("double")))
    wide = rows.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}__current").alias("current"),
                 F.col(f"{m}__previous").alias("previous"))
        for m in HEADLINE_MEASURES])).alias("kpi")).select("kpi.*")
    return long.withColumn("percent_change",
                           F.try_divide(F.col("current") - F.col("previous"), F.col("previous")))


#: Measures whose share of a total means nothing: means and ratios.
NON_ADDITIVE = frozenset({"avg_trade_size", "taker_ratio", "avg_active_days", "avg_retention_rate"})


def percent_of_total(df: DataFrame, dim: str, name: str,
                     measures: Mapping[str, Measure] = FILL_MEASURES) -> DataFrame:
    """Each group's share of the measure ``name`` over all rows of a metrics view.

    The total is computed from the rows themselves, so a distinct count has
    each trader once and its shares may add up to more than 1.  Means and
    ratios are refused.
    """
    if name in NON_ADDITIVE:
        raise ValueError(f"a share of the total of {name} is meaningless")
    total = metrics_view(df, [], measures, [name]).select(F.lit(1).alias("_all"), F.col(name).alias("_total"))
    grouped = metrics_view(df, [dim], measures, [name]).withColumn("_all", F.lit(1))
    return grouped.join(F.broadcast(total), "_all").select(
        dim, name, F.try_divide(F.col(name), F.col("_total")).alias("percent_of_total"))


def measure_shares(df: DataFrame, dim: str, measures: Mapping[str, Measure]) -> DataFrame:
    """Value and share of the total of every measure but means and ratios, one row each per group.

    Groups come as text in ``group_value``.  All measures take two aggregations: by group and in total.
    """
    names = [name for name in measures if name not in NON_ADDITIVE]
    totals = metrics_view(df, [], measures, names).select(
        F.lit(1).alias("_all"), *[F.col(name).cast("double").alias(f"_{name}") for name in names])
    groups = metrics_view(df, [dim], measures, names).withColumn("_all", F.lit(1))
    cells = [F.struct(F.lit(name).alias("measure"), F.col(name).cast("double").alias("value"),
                      F.try_divide(F.col(name).cast("double"), F.col(f"_{name}")).alias("percent_of_total"))
             for name in names]
    return groups.join(F.broadcast(totals), "_all").select(
        F.lit(dim).alias("dimension"), F.col(dim).cast("string").alias("group_value"), F.inline(F.array(*cells)))


def volume_share_by_symbol(daily: DataFrame, end: dt.date, days: int = 30) -> DataFrame:
    """Each base symbol's share of total volume in the dashboard range."""
    rows = daily.where(in_range("trade_date", end, days))
    return percent_of_total(rows, "base_symbol", "total_volume_usd")


def top_symbols(daily: DataFrame, n: int) -> DataFrame:
    """The ``n`` base symbols with the most volume (ties by symbol): at most ``n`` rows."""
    totals = metrics_view(daily, ["base_symbol"], FILL_MEASURES,
                          ["total_volume_usd", "total_trades", "unique_traders"])
    return totals.orderBy(F.col("total_volume_usd").desc_nulls_last(), "base_symbol").limit(n)


def top_coin_series(daily: DataFrame, end: dt.date, days: int = 30, n: int = 5) -> DataFrame:
    """Daily volume of the ``n`` largest symbols of the range; other symbols are left out."""
    rows = daily.where(in_range("trade_date", end, days))
    top = F.broadcast(top_symbols(rows, n).select("base_symbol"))
    kept = rows.join(top, "base_symbol", "left_semi")
    return metrics_view(kept, ["trade_date", "base_symbol"], FILL_MEASURES, ["total_volume_usd"])


def coin_leaderboard(daily: DataFrame, end: dt.date, days: int = 30, n: int = 10) -> DataFrame:
    """The ``n`` symbols with the most volume in the range, with trades and distinct traders."""
    rows = daily.where(in_range("trade_date", end, days))
    top = top_symbols(rows, n)
    rank = F.row_number().over(Window.orderBy(F.col("total_volume_usd").desc_nulls_last(),
                                              "base_symbol")).cast("long")
    return top.select(rank.alias("rank"), "base_symbol", "total_volume_usd", "total_trades",
                      "unique_traders")


def daily_pnl(daily: DataFrame, end: dt.date, days: int = 30) -> DataFrame:
    return metric_series(daily, end, days, names=["total_pnl"])


def daily_active_traders(daily: DataFrame, end: dt.date, days: int = 30) -> DataFrame:
    return metric_series(daily, end, days, names=["unique_traders"])


def _count_in_order(df: DataFrame, column: str, order: Sequence[str]) -> DataFrame:
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("trader_count"))
    position = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(column))
    return counts.orderBy(position)


def traders_by_volume_tier(summary: DataFrame, end: dt.date, days: int = 30) -> DataFrame:
    """Trader count per volume tier among traders who started in the range, lowest tier first."""
    rows = summary.where(in_range("first_trade_date", end, days))
    return _count_in_order(rows.withColumn("volume_tier", volume_tier(F.col("volume_percentile"))),
                           "volume_tier", VOLUME_TIER_ORDER)


def traders_by_pnl_cohort(summary: DataFrame, end: dt.date, days: int = 30) -> DataFrame:
    """Trader count per PnL cohort among traders who started in the range, biggest loss first."""
    rows = summary.where(in_range("first_trade_date", end, days))
    return _count_in_order(rows.withColumn("pnl_cohort", pnl_cohort(F.col("lifetime_pnl"))),
                           "pnl_cohort", PNL_COHORT_ORDER)


def retention_curve(retention: DataFrame, end: dt.date, days: int = 30) -> DataFrame:
    """Unweighted mean retention per week offset over cohorts starting in the range."""
    rows = retention.where(in_range("cohort_week", end, days))
    return rows.groupBy("weeks_since_first_trade").agg(
        F.avg("retention_rate").alias("avg_retention_rate"),
        F.count(F.lit(1)).alias("cohorts")).orderBy("weeks_since_first_trade")


def approx_daily_active_traders(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct traders per day and symbol with a HyperLogLog++ sketch per group."""
    out = staged.groupBy("trade_date", "base_symbol").agg(
        F.approx_count_distinct("trader", rsd).alias("approx_traders"))
    return out.withColumn("approx_traders",
                          F.greatest(F.col("approx_traders"), F.lit(1)).cast("long"))


def approx_volume_percentile_bounds(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate lifetime-volume cut points of the 100 percentile buckets (p = 1..99).

    One mergeable quantile sketch over the per-trader totals; every task
    builds its own and only the sketches are combined.
    """
    totals = staged.groupBy("trader").agg(F.sum("volume_usd").alias("lifetime_volume_usd"))
    probs = [p / 100 for p in range(1, 100)]
    cuts = totals.agg(
        F.percentile_approx("lifetime_volume_usd", probs, accuracy).alias("cuts"),
        F.count(F.lit(1)).alias("traders"))
    return cuts.select(F.posexplode("cuts").alias("i", "cut_volume"), "traders").select(
        (F.col("i") + 1).cast("long").alias("p"), "cut_volume", "traders")


def taker_share_by_volume_tier(daily: DataFrame, summary: DataFrame) -> DataFrame:
    """Per trade day and volume tier: fills and the share of them taken (crossed) by the tier.

    The tier table has one row per trader, joined to the daily rows on trader.
    """
    tiers = summary.select("trader", volume_tier(F.col("volume_percentile")).alias("volume_tier"))
    rows = daily.join(tiers, "trader")
    out = rows.groupBy("trade_date", "volume_tier").agg(
        F.sum("trade_count").alias("fills"),
        F.sum("taker_fills").alias("taker_fills"),
        F.sum("maker_fills").alias("maker_fills"))
    return out.withColumn("taker_share", safe_ratio("taker_fills", F.col("taker_fills") + F.col("maker_fills")))


def metric_cube(fills: DataFrame) -> DataFrame:
    """The eight fill measures for every mix of day, venue and symbol; NULL in a dimension means all.

    Fills are summed up per trader first, so that the cube's eight copies are made of far fewer
    rows, and distinct traders are right at every level.
    """
    dimensions = ["trade_date", "dex", "base_symbol"]
    traders = fills.where("asset_class = 'perp'").groupBy(
        utc_date("timestamp").alias("trade_date"), "dex", "base_symbol", "address").agg(
        F.count(F.lit(1)).alias("trades"), F.sum(notional("price", "size")).alias("volume"),
        F.sum("realized_pnl").alias("pnl"), F.sum("fee").alias("fees"),
        F.count_if("is_liquidation").alias("liquidations"), F.count_if("crossed").alias("taken"))
    cube = traders.cube(*dimensions).agg(
        F.count_distinct("address").alias("unique_traders"), F.sum("trades").alias("total_trades"),
        F.sum("volume").alias("total_volume_usd"), F.sum("pnl").cast("double").alias("total_pnl"),
        F.sum("fees").cast("double").alias("total_fees"), F.sum("liquidations").alias("total_liquidations"),
        F.sum("taken").alias("taken"))
    return cube.withColumns({"avg_trade_size": F.col("total_volume_usd") / F.col("total_trades"),
                             "taker_ratio": F.col("taken") / F.col("total_trades")}).drop("taken")
