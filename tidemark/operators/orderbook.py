"""Order-book operators over nested level arrays.

One row holds a whole L2 snapshot (``bids`` and ``asks`` as arrays of
``{px, sz, n}`` with decimal text).  Top of book and depth are computed with
higher-order array functions inside the row, so they need no explode and no
shuffle; only the per-coin daily reports aggregate.  The coin is the file
stem exactly as stored (an encoded slash stays ``%2F``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.exprs import (
    best_level,
    best_price,
    coin_from_file,
    level_notional,
    strictly_monotone,
    to_double,
)

MAX_LEVELS = 20


def top_of_book(book: DataFrame) -> DataFrame:
    """Per snapshot: best bid, best ask, spread and mid (NULL when a side is empty)."""
    bid, ask = best_price("bids"), best_price("asks")
    return book.select(
        "dex", coin_from_file("file_name").alias("coin"), "date", "block_time_ms",
        "block_number", bid.alias("best_bid"), ask.alias("best_ask"),
    ).withColumns({
        "spread": F.col("best_ask") - F.col("best_bid"),
        "mid": (F.col("best_bid") + F.col("best_ask")) / 2,
    })


def _with_level_arrays(book: DataFrame, *keep: str) -> DataFrame:
    """Carry only the price and size arrays of each side, plus mid.

    Selecting the fields up front keeps the order counts (``n``) out of the
    Parquet scan even though mid is used by both sides' depth.
    """
    bid_px, ask_px = F.col("bids.px"), F.col("asks.px")
    mid = (to_double(F.get(bid_px, 0)) + to_double(F.get(ask_px, 0))) / 2
    return book.select(*keep, bid_px.alias("_bid_px"), F.col("bids.sz").alias("_bid_sz"),
                       ask_px.alias("_ask_px"), F.col("asks.sz").alias("_ask_sz"),
                       mid.alias("mid"))


def _depths(band: float) -> list[F.Column]:
    mid = F.col("mid")
    return [level_notional(F.col("_bid_px"), F.col("_bid_sz"), lambda px: px >= mid * (1 - band)),
            level_notional(F.col("_ask_px"), F.col("_ask_sz"), lambda px: px <= mid * (1 + band))]


def depth_within(book: DataFrame, bps: float = 10.0) -> DataFrame:
    """Per snapshot: mid and the notional resting within ``bps`` of mid on each side.

    An empty side's depth is NULL; the other side then has no mid to compare
    with and its depth is 0.
    """
    arrays = _with_level_arrays(book, "dex", coin_from_file("file_name").alias("coin"), "date",
                                "block_time_ms")
    bid_depth, ask_depth = _depths(bps / 10_000.0)
    return arrays.select("dex", "coin", "date", "block_time_ms", "mid",
                         bid_depth.alias("bid_10bps_usd"), ask_depth.alias("ask_10bps_usd"))


def explode_levels(book: DataFrame) -> DataFrame:
    """One row per price level of each side; an empty side gives one row of NULLs."""
    sides = F.array(
        F.struct(F.lit("bids").alias("side"), F.col("bids").alias("levels")),
        F.struct(F.lit("asks").alias("side"), F.col("asks").alias("levels")))
    per_side = book.select("dex", coin_from_file("file_name").alias("coin"), "date",
                           "block_time_ms", F.inline(sides))
    levels = per_side.select("dex", "coin", "date", "block_time_ms", "side",
                             F.posexplode_outer("levels").alias("pos", "lvl"))
    return levels.select(
        "dex", "coin", "date", "block_time_ms", "side",
        (F.col("pos") + 1).cast("int").alias("level"),
        F.col("lvl.px").alias("px"), F.col("lvl.sz").alias("sz"), F.col("lvl.n").alias("n"))


def spread_by_coin(book: DataFrame) -> DataFrame:
    """Mean spread and mean mid per venue, day and coin; highest mid first within a day."""
    tob = top_of_book(book)
    out = tob.groupBy("dex", "date", "coin").agg(
        F.avg("spread").alias("avg_spread"), F.avg("mid").alias("avg_mid"),
        F.count(F.lit(1)).alias("snapshots"))
    return out.orderBy("dex", "date", F.col("avg_mid").desc_nulls_last(), "coin")


def quotes_between(book: DataFrame, dex: str, coin: str, start_ms: int, end_ms: int) -> DataFrame:
    """Best bid and ask text of one coin with ``start_ms <= block_time_ms <= end_ms``."""
    rows = book.where((F.col("dex") == dex) & (F.col("file_name") == f"{coin}.parquet")
                      & F.col("block_time_ms").between(start_ms, end_ms))
    return rows.select("block_time_ms", best_level("bids", "px").alias("best_bid"),
                       best_level("asks", "px").alias("best_ask")).orderBy("block_time_ms")


def depth_by_coin_daily(book: DataFrame, bps: float = 10.0) -> DataFrame:
    """Daily liquidity per venue and coin: snapshots, empty sides, spread in bps and mean depth."""
    arrays = _with_level_arrays(book, "dex", "date", coin_from_file("file_name").alias("coin"))
    bid, ask = to_double(F.get("_bid_px", 0)), to_double(F.get("_ask_px", 0))
    bid_depth, ask_depth = _depths(bps / 10_000.0)
    per_row = arrays.select(
        "dex", "date", "coin",
        ((F.size("_bid_px") == 0) | (F.size("_ask_px") == 0)).alias("_empty"),
        F.try_divide(ask - bid, F.col("mid")).alias("_rel_spread"),
        bid_depth.alias("_bid_depth"), ask_depth.alias("_ask_depth"))
    return per_row.groupBy("dex", "date", "coin").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if("_empty").alias("empty_sides"),
        F.avg(F.col("_rel_spread") * 10_000).alias("avg_spread_bps"),
        F.avg("_bid_depth").alias("avg_bid_10bps_usd"),
        F.avg("_ask_depth").alias("avg_ask_10bps_usd"))


def book_quality(book: DataFrame, max_levels: int = MAX_LEVELS) -> DataFrame:
    """Per venue, day and file: repeated, empty, crossed, unordered and too-deep snapshots."""
    bid, ask = best_price("bids"), best_price("asks")
    both = (F.size("bids") > 0) & (F.size("asks") > 0)
    flags = book.select(
        "dex", "date", "file_name", "block_number",
        (F.size("bids") == 0).alias("_no_bids"), (F.size("asks") == 0).alias("_no_asks"),
        (both & (bid >= ask)).alias("_crossed"),
        (~strictly_monotone("bids", descending=True)
         | ~strictly_monotone("asks", descending=False)).alias("_unordered"),
        ((F.size("bids") > max_levels) | (F.size("asks") > max_levels)).alias("_deep"))
    out = flags.groupBy("dex", "date", "file_name").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_distinct("block_number").alias("_blocks"),
        F.count_if("_no_bids").alias("empty_bids"),
        F.count_if("_no_asks").alias("empty_asks"),
        F.count_if("_crossed").alias("crossed"),
        F.count_if("_unordered").alias("unordered"),
        F.count_if("_deep").alias("too_deep"))
    return out.select("dex", "date", "file_name", "snapshots",
                      (F.col("snapshots") - F.col("_blocks")).alias("repeated"),
                      "empty_bids", "empty_asks", "crossed", "unordered", "too_deep")


def book_imbalance_daily(book: DataFrame, bps: float = 10.0) -> DataFrame:
    """Per venue, day and coin: mean near-touch imbalance (bid − ask) / (bid + ask) depth.

    Depth is the notional within ``bps`` of mid on each side; snapshots with
    an empty side or no depth near the touch are left out of the mean and
    counted in ``snapshots`` only.  Positive values mean more resting bids.
    """
    arrays = _with_level_arrays(book, "dex", "date", coin_from_file("file_name").alias("coin"))
    bid_depth, ask_depth = _depths(bps / 10_000.0)
    per_row = arrays.select("dex", "date", "coin", bid_depth.alias("_bid"), ask_depth.alias("_ask"))
    imbalance = F.try_divide(F.col("_bid") - F.col("_ask"), F.col("_bid") + F.col("_ask"))
    return per_row.groupBy("dex", "date", "coin").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count(imbalance).alias("measured"),
        F.avg(imbalance).alias("avg_imbalance"))


#: Snapshots of a book are put in order within stretches of so many blocks, about a day.
BLOCKS_PER_STRETCH = 1_000_000


def _level_changes(before: Column, now: Column, descending: bool) -> Column:
    """The dollars ``added`` to and ``removed`` from one side of a book, price by price.

    All levels of both snapshots are sorted by price, those of the earlier one with negative
    sizes; what the sizes at a price add up to is its change.  A side of :data:`MAX_LEVELS` is
    cut off at its last price, and prices beyond it are left out.
    """
    exact, amount = "decimal(38,18)", "double"

    def signed(levels: Column, sign: int) -> Column:
        return F.transform(levels, lambda level: F.struct(
            to_double(level["px"]).alias("px"), (level["sz"].cast(exact) * sign).cast(exact).alias("sz")))

    def known(level: Column, levels: Column) -> Column:
        last = to_double(F.get(levels, F.size(levels) - 1)["px"])
        return (F.size(levels) < MAX_LEVELS) | ((level["px"] >= last) if descending else (level["px"] <= last))

    both = F.array_sort(F.filter(F.concat(signed(before, -1), signed(now, 1)),
                                 lambda level: known(level, before) & known(level, now)))
    start = F.struct(F.lit(None).cast(amount).alias("px"), F.lit(0).cast(exact).alias("sz"),
                     F.lit(0.0).alias("added"), F.lit(0.0).alias("removed"))

    def settled(state: Column, name: str, sign: int) -> Column:
        change = state["sz"].cast(amount) * sign
        return state[name] + F.when(change > 0, state["px"] * change).otherwise(0.0)

    def step(state: Column, level: Column) -> Column:
        same = state["px"] == level["px"]
        return F.when(same, F.struct(state["px"].alias("px"), (state["sz"] + level["sz"]).cast(exact).alias("sz"),
                                     state["added"].alias("added"), state["removed"].alias("removed"))).otherwise(
            F.struct(level["px"].alias("px"), level["sz"].alias("sz"), settled(state, "added", 1).alias("added"),
                     settled(state, "removed", -1).alias("removed")))

    return F.aggregate(both, start, step, lambda state: F.struct(
        settled(state, "added", 1).alias("added"), settled(state, "removed", -1).alias("removed")))


def book_changes(book: DataFrame) -> DataFrame:
    """Liquidity added to and removed from each side of a book since the snapshot before.

    Copies of a snapshot count once.  Books are compared inside the row, as arrays of levels.  The
    last snapshot of each earlier stretch of blocks comes from a table with one row per stretch.
    """
    own = ["dex", "file_name"]
    stretch = [*own, "stretch"]

    def levels(side: str) -> Column:  # leaves the order counts out of the scan
        return F.arrays_zip(F.col(f"{side}.px").alias("px"), F.col(f"{side}.sz").alias("sz")).alias(side)

    rows = book.select(*own, F.floor(F.col("block_number") / BLOCKS_PER_STRETCH).alias("stretch"), "block_number",
                       F.struct("block_time_ms", levels("bids"), levels("asks")).alias("now"))
    in_order = Window.partitionBy(*stretch).orderBy("block_number")
    copy = F.lag("block_number").over(in_order) == F.col("block_number")
    once = rows.withColumn("copy", F.coalesce(copy, F.lit(False))).where("NOT copy")
    last = once.groupBy(*stretch).agg(F.max_by("now", "block_number").alias("last"))
    carried = last.select(*stretch, F.lag("last").over(Window.partitionBy(*own).orderBy("stretch")).alias("carried"))
    pairs = once.withColumn("before", F.lag("now").over(in_order)).join(carried, stretch).select(
        "dex", coin_from_file("file_name").alias("coin"), "block_number", "now",
        F.coalesce("before", "carried").alias("before")).where("before IS NOT NULL")
    compared = pairs.select(
        "dex", "coin", "block_number", F.col("now.block_time_ms").alias("block_time_ms"),
        F.col("before.block_time_ms").alias("previous_block_time_ms"),
        *[_level_changes(F.col(f"before.{side}"), F.col(f"now.{side}"), side == "bids").alias(side)
          for side in ("bids", "asks")])
    return compared.select(
        "dex", "coin", "block_number", "block_time_ms", "previous_block_time_ms",
        *[F.col(f"{side}.{change}").alias(f"{side}_{change}_usd") for side in ("bids", "asks")
          for change in ("added", "removed")])
