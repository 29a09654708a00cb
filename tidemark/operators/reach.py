"""Distinct traders over any range of days, from one small summary per day.

Distinct counts of days don't add up, as many traders come back.  HyperLogLog sketches do: a
range's sketch is the union of its days', so no range reads the fills again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.exprs import days_before, utc_date

#: Counts are off by 0.8 % (one standard error), for at most 16 kB a day.
SKETCH_BITS = 14


def daily_traders(fills: DataFrame) -> DataFrame:
    """(``day``, ``traders``: a sketch) of the perp fills of all venues."""
    return fills.where("asset_class = 'perp'").groupBy(utc_date("timestamp").alias("day")).agg(
        F.hll_sketch_agg("address", F.lit(SKETCH_BITS)).alias("traders"))


def trailing_ranges(daily: DataFrame, lengths: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """For every day from the first to the last one known, the ranges of these lengths that end on it."""
    known = daily.agg(F.min("day").alias("low"), F.max("day").alias("high")).where("low IS NOT NULL")
    days = known.select(F.explode(F.sequence("low", "high")).alias("last_day"))
    starts = F.explode(F.array(*[days_before("last_day", length - 1) for length in lengths]))
    return days.select(starts.alias("first_day"), "last_day")


def traders_in_range(daily: DataFrame, ranges: DataFrame) -> DataFrame:
    """About how many different traders each of the ``ranges`` (``first_day``, ``last_day``) has, both inclusive."""
    asked = ranges.distinct()
    days = asked.withColumn("day", F.explode(F.when(
        F.col("first_day") <= F.col("last_day"), F.sequence("first_day", "last_day"))))
    found = days.join(daily, "day").groupBy("first_day", "last_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("traders")).alias("approx_traders"))
    return asked.join(found, ["first_day", "last_day"], "left").fillna(0, ["approx_traders"])
