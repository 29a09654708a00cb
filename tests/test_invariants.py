"""Laws the models obey whatever the data: exact percentiles, resampling, partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows
from tidemark.operators import candles, traders
from tidemark.sources.lake import read_lake


@pytest.mark.parametrize("rows,per_range", [(0, 5), (1, 5), (7, 2), (99, 10), (100, 7),
                                            (101, 1000), (257, 16), (1000, 37)])
def test_distributed_ntile_equals_window_ntile(spark, rows, per_range):
    rnd = random.Random(rows)
    # Made-up volumes with many ties, so the order relies on the trader tie-break.
    data = [(f"t{i:05d}", float(rnd.choice([0, 1, 2, 5, 5, 5, 10, rnd.random()]))) for i in range(rows)]
    df = spark.createDataFrame(data, "trader string, lifetime_volume_usd double").repartition(5)
    got = traders.volume_percentile(df, rows_per_range=per_range).select("trader", "volume_percentile")
    expect = df.select("trader", F.ntile(100).over(
        Window.orderBy("lifetime_volume_usd", "trader")).cast("long").alias("volume_percentile"))
    assert_same_rows(got.collect(), expect.collect())


def test_resampling_in_two_steps_equals_one(spark, sf001):
    bars = read_lake(spark, sf001, "candles")
    one = candles.resample_candles(bars, 3600)
    two = candles.resample_candles(candles.resample_candles(bars, 60), 3600, time_col="bucket_start")
    assert_same_rows(one.collect(), two.collect())


def test_retention_by_joins_equals_window_plan_on_a_lake(spark, sf001):
    from tidemark.plans.common import staged

    rows = staged(spark, sf001)
    daily = traders.trader_daily(rows)
    joined = traders.cohort_retention_from_tables(daily, traders.trader_cohorts(rows))
    assert_same_rows(joined.collect(), traders.cohort_retention(daily).collect(), rel=1e-12)
