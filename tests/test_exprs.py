"""Column functions on edge inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import ts
from tidemark.functions import exprs


def _one(spark, expr, schema, *values):
    df = spark.createDataFrame([tuple(values)], schema)
    return df.select(expr.alias("x")).first().x


def test_capture_time_from_file_names(spark):
    names = ["926030000_1773706027926.parquet", "815761975-partial.parquet",
             "1_99999999999999999999.parquet", "no_digits.parquet", None]
    df = spark.createDataFrame([(n,) for n in names], "f string")
    got = [r.x for r in df.select(exprs.snapshot_ms("f").alias("x")).collect()]
    assert got == [1773706027926, None, None, None, None]


def test_coin_names_from_order_book_files(spark):
    df = spark.createDataFrame([("PURR%2FUSDC.parquet",), ("A+B.parquet",), ("@107.parquet",)], "f string")
    rows = df.select(exprs.coin_from_file("f").alias("stem")).select(
        "stem", exprs.decode_coin("stem").alias("symbol")).collect()
    assert [(r.stem, r.symbol) for r in rows] == [("PURR%2FUSDC", "PURR/USDC"), ("A+B", "A+B"),
                                                  ("@107", "@107")]


def test_week_start_and_weeks_between(spark):
    sunday, monday = dt.date(2024, 1, 7), dt.date(2024, 1, 8)
    assert _one(spark, exprs.week_start("d"), "d date", sunday) == dt.date(2024, 1, 1)
    assert _one(spark, exprs.week_start("d"), "d date", monday) == monday
    assert _one(spark, exprs.weeks_between("a", "b"), "a date, b date",
                dt.date(2024, 1, 1), dt.date(2024, 1, 22)) == 3


def test_time_buckets_are_epoch_aligned(spark):
    got = _one(spark, exprs.time_bucket("t", 3600), "t timestamp", ts("2024-01-01 10:59:59.999"))
    assert got == dt.datetime(2024, 1, 1, 10, 0)
    got = _one(spark, exprs.time_bucket("t", 7 * 86400), "t timestamp", ts("2024-01-03 00:00:00"))
    assert got == dt.datetime(2023, 12, 28)


def test_utc_date_and_midnight(spark):
    assert _one(spark, exprs.utc_date("t"), "t timestamp", ts("2024-01-01 23:59:59.999")) == dt.date(2024, 1, 1)
    assert _one(spark, exprs.utc_midnight("d"), "d date", dt.date(2024, 1, 2)) == dt.datetime(2024, 1, 2)


def test_safe_ratio_and_tiers(spark):
    assert _one(spark, exprs.safe_ratio("a", "b"), "a long, b long", 1, 0) is None
    label = exprs.tier(F.col("v"), [(F.col("v") > 0, "up"), (F.col("v") < 0, "down")], "flat")
    assert _one(spark, label, "v double", None) == "flat"
    assert _one(spark, label, "v double", -1.0) == "down"


def test_levels_on_empty_and_unordered_sides(spark):
    schema = "l array<struct<px:string,sz:string,n:bigint>>"
    empty, one = [], [{"px": "10", "sz": "2", "n": 1}]
    assert _one(spark, exprs.sum_levels("l"), schema, empty) is None
    assert _one(spark, exprs.sum_levels("l"), schema, one) == 20.0
    assert _one(spark, exprs.best_price("l"), schema, empty) is None
    unordered = [{"px": "10", "sz": "1", "n": 1}, {"px": "10", "sz": "1", "n": 1}]
    assert _one(spark, exprs.strictly_monotone("l", descending=True), schema, unordered) is False
    assert _one(spark, exprs.strictly_monotone("l", descending=True), schema, empty) is True
