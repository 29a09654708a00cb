"""Physical plans: partition pruning, nested-field pruning and no Python in the hot path."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.operators import orderbook
from tidemark.operators import traders as trader_ops
from tidemark.plans.common import staged
from tidemark.plans import dashboard, fills, markets, positions
from tidemark.sources.lake import read_lake, scan_partitioned
from tidemark.sources.tables import write_table


def plan(df) -> str:
    """The text that ``df.explain("formatted")`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_day_filter_prunes_partition_folders(spark, sf001, scratch):
    lake = f"{scratch}/fills"
    write_table(read_lake(spark, sf001, "fills"), lake, ["date"])
    df = scan_partitioned(spark, lake, "fills", dt.date(2026, 8, 10), dt.date(2026, 8, 12))
    text = plan(df)
    assert "PartitionFilters: [isnotnull(date" in text and "2026-08-10" in text
    assert df.select("date").distinct().count() == 3


def test_top_of_book_reads_only_best_prices(spark, sf001):
    text = plan(orderbook.top_of_book(read_lake(spark, sf001, "order_books")))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "bids:array<struct<px:string>>" in schema and "sz" not in schema


def test_depth_skips_the_order_count(spark, sf001):
    text = plan(orderbook.depth_within(read_lake(spark, sf001, "order_books")))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "px:string,sz:string" in schema and ",n:" not in schema


def test_filters_reach_the_scan(spark, sf001):
    text = plan(fills.fills_for_coin(spark, sf001))
    assert "PushedFilters: [IsNotNull(date), IsNotNull(coin), EqualTo(date," in text


@pytest.mark.parametrize("job", [
                                 markets.resample_candles_1m, markets.depth_by_coin_daily,
                                 positions.open_interest, dashboard.kpi_comparison,
                                 fills.volume_by_market])
def test_no_python_functions_in_plans(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "PythonUDF" not in text


def test_staged_window_is_a_literal_partition_bound(spark, sf001):
    text = plan(trader_ops.trader_daily(staged(spark, sf001)))
    assert "GreaterThanOrEqual(date," in text
