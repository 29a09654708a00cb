"""A layout of the fills in which both a trader's and a market's history lie in few folders.

Two cells form a grid of folders: one from the trader's address, one from the place of market
and time in the table.  So a lookup by either leaves most folders unread.  Inside a folder rows
are sorted by trader, and a Bloom filter lets a lookup skip what doesn't hold an address.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import write_table

#: Cells a side; the grid has the square of this number.
CELLS = 8
GRID = ["trader_cell", "market_cell"]


def _trader_cell(address: Column) -> Column:
    return F.pmod(F.xxhash64(address), F.lit(CELLS)).cast("int")


def market_spans(fills: DataFrame) -> DataFrame:
    """Per market the share of all rows before it, its own share, and its first and last time.

    One row per market, few enough to be sent to every task.
    """
    markets = fills.groupBy("dex", "coin").agg(
        F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    all_rows = Window.partitionBy(F.lit(0))
    before = F.sum("rows").over(all_rows.orderBy("dex", "coin")) - F.col("rows")
    total = F.sum("rows").over(all_rows)
    return markets.select("dex", "coin", (before / total).alias("before"), (F.col("rows") / total).alias("share"),
                          "first", "last")


def _market_cell(time: Column) -> Column:
    """The cell of a time in a market of :func:`market_spans`; a busy market stretches over several."""
    first, last = F.unix_micros("first"), F.unix_micros("last")
    passed = F.least(F.greatest((F.unix_micros(time) - first) / F.greatest(last - first, F.lit(1)), F.lit(0)), F.lit(1))
    return F.least(F.floor((F.col("before") + F.col("share") * passed) * CELLS), F.lit(CELLS - 1)).cast("int")


def store_clustered(spark: SparkSession, fills: DataFrame, path: str) -> None:
    """Write all rows of ``fills`` in the layout, and beside them the table that places markets."""
    write_table(market_spans(fills), f"{path}/markets")
    spans = spark.read.parquet(f"{path}/markets")
    placed = fills.join(F.broadcast(spans), ["dex", "coin"]).select(
        *fills.columns, _trader_cell(F.col("address")).alias(GRID[0]), _market_cell(F.col("timestamp")).alias(GRID[1]))
    # Large cells are split over several tasks, so no file grows without bound.
    dealt = placed.hint("rebalance", *GRID).sortWithinPartitions(*GRID, "address", "dex", "coin", "timestamp")
    (dealt.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("parquet.bloom.filter.enabled#address", "true").partitionBy(*GRID).parquet(f"{path}/fills"))


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/fills")


def fills_of_trader(spark: SparkSession, path: str, trader: str) -> DataFrame:
    """All fills of one address, compared exactly, from its row of the grid."""
    found = read_clustered(spark, path).where((F.col("address") == trader) & (F.col(GRID[0]) == _trader_cell(F.lit(trader))))
    return found.drop(*GRID)


def fills_of_market(spark: SparkSession, path: str, dex: str, coin: str, start: dt.datetime,
                    end: dt.datetime) -> DataFrame:
    """All fills of one market from ``start`` to before ``end``, from the cells that can hold them."""
    market = (F.col("dex") == dex) & (F.col("coin") == coin)
    cells = spark.read.parquet(f"{path}/markets").where(market).select(
        *[_market_cell(F.lit(time).cast("timestamp")) for time in (start, end)]).first() or (0, -1)
    time = (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end))
    return read_clustered(spark, path).where(F.col(GRID[1]).between(*cells) & market & time).drop(*GRID)
