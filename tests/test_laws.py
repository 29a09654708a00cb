"""Exhaustive and whole-table laws of the percentile formula and the incremental loads."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import assert_same_rows
from tidemark.operators.staging import stage_fills, venue_perp_fills
from tidemark.operators.traders import ntile_bucket
from tidemark.sources.lake import read_lake
from tidemark.sources.tables import replay_loads


def _ntile(rank0: int, rows: int, buckets: int) -> int:
    """NTILE by its definition: hand out rows in order, larger buckets first."""
    base, extra = divmod(rows, buckets)
    bucket, start = 1, 0
    while True:
        size = base + (1 if bucket <= extra else 0)
        if rank0 < start + size:
            return bucket
        start += size
        bucket += 1


def test_ntile_formula_for_every_size_up_to_300(spark):
    pairs = [(n, r) for n in range(1, 301) for r in range(n)]
    df = spark.createDataFrame(pairs, "rows long, rank0 long")
    got = {(r.rows, r.rank0): r.b for r in df.select(
        "rows", "rank0", ntile_bucket(F.col("rank0"), F.col("rows"), 100).alias("b")).collect()}
    assert all(got[(n, r)] == _ntile(r, n, 100) for n, r in pairs)


def test_lookback_covering_every_redelivery_equals_staging_everything(spark, data_dir):
    for name in ("sf0.01", "odd"):
        staged = stage_fills(venue_perp_fills(read_lake(spark, f"{data_dir}/{name}", "fills")))
        assert_same_rows(replay_loads(staged, lookback_days=60).collect(), staged.collect())
