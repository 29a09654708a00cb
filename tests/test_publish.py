"""Published folders hold the tables' rows, unchanged, and nothing else."""

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

from builders import fill, frame
from tidemark.sources.lake import read_table
from tidemark.sources.publish import publish_lake


def _stored(spark, folder, dataset):
    return Counter(map(tuple, read_table(spark, folder, dataset).collect()))


def test_every_row_lies_in_all_its_folders(spark, scratch):
    fills = [fill(1, "2024-01-01 10:00:00", "AAA", 1, 1, "a", "buy", 0, 0, True),
             fill(1, "2024-01-01 10:00:00", "AAA", 1, 1, "a", "buy", 0, 0, True),
             fill(2, "2024-01-02 10:00:00", "kilo:BBB", 1, 1, "a", "buy", 0, 0, True, liquidated=True, dex="kilo",
                  twap_id=Decimal(5)),
             fill(3, "2024-01-03 10:00:00", "AAA/USDX", 1, 1, "a", "buy", 0, 0, True, asset_class="spot", builder="x")]
    positions = [{"user": "a", "market": market, "size": 1.0, "notional": 1.0, "file_name": f"7_{n}.parquet",
                  "date": dt.date(2024, 1, 1)} for n, market in enumerate(["AAA", "kilo:BBB"])]
    tables = {"fills": frame(spark, "fills", fills), "perp_positions": frame(spark, "perp_positions", positions),
              "candles": frame(spark, "candles", [])}
    expected = {
        ("global/fills/raw", 1): 2, ("global/fills/raw", 2): 1, ("global/fills/raw", 3): 1,
        ("global/fills/spot/all", 3): 1, ("global/fills/spot/builder_fills", 3): 1,
        ("by_dex/core/fills/perp/all", 1): 2, ("by_dex/kilo/fills/perp/all", 2): 1,
        ("by_dex/kilo/fills/perp/liquidations", 2): 1, ("by_dex/kilo/fills/perp/twap_fills", 2): 1,
        ("global/snapshots/perp/all", 1): 2, ("by_dex/core/snapshots/perp", 1): 1, ("by_dex/kilo/snapshots/perp", 1): 1}
    target = f"{scratch}/lake"
    for _ in range(2):  # publishing again changes nothing
        found = publish_lake(tables, target).collect()
        assert {(r.path, r.date.day): r.row_count for r in found} == expected
        days = {os.path.relpath(day, target) for day in glob.glob(f"{target}/**/date=*", recursive=True)}
        assert days == {f"{path}/date=2024-01-{day:02}" for path, day in expected}
        assert _stored(spark, f"{target}/global/fills/raw", "fills") == Counter(map(tuple, tables["fills"].collect()))
        [kilo] = read_table(spark, f"{target}/by_dex/kilo/snapshots/perp", "perp_positions").collect()
        assert (kilo.market, kilo.file_name) == ("kilo:BBB", "7_1.parquet")
