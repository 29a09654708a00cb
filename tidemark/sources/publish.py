"""Publishes tables as the lake's folders, so that its readers find each dataset under its path.

A row goes unchanged into every folder that it belongs to, with ``file_name`` as a column, so
:func:`tidemark.sources.lake.read_table` reads any of them in the table's form.  A folder is filled from the next
larger one that holds its rows, so the source is read once for each dataset's largest folders
and subsets read only their own venue.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.fills import SUBSETS
from tidemark.sources.layout import lake_path
from tidemark.sources.tables import write_table

#: The rule of each folder of a venue's perp fills.
VENUE_FILLS = {"liquidations": "liquidations", "adl": "adl", "builder_fills": "builder", "twap_fills": "twap"}
#: Jobs that write at the same time.
WRITERS = 8


@dataclass(frozen=True, eq=False)
class Folder:
    """The rows of ``parent`` (or of the table) that meet ``rule``; ``dex`` is set for a venue's folder."""

    path: str
    rule: Column
    parent: Folder | None = None
    dex: str | None = None

    def all_rules(self) -> Column:
        return self.rule if self.parent is None else self.parent.all_rules() & self.rule


def venue(dataset: str) -> Column:
    """The venue of a row.  A position's is named in its market, up to the colon."""
    if dataset != "perp_positions":
        return F.col("dex")
    return F.when(F.contains("market", F.lit(":")), F.substring_index("market", ":", 1)).otherwise("core")


def folders(dataset: str, venues: list[str]) -> Iterator[Folder]:
    """Every folder that a dataset may fill, each after its parent."""
    everything = F.lit(True)

    def path(dex: str | None = None, subset: str = "all") -> str:
        return lake_path("", dataset, dex, subset).lstrip("/")

    whole = None if dataset == "order_books" else Folder(path(), everything)
    if whole:
        yield whole
    if dataset == "fills":
        spot = Folder(path(subset="spot"), SUBSETS["spot"](), whole)
        yield from (spot, Folder(path(subset="spot_builder_fills"), SUBSETS["builder"](), spot))
    if dataset in ("spot_balances", "account_values"):
        return
    for dex in venues:
        own = venue(dataset) == dex
        rule = own & (F.col("asset_class") == "perp") if dataset == "fills" else own
        venue_folder = Folder(path(dex), rule, whole, dex)
        yield venue_folder
        if dataset == "fills":
            for name, subset in VENUE_FILLS.items():
                yield Folder(path(dex, name), SUBSETS[subset](), venue_folder, dex)


def publish(df: DataFrame, dataset: str, target: str) -> list[tuple[str, dt.date, int]]:
    """Write a table's folders under ``target``; returns (path, date, rows) for each day folder.

    Rows are counted first, so folders without rows are never written.  The counts have one row
    per day.  Publishing again replaces each folder by the same rows.
    """
    by_venue = dataset not in ("spot_balances", "account_values")
    venues = sorted(row[0] for row in df.select(venue(dataset)).distinct().collect() if row[0]) if by_venue else []
    known = list(folders(dataset, venues))
    counted = df.groupBy("date").agg(*[F.count_if(folder.all_rules()) for folder in known]).collect()
    counts = [(folder.path, row[0], rows) for row in counted for folder, rows in zip(known, row[1:]) if rows]
    filled = {path for path, _, _ in counts}

    def write(folder: Folder) -> None:
        source = df if folder.parent is None else df.sparkSession.read.schema(df.schema).parquet(
            f"{target}/{folder.parent.path}").select(df.columns)
        # In this order, readers of one venue skip most row groups.
        order = next(name for name in ("dex", "market", "user") if name in df.columns)
        rows = source.where(folder.rule).hint("rebalance", "date").sortWithinPartitions("date", order)
        write_table(rows, f"{target}/{folder.path}", ["date"])

    with ThreadPoolExecutor(WRITERS) as writers:
        waiting, written = [folder for folder in known if folder.path in filled], {None}
        while waiting:
            ready = [folder for folder in waiting if (folder.parent and folder.parent.path) in written]
            list(writers.map(write, ready))
            written |= {folder.path for folder in ready}
            waiting = [folder for folder in waiting if folder.path not in written]
    return counts


def publish_lake(tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Publish tables by dataset name; returns (``path``, ``date``, ``row_count``) of all day folders."""
    counts = [row for dataset, df in tables.items() for row in publish(df, dataset, target)]
    return next(iter(tables.values())).sparkSession.createDataFrame(counts, "path string, date date, row_count long")
