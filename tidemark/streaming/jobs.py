"""Structured Streaming jobs over the lake's file streams.

Each job reads a dataset folder as a file stream with its declared schema,
keeps its progress (and any aggregation state) in a checkpoint folder, and
writes to a table:

- staged fills: each micro-batch is staged once into a log of batches, and
  the keys it holds are upserted from there, so late and re-delivered rows
  are kept however the stream is cut, and a replayed batch changes nothing;
- trader daily: a stateful aggregation in update mode whose changed rows
  are upserted into the trader_daily table;
- 1-minute candles: each batch's partial bars go to such a log, and the
  bars they belong to are merged anew and replaced, however late they come;
- top of book: a stateless projection appended through the exactly-once
  file sink.

The source is a dataset folder or a streaming DataFrame (for example one
from :func:`tidemark.sources.layout.read_raw_stream`).  With
``available_now`` the job processes what is there and stops; run it again
with the same checkpoint to continue where it left off.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.functions.exprs import utc_date
from tidemark.operators.keys import common_keys, split_by_keys
from tidemark.operators.orderbook import top_of_book
from tidemark.operators.staging import stage_fills, venue_perp_fills
from tidemark.operators.traders import DAILY_KEYS
from tidemark.session import ensure_checkpoint_dir
from tidemark.sources.lake import read_stream
from tidemark.sources.tables import list_folders, remove_folder, rows_with_keys, upsert

STAGED_KEYS = ("trade_id", "trader")

Source = str | DataFrame


def _stream(spark: SparkSession, source: Source, dataset: str,
            files_per_batch: int | None) -> DataFrame:
    """A folder read as a file stream, or a streaming DataFrame passed as it is."""
    if isinstance(source, DataFrame):
        return source
    return read_stream(spark, source, dataset, files_per_batch)


def _run(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "1 minute").start()


#: So many log folders of the same size are merged into one.
MERGED_FOLDERS = 10


class BatchLog:
    """All batches of a stream, in folders beside its checkpoint.

    ``batch=7`` holds one batch and ``batches=0-9`` ten of them, sorted by key.  A folder counts
    if it is complete and no larger one covers it, so a merge that breaks off changes nothing.
    However long the stream runs, few folders count: ten of each size at most.
    """

    def __init__(self, checkpoint: str, keys: Sequence[str]) -> None:
        self.path, self.keys = checkpoint.rstrip("/") + "-batches", list(keys)
        self.written: set[str] = set()  # in this run, which alone may delete them

    def folders(self, spark: SparkSession) -> list[tuple[int, int, str]]:
        """(first batch, last batch, path) of the folders that count, in order."""
        found = []
        for path in list_folders(spark, self.path):
            numbers = path.rsplit("/", 1)[-1].partition("=")[2].split("-")
            found.append((int(numbers[0]), int(numbers[-1]), path))
        counted: list[tuple[int, int, str]] = []
        for folder in sorted(found, key=lambda f: (f[0], -f[1])):
            if not counted or folder[1] > counted[-1][1]:
                counted.append(folder)
        return counted

    def merge(self, spark: SparkSession, schema: StructType, before: int) -> None:
        """Merge the newest folders of batches ``before`` this one, as long as ten are of one size."""
        while True:
            last = [f for f in self.folders(spark) if f[1] < before][-MERGED_FOLDERS:]
            if len(last) < MERGED_FOLDERS or len({end - start for start, end, _ in last}) > 1:
                return
            merged = f"{self.path}/batches={last[0][0]}-{last[-1][1]}"
            rows = spark.read.schema(schema).parquet(*[path for *_, path in last])
            rows.repartitionByRange(*self.keys).sortWithinPartitions(*self.keys).write.mode("overwrite").parquet(merged)
            self.written.add(merged)
            for *_, path in last:
                if path in self.written:
                    remove_folder(spark, path)
                    self.written.discard(path)

    def with_earlier(self, batch: DataFrame, epoch_id: int) -> DataFrame:
        """Keep a batch, which is evaluated once, and return all rows kept so far that have its keys.

        A replayed batch replaces its own folder.  The range of the first key lets Parquet
        statistics skip most of what is kept, and only rows with a key of the batch are shuffled whole.
        """
        spark, own = batch.sparkSession, f"{self.path}/batch={epoch_id}"
        batch.write.mode("overwrite").parquet(own)
        self.written.add(own)
        self.merge(spark, batch.schema, epoch_id)
        new = spark.read.schema(batch.schema).parquet(own)
        low, high = new.agg(F.min(self.keys[0]), F.max(self.keys[0])).first()
        if low is None:
            return new
        new = rows_with_keys(new, self.keys)
        before = [path for *_, path in self.folders(spark) if path != own]
        if not before:
            return new
        kept = spark.read.schema(batch.schema).parquet(*before).where(
            F.col(self.keys[0]).between(F.lit(low), F.lit(high)))
        common = common_keys(kept, new, self.keys)
        again, named = (split_by_keys(rows, common, self.keys)[0] for rows in (kept, new))
        return new.unionByName(again.join(named.select(*self.keys).distinct(), self.keys, "left_semi"))


def stream_staged_fills(spark: SparkSession, source: Source, target: str, checkpoint: str,
                        dex: str = "core", files_per_batch: int | None = None,
                        available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Stage new fill files of one venue and upsert each micro-batch into ``target``.

    A key keeps the rows of its latest day folder, repeats included, whatever
    files come together in a batch: what upserting whole folders one by one in
    date order would leave.
    """
    staged = stage_fills(venue_perp_fills(_stream(spark, source, "fills", files_per_batch), dex))

    log = BatchLog(checkpoint, STAGED_KEYS)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        rows = log.with_earlier(batch, epoch_id)
        upsert(batch.sparkSession, target, rows, STAGED_KEYS, "partition_date",
               last_partition_per_key=True)

    writer = staged.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, processing_time)


def daily_aggregates(staged: DataFrame) -> DataFrame:
    """Streaming-safe per (trade_date, trader, base_symbol) aggregates of staged fills."""
    return staged.groupBy(*DAILY_KEYS).agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("volume_usd").alias("volume_usd"),
        F.sum("realized_pnl").alias("realized_pnl"),
        F.sum("fee").alias("fees_paid"),
        F.count_if(F.col("is_liquidation")).alias("liquidations"),
        F.count_if(F.col("side") == "buy").alias("buys"),
        F.count_if(F.col("side") == "sell").alias("sells"),
        F.count_if(F.col("crossed")).alias("taker_fills"),
        F.count_if(~F.col("crossed")).alias("maker_fills"))


def stream_trader_daily(spark: SparkSession, source: Source, target: str, checkpoint: str,
                        dex: str = "core", files_per_batch: int | None = None,
                        available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Keep the trader_daily table current from a fills stream.

    The running totals live in the checkpoint's state store; every batch
    upserts the rows whose totals changed, so a replayed batch rewrites the
    same values and nothing is counted twice.  Every day stays open to late
    rows.
    """
    staged = stage_fills(venue_perp_fills(_stream(spark, source, "fills", files_per_batch), dex))
    totals = daily_aggregates(staged)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.withColumn("avg_trade_size_usd",
                                F.col("volume_usd") / F.col("trade_count")).select(
            "trade_date", "trader", "base_symbol", "trade_count", "volume_usd", "realized_pnl",
            "fees_paid", "liquidations", "buys", "sells", "avg_trade_size_usd", "taker_fills",
            "maker_fills")
        ensure_checkpoint_dir(batch.sparkSession)
        upsert(batch.sparkSession, target, rows.checkpoint(), DAILY_KEYS, "trade_date")

    writer = (totals.writeStream.outputMode("update").foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now, processing_time)


BAR_KEYS = ("bucket_start", "dex", "coin")


def partial_bars(candles: DataFrame) -> DataFrame:
    """What some candles say of their 1-minute bars, with the times of the first and last one."""
    return candles.groupBy(F.date_trunc("minute", "timestamp").alias("bucket_start"), "dex", "coin").agg(
        F.min(F.struct(F.col("timestamp").alias("at"), F.col("open").alias("price"))).alias("first"),
        F.max(F.struct(F.col("timestamp").alias("at"), (-F.col("close")).alias("price"))).alias("last"),
        F.max("high").alias("high"), F.min("low").alias("low"), F.sum("volume").alias("volume"),
        F.sum("volume_quote").alias("volume_quote"), F.sum("trade_count").alias("trade_count"))


def merged_bars(partial: DataFrame) -> DataFrame:
    """One finished bar per key from any number of partial ones."""
    def as_before(name: str, value: Column) -> Column:
        return value.cast(partial.schema[name].dataType).alias(name)

    price = partial.schema["high"].dataType
    return partial.groupBy(*BAR_KEYS).agg(
        F.min("first")["price"].cast(price).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        (-F.max("last")["price"]).cast(price).alias("close"),
        *[as_before(name, F.sum(name)) for name in ("volume", "volume_quote", "trade_count")])


def stream_candles_1m(spark: SparkSession, source: Source, target: str, checkpoint: str,
                      files_per_batch: int | None = None, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Keep one row per 1-minute bar of a candle stream in ``target``, stored by ``bar_date``.

    A candle counts however late it comes: its bar is worked out again from
    all partial bars of its key and replaces the stored one.
    """
    candles = _stream(spark, source, "candles", files_per_batch)

    log = BatchLog(checkpoint, BAR_KEYS)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        partial = log.with_earlier(partial_bars(batch), epoch_id)
        bars = merged_bars(partial).withColumn("bar_date", utc_date(F.col("bucket_start")))
        ensure_checkpoint_dir(batch.sparkSession)
        upsert(batch.sparkSession, target, bars.checkpoint(), (*BAR_KEYS, "bar_date"), "bar_date")

    writer = candles.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, processing_time)


def stream_top_of_book(spark: SparkSession, source: Source, target: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Append best bid, best ask, spread and mid of every new snapshot to ``target``."""
    out = top_of_book(_stream(spark, source, "order_books", files_per_batch))
    writer = (out.writeStream.outputMode("append").format("parquet")
              .option("path", target).option("checkpointLocation", checkpoint))
    return _run(writer, available_now, processing_time)
