"""Packs tokenized documents into training sequences of a fixed length, with little left empty.

What can be combined depends only on how many pieces there are of each length.  So the
plan is made from that table, which is no longer than a sequence, and pieces are then
numbered within their lengths and take their places in parallel.  Planning goes from the
longest pieces down: a gap is filled exactly by one, two or three other lengths as long as
they are available, and what is left is packed best-fit.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.chunks import ChunkedEncoder
from tidemark.llm.columns import read_table, text_of
from tidemark.llm.token_counts import PRE_TOKEN, byte_characters
from tidemark.session import ensure_checkpoint_dir


class ExactFills:
    """Finds one, two or three available lengths that add up to a gap."""

    def __init__(self, available: np.ndarray) -> None:
        self.available = available
        #: For each sum, the longer length of a pair that makes it; 0: none.
        self.pairs = np.zeros(len(available), np.int64)
        for total in range(2, len(available)):
            self.pairs[total] = self.find_pair(total)

    def find_pair(self, total: int) -> int:
        longer = np.arange((total + 1) // 2, total)
        fits = (self.available[longer] > 0) & (self.available[total - longer] > 0)
        if total % 2 == 0:
            fits[0] &= self.available[total // 2] > 1
        return int(longer[fits][-1]) if fits.any() else 0

    def enough(self, lengths: tuple[int, ...]) -> bool:
        return all(self.available[length] >= n for length, n in Counter(lengths).items())

    def pair(self, total: int) -> tuple[int, ...]:
        """A pair from the index; an entry whose lengths have run out is looked up anew."""
        if (longer := self.pairs[total]) and not self.enough((longer, total - longer)):
            longer = self.pairs[total] = self.find_pair(total)
        return (int(longer), int(total - longer)) if longer else ()

    def fill(self, gap: int) -> tuple[int, ...]:
        if self.available[gap]:
            return (gap,)
        if found := self.pair(gap):
            return found
        lengths = np.flatnonzero(self.available[:gap])[::-1]
        for length in lengths[self.pairs[gap - lengths] > 0].tolist():
            if (rest := self.pair(gap - length)) and self.enough((length, *rest)):
                return (length, *rest)
        return ()


def plan(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths, number of such sequences) that use up ``counts`` of each length."""
    available = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        available[length] = n
    fills, planned, left = ExactFills(available), [], {}
    for length in range(capacity, 0, -1):
        while available[length]:
            available[length] -= 1
            others = fills.fill(capacity - length) if length < capacity else ()
            available[length] += 1
            if length < capacity and not others:
                left[length] = int(available[length])
                available[length] = 0
                break
            lengths = (length, *others)
            times = min(int(available[one]) // n for one, n in Counter(lengths).items())
            for one in lengths:
                available[one] -= times
            planned.append((lengths, times))

    open_by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length, n in left.items():  # from the longest down
        while n:
            gap = min((g for g, group in open_by_gap.items() if group and g >= length), default=None)
            if gap is None:
                each = min(capacity // length, n)
                open_by_gap[capacity - each * length].append(((length,) * each, n // each))
                n %= each
                continue
            lengths, times = open_by_gap[gap].pop()
            used = min(times, n)
            if times > used:
                open_by_gap[gap].append((lengths, times - used))
            open_by_gap[gap - length].append(((*lengths, length), used))
            n -= used
    return planned + [entry for group in open_by_gap.values() for entry in group]


def places(planned: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """Where the pieces of each length go: the ``rank``-th and those after it, one per sequence."""
    used: Counter[int] = Counter()
    rows, sequence = [], 0
    for lengths, times in planned:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "sequence_id", "offset"])


#: Set between strings that are encoded in one call.
BREAK = "<|break|>"


@lru_cache(maxsize=2)
def _encoder(path: str) -> ChunkedEncoder:
    """Token ids, as little-endian bytes, by a byte-level BPE ``tokenizer.json``.

    The vocabulary runs in tiktoken, which makes the same ids of it in a fraction of the time.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    octets = {character: byte for byte, character in enumerate(byte_characters())}
    specials = {token["content"]: token["id"] for token in stored.get("added_tokens", [])}
    vocabulary = stored["model"]["vocab"]
    ranks = {bytes(octets[c] for c in text): i for text, i in vocabulary.items() if text not in specials}
    stop = max([*vocabulary.values(), *specials.values()]) + 1
    encoding = tiktoken.Encoding("corpus", pat_str=PRE_TOKEN.pattern, mergeable_ranks=ranks,
                                 special_tokens=specials | {BREAK: stop})

    def encode_one(text: str) -> bytes:
        ids = encoding.encode_to_numpy(text, allowed_special=set(specials), disallowed_special=())
        return ids.astype("<u4").tobytes()

    def encode(texts: list[str]) -> list[bytes]:
        joined = BREAK.join(texts)
        if not texts or joined.count(BREAK) != len(texts) - 1:
            return [encode_one(text) for text in texts]
        ids = encoding.encode_to_numpy(joined, allowed_special="all").astype("<u4")
        breaks = np.flatnonzero(ids == stop)
        stored, size = ids.tobytes(), ids.itemsize
        starts, ends = [0, *((breaks + 1) * size).tolist()], [*(breaks * size).tolist(), len(stored)]
        return [stored[start:end] for start, end in zip(starts, ends)]

    return ChunkedEncoder(encode, b"".join, list(specials))


def cut(df: DataFrame, tokenizer: str, capacity: int, separator: int,
        id_column: str, text_column: str) -> DataFrame:
    """The pieces of every document, with their rank among the task's pieces of that length."""
    names = ["piece", "start", "length", "ids_crc32", "rank"]

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = _encoder(tokenizer), np.array([separator], "<u4").tobytes()
        seen: Counter[int] = Counter()
        task = TaskContext.get().partitionId()
        for batch in batches:
            rows, owners = [], []
            for owner, ids in enumerate(encoder(batch["text"].tolist())):
                ids += end
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    length = (total - start - 1) % capacity + 1
                    crc = zlib.crc32(ids[4 * start:4 * (start + length)])
                    rows.append((piece, start, length, crc, seen[length]))
                    owners.append(owner)
                    seen[length] += 1
                    start, piece = start + length, piece + 1
            found = pd.DataFrame(rows, columns=names)
            found.insert(0, "id", batch["id"].array[owners])
            found["task"] = task
            yield found

    kind = df.schema[id_column].dataType.simpleString()
    return df.select(F.col(id_column).alias("id"), text_of(text_column).alias("text")).mapInPandas(
        pieces, f"id {kind}, {', '.join(f'{name} long' for name in names)}, task int")


def pack(df: DataFrame, tokenizer: str, capacity: int = 2048, separator: int = 0,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents as pieces in sequences of at most ``capacity`` tokens.

    A document is its tokens and the ``separator``; a null or empty text is the separator
    alone.  Only documents longer than a sequence are cut, all pieces but the first being
    full.  Returns (id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``,
    ``offset``), one row per piece.  Repeated rows are packed each.
    """
    ensure_checkpoint_dir(df.sparkSession)
    pieces = cut(df, tokenizer, capacity, separator, id_column, text_column).checkpoint()
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n")).checkpoint()
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = places(plan(counts, capacity)).sort_values(["length", "rank"], ignore_index=True)
    keys = (table["length"].to_numpy(np.int64) << 48) + table["rank"].to_numpy(np.int64)
    sequences, offsets = table["sequence_id"].to_numpy(np.int64), table["offset"].to_numpy(np.int64)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        wanted = (length.to_numpy(np.int64) << 48) + rank.to_numpy(np.int64)
        found = np.searchsorted(keys, wanted, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[found] + wanted - keys[found], "offset": offsets[found]})

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(starts, ["length", "task"]).withColumn(
        "place", place("length", F.col("earlier") + F.col("rank")))
    return ranked.select(F.col("id").alias(id_column), F.col("piece").cast("int").alias("piece"), "start",
                         "length", "ids_crc32", "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """The corpus packed into sequences of 2048 tokens; byte_bpe_50k.json in TOKENIZER_DIR by default."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(read_table(spark, root, "documents"), path)
