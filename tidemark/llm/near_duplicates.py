"""Groups near-duplicate texts by SimHash fingerprints a few bits apart.

A fingerprint is cut into so few segments that, within the radius, one of them differs by
at most one bit.  Each distinct fingerprint is indexed under its segments and under every
segment with one bit left out.  Fingerprints that meet in an index entry are compared in
full, and linked texts form groups through connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import read_table, text_of
from tidemark.llm.components import connected_components
from tidemark.session import ensure_checkpoint_dir

BITS = 64
SEED = 42


def simhash(text: str, shingle_words: int) -> int:
    """The fingerprint of a text's word shingles as an unsigned number; 0 without words.

    Words end at ASCII white space and A-Z count as a-z.  A bit is set if it is set in over
    half of the shingles' XXH64 hashes.  A text shorter than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(len(words) - shingle_words + 1, 1)
    spans = zip(starts[:count].tolist(), ends[-count:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, count)
    votes = np.zeros(BITS, np.int64)
    for part in range(0, count, 1 << 14):  # bounds the memory that very long texts take
        octets = hashes[part:part + (1 << 14)].astype(">u8").view(np.uint8)
        votes += np.unpackbits(octets).reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(votes * 2 > count).tobytes(), "big")


def _fingerprints(shingle_words: int):
    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.array([simhash(text, shingle_words) for text in texts], np.uint64)
            yield pd.Series(found.view(np.int64))

    return fingerprint


def near_pairs(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (``a``, ``b``) of the different values in ``fingerprint`` at most ``max_bits`` apart."""
    segments = (max_bits + 2) // 2
    edges = [BITS * i // segments for i in range(segments + 1)]
    masks = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(segments) for _ in range(edges[i], edges[i + 1])]
    signed = F.array(*[F.lit(m - (1 << BITS) if m >> (BITS - 1) else m) for m in masks])
    value = F.col("fingerprint")

    # Segments that are equal: one entry per segment, under the number of its first bit.
    whole = distinct.select("fingerprint", F.explode(F.array(*map(F.lit, edges[:-1]))).alias("bit"))
    whole = whole.withColumn("key", value.bitwiseAND(F.get(signed, F.col("bit"))))
    equal = whole.toDF("a", "bit", "key").join(whole.toDF("b", "bit", "key"), ["bit", "key"]).where("a < b")

    # Segments that differ in one bit: the side with a 0 there meets the side with a 1.
    bit = F.expr("shiftleft(1L, bit)")
    entries = distinct.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))).alias("bit"))
    entries = entries.select("fingerprint", "bit", (value.bitwiseAND(bit) != 0).alias("set"),
                             value.bitwiseAND(F.get(signed, F.col("bit"))).bitwiseAND(F.bitwise_not(bit)).alias("key"))
    zero, ones = entries.where("NOT set").drop("set"), entries.where("set").drop("set")
    differing = zero.toDF("a", "bit", "key").join(ones.toDF("b", "bit", "key"), ["bit", "key"])
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return equal.union(differing).where(near).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_groups(df: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(id, ``fingerprint``: a long, ``component_id``: the least id of the group), one row per input row.

    Texts are linked if their fingerprints differ in at most ``max_bits`` bits, and groups
    hold all texts that links connect.  Copies share one entry in the index.  Null and empty
    texts have fingerprint 0 and link like any other; a null id never names a group unless
    all ids of its fingerprint are null, and such rows have a null group.
    """
    ensure_checkpoint_dir(df.sparkSession)
    marked = df.select(F.col(id_column).alias("id"), _fingerprints(shingle_words)(
        text_of(text_column)).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("least_id")).checkpoint()
    groups = connected_components(near_pairs(distinct.select("fingerprint"), max_bits))
    joined = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left")
    named = joined.select("fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component"))
    ids = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    by_fingerprint = named.join(ids, "component").select("fingerprint", "component_id")
    return marked.join(by_fingerprint, "fingerprint", "left").select(
        F.col("id").alias(id_column), "fingerprint", "component_id")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint in hex and the least id among its near-duplicates."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")))
