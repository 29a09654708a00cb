"""Shows how text filters overlap: what each one removes, in every order in which they can run.

Five filters are audited.  Four look at one text alone; the last removes copies.  A document
is a copy if a document with a lesser id has the same text, which a left-semi join on hash,
text and id decides.  What each document fails becomes a set of bits, and only the number of
documents for each combination of bits is needed to work out all orders.
"""

from __future__ import annotations

from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tidemark.llm.columns import read_table, text_of
from tidemark.session import ensure_checkpoint_dir

#: A: few words, B: few different words, C: many capitals, D: marks of code or tables, E: copies.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
ORDERS = ["".join(order) for order in permutations(FILTERS)]
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 200, 50, 2
CAPITALS, MARKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
#: Up to so many hashes of repeated texts (8 bytes each) are sent to all executors.
BROADCAST_ROWS = 1_000_000


def failed_by_itself(text: str) -> int:
    """The filters A to D that a text fails, as bits.  Words end at ASCII white space."""
    octets = text.encode()
    words = octets.split()
    capitals = len(octets) - len(octets.translate(None, CAPITALS))
    failed = (len(words) < MIN_WORDS, 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
              100 * capitals > MAX_CAPITALS_PERCENT * len(text), len(octets.translate(None, MARKS)) < len(octets))
    return sum(bit << place for place, bit in enumerate(failed))


@F.pandas_udf(IntegerType())
def _failed_by_itself(texts: pd.Series) -> pd.Series:
    return pd.Series([failed_by_itself(text) for text in texts], dtype="int32")


def copies_of_earlier(texts: DataFrame, checked: DataFrame) -> DataFrame:
    """The rows of ``texts`` (``id``, ``hash``, ``text``, ...) whose text a row with a lesser id has too.

    ``checked`` holds at least the ids and hashes of the same rows.  Only texts whose hash
    occurs under several ids are moved.  The row with the least id stands for all lesser ones,
    so a text with very many copies meets one row.
    """
    repeated = checked.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where(
        "first < last").select("hash").checkpoint()
    if repeated.count() <= BROADCAST_ROWS:
        repeated = F.broadcast(repeated)
    candidates = texts.join(repeated, "hash", "left_semi")
    least = candidates.groupBy(F.col("hash").alias("least_hash"), F.col("text").alias("least_text")).agg(
        F.min("id").alias("least_id")).checkpoint()
    return candidates.join(least, F.expr("hash = least_hash AND text = least_text AND least_id < id"), "left_semi")


def failure_counts(df: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   part_column: str = "source") -> DataFrame:
    """(``part``, ``failed``: bits, ``docs``, ``good``, ``toxic``) for each combination that occurs.

    Every input row counts, repeated ones too.  Rows without an id are never copies.  A
    document is good (toxic) if any of its labels says so.
    """
    ensure_checkpoint_dir(df.sparkSession)
    texts = df.select(F.col(id_column).alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
                      text_of(text_column).alias("text")).withColumn("hash", F.xxhash64("text"))
    checked = texts.select("id", "part", "hash", _failed_by_itself("text").alias("failed")).checkpoint()
    copies = copies_of_earlier(texts, checked).select("id", "part", "hash", F.lit(COPY).alias("failed"))
    documents = checked.withColumn("docs", F.lit(1)).union(copies.withColumn("docs", F.lit(0))).groupBy(
        "id", "part", "hash").agg(F.bit_or("failed").alias("failed"), F.sum("docs").alias("docs"))
    known = labels.groupBy(F.col(id_column).alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))

    def labelled(name: str) -> Column:
        return F.sum(F.when(F.col(name), F.col("docs")).otherwise(0)).alias(name)

    return documents.join(known, "id", "left").groupBy("part", "failed").agg(
        F.sum("docs").alias("docs"), labelled("good"), labelled("toxic"))


def audit_orders(counts: DataFrame) -> DataFrame:
    """What every step of every order of the filters does to each part, from :func:`failure_counts`.

    ``kept`` documents are left after the step, which ``removed`` some; ``redundant`` ones
    fail its filter but went before, ``unique_fails`` fail no other one.  ``good_lost`` and
    ``toxic_lost`` are among the removed.  ``shapley`` adds up what the filter removes over all
    orders, which shares out the blame for documents that several filters would remove.
    """
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("sets"))
    steps = parts.withColumn("filter_order", F.explode(F.array(*map(F.lit, ORDERS)))).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    bits = F.transform(F.split("filter_order", ""), lambda letter: F.pow(
        F.lit(2), F.instr(F.lit(FILTERS), letter) - 1).cast("int"))
    steps = steps.withColumn("bits", bits).withColumn("own", F.get("bits", F.col("step") - 1)).withColumn(
        "earlier", F.aggregate(F.slice("bits", 1, F.col("step") - 1), F.lit(0), lambda a, b: a + b))

    def total(keep, value=lambda x: x["docs"]) -> Column:
        return F.aggregate(F.filter("sets", keep), F.lit(0).cast("long"), lambda a, x: a + value(x))

    def fails(x: Column, name: str) -> Column:
        return x["failed"].bitwiseAND(F.col(name)) != 0

    def removed(x: Column) -> Column:
        return fails(x, "own") & ~fails(x, "earlier")

    return steps.select(
        "part", "filter_order", "step",
        total(lambda x: ~fails(x, "own") & ~fails(x, "earlier")).alias("kept"),
        total(removed).alias("removed"),
        total(lambda x: fails(x, "own") & fails(x, "earlier")).alias("redundant"),
        total(lambda x: x["failed"] == F.col("own")).alias("unique_fails"),
        total(removed, lambda x: x["good"]).alias("good_lost"),
        total(removed, lambda x: x["toxic"]).alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in an equal share of the orders.
        total(lambda x: fails(x, "own"), lambda x: x["docs"] * (
            F.lit(len(ORDERS)) / F.bit_count(x["failed"])).cast("long")).alias("shapley"))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """All orders of the filters over the documents of each source."""
    return audit_orders(failure_counts(read_table(spark, root, "documents"), read_table(spark, root, "labels")))
