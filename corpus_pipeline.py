"""Turns a corpus of documents into training sequences, stage by stage.

Low-quality documents go first, then lines that many documents share, near-duplicates and
documents that repeat benchmark items; the rest is packed into sequences.  Every stage takes
the documents that its predecessor kept and, except for the last, returns their columns.
Ids may be missing or shared by unlike documents: rows are told apart by id and text together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import read_table, text_of
from tidemark.llm.decontamination import benchmark_overlaps
from tidemark.llm.line_dedup import drop_common_lines
from tidemark.llm.near_duplicates import near_duplicate_groups
from tidemark.llm.packing import pack
from tidemark.llm.quality import fit, is_held_out, quality_scores
from tidemark.session import fresh_dir
from tidemark.sources.tables import remove_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labels of ``root``, accepts."""
    model = fit(docs, read_table(spark, root, "labels").where(~is_held_out()))
    scored = quality_scores(docs.select(F.struct("*").alias("document"), "text"), model)
    return scored.where("predicted = 1").select("document.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents without lines that ten or more of them share; some texts may end up empty."""
    kept = drop_common_lines(docs, carry=docs.columns)
    changed = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return kept.select(*[changed.get(name, F.col("carried")[name]).alias(name) for name in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the least id, if any has one."""
    text_hash = F.xxhash64(text_of("text"))
    keyed = docs.select(F.struct("*").alias("document"), "text",
                        F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", text_hash.alias("hash")).alias("key"))
    groups = near_duplicate_groups(keyed, "key", shingle_words=3, max_bits=3)
    first = groups.where("key = component_id").select("key")
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that repeat no item of the benchmark of ``root``."""
    keyed = docs.select(F.struct("*").alias("document"), "text", F.xxhash64(text_of("text")).alias("key"))
    overlaps = benchmark_overlaps(keyed, read_table(spark, root, "benchmark"), id_column="key")
    return keyed.join(overlaps.select("key").distinct(), "key", "left_anti").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of the documents with their places in sequences of 2048 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``.

    What a stage leaves is kept in the shared folder until the next one has read it.
    """
    docs, before = read_table(spark, root, "documents"), None
    for name, stage in STAGES:
        folder = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(folder)
        docs = spark.read.parquet(folder)
        if before is not None:
            remove_folder(spark, before)
        before = folder
    return docs
