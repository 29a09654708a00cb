"""Removes lines that many documents share (menus, footers, licence notes).

Line keys are counted in batches.  Counts are kept in sorted runs on levels, as a
log-structured store keeps its files: every batch is merge-anti-joined with the runs
of keys already known to be common, and what is left becomes a run of its own; full
levels are compacted into one run of the next, where keys that have reached the
document limit move to the common runs.  The counts are exact, and keys that are
common early are never counted again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import ASCII_SPACE, ascii_case_key, read_table, text_of
from tidemark.session import ensure_checkpoint_dir

#: Two independent 64-bit hashes stand for a line's key.
KEY = ["key_a", "key_b"]


def line_keys(text: Column, min_length: int) -> Column:
    """Hashes of what makes two lines the same: no white space at the ends, A-Z as a-z.

    One entry per line, null where the key has fewer than ``min_length`` characters.
    """
    def hashes(line: Column) -> Column:
        key = F.btrim(line, F.lit(ASCII_SPACE))
        # In the bytes of a character, all but the first are 80 to BF.
        characters = key if min_length <= 1 else F.regexp_replace(key, "[\u0080-\u00bf]", "")
        return F.when(F.length(characters) >= min_length, F.struct(
            F.xxhash64(key).alias("key_a"), F.xxhash64(F.lit(1), key).alias("key_b")))

    return F.transform(F.split(ascii_case_key(text), "\n", -1), hashes)


def _run(df: DataFrame) -> DataFrame:
    """A sorted run, kept in the shared checkpoint folder."""
    return df.repartition(*KEY).sortWithinPartitions(*KEY).checkpoint()


def _union(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, runs)


def common_keys(keys: DataFrame, min_documents: int, batches: int = 4,
                fan_in: int = 2) -> DataFrame:
    """Keys (``key_a``, ``key_b``) that have at least ``min_documents`` rows in ``keys``.

    ``keys`` has one row per document and distinct key, and the ``batch`` (0 up to
    ``batches``) that the document belongs to.  ``fan_in`` runs fill a level.
    """
    counted = keys.groupBy("batch", *KEY).agg(F.count("*").alias("documents")).checkpoint()
    levels: list[list[DataFrame]] = [[]]
    common: list[DataFrame] = []

    def compact(runs: list[DataFrame]) -> DataFrame:
        merged = _run(_union(runs).groupBy(*KEY).agg(F.sum("documents").alias("documents")))
        common.append(merged.where(F.col("documents") >= min_documents).select(*KEY))
        return merged.where(F.col("documents") < min_documents)

    for batch in range(batches):
        new = counted.where(F.col("batch") == batch).select(*KEY, "documents")
        if common:
            new = new.join(_union(common).hint("merge"), KEY, "left_anti")
        levels[0].append(_run(new))
        level = 0
        while len(levels[level]) >= fan_in and batch < batches - 1:
            if level + 1 == len(levels):
                levels.append([])
            levels[level + 1].append(compact(levels[level]))
            levels[level] = []
            level += 1
    compact([run for level in levels for run in level])
    return _union(common)


def drop_common_lines(df: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      min_documents: int = 10, min_length: int = 1, batches: int = 4,
                      carry: list[str] | None = None) -> DataFrame:
    """Each text without the lines whose key occurs in ``min_documents`` rows or more.

    Returns the id column, ``kept`` (the other lines, joined by line feeds), ``n_lines``
    and ``n_dropped``, one row per input row.  A null or empty text is one empty line.
    Keys shorter than ``min_length`` characters always stay.  Repeated rows count as
    documents of their own and each gets its result; a null id is kept.  Columns
    named in ``carry`` come along in a struct ``carried``; others are ignored.  An empty
    table gives an empty result.
    """
    ensure_checkpoint_dir(df.sparkSession)
    carried = [F.struct(*carry).alias("carried")] if carry else []
    docs = df.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"), *carried)
    row = F.xxhash64("id", "text")
    hashed = docs.select("id", row.alias("row"),
                         line_keys(F.col("text"), min_length).alias("keys")).checkpoint()
    keys = hashed.select(F.pmod("row", F.lit(batches)).alias("batch"),
                         F.explode(F.array_distinct("keys")).alias("key")).where("key IS NOT NULL")
    common = common_keys(keys.select("batch", "key.*"), min_documents, batches)

    placed = hashed.select("id", "row", F.posexplode("keys").alias("position", "key"))
    dropped = (placed.where("key IS NOT NULL").select("id", "row", "position", "key.*")
               .join(common, KEY, "left_semi")
               .groupBy(F.col("id").alias("of_id"), F.col("row").alias("of_row"))
               .agg(F.collect_set("position").alias("dropped")))
    joined = docs.withColumn("row", row).join(
        dropped, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("row") == F.col("of_row")), "left")
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    kept = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n"))
    return joined.withColumn("lines", F.split("text", "\n", -1)).select(
        F.col("id").alias(id_column), kept.alias("kept"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"), *(["carried"] if carry else []))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What line deduplication leaves of every document: line counts and a digest of the text."""
    kept = drop_common_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
