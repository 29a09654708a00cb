"""Finds benchmark passages in training texts, also where some words were replaced.

Fixed masks pick four of four or five neighbouring words and ignore the rest; the hash of the
picked words is a seed.  Seeds of documents and benchmark items are equality-joined, and each
hit fixes how the two texts lie against each other.  The item is then compared with the
document word by word in that position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import read_table, text_of, word_hashes
from tidemark.session import ensure_checkpoint_dir

#: Word offsets that make a seed, each two neighbouring pairs.  Whichever fifth of the words
#: of an item is replaced, one of these masks still fits somewhere, from seven words on.
MASKS = ((0, 1, 2, 3), (0, 1, 3, 4))
MIN_WORDS, MIN_WORDS_TO_DIFFER = 5, 7
#: Part of an item is enough if so many of its words stand in a row; a replaced word among them
#: costs four, so that words which fit by chance don't add up in long items.
RUN_WORDS, REPLACED = 20, 4
#: Tables of up to this many rows of a few numbers (about 50 MB) are broadcast; larger ones
#: are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def _seeds(words: Column) -> Column:
    """The seeds of a text: those of the first mask at each word, then those of the second."""
    def joined(parts: Column, distance: int, shift: int) -> Column:
        return F.transform(parts, lambda part, i: part.bitwiseXOR(
            F.shiftleft(F.get(parts, i + distance), shift)))

    # The arrays around words and pairs let one evaluation of each serve every position.
    pairs = F.flatten(F.transform(F.array(words), lambda w: joined(w, 1, 1)))
    return F.flatten(F.transform(F.array(pairs), lambda p: F.concat(
        *[joined(p, mask[2], 5 + m) for m, mask in enumerate(MASKS)])))


def _longest_run(fits: Column) -> Column:
    """The best stretch of an item, by words that fit less ``REPLACED`` for each that doesn't."""
    start = F.struct(F.lit(-1).alias("last"), F.lit(0).alias("run"), F.lit(0).alias("best"))

    def step(state: Column, place: Column) -> Column:
        run = F.greatest(state["run"] - (place - state["last"] - 1) * REPLACED, F.lit(0)) + 1
        return F.struct(place.alias("last"), run.alias("run"), F.greatest(state["best"], run).alias("best"))

    return F.aggregate(fits, start, step, lambda state: state["best"])


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def benchmark_overlaps(df: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text", item_id_column: str = "item_id",
                       item_text_column: str = "text", min_match: float = 0.8) -> DataFrame:
    """Documents that hold ``min_match`` of a benchmark item's words in place, or a long run of them.

    Returns (id, item id, ``matched``: the share of the item's words found, ``position``: the
    word of the document where the first fitting copy begins), one row per pair.  Case and
    punctuation don't count.  Items of fewer than five words can't be told from chance and
    give no rows, nor do null or empty texts; items of five or six words must be found whole.  Repeated rows give one row.
    """
    ensure_checkpoint_dir(df.sparkSession)
    docs = df.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    docs = docs.withColumn("row", F.xxhash64("id", "text"))
    items = (benchmark.select(F.col(item_id_column).alias("item"),
                              word_hashes(text_of(item_text_column)).alias("item_words"))
             .where(F.size("item_words") >= MIN_WORDS).distinct().checkpoint())

    def placed(texts: DataFrame, words: Column, key: str, name: str) -> DataFrame:
        seeds = texts.select(key, _seeds(words).alias("seeds"))
        per_mask = F.size("seeds") / len(MASKS)
        rows = seeds.select(key, per_mask.cast("int").alias("length"),
                            F.posexplode_outer("seeds").alias("index", "seed"))
        return rows.where("seed IS NOT NULL").select(key, "seed", (F.col("index") % F.col("length")).alias(name))

    item_seeds = placed(items, F.col("item_words"), "item", "item_place").checkpoint()
    hits = (placed(docs, word_hashes(F.col("text")), "row", "place").join(_small(item_seeds), "seed")
            .select("row", "item", (F.col("place") - F.col("item_place")).alias("shift"))
            .distinct().checkpoint())

    fits = F.filter(F.sequence(F.lit(0), F.size("item_words") - 1), lambda j: F.get(
        F.col("words"), F.col("shift") + j) == F.get(F.col("item_words"), j))
    compared = (docs.join(_small(hits), "row").join(_small(items), "item")
                .withColumn("words", word_hashes(F.col("text")))
                .select("id", "row", "item", "shift", F.size("item_words").alias("length"),
                        fits.alias("fits")))
    # A copy with a word left out or put in lies in two positions, which count together.
    found = compared.groupBy("id", "row", "item", "length").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("fits")))).alias("found"),
        F.max(F.struct(F.size("fits"), -F.col("shift"))).alias("best"), F.max(_longest_run(F.col("fits"))).alias("run"))
    return (found.withColumn("matched", F.col("found") / F.col("length"))
            .where((F.col("run") >= RUN_WORDS) | (F.col("matched") >= F.when(
                F.col("length") < MIN_WORDS_TO_DIFFER, 1.0).otherwise(min_match)))
            .groupBy(F.col("id").alias(id_column), F.col("item").alias(item_id_column))
            .agg(F.max("matched").alias("matched"),
                 F.greatest(F.min(-F.col("best.col2")), F.lit(0)).alias("position")))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the corpus that repeats an item of the benchmark, with the item."""
    return benchmark_overlaps(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
