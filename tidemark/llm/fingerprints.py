"""SimHash fingerprints of texts, and the search for fingerprints near a given one.

The terms of a text are its pairs of neighbouring words.  A term's 64-bit hash votes for
or against each bit of the fingerprint, with the number of times that the term occurs as
its weight, so texts that share most of their terms agree in most bits.

Searches go through block tables: a fingerprint is cut into blocks, and each table keys it
by another choice of them, so that two fingerprints within the radius share the key of at
least one table.  The tables hold each distinct fingerprint once.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import read_table, text_of
from tidemark.session import ensure_checkpoint_dir

BITS = 64
#: A long counts the votes for two bits, those for bit j and for bit j + 32.
PAIR_OF_COUNTERS = 0x0000000100000001


def term_hashes(text: Column) -> Column:
    """Hashes of each word and the one after it; words end at spaces and line feeds."""
    words = F.split(F.replace(F.lower(text), F.lit("\n"), F.lit(" ")), " ")
    # The array around the words lets one evaluation serve every pair.
    return F.flatten(F.transform(F.array(words), lambda all_words: F.transform(
        all_words, lambda word, i: F.xxhash64(word, F.get(all_words, i + 1)))))


def fingerprints(df: DataFrame, keys: list[str], text_column: str = "text") -> DataFrame:
    """The SimHash of every text as ``fingerprint`` (a long), beside its ``keys``.

    Rows that agree in all keys count as parts of one text.  A null or empty text has the
    fingerprint of a single empty word.  Votes are summed in each task before the shuffle,
    which carries a few numbers per text; a text may hold two thousand million terms.
    """
    votes = df.select(*keys, F.explode_outer(term_hashes(text_of(text_column))).alias("hash"))
    sums = votes.groupBy(*keys).agg(F.count("*").alias("terms"), *[
        F.sum(F.shiftright("hash", j).bitwiseAND(F.lit(PAIR_OF_COUNTERS))).alias(f"votes_{j}")
        for j in range(BITS // 2)])

    def bit(votes_for: Column, place: int) -> Column:
        value = 1 << place if place < BITS - 1 else -(1 << place)
        return F.when(votes_for * 2 > F.col("terms"), F.lit(value)).otherwise(F.lit(0).cast("long"))

    fingerprint = F.lit(0).cast("long")
    for j in range(BITS // 2):
        counters = F.col(f"votes_{j}")
        fingerprint = (fingerprint.bitwiseOR(bit(counters.bitwiseAND(F.lit(0xFFFFFFFF)), j))
                       .bitwiseOR(bit(F.shiftrightunsigned(counters, 32), j + BITS // 2)))
    return sums.select(*keys, fingerprint.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits in which two fingerprints agree, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def as_hex(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def _block_keys(fingerprint: Column, radius: int, blocks: int) -> Column:
    """One key per choice of the ``blocks - radius`` blocks that must agree."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in kept)
             for kept in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    return F.array(*[F.struct(F.lit(table).alias("table"),
                              fingerprint.bitwiseAND(F.lit(mask)).alias("key"))
                     for table, mask in enumerate(signed)])


def within_radius(queries: DataFrame, stored: DataFrame, radius: int = 3,
                  blocks: int = 6) -> DataFrame:
    """All pairs (``query``, ``fingerprint``) of fingerprints at most ``radius`` bits apart.

    Both inputs have a column ``fingerprint``; repeated and null ones are dropped, and a
    query finds itself if it is stored.  More ``blocks`` make longer keys and more tables.
    """
    def tabled(df: DataFrame, name: str) -> DataFrame:
        distinct = df.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        return distinct.select(name, F.inline(_block_keys(F.col(name), radius, blocks)))

    hits = tabled(queries, "query").join(tabled(stored, "fingerprint"), ["table", "key"])
    near = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint"))) <= radius
    return hits.where(near).select("query", "fingerprint").distinct()


def with_next_text(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row with its follower in descending id order; the last row is followed by the first.

    Returns ``id``, ``text`` and a number ``row`` of its own, and the follower's as ``next_id``,
    ``next_text`` and ``next_row``; repeated rows have different numbers.

    Rows are dealt into ranges of ids, and the first row of each range also closes the range
    before it, so no task sorts the whole table.  Equal ids follow in order of their texts;
    null ids come last.  An only row is followed by itself.
    """
    spark = df.sparkSession
    docs = df.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    heads = sorted((r["head"] for r in docs.select("id").where("id IS NOT NULL")
                    .repartitionByRange(ranges, F.desc("id")).groupBy(F.spark_partition_id())
                    .agg(F.max("id").alias("head")).collect()), reverse=True)
    last = max(len(heads) - 1, 0)
    head_ids = F.array(*map(F.lit, heads)).cast("array<long>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(heads).bit_length()))])

    # Binary search: how many ranges start at or before this id.
    started = F.aggregate(steps, F.lit(0), lambda n, step: F.when(
        F.get(head_ids, n + step - 1) >= F.col("id"), n + step).otherwise(n))
    own = F.when(F.col("id").isNull(), F.lit(last)).otherwise(started - 1)
    before = F.when(F.col("range") == 0, F.lit(last)).otherwise(F.col("range") - 1)
    is_head = F.get(head_ids, F.col("range")) == F.col("id")
    places = F.when(is_head, F.array(
        F.struct(F.col("range"), F.lit(False).alias("guest")),
        F.struct(before.alias("range"), F.lit(True).alias("guest")))).otherwise(
        F.array(F.struct(F.col("range"), F.lit(False).alias("guest"))))
    dealt = docs.withColumn("range", own).select("id", "text", F.explode(places).alias("place"))
    order = Window.partitionBy("place.range").orderBy("place.guest", F.desc_nulls_last("id"), "text")
    place = F.row_number().over(order)
    start, next_start = (F.shiftleft(number.cast("long"), 40) for number in (
        F.col("place.range"), (F.col("place.range") + 1) % max(len(heads), 1)))
    return (dealt.select("id", "text", (start + place).alias("row"), F.lead("id").over(order).alias("next_id"),
                         F.lead("text").over(order).alias("next_text"), "place.guest",
                         F.when(F.lead("place.guest").over(order), next_start + 1).otherwise(start + place + 1).alias("next_row"))
            .where("NOT guest").drop("guest"))


def edited_text_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """How far a fingerprint moves when the last third of a document is replaced.

    Each document is compared with a copy whose last third comes from the next document,
    and with that next document.  ``n_near`` counts the documents within three bits of each
    document whose id is divisible by 50 (null for the others).  There is one result for every
    row, repeated ones and those without an id included.
    """
    ensure_checkpoint_dir(spark)
    pairs = with_next_text(read_table(spark, root, "documents"))
    length = F.length("text")
    cut = F.floor(length / 3).cast("int")
    edited = F.concat(F.expr("substring(text, 1, n_chars - cut)"), F.expr("substring(next_text, 1, cut)"))
    versions = (pairs.withColumns({"n_chars": length, "cut": cut}).withColumn("edited_text", edited)
                .withColumn("edited_sha256", F.sha2("edited_text", 256))
                .select("row", "next_row", "id", "n_chars", "edited_sha256", F.inline(F.array(
                    F.struct(F.lit(False).alias("edited"), F.col("text")),
                    F.struct(F.lit(True).alias("edited"), F.col("edited_text").alias("text"))))))
    document = ["row", "next_row", "id", "n_chars", "edited_sha256"]
    marks = (fingerprints(versions, [*document, "edited"]).groupBy(*document)
             .agg(F.max(F.when(~F.col("edited"), F.col("fingerprint"))).alias("fingerprint"),
                  F.max(F.when(F.col("edited"), F.col("fingerprint"))).alias("edited_fingerprint"))
             .checkpoint())

    sizes = marks.groupBy("fingerprint").agg(F.count("*").alias("copies"))
    near = (within_radius(marks.where("id % 50 = 0"), sizes).join(sizes, "fingerprint")
            .groupBy("query").agg(F.sum("copies").alias("n_near")))
    counted = marks.where("id % 50 = 0").join(near, F.col("fingerprint") == F.col("query")).select(
        F.col("row").alias("near_of"), "n_near")
    following = marks.select(F.col("row").alias("following"), F.col("fingerprint").alias("next_fingerprint"))
    return (marks.join(following, F.col("next_row") == F.col("following"), "left")
            .join(counted, F.col("row") == F.col("near_of"), "left")
            .select(F.col("id").alias("doc_id"), F.col("n_chars").cast("long").alias("n_chars"),
                    "edited_sha256", as_hex(F.col("fingerprint")).alias("fingerprint"),
                    as_hex(F.col("edited_fingerprint")).alias("edited_fingerprint"),
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
                    "n_near"))
