"""Groups spellings of the same word: rare words one edit away from a much more frequent one.

Letters are reduced to a few symbols, so that a word has few one-edit neighbours.  The
reduced neighbours of every word meet the reduced vocabulary in a join, and the words that
meet there are compared in full.  Keys are polynomials in the symbols, worked out for whole
batches of words at once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tidemark.llm.columns import text_of
from tidemark.session import ensure_checkpoint_dir

SYMBOLS = 5
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse
INVERSE = pow(BASE, -1, 1 << 64)
#: A task hands on its word counts when it holds so many different words.
HELD_WORDS = 500_000


def word_counts(df: DataFrame, text_column: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(``word``, ``n``): runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case.

    Only words of ``min_length`` letters that occur ``min_count`` times in all are returned.
    Null texts have no words; repeated rows count each.
    """
    runs = re.compile(rb"[a-z\xc0-\xff]{%d,}" % min_length)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[bytes] = Counter()

        def table() -> pd.DataFrame:
            return pd.DataFrame({"word": [word.decode("latin-1") for word in held], "n": list(held.values())})

        for batch in batches:
            for text in batch["text"]:
                # All letters are Latin-1, where a byte is a letter and lower() changes A-Z alone.
                held.update(runs.findall(text.encode("latin-1", "replace").lower()))
                if len(held) > HELD_WORDS:
                    yield table()
                    held.clear()
        if held:
            yield table()

    return df.select(text_of(text_column).alias("text")).mapInPandas(count, "word string, n long").groupBy(
        "word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _by_length(words: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of the words of each length, and their letters' symbols, a row for each word."""
    lengths = words.str.len().to_numpy()
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        letters = np.frombuffer("".join(words.iloc[places]).encode("utf-32-le"), np.uint32).astype(np.uint64)
        symbols = (letters * np.uint64(0x9E3779B1) >> np.uint64(16)) % np.uint64(SYMBOLS) + np.uint64(1)
        yield places, symbols.reshape(len(places), length)


def _powers(length: int) -> np.ndarray:
    return np.array([pow(BASE, i, 1 << 64) for i in range(length)], np.uint64)


@F.pandas_udf(LongType())
def reduced_word(words: pd.Series) -> pd.Series:
    """The key of a word's reduced form."""
    keys = np.zeros(len(words), np.uint64)
    for places, symbols in _by_length(words):
        keys[places] = (symbols * _powers(symbols.shape[1])).sum(axis=1, dtype=np.uint64)
    return pd.Series(keys.view(np.int64))


@F.pandas_udf(ArrayType(LongType()))
def reduced_neighbours(words: pd.Series) -> pd.Series:
    """The keys of a word's reduced form and of all forms one edit away from it.

    Being one edit apart is mutual, so keys less than the word's own are left out: there the
    other word finds this one.  The own key comes first.
    """
    found = np.empty(len(words), object)
    for places, symbols in _by_length(words):
        powers = _powers(symbols.shape[1] + 1)
        parts = symbols * powers[:-1]
        up_to = parts.cumsum(axis=1, dtype=np.uint64)
        own = up_to[:, -1:]
        before = np.hstack([up_to - parts, own])
        keys = [own, before[:, :-1] + np.uint64(INVERSE) * (own - up_to)]  # without one letter
        for symbol in range(1, SYMBOLS + 1):
            put = np.uint64(symbol) * powers
            keys += [own - parts + put[:-1], before + put + np.uint64(BASE) * (own - before)]  # replaced, inserted
        keys = np.sort(np.hstack(keys).view(np.int64), axis=1)
        keep = keys >= own.view(np.int64)
        keep[:, 1:] &= keys[:, 1:] != keys[:, :-1]
        for place, row in zip(places, np.split(keys[keep], keep.sum(axis=1).cumsum()[:-1])):
            found[place] = row
    return pd.Series(found)


def near_words(words: DataFrame) -> DataFrame:
    """Each two of the ``words`` (``word``, ``n``) that are one edit apart, as (``a``, ``a_n``, ``b``, ``b_n``)."""
    ask = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.posexplode(
        reduced_neighbours("word")).alias("place", "key"))
    index = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), reduced_word("word").alias("key"))
    once = (F.col("place") > 0) | (F.col("a") < F.col("b"))
    return ask.join(index, "key").where(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n")


def last_forms(links: DataFrame) -> DataFrame:
    """(``word``, ``root``): where the chain that starts at each of the links (``word``, ``form``) ends.

    Every round doubles the steps taken, so few are needed.
    """
    links = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        links = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return links


def spelling_variants(df: DataFrame, text_column: str = "text", min_length: int = 7, min_count: int = 2,
                      times: int = 10) -> DataFrame:
    """Every word of the texts with the spelling it is probably a variant of.

    ``n`` counts the word and ``n_near`` the words one inserted, deleted or replaced letter
    away.  ``form`` is the most frequent of these (of equals the least in code-point order)
    if it is at least ``times`` as frequent as the word (``form_n``), else null.  ``root`` is
    where following the forms ends: the word itself if it has none.
    """
    ensure_checkpoint_dir(df.sparkSession)
    words = word_counts(df, text_column, min_length, min_count).checkpoint()
    one, other = (F.struct(F.col(word).alias("word"), F.struct((-F.col(f"{near}_n")).alias("n"), F.col(near).alias(
        "word")).alias("near")) for word, near in ("ab", "ba"))
    both = near_words(words).select(F.inline(F.array(one, other)))
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("most"))
    frequent = -F.col("most.n") >= times * F.col("n")
    known = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("most.word")).alias("form"), F.when(frequent, -F.col("most.n")).alias("form_n")).checkpoint()
    roots = last_forms(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
