"""Counts the tokens that a byte-level BPE vocabulary makes of texts, without the tokenizer.

Pre-tokens are held as one ragged array of symbol numbers.  In each round, every pre-token
finds its neighbouring pair of the lowest merge rank, and all those pairs are merged at
once; the count is what is left when no pair can be merged.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.chunks import ChunkedEncoder
from tidemark.llm.columns import read_table, text_of

#: How byte-level BPE splits a text into pre-tokens.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_RANK = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary: printable ones for themselves."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class MergeTable:
    """The merges of a ``tokenizer.json`` file, applied to many pre-tokens at a time."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary, merges = stored["model"]["vocab"], stored["model"]["merges"]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in merges]
        self.size = max(vocabulary.values()) + 1
        self.byte_symbols = np.array([vocabulary[c] for c in byte_characters()], np.int64)
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.specials = [token["content"] for token in stored.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, self.specials)) or "(?!)")

    def pair_ranks(self, symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The merge rank of each symbol with the next one of the same pre-token."""
        ranks = np.full(len(symbols), NO_RANK)
        keys = symbols[:-1] * self.size + symbols[1:]
        places = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[places] == keys) & (owner[:-1] == owner[1:])
        ranks[:-1][known] = self.ranks[places[known]]
        return ranks

    def count(self, pre_tokens: list[str]) -> np.ndarray:
        """How many tokens each pre-token becomes."""
        encoded = [token.encode() for token in pre_tokens]
        counts = np.array([len(octets) for octets in encoded], np.int64)
        symbols = self.byte_symbols[np.frombuffer(b"".join(encoded), np.uint8)]
        owner = np.repeat(np.arange(len(encoded)), counts)
        while len(symbols):
            ranks = self.pair_ranks(symbols, owner)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(starts, append=len(symbols))
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == NO_RANK
            counts[owner[starts[done]]] = lengths[done]
            lowest = np.repeat(lowest, lengths)
            merge = np.flatnonzero((ranks == lowest) & (lowest != NO_RANK))
            # In a run such as "aaaa" the pairs overlap: every other one is merged.
            first = np.diff(merge, prepend=-2) > 1
            run_start = np.maximum.accumulate(np.where(first, np.arange(len(merge)), 0))
            merge = merge[(np.arange(len(merge)) - run_start) % 2 == 0]
            symbols[merge] = self.merged[ranks[merge]]
            keep = lowest != NO_RANK
            keep[merge + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts

    def count_texts(self, texts: list[str]) -> list[int]:
        """Tokens of whole strings; a special token's text counts as one, as the library has it."""
        pre_tokens: list[str] = []
        ends, specials = [], []
        for text in texts:
            parts = self.special.split(text)
            for part in parts:
                pre_tokens += PRE_TOKEN.findall(part)
            ends.append(len(pre_tokens))
            specials.append(len(parts) - 1)
        different = list(dict.fromkeys(pre_tokens))
        each = dict(zip(different, self.count(different).tolist()))
        sums = np.concatenate(([0], np.cumsum([each[token] for token in pre_tokens], dtype=np.int64)))
        bounds = np.array([0, *ends])
        return (sums[bounds[1:]] - sums[bounds[:-1]] + specials).tolist()


@lru_cache(maxsize=2)
def _counter(path: str) -> ChunkedEncoder:
    table = MergeTable(path)
    return ChunkedEncoder(table.count_texts, sum, table.specials)


def count_tokens(df: DataFrame, tokenizer: str, text_column: str = "text",
                 id_column: str = "doc_id", limit: int = 1024) -> DataFrame:
    """(id, ``n_bytes``, ``n_tokens``, ``over_limit``), one row per input row.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json`` that executors can read.
    A null text is empty and has no tokens; ``over_limit`` says if there are more than ``limit``.
    """
    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(tokenizer)
        for texts in batches:
            yield pd.Series(counter(texts.tolist()), dtype="int64")

    text = text_of(text_column)
    counted = df.select(F.col(id_column), F.octet_length(text).cast("long").alias("n_bytes"),
                        tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of every document; the tokenizer defaults to byte_bpe_50k.json in TOKENIZER_DIR."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, root, "documents"), path)
