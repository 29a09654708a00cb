"""Small corpora that the tests of the corpus operators build themselves."""

from __future__ import annotations

import os
import random

import pytest

SYLLABLES = "ka lo mi tu re sa ne bo vi da pe ru".split()


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def prose():
    """Makes up text of ``n`` random words; equal seeds give equal texts."""
    def make(seed: int, n: int) -> str:
        chance = random.Random(seed)
        return " ".join("".join(chance.choices(SYLLABLES, k=chance.randint(1, 4))) for _ in range(n))

    return make


@pytest.fixture(scope="session")
def corpus(spark):
    """A documents table from texts, with a source column whose name clashes with results."""
    def make(texts, first_id: int = 0):
        rows = [(first_id + i, text, "made up", None) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, score string, n_lines int")

    return make


@pytest.fixture(scope="session")
def odd_texts(prose):
    """Null, empty, blank, repeated, non-ASCII and very long made-up texts."""
    return [None, "", " \n\t ", "one", "one", "É È\u00a0Ü\n\nline", prose(1, 50), prose(1, 50),
            prose(2, 30_000), "a" * 20_000, "<|endoftext|> x  y \n z <|break|>", "\u2028\x1c tab\there"]
