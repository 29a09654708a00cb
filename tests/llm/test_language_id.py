"""Languages of made-up texts, held out from training, and of texts that switch."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from tidemark.llm.language_id import Field, fit, languages, words_of

#: Made-up languages: syllables that each prefers.
SOUNDS = {"xa": "ka lo mi tu re sa", "xb": "sch ung ein ver mi tu", "xc": "ción que é ñ re sa"}


def speech(lang: str, seed: int, n: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(SOUNDS[lang].split(), k=chance.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def field(spark):
    rows = [(i, speech(lang, i, 5 + i), lang, 1) for i in range(60) for lang in SOUNDS]
    rows += [(1000, None, "xa", 1), (1001, "word", None, 1), (None, "lo lo", "xa", 1), (1002, "", "xb", 1)]
    return fit(spark.createDataFrame(rows, "doc_id long, text string, lang string, word int"))


def test_finds_languages_of_unseen_texts(spark, field):
    rows = [(i, speech(lang, 500 + i, 8 + 40 * (i % 3)), lang, 2.0) for i in range(60) for lang in SOUNDS]
    found = languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, score float"), field).collect()
    assert len(found) == len(rows)
    assert np.mean([row["lang"] == row["lang_pred"] for row in found]) > 0.97
    assert all(0 <= row["score"] <= 1 for row in found)


def test_odd_texts(corpus, field, odd_texts):
    texts = [*odd_texts, "12 ² _ !", "x²", speech("xb", 1, 40_000)]
    found = {row["doc_id"]: row for row in languages(corpus(texts), field).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        has_letter = any(map(str.isalpha, text or ""))
        assert (found[i]["lang_pred"] == "und") == (not has_letter), text and text[:20]
    assert found[len(texts) - 1]["lang_pred"] == "xb"


def test_without_labels_every_text_is_unknown(spark, corpus):
    rows = spark.createDataFrame([(1, "one", None)], "doc_id long, text string, lang string")
    assert fit(rows) is None and fit(rows.where("false")) is None
    assert [(r["lang_pred"], r["score"]) for r in languages(corpus(["one"]), None).collect()] == [("und", 0.0)]
    assert languages(corpus([]), None).collect() == []


def test_text_that_switches_has_both_languages(field):
    words = words_of(speech("xb", 7, 60) + " " + speech("xc", 8, 60))
    belief = dict(zip(field.languages, field.beliefs([words])[0]))
    assert belief["xb"] == pytest.approx(0.5, abs=0.1) and belief["xc"] == pytest.approx(0.5, abs=0.1)


def test_beliefs_equal_a_sum_over_all_labellings(field):
    texts = [["ka"], ["que", "ung", "lo", "mi"], ["sch", "re", "tu"]]
    change = field.split(field.values)[2]
    for text, found in zip(texts, field.beliefs(texts)):
        evidence, weights = field.evidence(text), {}
        for path in itertools.product(range(3), repeat=len(text)):
            weights[path] = np.exp(sum(evidence[i, y] for i, y in enumerate(path))
                                   + sum(change[a, b] for a, b in zip(path, path[1:])))
        total = sum(weights.values())
        share = [sum(w * path.count(y) for path, w in weights.items()) / total / len(text) for y in range(3)]
        assert found == pytest.approx(share, abs=1e-9)


def test_training_follows_the_likelihood():
    """The slope that a step takes equals the change of the likelihood, measured by small moves."""
    names, words = ["p", "q"], ["ab", "b", "ca"]
    lexicon = {"ab": np.array([0.5, -0.5])}
    which, truth = np.array([[0, 1, 2], [2, 2, 1]]), np.array([[0, 0, 1], [1, 0, 0]])
    values = np.random.default_rng(1).normal(0, 0.1, Field(names, lexicon).values.size)

    def loss(values: np.ndarray) -> float:
        field = Field(names, lexicon, values)
        evidence, change, lost = field.evidence(words), field.split(values)[2], 0.0
        for row, right in zip(which, truth):
            def weigh(path):
                return sum(evidence[w, y] for w, y in zip(row, path)) + sum(change[a, b] for a, b in zip(path, path[1:]))
            lost += np.log(sum(np.exp(weigh(p)) for p in itertools.product((0, 1), repeat=3))) - weigh(right)
        return lost / len(which)

    field = Field(names, lexicon, values.copy())
    field.seen[:] = 1e-30
    field.learn(words, which, truth)
    slope = np.sqrt(field.seen)  # of a first step
    for place in [*range(len(values) - 6, len(values)), *np.flatnonzero(slope[:-6])[:5]]:
        moved = values.copy()
        moved[place] += 1e-5
        assert abs(loss(moved) - loss(values)) / 1e-5 == pytest.approx(slope[place], abs=1e-4)
