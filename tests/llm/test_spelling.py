"""Spelling variants equal those found by comparing all words with one another."""

from __future__ import annotations

import random
import re
from collections import Counter

from tidemark.llm.spelling import spelling_variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts, min_length, min_count, times) -> set[tuple]:
    counts = Counter(re.sub("[A-Z]", lambda letter: letter[0].lower(), run)
                     for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {word: n for word, n in counts.items() if len(word) >= min_length and n >= min_count}
    near = {word: [other for other in words if one_edit_apart(word, other)] for word in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        if best is not None and words[best] >= times * words[word]:
            form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(word, form.get(word), root(word), n, len(near[word]), words.get(form.get(word)))
            for word, n in words.items()}


def made_up_texts() -> list[str]:
    chance = random.Random(4)
    stems = ["".join(chance.choices("abcdeÉéß", k=chance.randint(3, 9))) for _ in range(60)]
    texts = []
    for power, stem in enumerate(stems):
        word = stem
        for step in range(4):  # a chain of ever rarer spellings
            texts.append(" ".join([word] * 3 ** (3 - step) * (1 + power % 2)))
            place = chance.randrange(len(word))
            word = word[:place] + chance.choice(["", "a", word[place] + "é"]) + word[place + 1:] or stem
    return texts


def test_equals_comparing_all_words(spark, corpus, odd_texts):
    texts = [*odd_texts, *made_up_texts(), "aaaa aaaaa aaaa aaaaa aaaaa", "Ñandú×÷ Ñandú×÷ ÑANDÚ×÷ ñandú×÷"]
    found = [tuple(row) for row in spelling_variants(corpus(texts), min_length=4, times=3).collect()]
    expected = plain_variants(texts, 4, 2, 3)
    assert len(found) == len(expected) and set(found) == expected
    assert any(form and root != form for _, form, root, *_ in found)


def test_repeated_rows_count_each(spark, corpus):
    rows = corpus(["spelling", "speling"])
    found = {row["word"]: row["n"] for row in spelling_variants(rows.union(rows).union(rows)).collect()}
    assert found == {"spelling": 3, "speling": 3}


def test_no_words(corpus):
    assert spelling_variants(corpus([None, "", "one two"])).collect() == []
    assert spelling_variants(corpus([])).collect() == []
