"""The filter audit equals a plain count of what every order of the filters removes."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest

from tidemark.llm.filter_audit import audit_orders, failed_by_itself, failure_counts

SCHEMA = "doc_id long, text string, source string, failed int, hash long"


def failed(rows, row) -> str:
    """The filters that a row (id, text, source) fails, worked out as plainly as possible."""
    text = row[1] or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    earlier = [r for r in rows if r[0] is not None and row[0] is not None and r[0] < row[0] and (r[1] or "") == text]
    return "".join(name for name, fails in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search("[#$%&*|]", text), "E": earlier}.items() if fails)


def audited(rows, labels) -> set[tuple]:
    good, toxic = ({i for i, *flags in labels if i is not None and flags[place] == 1} for place in (0, 1))
    steps, removed_in_all = {}, Counter()
    for order in permutations("ABCDE"):
        for row in rows:
            part, fails, gone = row[2] or "", failed(rows, row), False
            for step, name in enumerate(order, 1):
                counts = steps.setdefault((part, "".join(order), step), [0] * 6)
                if name in fails:
                    counts[3] += fails == name
                    if gone:
                        counts[2] += 1
                    else:
                        counts[1] += 1
                        counts[4] += row[0] in good
                        counts[5] += row[0] in toxic
                        removed_in_all[part, name] += 1
                    gone = True
                counts[0] += not gone
    return {(*key, *counts, removed_in_all[key[0], key[1][key[2] - 1]]) for key, counts in steps.items()}


def audit(spark, rows, labels) -> list[tuple]:
    # The last two columns are made up to clash with names that the operator uses itself.
    docs = spark.createDataFrame([(*row, 7, 7) for row in rows], SCHEMA)
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    return [tuple(row) for row in audit_orders(failure_counts(docs, known)).collect()]


def test_equals_a_plain_count(spark, prose, odd_texts):
    varied = " ".join(f"w{i}" for i in range(300))
    texts = [*odd_texts, varied, varied, varied + " #", varied + " #", prose(4, 250) + " A|B", "A " * 250, prose(4, 250)]
    rows = [(i, text, (None, "", "x", "y")[i % 4]) for i, text in enumerate(texts)]
    rows += [(3, "one", "x"), (3, "one", "x"), (5, varied, "y"), (None, varied, "y"), (None, "one", None)]
    labels = [(1, 1, 0), (3, None, 1), (12, 1, 1), (13, 0, 1), (13, 1, None), (14, 1, 0), (None, 1, 1), (99, 1, 1)]
    found = audit(spark, rows, labels)
    assert len(found) == len(set(found)) == 3 * 120 * 5
    assert set(found) == audited(rows, labels)


def test_no_documents(spark):
    assert audit(spark, [], [(1, 1, 1)]) == []


@pytest.mark.parametrize("text, bits", [
    ("", 1), ("a " * 200, 2), (" ".join("abc"), 1), (" ".join(map(str, range(200))), 0),
    (" ".join(map(str, range(200))) + " &", 8), (" ".join(f"{i}A" for i in range(200)), 4)])
def test_filters_of_one_text(text, bits):
    assert failed_by_itself(text) == bits
