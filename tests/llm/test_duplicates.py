"""Line removal, fingerprints and near-duplicate groups against plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import xxhash

from tidemark.llm import fingerprints, line_dedup, near_duplicates
from tidemark.llm.components import connected_components

SPACE = " \t\n\x0b\x0c\r"
LOWER = {65 + i: 97 + i for i in range(26)}


def test_common_lines_go_everywhere(corpus, odd_texts, prose):
    texts = odd_texts + [f"{prose(i, 9)}\n {'FOOTER é' if i % 2 else 'footer é'}\t\nFOOTER É\n" for i in range(12)]
    counts = Counter(key for text in texts for key in {
        line.strip(SPACE).translate(LOWER) for line in (text or "").split("\n")})
    got = {r.doc_id: (r.kept, r.n_lines, r.n_dropped) for r in line_dedup.drop_common_lines(corpus(texts)).collect()}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        keys = [line.strip(SPACE).translate(LOWER) for line in lines]
        kept = [line for line, key in zip(lines, keys) if not key or counts[key] < 10]
        assert got[i] == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert line_dedup.drop_common_lines(corpus(texts).where("false")).count() == 0


def plain_simhash(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force(corpus, odd_texts, prose):
    long = prose(7, 400).split(" ")
    near = [" ".join([*long[:i], "changed", *long[i + 1:]]) for i in range(0, 300, 20)]
    texts = odd_texts + near + [prose(i, 40) for i in range(20, 40)]
    marks = [plain_simhash(text or "") for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            group[a] = min(group[b] for b in range(len(texts)) if (marks[a] ^ marks[b]).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id)
           for r in near_duplicates.near_duplicate_groups(corpus(texts)).collect()}
    assert got == {i: (marks[i], group[i]) for i in range(len(texts))}
    assert len({group[len(odd_texts) + i] for i in range(len(near))}) < len(near)


def test_long_chains_form_one_component(spark):
    edges = spark.range(200).selectExpr("(id * 77) % 201 AS a", "((id + 1) * 77) % 201 AS b")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 0) for i in range(201)}
    assert connected_components(edges.where("false")).count() == 0


def test_next_texts_and_radius_search(spark, corpus, odd_texts, prose):
    texts = odd_texts + [prose(i, 30) for i in range(40)]
    rows = {r.id: (r.next_id, r.next_text) for r in fingerprints.with_next_text(corpus(texts)).collect()}
    assert rows == {i: ((i - 1) % len(texts), texts[i - 1] or "") for i in range(len(texts))}
    values = [0, 1, 7, 15, -(1 << 63), -1, -2, (1 << 40) | 5]
    stored = spark.createDataFrame([(v,) for v in values + values], "fingerprint long")
    got = {tuple(r) for r in fingerprints.within_radius(stored, stored).collect()}
    assert got == {(a, b) for a in values for b in values if ((a ^ b) % (1 << 64)).bit_count() <= 3}


def test_fingerprints_of_equal_and_similar_texts(corpus, prose):
    text = prose(3, 500)
    marks = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(
        corpus([text, text, text + " more", prose(4, 500), None, ""]), ["doc_id"]).collect()}
    apart = [((marks[0] ^ marks[i]) % (1 << 64)).bit_count() for i in range(4)]
    assert apart[1] == 0 and apart[2] <= 3 < 15 < apart[3] and marks[4] == marks[5]


def test_every_row_meets_its_follower_once(spark, scratch, prose):
    """The whole job against a plain version, with repeated rows and rows without an id."""
    rows = [(i // 2, prose(i // 4, 60) if i % 5 else None) for i in range(40)] + [(3, "one"), (3, "one"), (None, "b"), (None, "a")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = Counter((r.doc_id, r.n_chars, r.edited_sha256, r.near_edited == 1, r.near_next) for r in
                  fingerprints.edited_text_fingerprints(spark, scratch).collect())
    ordered = sorted(((i, text or "") for i, text in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    texts = [text for _, text in ordered]
    frame = spark.createDataFrame(list(enumerate(texts)), "place long, text string")
    marks = {r.place: r.fingerprint for r in fingerprints.fingerprints(frame, ["place"]).collect()}
    edited = []
    for place, text in enumerate(texts):
        cut = len(text) // 3
        edited.append(text[:len(text) - cut] + texts[(place + 1) % len(texts)][:cut])
    frame = spark.createDataFrame(list(enumerate(edited)), "place long, text string")
    edited_marks = {r.place: r.fingerprint for r in fingerprints.fingerprints(frame, ["place"]).collect()}
    assert got == Counter(
        (i, len(text), hashlib.sha256(edited[place].encode()).hexdigest(), marks[place] == edited_marks[place],
         1 - ((marks[place] ^ marks[(place + 1) % len(texts)]) % (1 << 64)).bit_count() / 64)
        for place, (i, text) in enumerate(ordered))
