"""Finds licence notices in texts.

Texts are covered by overlapping windows of several sizes.  MinHash values of a window's word
shingles are looked up among those of the notices, each value being a band of its own.  A
notice that shares a band with a window is compared with it shingle by shingle.

A notice of s shingles is looked for in windows of at most 4 s shingles, one of which holds
it whole.  Then at least a quarter of the window's shingles are the notice's, and the chance
that none of 32 bands agrees is under 0.75 ** 32, which is one in ten thousand.

Many notices differ in a few words only.  Where two licences share most of their shingles, a
text must also hold half of those in which they differ.  Notices too short for a shingle are
found by their exact words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import read_table, text_of, word_hashes

SHINGLE_WORDS = 5
BANDS = 32
LEAST_WINDOW = 4
#: Shingles that are looked at in one go, to bound memory; windows are shorter.
SLICE = 1 << 20
FACTOR = 0x9E3779B97F4A7C15

BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution.")
GNU = "under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License"
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: Notices by the SPDX identifier of their licence.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", GNU.format("General Public License", "3")),
    ("GPL-2.0", GNU.format("General Public License", "2")),
    ("LGPL-3.0", GNU.format("Lesser General Public License", "3")),
    ("LGPL-2.1", GNU.format("Lesser General Public License", "2.1")),
    ("AGPL-3.0", GNU.format("Affero General Public License", "3")),
    ("BSD-2-Clause", BSD_2),
    ("BSD-3-Clause", BSD_2 + " 3. Neither the name of the copyright holder nor the names of its contributors may be used "
                             "to endorse or promote products derived from this software without specific prior written "
                             "permission."),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    *[(f"CC-{short}-4.0", f"licensed under a Creative Commons {name} 4.0 International License")
      for short, name in CREATIVE_COMMONS.items()],
    *[(f"CC-{short}-4.0", f"CC {short} 4.0") for short in CREATIVE_COMMONS],
    ("all rights reserved", "All rights reserved."),
    *[(name, f"SPDX-License-Identifier: {name}{ending}") for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")
      for ending in ("", "-only", "-or-later")],
    *[(name, f"SPDX-License-Identifier: {name}") for name in (
        "MIT", "ISC", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "CC0-1.0", "Unlicense")],
)


def plain_words(text: Column) -> Column:
    """Hashes of the words without any punctuation, so that comment marks at line starts are no words."""
    return word_hashes(F.regexp_replace(text, r"[\p{P}\p{S}]+", ""))


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """A hash for each run of five word hashes; the last four words begin none."""
    count = max(len(words) - SHINGLE_WORDS + 1, 0)
    total = np.zeros(count, np.uint64)
    for place in range(SHINGLE_WORDS):
        total = (total ^ words[place:place + count]) * np.uint64(FACTOR)
        total ^= total >> np.uint64(29)
    return total


class Templates:
    """MinHash bands of the notices, by the size of the windows in which they are looked for."""

    def __init__(self, notices: list[tuple[str, np.ndarray]]) -> None:
        self.short = [(name, words) for name, words in notices if len(words) < SHINGLE_WORDS]
        notices = [(name, words) for name, words in notices if len(words) >= SHINGLE_WORDS]
        self.names = [name for name, _ in notices] + [name for name, _ in self.short]
        self.shingles = [np.unique(shingle_hashes(words)) for _, words in notices]
        #: For each notice what sets it apart from each similar one of another licence, and the names of
        #: licences that hold all of it and more.
        self.telling: list[list[np.ndarray]] = []
        self.part_of: list[set[str]] = []
        for name, own in zip(self.names, self.shingles):
            others = [(other, np.setdiff1d(own, theirs)) for other, theirs in zip(self.names, self.shingles)
                      if other != name and np.isin(own, theirs).mean() >= 0.5]
            self.telling.append([apart for _, apart in others if len(apart)])
            self.part_of.append({other for other, apart in others if not len(apart)})
        self.factors = np.random.default_rng(3).integers(1, 1 << 63, BANDS, np.uint64) * np.uint64(2) + np.uint64(1)
        self.by_window: dict[int, list[int]] = {}
        for place, shingles in enumerate(self.shingles):
            window = max(LEAST_WINDOW, 1 << (2 * len(shingle_hashes(notices[place][1])) - 1).bit_length())
            self.by_window.setdefault(window, []).append(place)

    def candidates(self, shingles: np.ndarray) -> set[tuple[int, int, int]]:
        """(notice, start, end) of windows that share a band with a notice."""
        found = set()
        largest = max(self.by_window)
        padded = np.full(-(-len(shingles) // largest + 0) * largest + largest, np.iinfo(np.uint64).max)
        for factor in self.factors:
            padded[:len(shingles)] = shingles * factor
            halves, half = padded, 1
            while half <= largest // 2:
                if places := self.by_window.get(2 * half):
                    windows = np.minimum(halves[:-1], halves[1:])
                    values = np.array([(self.shingles[place] * factor).min() for place in places])
                    marked = np.zeros(1 << 16, bool)
                    marked[values >> np.uint64(40) & np.uint64(0xFFFF)] = True
                    for window in np.flatnonzero(marked[windows >> np.uint64(40) & np.uint64(0xFFFF)]).tolist():
                        for place in np.flatnonzero(values == windows[window]).tolist():
                            found.add((places[place], window * half, (window + 2) * half))
                halves, half = np.minimum(halves[::2], halves[1::2]), 2 * half
        return found

    def short_notices(self, words: np.ndarray, owner: np.ndarray) -> dict[tuple[int, int], tuple[float, int]]:
        """The first place of each notice of few words, found as they stand."""
        begins = np.flatnonzero(np.isin(words, np.array([notice[0] for _, notice in self.short], np.uint64)))
        found = {}
        for number, (_, notice) in enumerate(self.short, len(self.shingles)):
            at = begins[begins <= len(words) - len(notice)]
            for place, word in enumerate(notice):
                at = at[words[at + place] == word]
            at = at[owner[at] == owner[at + len(notice) - 1]]
            for text, first in zip(*np.unique(owner[at], return_index=True)):
                found[int(text), number] = 1.0, -int(at[first])
        return found

    def scan(self, words: np.ndarray, owner: np.ndarray) -> dict[tuple[int, int], tuple[float, int]]:
        """Best (containment, place) by (owner, notice) over texts laid end to end."""
        shingles = shingle_hashes(words)
        last = owner[SHINGLE_WORDS - 1:]
        best = self.short_notices(words, owner) if self.short else {}
        step = SLICE - 2 * max(self.by_window)
        for base in range(0, len(shingles), step):
            part = shingles[base:base + SLICE]
            for notice, start, end in self.candidates(part):
                inside = part[start:end]
                hits = base + start + np.flatnonzero(np.isin(inside, self.shingles[notice]))
                hits = hits[owner[hits] == last[hits]]  # not across two texts
                for text in np.unique(owner[hits]).tolist():
                    own = hits[owner[hits] == text]
                    held = np.unique(shingles[own])
                    if any(np.isin(apart, held).mean() < 0.5 for apart in self.telling[notice]):
                        continue
                    share = len(held) / len(self.shingles[notice])
                    best[text, notice] = max(best.get((text, notice), (0.0, 0)), (share, -int(own[0])))
        return best


def license_notices(df: DataFrame, notices=NOTICES, id_column: str = "doc_id", text_column: str = "text",
                    min_containment: float = 0.8) -> DataFrame:
    """(id, ``license``, ``containment``, ``word``: where it begins), one row per text and licence found.

    ``containment`` is the share of a notice's five-word shingles that a window of the text
    holds, the best one if there are several notices or places.  Case and punctuation don't
    count, and marks such as "#" or "*" that stand alone are no words.  A licence that is part of
    a longer one in the same text isn't named.  Null texts hold no notice.
    """
    spark = df.sparkSession
    table = spark.createDataFrame(list(notices), "name string, notice string")
    hashed = table.select("name", plain_words(F.col("notice")).alias("words")).collect()
    templates = spark.sparkContext.broadcast(Templates(
        [(row["name"], np.array(row["words"], np.int64).view(np.uint64)) for row in hashed]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = templates.value
        for batch in batches:
            lengths = batch.column(1).value_lengths().to_numpy()
            words = batch.column(1).flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            starts = np.cumsum(lengths) - lengths
            best: dict[tuple[int, str], tuple[float, int]] = {}
            scanned = known.scan(words, np.repeat(np.arange(len(lengths)), lengths))
            for (text, notice), found in scanned.items():
                if found[0] >= min_containment:
                    key = text, known.names[notice]
                    best[key] = max(best.get(key, found), found)
            for text, notice in scanned:  # a part of a longer licence that is there
                longer = known.part_of[notice] if notice < len(known.part_of) else ()
                if any((text, name) in best for name in longer):
                    best.pop((text, known.names[notice]), None)
            texts = [text for text, _ in best]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(texts, pa.int64())), pa.array([name for _, name in best], pa.string()),
                pa.array([share for share, _ in best.values()], pa.float64()),
                pa.array([int(-place - starts[text]) for text, (_, place) in zip(texts, best.values())], pa.int64()),
            ], names=[id_column, "license", "containment", "word"])

    kind = df.schema[id_column].dataType.simpleString()
    words = df.select(F.col(id_column), plain_words(text_of(text_column)).alias("words"))
    return words.mapInArrow(scan, f"`{id_column}` {kind}, license string, containment double, word long")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices in every document of the corpus."""
    return license_notices(read_table(spark, root, "documents"))
