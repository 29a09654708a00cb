"""Quality scores, URL verdicts, benchmark overlaps, licence notices and likelihoods."""

from __future__ import annotations

import itertools
import random

from tidemark.llm import decontamination, language_model, licenses, quality, url_filters


def test_quality_learns_noise_from_labels(spark, corpus, odd_texts, prose):
    texts = [prose(i, 60) if i % 2 else " ".join(w + "###" for w in prose(i, 60).split(" ")) for i in range(300)]
    docs = corpus(texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (5000, 0)],
                                   "doc_id long, quality int")
    model = quality.fit(docs, labels)
    rows = quality.quality_scores(docs, model).where("doc_id >= 200").collect()
    assert all(r.predicted == r.doc_id % 2 and 0 <= r.score <= 1 for r in rows)
    assert quality.quality_scores(corpus(odd_texts), model).where("score BETWEEN 0 AND 1").count() == len(odd_texts)
    assert quality.fit(docs, labels.where("false")) is None
    assert quality.quality_scores(corpus(odd_texts), None).where("predicted = 1").count() == len(odd_texts)


def test_isotonic_is_the_pooled_mean():
    import numpy as np

    fitted = quality.isotonic(np.array([0.1, 0.5, 0.3, 0.2, 0.9]), np.array([1.0, 1.0, 1.0, 2.0, 1.0]))
    assert np.allclose(fitted, [0.1, 0.3, 0.3, 0.3, 0.9])


def test_url_rules_and_model(spark):
    expected = {
        "http://a.EXAMPLE.net/en/x?q=1": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://a.net/fr/#top": ("a.net", "/fr/", "net/", "block"),
        "http://net": ("net", "", None, "allow"),
        "http://xnet/": ("xnet", "/", None, "allow"),
        "ftp://b.example.com/de/?x://y": ("b.example.com", "/de/", "example.com/de/", "block"),
        "http://www.casino-bets.example.com/en/3": ("www.casino-bets.example.com", "/en/3", None, "block"),
        "http://library-garden.example.com/en/3": ("library-garden.example.com", "/en/3", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "clash") for i, url in enumerate(expected)],
                                  "page_id long, url string, host string")
    model = url_filters.fit(url_filters.labelled_urls(spark))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge(pages, model).collect()}
    assert got == dict(enumerate(expected.values()))


def test_url_model_knows_unseen_names(spark):
    # Made up for the test; none of these names is in the training table.
    unwanted = "casino-win free-bets cheap-pills ads-track spam-farm adult-x casino-nights poker-bets adult-movies".split()
    wanted = "bakery cathedral chess-club orchestra wind-energy winter-sports farm-shop free-software".split()
    assert not {*unwanted, *wanted} & {*url_filters.UNWANTED.split(), *url_filters.WANTED.split()}
    pages = spark.createDataFrame([(i, f"http://www.{name}.example.com/en/3") for i, name in enumerate(unwanted + wanted)],
                                  "page_id long, url string")
    rows = url_filters.judge(pages, url_filters.fit(url_filters.labelled_urls(spark))).collect()
    right = [(r.verdict == "block") == (r.page_id < len(unwanted)) for r in rows]
    assert sum(right) >= 0.8 * len(right)


def test_masks_fit_whichever_fifth_is_replaced():
    for n in range(7, 19):
        for replaced in itertools.combinations(range(n), n // 5):
            assert any(all(i + offset not in replaced for offset in mask)
                       for mask in decontamination.MASKS for i in range(n - mask[-1]))


def test_benchmark_overlaps(spark, corpus, odd_texts, prose):
    items = [prose(100 + i, 20 + i) for i in range(5)] + ["too short", None, ""]
    benchmark = spark.createDataFrame([(i, text) for i, text in enumerate(items)], "item_id long, text string")
    chance, texts, expected = random.Random(1), list(odd_texts), set()
    for i in range(5):
        words = items[i].split(" ")
        for replaced in (0, len(words) // 5, len(words) // 2):
            copy = list(words)
            for place in chance.sample(range(len(words)), replaced):
                copy[place] = "other"
            if replaced <= len(words) // 5:
                expected.add((len(texts), i))
            texts.append(f"{prose(i, 40)}\n{' '.join(copy).upper()}. {prose(i + 50, 40)}")
    found = decontamination.benchmark_overlaps(corpus(texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert all(r.position == 40 for r in found)
    assert decontamination.benchmark_overlaps(corpus(texts), benchmark.where("false")).count() == 0


def plain_overlaps(texts, items) -> set[tuple[int, int]]:
    """Every item laid against every place of every text."""
    found = set()
    for number, item in enumerate(items):
        for text_number, text in enumerate(texts):
            places: set[int] = set()
            run = 0
            for shift in range(-len(item), len(text)):
                score = 0
                fits = [0 <= shift + i < len(text) and text[shift + i] == word for i, word in enumerate(item)]
                if sum(fits) > 3:
                    places |= {i for i, fit in enumerate(fits) if fit}
                    for fit in fits:
                        score = max(score + (1 if fit else -4), 0)
                        run = max(run, score)
            if run >= 20 or len(places) >= 0.8 * len(item):
                found.add((text_number, number))
    return found


def test_parts_of_benchmark_items_equal_brute_force(spark, corpus, prose):
    items = [prose(200 + i, 59).split(" ") for i in range(4)]
    texts = []
    for i, item in enumerate(items):
        for length in (12, 18, 22, 45, 59):
            part = item[5:5 + length]
            for replaced in (0, 1, 3):
                copy = list(part)
                for place in range(replaced):
                    copy[3 * place + 4] = "other"
                texts.append([*prose(i + length, 30).split(" "), *copy, *prose(i + length + 50, 30).split(" ")])
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = decontamination.benchmark_overlaps(corpus([" ".join(text) for text in texts]), benchmark).collect()
    expected = plain_overlaps(texts, items)
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert 0 < len(expected) < len(texts) and (9, 0) in expected


def test_licence_notices(corpus, odd_texts, prose):
    texts = list(odd_texts)
    expected = set()
    for i, (name, notice) in enumerate(licenses.NOTICES):
        expected.add((len(texts), name))
        texts.append(f"{prose(i, 37 * i)} {notice.upper()} {prose(i + 20, 50)}")
    texts += ["Released under the", "MIT License.", "all rights", "reserved"]  # two texts side by side make no notice
    found = licenses.license_notices(corpus(texts)).collect()
    assert {(r.doc_id, r.license) for r in found} == expected
    assert {r.doc_id - len(odd_texts): r.word for r in found}[3] == 37 * 3


def test_similar_licences_are_told_apart(corpus):
    header = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} as " \
             "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    cases = {
        licenses.BSD_2 + " THIS SOFTWARE IS PROVIDED AS IS": "BSD-2-Clause",
        header.format("General Public License", 2): "GPL-2.0", header.format("General Public License", 3): "GPL-3.0",
        header.format("Lesser General Public License", 2.1): "LGPL-2.1",
        header.format("Affero General Public License", 3): "AGPL-3.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "See CC BY-SA 4.0 for terms": "CC-BY-SA-4.0", "(c) 2024 A. All rights reserved.": "all rights reserved",
        "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0", "all rights": None, "reserved.": None}
    full = [text for name, text in licenses.NOTICES if name == "BSD-3-Clause"][0]
    cases["* " + full.replace(" the ", "\n * the ")] = "BSD-3-Clause"
    found = licenses.license_notices(corpus(list(cases))).collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, name) for i, name in enumerate(cases.values()) if name}


def test_licence_notices_in_comments(corpus):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal"""
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    texts = [mark + notice.replace("\n", "\n" + mark) for notice in (mit, gpl) for mark in ("# ", " * ", "// ", "#")]
    found = licenses.license_notices(corpus(texts)).collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, "MIT" if i < 4 else "GPL-3.0") for i in range(8)}
    assert all(r.containment == 1 for r in found)


def test_likelihood_prefers_the_order_of_the_corpus(corpus, odd_texts):
    chance = random.Random(2)
    cycle = "red green blue white black amber violet silver".split()
    ordered = [" ".join(cycle[(start + i) % 8] for i in range(200)) for start in range(8) for _ in range(100)]
    mixed = ordered[0].split(" ")
    chance.shuffle(mixed)
    texts = [*odd_texts[:7], *ordered, " ".join(mixed)]
    rows = {r.doc_id: r for r in language_model.pseudo_likelihood(corpus(texts).coalesce(1)).collect()}
    assert len(rows) == len(texts)
    assert rows[0].n_words == 0 and rows[0].per_word is None and rows[0].log_likelihood == 0
    assert rows[10].per_word > rows[len(texts) - 1].per_word + 0.5


def test_each_word_has_a_probability_of_its_own():
    import numpy as np

    for size in (1, 30, 48, 50, 300, 9000):
        tree = language_model.Tree(size)
        taken, open_to = tree.paths(np.arange(size))
        assert len(np.unique(taken, axis=0)) == size
        around = np.full((4, size), size // 2)
        fit = language_model.Network(tree).log_probability(around, np.arange(size), taken, open_to)
        assert np.isclose(np.exp(fit).sum(), 1, atol=1e-4)


def test_neighbours_tell_rare_words_apart(corpus, prose):
    common = [f"common{i}" for i in range(60)]
    chance = random.Random(4)
    texts = []
    for i in range(3000):
        pair = ("left", "sinister") if i % 2 else ("right", "dexter")
        texts.append(" ".join([*chance.choices(common, k=60), *pair, pair[0]]))
    texts += ["left sinister left", "left dexter left", "right dexter right", "right sinister right"]
    rows = {r.doc_id: r.log_likelihood for r in language_model.pseudo_likelihood(corpus(texts).coalesce(1)).collect()}
    assert rows[3000] > rows[3001] + 1 and rows[3002] > rows[3003] + 1
