"""Token counts and packing against the tokenizer itself."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm import packing, token_counts


def test_counts_equal_the_tokenizer(corpus, odd_texts, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    got = {r.doc_id: r for r in token_counts.count_tokens(corpus(odd_texts), tokenizer, limit=100).collect()}
    for i, text in enumerate(odd_texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 100)


def test_any_text_encodes_as_the_tokenizer_does(tokenizer):
    library, ids = Tokenizer.from_file(tokenizer), packing._encoder(tokenizer)
    count = token_counts._counter(tokenizer)

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from("ab'sé \n\t 1.,!|<>中\u00a0\x1c"), max_size=30))
    def same(text):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids([text])[0], "<u4").tolist() == expected
        assert count([text]) == [len(expected)]

    same()


def test_packing_round_trip(corpus, odd_texts, prose, tokenizer):
    texts = odd_texts + [prose(i, 20 + 7 * i) for i in range(60)]
    library, capacity = Tokenizer.from_file(tokenizer), 512
    pieces = packing.pack(corpus(texts), tokenizer, capacity).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    total = 0
    for i, text in enumerate(texts):
        ids, start = [*library.encode(text or "", add_special_tokens=False).ids, 0], 0
        for n, piece in enumerate(sorted(by_document[i], key=lambda p: p.piece)):
            part = np.array(ids[start:start + piece.length], "<u4").tobytes()
            assert (piece.piece, piece.start, piece.ids_crc32) == (n, start, zlib.crc32(part))
            assert n == 0 or piece.length == capacity
            start += piece.length
        assert start == len(ids)
        total += len(ids)
    for places in by_sequence.values():
        filled = 0
        for offset, length in sorted(places):
            assert offset == filled
            filled += length
        assert filled <= capacity
    assert len(by_sequence) <= 1.02 * total / capacity + 1


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30), max_size=25))
def test_plans_use_every_piece_once(counts):
    used = defaultdict(int)
    for lengths, times in packing.plan(counts, 40):
        assert sum(lengths) <= 40 and times > 0
        for length in lengths:
            used[length] += times
    assert used == counts


def test_empty_table(corpus, tokenizer):
    none = corpus(["x"]).where("false")
    assert packing.pack(none, tokenizer).count() == 0
    assert token_counts.count_tokens(none, tokenizer).count() == 0
