"""Pattern packing against its own rules, on small made-up texts and length counts."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chargewatch.llm.pattern_packing import END, packed_by_patterns, patterns, planned


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def ids_of(text: str | None) -> np.ndarray:
    return np.array([*tokenizer().encode(text or "", add_special_tokens=False).ids, END], "<u4")


def test_patterns_are_all_ways_to_fill_a_sequence():
    found = {tuple(row) for row in patterns(12).tolist()}
    assert found == {(a, b, c) for a in range(12) for b in range(1, a + 1) for c in range(b + 1) if a + b + c == 12}


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 40), min_size=24, max_size=24))
def test_plans_take_up_every_piece_and_overfill_nothing(counts):
    histogram = np.array([0, *counts])
    used = np.zeros_like(histogram)
    for lengths, times in planned(histogram):
        assert sum(size * copies for size, copies in lengths.items()) <= 24
        for size, copies in lengths.items():
            used[size] += copies * times
    assert used.tolist() == histogram.tolist()


def test_plans_come_close_to_the_fewest_sequences_possible():
    rng = np.random.default_rng(5)
    for documents in (2_000, 200_000):
        sizes = np.clip(rng.lognormal(6, 0.9, documents), 1, 1024).astype(int)
        sequences = sum(times for _, times in planned(np.bincount(sizes, minlength=1025)))
        assert sequences <= 1.01 * max(sizes.sum() / 1024, np.count_nonzero(sizes > 512))


def test_every_piece_has_its_own_place(spark):
    words = "some words of a made-up text, with numbers 12 345 ".split()
    texts = {i: " ".join(words[j % len(words)] for j in range(i % 40)) for i in range(150)}
    texts |= {500: None, 501: "long text " * 700, 502: "one <|endoftext|> two"}
    frame = spark.createDataFrame([(k, v, 0) for k, v in texts.items()], "doc_id long, text string, length int").repartition(3)
    rows = packed_by_patterns(frame, length=64, with_ids=True).collect()
    sequences, docs = defaultdict(list), defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
        docs[row.doc_id].append(row)
    for parts in sequences.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= 64
    assert docs.keys() == texts.keys()
    for doc, parts in docs.items():
        ids, at = ids_of(texts[doc]), 0
        for number, row in enumerate(sorted(parts, key=lambda r: r.piece)):
            part = ids[at:at + row.length]
            assert (row.piece, row.start, row.ids_crc32, row.ids) == (number, at, zlib.crc32(part.tobytes()), part.tolist())
            assert row.length == 64 or number == 0
            at += row.length
        assert at == len(ids) and len(parts) == -(-len(ids) // 64)


def test_repeated_ids_and_empty_tables(spark):
    frame = spark.createDataFrame([(None, "a"), (None, "a"), (1, ""), (1, "")], "doc_id long, text string")
    rows = packed_by_patterns(frame).collect()
    assert len(rows) == 4 and sorted(r.offset for r in rows) == [0, 2, 4, 5]
    assert packed_by_patterns(frame.where("false")).count() == 0
