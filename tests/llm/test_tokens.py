"""Encoding against the plain library, and packing against its own rules, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chargewatch.llm.byte_bpe import ByteBpe, encoded
from chargewatch.llm.packing import Packer, packed

TEXTS = ["", "a", " ", "  two  spaces \n\n and lines\n", "it's Élan 123,456 <|endoftext|>", "é" * 90, "x" * 300 + " y", "　wide\xa0space \x1c x" * 9, "🙂🙂 ok" * 40]


@cache
def tokenizer(special: bool) -> Tokenizer:
    made = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    made.encode_special_tokens = not special
    return made


def whole(text: str, special: bool = False) -> list[int]:
    return tokenizer(special).encode(text, add_special_tokens=False).ids


def test_halves_join_to_the_ids_of_the_whole_text():
    for special in (False, True):
        for leaf in (1, 2, 7, 50):
            bpe = ByteBpe(leaf=leaf, special=special)
            for text in TEXTS:
                ids = bpe.encode(text)
                assert ids.tolist() == whole(text, special), (leaf, text)
                assert bpe.decode(ids) == text.encode()


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("ab '\n\t 1é. s"), max_size=60))
def test_any_cut_gives_the_same_ids(text):
    small, large = _bpes()
    assert small.encode(text).tolist() == large.encode(text).tolist()


def _bpes(made=[]):
    if not made:
        made += [ByteBpe(leaf=3), ByteBpe()]
    return made


def test_null_text_has_no_tokens_and_other_columns_stay(spark):
    rows = encoded(spark.createDataFrame([(1, None, "k"), (2, "one two", "l")], "doc_id long, text string, token_ids string")).collect()
    assert [(r[0], r[2], len(r[3])) for r in rows] == [(1, "k", 0), (2, "l", len(whole("one two")))]


def check_pieces(pieces, texts, length):
    """Every id once, sequences gapless and full or a power of two."""
    sequences, docs = defaultdict(list), defaultdict(list)
    for doc, start, size, crc, total, sequence, offset in pieces:
        sequences[sequence].append((offset, size))
        docs[doc].append((start, size, crc))
        assert total == len(whole(texts[doc] or "", True)) + 1
    for parts in sequences.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at == length or at & (at - 1) == 0
    assert docs.keys() == texts.keys()
    for doc, parts in docs.items():
        ids, at = np.array([*whole(texts[doc] or "", True), 0], "<u4"), 0
        for start, size, crc in sorted(parts):
            assert start == at and crc == zlib.crc32(ids[start:start + size].tobytes())
            at += size
        assert at == len(ids)


def test_each_id_is_packed_once(spark):
    texts = {i: (hashlib.sha256(str(i).encode()).hexdigest() + " ") * (i % 9) for i in range(60)} | {100: None, 101: "long text " * 900, 102: "one <|endoftext|> two"}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    check_pieces(packed(frame, length=256).collect(), texts, 256)


def test_each_document_goes_where_the_sum_of_squares_is_least():
    """Tries every level and sums up the squares of all counts anew."""
    rng, length, full = np.random.default_rng(2), 24, []
    packer = Packer(lambda sequence, offset, piece: full.append(piece), length)
    counts = np.zeros(length + 1, int)
    for doc in range(500):
        size = int(rng.integers(1, length))
        options = {}
        for level in range(length - size + 1):
            if level == 0 or counts[level]:
                after = counts.copy()
                after[level] -= level > 0
                after[level + size] += 1
                options[level] = int((after[1:length] ** 2).sum())
        before = packer.counts.copy()
        packer.add(doc, np.full(size, doc))
        moved = packer.counts - before
        level = next((i for i in range(1, length) if moved[i] < 0), 0)
        assert options[level] == min(options.values())
        counts[level] -= level > 0
        counts[level + size] += level + size < length
        assert packer.counts.tolist() == counts.tolist()
    packer.finish()
    assert sorted({int(piece[0]) for piece in full}) == list(range(500))


def test_no_documents_give_no_pieces(spark):
    assert packed(spark.createDataFrame([], "doc_id long, text string")).count() == 0
