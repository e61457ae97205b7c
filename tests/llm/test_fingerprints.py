"""Fingerprints and the search among them, against a plain comparison."""

from __future__ import annotations

import hashlib
import random

from chargewatch.llm import simhash


def test_search_finds_all_pairs_within_the_radius(spark):
    rng = random.Random(3)
    known = [rng.getrandbits(64) for _ in range(60)]
    for base in known[:30]:
        for _ in range(4):
            known.append(base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5))))
    signed = [(x - (1 << 64) if x >> 63 else x,) for x in known] + [(None,)]
    frame = spark.createDataFrame(signed, "fingerprint long")
    found = simhash.within_radius(frame, frame).collect()
    bits = {x for (x,) in signed if x is not None}
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == {(a, b) for a in bits for b in bits if ((a ^ b) & (1 << 64) - 1).bit_count() <= simhash.RADIUS}


def test_edited_texts_take_their_end_from_the_next_document(spark):
    texts = {i: f"é{i}" * i + "🙂 end" for i in range(0, 40, 3)} | {50: None, 51: "", 7: "x" * 5000, None: "no id"}
    docs = spark.createDataFrame([*texts.items(), (7, texts[7])], "doc_id long, text string")
    order = sorted((i for i in texts if i is not None), reverse=True) + [None]
    rows = simhash.edited_documents(docs).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        doc = None if row.doc_id == simhash.NO_ID else row.doc_id
        text, after = texts[doc] or "", texts[order[(order.index(doc) + 1) % len(order)]] or ""
        third = len(text) // 3
        assert row.edited == text[:len(text) - third] + after[:third]
    assert simhash.edited_documents(docs.limit(0)).count() == 0


def test_one_document_is_its_own_neighbour(spark):
    assert simhash.edited_documents(spark.createDataFrame([(1, "abcdef")], "doc_id long, text string")).first().edited == "abcdab"


def test_fingerprints_depend_on_the_words_alone(spark):
    texts = ["One two three four", "one  two\nthree four ", "", " ", None, "one"]
    rows = {r.i: r.fingerprint for r in simhash.fingerprints(spark.createDataFrame(list(enumerate(texts)), "i long, text string"), ["i"]).collect()}
    assert rows[0] == rows[1] and rows[2] == rows[3] == rows[4] and len(set(rows.values())) == 3


def test_edited_documents_stay_nearer_than_others(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = simhash.fingerprint_stability(spark, folder).collect()
    order = sorted(texts, reverse=True)
    after = dict(zip(order, order[1:] + order[:1], strict=True))
    assert {r.doc_id for r in rows} == texts.keys() and len(rows) == len(texts)
    for r in rows:
        text, third = texts[r.doc_id], len(texts[r.doc_id]) // 3
        assert r.edited_sha256 == hashlib.sha256((text[:len(text) - third] + texts[after[r.doc_id]][:third]).encode()).hexdigest()
    assert sum(r.near_edited > r.near_next for r in rows) > 0.9 * len(rows)
