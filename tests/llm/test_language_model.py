"""Counts and base scores against a plain count, and the model on documents that it hasn't learnt."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from chargewatch.llm import language_model


def words(text):
    small = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return [*re.findall(r"[^\x20\x09-\x0D]+", small), None]


def test_scores_match_plain_counts(spark, data_root, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 2000)
    folder = f"{data_root}/odd"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    counts = Counter(w for i, t in texts.items() if not held_out[i] for w in words(t))
    total, distinct = sum(counts.values()), len(counts)
    rows = language_model.document_scores(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = words(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out[r.doc_id], len(own), total)
        assert r.n_known == sum(w in counts for w in own)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own), rel_tol=1e-9)
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_exchange_puts_words_of_one_kind_together():
    pairs = np.zeros((13, 13))
    pairs[1:6, 6:11] = pairs[6:11, 1:6] = 50  # two kinds of words that take turns
    pairs[0, 1:6] = pairs[6:11, 0] = 5
    own = language_model.exchange_classes(pairs, fixed=2, classes=2)
    assert own[0] == 0 and own[-2:].tolist() == [3, 4]
    assert len(set(own[1:6])) == len(set(own[6:11])) == 1 and own[1] != own[6]


def made_up(count, seed):
    """Sentences in which nouns and verbs take turns; most words are rare."""
    pick = random.Random(seed)
    word = lambda kind: f"{kind}{min(int(pick.paretovariate(0.6)), 400)}"
    return [" ".join(word("NV"[i % 2]) for i in range(pick.randrange(2, 30))) for _ in range(count)]


def test_model_scores_match_a_plain_model(spark, monkeypatch):
    """Takes the classes that were found, and does all else with plain counts."""
    monkeypatch.setattr(language_model, "FREQUENT", 40)
    texts = made_up(400, 1)
    frame = lambda rows: spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(3)
    model = language_model.fit(frame(texts), seeds=20, classes=2)
    code = lambda word: int(language_model.hash_array(np.array([language_model.END if word is None else word.encode()], object), categorize=False).view(np.int64)[0])
    counts = Counter(w for text in texts for w in words(text))
    found = {r.word: (r.n, r["class"]) for r in model.known.collect()}
    kinds = {w: found[code(w)][1] for w in counts}
    assert {w: found[code(w)][0] for w in counts} == counts and len(found) == len(counts)
    # nouns and verbs end up in different classes, also those that are too rare to be held by every task
    nouns, verbs = (Counter(kinds[w] for w, n in counts.items() if w and w[0] == kind and n > 1) for kind in "nv")
    assert nouns.most_common(1)[0][0] != verbs.most_common(1)[0][0] and set(nouns) | set(verbs) == {1, 2}
    assert all(most.most_common(1)[0][1] >= 0.9 * most.total() for most in (nouns, verbs)) and nouns.total() > 80
    # the class before counts for every word, also for those that only the join knows
    assert len(model.words) < len(counts)
    context = lambda w: kinds.get(w, 3)
    pairs = Counter((context(before), kinds[w]) for text in texts for before, w in zip([None, *words(text)], words(text), strict=False))
    inside = [sum(n + 0.5 for w, n in counts.items() if kinds[w] == kind) + 0.5 * (kind == 3) for kind in range(4)]
    new = [*made_up(20, 2), "unseen n1 Unseen", "", None]
    for row in language_model.scored(frame(new), model).collect():
        score = 0
        for before, w in zip([None, *words(new[row.doc_id])], words(new[row.doc_id]), strict=False):
            h, kind = context(before), kinds.get(w, 3)
            score += math.log10((pairs[h, kind] + 0.5) / sum(pairs[h, g] + 0.5 for g in range(4)) * (counts[w] + 0.5) / inside[kind])
        assert math.isclose(row.score, score, rel_tol=1e-9)


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, None), (None, "some words")], "doc_id long, text string")
    model = language_model.fit(docs.limit(0))
    assert all(r.score < 0 and r.n_known == 0 for r in language_model.scored(docs, model).collect())
    assert language_model.scored(docs.limit(0), language_model.fit(docs)).count() == 0
