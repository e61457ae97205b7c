"""Quality rules against a plain count, and the classifier on documents that it hasn't learnt."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from chargewatch.llm import quality_classifier, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines, seen, again = text.split("\n"), set(), 0
    for line in lines:
        again += line in seen and bool(WORD.search(line))
        seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "é#", " ", " ", "\n", "\t", "\xa0", "\x1c", "|"]), max_size=40))
def test_counts_match_the_definitions(parts):
    text = "".join(parts)
    assert quality_rules.text_counts(text)[:5] == plain_counts(text)


def prose(i, n=60):
    return " ".join(f"word{(i * 31 + j * j) % 977}" for j in range(n))


def test_limits_follow_the_group(spark):
    rows = [(i, prose(i), "en", "web") for i in range(300)]
    rows += [(1000 + i, prose(i).replace(" ", " | "), "en", "tables") for i in range(300)]
    rows += [(2000, prose(7).replace(" ", " | "), "en", "web"), (2001, None, None, None), (2002, "", "en", "new"), (2003, prose(3), None, None), (2004, "few words", "en", "web")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("verdict", quality_rules.F.lit(1))
    kept = quality_rules.accepted_documents(frame)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in frame.collect()} - {r.doc_id for r in kept.collect()} == {2000, 2001, 2002, 2004}
    assert quality_rules.accepted_documents(frame.limit(0)).count() == 0


def test_repeated_lines_alone_reject_a_text(spark):
    rows = [(i, prose(i), "en", "web") for i in range(300)]
    line = "the same five words again"
    repeated = "\n".join([prose(5, 40), line, prose(6, 20), *[line] * 5])
    once = "\n".join([prose(5, 40), line, prose(6, 20), prose(8, 25)])
    frame = spark.createDataFrame([*rows, (1000, repeated, "en", "web"), (1001, once, "en", "web")], "doc_id long, text string, lang string, source string")
    measured, counts = quality_rules.measured(frame)
    accepted = quality_rules.limits(measured, counts)
    out, verdict = quality_rules.judged(measured, counts, accepted)
    assert [tuple(r) for r in out.where(f"not {verdict}.kept").select("doc_id", f"{verdict}.base_failed").collect()] == [(1000, False)]
    wide = accepted.withColumn("dup_line_share", quality_rules.F.expr("named_struct('low', 0D, 'high', 1D)"))
    out, verdict = quality_rules.judged(measured, counts, wide)
    assert out.where(f"not {verdict}.kept").count() == 0


def area(pairs):
    """The chance that a good document scores above a bad one."""
    good, bad = [s for s, q in pairs if q], [s for s, q in pairs if not q]
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = quality_classifier.quality_scores(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    assert area([(r.score, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]) > 0.95


def test_votes_match_a_plain_count():
    """Every text against every labelled one, without blocks; the texts are made up."""
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["ab", "cd", "ab ab", "xyz", "é"], k=rng.randint(0, 30))) for _ in range(700)]
    terms, labels = quality_classifier.term_shares(texts[:60]), np.array([i % 3 == 0 for i in range(60)], int)
    weights = quality_classifier.term_weights(terms, labels)
    axes = np.random.default_rng(1).normal(size=(quality_classifier.TERMS, 8)).astype(np.float32)
    model = quality_classifier.NeighbourModel(weights, axes, None, labels, np.where(labels, 1.0, 2.5), 0.25)
    model.vectors = model.latent(terms)
    for text, score in zip(texts, model.scores(texts), strict=True):
        own = (quality_classifier.term_shares([text])[0] * weights) @ axes
        size = np.linalg.norm(own)
        alike = sorted(((float(own @ other) / size if size else 0, i) for i, other in enumerate(model.vectors)), reverse=True)[:quality_classifier.NEIGHBOURS]
        votes = [(max(0, a) * model.votes[i], labels[i]) for a, i in alike]
        total = sum(v for v, _ in votes)
        assert abs(score - (sum(v * good for v, good in votes) / total if total else 0.25)) < 0.02, text


def test_odd_texts_and_missing_labels_are_scored(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 2), (None, "x" * 100_000, 3)], "doc_id long, text string, score int")
    none = spark.createDataFrame([(1, None), (None, 1), (2, 7)], "doc_id long, quality int")
    assert sorted(quality_classifier.good_documents(docs, none).collect(), key=str) == sorted(docs.collect(), key=str)
