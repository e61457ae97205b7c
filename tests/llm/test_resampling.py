"""The draw of documents against a plain statement of it, on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chargewatch.llm.resampling import kth_key, resampled


def drawn(docs, target, percent, least_words, longest_run, buckets):
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]

    source, aim = Counter(), Counter()
    for _, text in docs:
        source.update(runs(text)[1])
    for text in target:
        aim.update(runs(text)[1])
    size, goal, rows = source.total(), aim.total(), []
    for doc, text in docs:
        words, found = runs(text)
        weight = sum(math.floor(1000 * math.log((aim[b] + 1) * (size + buckets) / ((source[b] + 1) * (goal + buckets)))) for b in found)
        share = (int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(share))), words >= least_words])
    able = sorted((row for row in rows if row[4]), key=lambda row: (-row[3], row[0] is not None, row[0]))
    ranks = Counter()
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[4] = rank
    return sorted(([*row[:4], None if isinstance(row[4], bool) else row[4]] for row in rows), key=str)


@pytest.mark.parametrize("longest_run", [1, 2])
def test_ranks_are_those_of_sorting_all_scores(spark, longest_run):
    pick = random.Random(7)
    words = ["Alpha", "beta", "é9", "gamma_delta", "x", "\x7f", "12", "ÀB"] + [f"w{i}" for i in range(40)]
    docs = [(i, " ".join(pick.choices(words, k=pick.randrange(40)))) for i in range(300)]
    docs += [(900, None), (901, ""), (None, docs[0][1] + " beta" * 20), (5, "beta x " * 30), (5, "beta x " * 30), (5, "beta x " * 30)]
    target = ["beta x", "w1 w2 beta", None]
    frame = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, rank int").repartition(4)
    aim = spark.createDataFrame([(text,) for text in target], "text string")
    rows = resampled(frame, aim, 30, 10, longest_run=longest_run, buckets=50).collect()
    assert sorted(map(list, rows), key=str) == drawn(docs, target, 30, 10, longest_run, 50)


def test_kth_key_with_ties_and_nulls(spark):
    values = [(i % 7, i % 3 or None) for i in range(200)] + [(3, 1)] * 150
    rows = spark.createDataFrame(values, "a int, b int")
    order = sorted(values, key=lambda v: (v[0], v[1] is not None, v[1]))
    for k in (1, 2, 100, 200, 349, 350):
        assert kth_key(rows, F.struct("a", "b"), k, pivots=3) == order[k - 1]
    assert kth_key(rows, F.struct("a", "b"), 351) is None and kth_key(rows, F.struct("a", "b"), 0) is None


def test_nothing_is_drawn_from_few_or_no_documents(spark):
    docs = spark.createDataFrame([(1, "word " * 30), (2, None)], "doc_id long, text string")
    target = spark.createDataFrame([], "text string")
    assert [row["rank"] for row in resampled(docs, target).collect()] == [None, None]
    assert resampled(docs.where("false"), target).count() == 0
