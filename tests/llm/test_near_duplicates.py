"""Near-duplicate groups against all pairs compared one by one, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np

from chargewatch.llm import near_duplicates as nd


def plain_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, percent=85):
    sets, root = {i: plain_set(t) for i, t in rows}, {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, x in sets.items():
        for b, y in sets.items():
            if a < b and x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def edited(words, n, rng):
    words = list(words)
    for at in rng.sample(range(len(words)), n):
        words[at] = f"new{rng.random()}"
    return " ".join(words)


def corpus():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 6)))
    texts = [None, "", " \n", "one", "ONE", "one two", "Straße A", "straße a"]
    line = " ".join(word() for _ in range(20))
    for _ in range(25):
        base = [word() for _ in range(rng.choice([6, 30, 120, 400]))]
        texts += [" ".join(base), " ".join(base).upper(), line + "\n" + " ".join(base)]
        texts += [edited(base, max(0, round(len(base) * share)), rng) for share in (0.005, 0.01, 0.02, 0.03, 0.05)]
    base = [word() for _ in range(150)]
    texts += [edited(base, rng.randint(0, 8), rng) for _ in range(150)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_all_pairs(spark, monkeypatch):
    rows = corpus()
    expected = brute_force(rows)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    for block in (512, 40, 6):
        monkeypatch.setattr(nd, "BLOCK_ROWS", block)
        assert {r[0]: tuple(r[1:]) for r in nd.duplicate_groups(frame).collect()} == expected


def test_groups_follow_the_similarity_asked_for(spark):
    rows = corpus()
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert brute_force(rows, 80) != brute_force(rows)
    assert {r[0]: tuple(r[1:]) for r in nd.duplicate_groups(frame, percent=80).collect()} == brute_force(rows, 80)


def test_shortened_and_extended_copies_are_linked():
    rng = np.random.default_rng(3)
    for share in (0.85, 0.86, 0.9):
        for _ in range(300):
            long = np.unique(rng.integers(0, 1 << 63, 1000, np.uint64))
            short = np.sort(rng.choice(long, int(np.ceil(share * len(long))), replace=False))
            assert nd.joining_links(np.array([1, 2]), [short, long]) and nd.joining_links(np.array([1, 2]), [long, short])


def test_estimate_counts_the_smallest_values_of_the_union():
    rng = np.random.default_rng(4)
    for size in (20, 60, 200):
        sets = [np.unique(rng.choice(size, int(size * rng.uniform(0.5, 1)), replace=False)).astype(np.uint64) for _ in range(12)]
        for least in (20, 27, 34):
            expected = np.zeros(len(sets), bool)
            for i, a in enumerate(sets):
                for j, b in enumerate(sets):
                    union = np.union1d(a[:nd.SKETCH], b[:nd.SKETCH])[:nd.SKETCH]
                    expected[i] |= i != j and np.isin(union, np.intersect1d(a, b)).sum() * nd.SKETCH >= least * len(union)
            assert nd.likely_linked([s[:nd.SKETCH] for s in sets], least).tolist() == expected.tolist()


def test_documents_still_apart_meet_each_other(spark, monkeypatch):
    """In a long list every two documents meet, unless they are joined already."""
    monkeypatch.setattr(nd, "BLOCK_ROWS", 10)
    roots = {i: 0 for i in range(100)} | {i: 100 for i in range(100, 140)} | {i: 140 + (i - 140) // 3 * 3 for i in range(140, 170)}
    lists = spark.createDataFrame([(value, i, 8) for value, top in ((1, 170), (2, 100)) for i in range(top)], "value long, doc_id long, size long")
    groups = spark.createDataFrame([(i, root) for i, root in roots.items() if i != root], "doc_id long, component_id long")
    met = {}
    for meeting, doc in nd.blocks_apart(lists, groups).collect():
        met.setdefault(meeting, set()).add(doc)
    together = {(a, b) for docs in met.values() for a in docs for b in docs}
    assert all((a, b) in together for a in roots for b in roots if roots[a] != roots[b])
    assert nd.blocks_apart(lists.where("value = 2"), groups).count() == 0


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(101, 100)], "a long, b long")
    assert dict(nd.components(edges).collect()) == {i: 0 for i in range(1, 41)} | {101: 100}


def test_odd_rows(spark):
    text = "a b c d e f g"
    rows = [(None, text, "x"), (3, text, "x"), (3, text, "y"), (7, text, None), (None, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    assert sorted(nd.without_duplicates(frame).collect(), key=str) == sorted((spark.createDataFrame([r for r in rows if r[0] != 7], frame.schema)).collect(), key=str)
    assert nd.duplicate_groups(frame.limit(0)).count() == 0


def test_an_id_of_different_texts_loses_none_of_them(spark):
    text, other = "a b c d e f g h i j k l m n o p q r s t u v", "w x y z one two three four five six"
    rows = [(1, text), (3, text + " more"), (3, other), (4, text), (5, other)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, nd.without_duplicates(frame).collect())) == sorted(row for row in rows if row[0] != 4)
    groups = sorted(tuple(row) for row in nd.duplicate_groups(frame).select("doc_id", "component_id", "kept").collect())
    assert groups == [(1, 1, True), (3, 3, True), (3, 3, True), (4, 1, False), (5, 5, True)]


def test_overlaps_in_column_blocks():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 90, 40)) for _ in range(7)]
    assert nd.overlaps(sets).tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]


def test_lists_of_joined_documents_are_not_compared_again(spark):
    lists = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 3), (3, 4), (3, 5)], "value long, doc_id long")
    joined = spark.createDataFrame([(2, 1), (5, 4)], "doc_id long, component_id long")
    assert [row.value for row in nd.lists_apart(lists, joined).collect()] == [2]


def test_lists_of_the_same_documents_are_merged(spark):
    """Documents of a list stay together, and similar texts don't meet again for each value that they share."""
    rng = random.Random(6)
    lists = {value: rng.sample(range(200), 160) for value in range(20)} | {20: [0, 500], 21: list(range(300, 340)), 22: [5, *range(320, 340)]}
    frame = spark.createDataFrame([(value, doc) for value, docs in lists.items() for doc in docs], "value long, doc_id long")
    merged = {}
    for value, doc in nd.merged_lists(frame).collect():
        merged.setdefault(value, []).append(doc)
    assert all(any(set(docs) <= set(found) for found in merged.values()) for docs in lists.values())
    assert sum(map(len, merged.values())) < 700 < sum(map(len, lists.values()))
    assert sorted([0, 500]) in map(sorted, merged.values())
