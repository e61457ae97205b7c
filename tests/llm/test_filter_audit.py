"""The audit of filters against running each order, on small made-up texts."""

from __future__ import annotations

import random
import re
from itertools import permutations

from chargewatch.llm.filter_audit import filter_interactions, shared_counters, with_repeats


def masks_of(docs):
    first = {}
    for doc, text, _ in docs:
        if doc is not None:
            first[text or ""] = min(doc, first.get(text or "", doc))
    for doc, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": doc is not None and first[text] < doc}
        yield doc, lang or "", {name for name, fail in fails.items() if fail}


def audited(docs, labels):
    """Runs the filters one after the other, in every order."""
    masks, rows = list(masks_of(docs)), {}
    orders = ["".join(order) for order in permutations("ABCDE")]
    for part in {lang for _, lang, _ in masks}:
        removals = dict.fromkeys("ABCDE", 0)
        for order in orders:
            left = [(doc, fails) for doc, lang, fails in masks if lang == part]
            gone = []
            for step, letter in enumerate(order, 1):
                out = [(doc, fails) for doc, fails in left if letter in fails]
                left = [(doc, fails) for doc, fails in left if letter not in fails]
                marked = lambda at: sum(labels.get(doc, (0, 0))[at] == 1 for doc, _ in out)
                unique = sum(fails == {letter} for _, lang, fails in masks if lang == part)
                rows[part, order, step] = [len(left), len(out), sum(letter in fails for _, fails in gone), unique, marked(0), marked(1)]
                removals[letter] += len(out)
                gone += out
        for order in orders:
            for step, letter in enumerate(order, 1):
                rows[part, order, step].append(removals[letter])
    return rows


def made_up():
    pick = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    docs = []
    for i in range(60):
        text = " ".join(pick.choices(words[:pick.choice([60, 300])], k=pick.choice([5, 99, 100, 160])))
        text = text.upper() if i % 7 == 0 else text + " 5%" if i % 5 == 0 else text
        docs.append((i, text, pick.choice(["en", "de", None, ""])))
    docs += [(100 + i, docs[i % 4][1], "en") for i in range(20)]
    return docs + [(200, None, "fr"), (201, "", "fr"), (202, "\x1c　é" * 50, "fr"), (None, docs[0][1], "fr"), (3, docs[3][1], "de"), (7, docs[3][1], "de")]


def test_counts_are_those_of_running_every_order(spark):
    docs = made_up()
    labels = {i: (i % 2, i % 3 == 0) for i in range(0, 120, 2)}
    frame = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, lang string, part string").repartition(4)
    marks = spark.createDataFrame([(k, a, int(b)) for k, (a, b) in labels.items()] + [(2, 0, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = filter_interactions(frame, marks).collect()
    assert {tuple(row[:3]): list(row[3:]) for row in rows} == audited(docs, labels) and len(rows) == 600 * 4


def test_too_few_counters_change_nothing(spark):
    docs = spark.createDataFrame([(i, f"text {i // 2}" if i < 40 else f"text {i}") for i in range(400)], "doc_id long, text string")
    facts = docs.selectExpr("doc_id", "xxhash64(text) as key")
    for most in (64, 1 << 20):
        rows = with_repeats(docs, facts, most).where("repeated").collect()
        assert sorted(row.doc_id for row in rows) == list(range(1, 40, 2))
    counters, found = shared_counters(facts.where("doc_id >= 40"), "key")
    assert counters == 8192 and sum(int(word).bit_count() for word in found) < 60


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_interactions(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
