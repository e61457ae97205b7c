"""What each filter of a corpus removes, for every order in which the filters could run.

A document fails some set of filters, its mask. How many documents have each mask is all that
any order depends on, so texts are judged once and all orders follow from a few counts.

The costly filter is the one for repeated texts. Every text adds to a few counters of a
counting Bloom filter; tasks count for themselves and the counts are added up. A text with a
counter of one is certainly unique. Only the others are grouped by their whole text to find
the smallest id of each.
"""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch.llm.common import landed, per_text
from chargewatch.sources.tables import read_table

#: Counters that each text adds to, and counters for each text. One unique text in 70 finds all of its own shared.
HASHES, COUNTERS = 2, 16
#: The filter never has more counters than this, one bit of each being sent to every executor
#: (128 MB). Beyond 67 million texts more unique ones are grouped too, which only takes longer.
MOST_COUNTERS = 1 << 30

_MARKS = re.compile(rb"[#$%&*|]")
_CAPITALS = bytes(range(65, 91))


def failed_rules(text: str) -> tuple[int]:
    """The filters that a text fails by itself, one bit each.

    A (1): fewer than 100 words. B (2): distinct words are under 80 % of all. C (4): capital
    letters A-Z are over 10 % of the characters. D (8): it holds one of ``#$%&*|``.
    """
    raw = text.encode()
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    fails = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * len(text), bool(_MARKS.search(raw)))
    return (sum(fail << bit for bit, fail in enumerate(fails)),)


def _cells(key: Column, counters: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(i)), F.lit(counters)) for i in range(HASHES)]


def shared_counters(keys: DataFrame, key: str, most_counters: int = MOST_COUNTERS) -> tuple[int, np.ndarray]:
    """The number of counters for these text hashes, and a bit for each that is above one."""
    wanted = max(COUNTERS * keys.count(), 64)
    counters = min(1 << (wanted - 1).bit_length(), most_counters)
    cells = keys.select(F.explode(F.array(*_cells(F.col(key), counters))).alias("cell"))
    shared = cells.groupBy("cell").count().where("count > 1")
    bit = F.expr("shiftleft(1L, cast(cell & 63 as int))")
    words = shared.groupBy(F.shiftright("cell", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    found = np.zeros(max(counters >> 6, 1), np.int64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy()
    return counters, found


def with_repeats(docs: DataFrame, facts: DataFrame, most_counters: int = MOST_COUNTERS) -> DataFrame:
    """``facts`` with ``repeated``: whether a smaller id has the same text.

    ``docs`` has the columns doc_id and text, ``facts`` doc_id and ``key``, the hash of the
    text. Rows without an id neither repeat others nor are repeated.
    """
    counters, found = shared_counters(facts.select("key"), "key", most_counters)
    known = docs.sparkSession.sparkContext.broadcast(found)

    @F.pandas_udf("boolean")
    def all_shared(first: pd.Series, second: pd.Series) -> pd.Series:
        hit = [(known.value[cells.to_numpy() >> 6] >> (cells.to_numpy() & 63)) & 1 for cells in (first, second)]
        return pd.Series((hit[0] & hit[1]) == 1)

    possible = all_shared(*_cells(F.col("key"), counters))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("key")).where("doc_id is not null").where(possible)
    firsts = texts.groupBy("text").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.xxhash64("text").alias("key")).distinct().withColumn("first", F.lit(True))
    rows = facts.withColumn("possible", possible).join(firsts, ["doc_id", "key"], "left")
    return rows.withColumn("repeated", F.col("possible") & F.col("doc_id").isNotNull() & F.col("first").isNull()).drop("possible", "first")


def outcomes(letters: str) -> pd.DataFrame:
    """What happens to a document of each mask at each step of each order of the filters."""
    rows = []
    orders = ["".join(order) for order in permutations(letters)]
    bits = {letter: 1 << i for i, letter in enumerate(letters)}
    for mask in range(1 << len(letters)):
        for order in orders:
            before = 0
            for step, letter in enumerate(order, 1):
                bit = bits[letter]
                fails, gone = bool(mask & bit), bool(mask & before)
                before |= bit
                # in an equal share of all orders, each of the filters that it fails comes first
                rows.append((mask, order, step, not mask & before, fails and not gone, fails and gone, mask == bit, len(orders) // mask.bit_count() if fails else 0))
    return pd.DataFrame(rows, columns=["mask", "filter_order", "step", "is_kept", "is_removed", "is_redundant", "is_unique", "orders"])


def interactions(masks: DataFrame, letters: str) -> DataFrame:
    """Per part, order and step: what its filter removes, and what others had removed before.

    ``masks`` has the columns part, mask, good, toxic and ``documents``, how many these are.
    ``shapley`` adds up what the step's filter removes over all orders.
    """
    steps = masks.sparkSession.createDataFrame(outcomes(letters), "mask int, filter_order string, step int, is_kept boolean, is_removed boolean, is_redundant boolean, is_unique boolean, orders long")
    count = lambda condition: F.sum(F.when(condition, F.col("documents")).otherwise(0)).cast("long")
    removed = F.col("is_removed")
    return masks.join(steps, "mask").groupBy("part", "filter_order", "step").agg(
        count(F.col("is_kept")).alias("kept"), count(removed).alias("removed"), count(F.col("is_redundant")).alias("redundant"),
        count(F.col("is_unique")).alias("unique_fails"), count(removed & F.col("good")).alias("good_lost"), count(removed & F.col("toxic")).alias("toxic_lost"),
        F.sum(F.col("documents") * F.col("orders")).cast("long").alias("shapley"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit filters A to D (see ``failed_rules``) and E, a text that a smaller id already has.

    One row for each language, order of the filters and step. A null text counts as empty and
    a null language as ''. Repeated rows count each, but don't repeat one another. Of several
    labels for a document one is enough to count it as good or toxic. No documents give no rows.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("part"))
    rules = per_text("mask int", lambda: failed_rules)(F.col("text"))["mask"]
    facts = landed(docs.select("doc_id", "part", F.xxhash64("text").alias("key"), rules.alias("own")), "filter_facts")
    marked = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = with_repeats(docs, facts).join(marked, "doc_id", "left")
    mask = F.col("own") + F.when(F.col("repeated"), 16).otherwise(0)
    known = lambda name: F.coalesce(name, F.lit(False)).alias(name)
    masks = rows.groupBy("part", mask.alias("mask"), known("good"), known("toxic")).agg(F.count("*").alias("documents"))
    return interactions(masks, "ABCDE")


def filter_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from all documents, in each of their 120 orders."""
    return filter_interactions(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
