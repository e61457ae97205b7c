"""Draws the documents that look most like a target collection, with some chance.

Words fall into buckets by their hash. A bucket's gain is the log ratio of its share in the
target texts to its share in the documents; a document's weight is the sum over its words.
Random noise from the Gumbel distribution turns the highest scores into a draw without
replacement in proportion to the weights.

The k-th highest score is found without sorting all documents: random pivots split those
still in question, exact counts say between which pivots the k-th lies, and so on until it
is a pivot itself. Only the documents drawn are sorted.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch.llm.common import landed
from chargewatch.operators.numbering import numbered
from chargewatch.sources.tables import read_table

BUCKETS = 10_000
#: Features are all runs of one to so many words.
LONGEST_RUN = 1
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Of the others, so many in a hundred are drawn.
PERCENT = 10
SEED = 2024
#: Pivots for each round of the search for the k-th score.
PIVOTS = 15

#: ASCII letters and digits, and all bytes of characters beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def features(text: str | None, longest_run: int = LONGEST_RUN, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words and the bucket of each run of words; none for null."""
    words = _WORD.findall((text or "").encode().lower())
    runs = [b" ".join(words[i:i + size]) for size in range(2, longest_run + 1) for i in range(len(words) - size + 1)]
    return len(words), np.fromiter(map(zlib.crc32, words + runs), np.int64, len(words) + len(runs)) % buckets


def bucket_counts(texts: DataFrame, text: str = "text", longest_run: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                counts += np.bincount(features(value.as_py(), longest_run, buckets)[1], minlength=buckets)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["bucket", "n"])

    rows = texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket 1,000 times the log ratio of its share in the target to that in the source, rounded down."""
    size, s, t = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + size) / ((a + 1) * (t + size)))) for a, b in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def weighted(docs: DataFrame, gain: np.ndarray, longest_run: int = LONGEST_RUN) -> DataFrame:
    """Per row its doc_id, number of words and of features, and the sum of their gains."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(words, len(found), int(gain[found].sum())) for words, found in (features(value.as_py(), longest_run, len(gain)) for value in batch.column(1))]
            columns = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(column) for column in columns)], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel(doc_id: str, seed: int) -> Column:
    """1,000 times a draw from the Gumbel distribution, fixed for each id, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.floor(F.lit(-1000.0) * F.log(-F.log(share)))


def kth_key(rows: DataFrame, key: Column, k: int, pivots: int = PIVOTS) -> tuple | None:
    """The k-th smallest ``key``, a struct, counted from 1; None if there are fewer rows.

    A round draws pivots from the rows that can still hold it and counts the rows between and
    at them. No row is moved, and a round leaves about one in ``pivots`` of them.
    """
    left, number = rows.select(key.alias("key")), 0
    kind = left.schema["key"].dataType.simpleString()
    while k > 0:
        number += 1
        drawn = {tuple(row.key) for row in left.orderBy(F.xxhash64("key", F.lit(number)), "key").limit(pivots).collect()}
        if not drawn:
            return None
        order = sorted(drawn, key=lambda values: [(value is not None, value) for value in values])
        points = [F.struct(*map(F.lit, values)).cast(kind) for values in order]
        # an even place lies before the pivot of half its number, an odd one at it
        place = sum((F.when(F.col("key") > point, 2).when(F.col("key") == point, 1).otherwise(0) for point in points), F.lit(0))
        for at, count in sorted(left.groupBy(place.alias("at")).count().collect()):
            if k <= count:
                break
            k -= count
        else:
            return None
        if at % 2:
            return order[at // 2]
        left = left.where(F.lit(True) if at == 0 else F.col("key") > points[at // 2 - 1]).where(F.lit(True) if at == 2 * len(points) else F.col("key") < points[at // 2])
    return None


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED, longest_run: int = LONGEST_RUN,
              buckets: int = BUCKETS) -> DataFrame:
    """Every document with its score, and its rank if it is drawn.

    Both tables have a column text; null texts have no words. Ties go to the smaller doc_id,
    a null one first. Rows that repeat a doc_id are drawn each for itself. Without target
    texts all words gain alike, and nothing is drawn from an empty table.
    """
    docs = docs.select("doc_id", "text")
    gain = gains(bucket_counts(docs, "text", longest_run, buckets), bucket_counts(target, "text", longest_run, buckets))
    scored = weighted(docs, gain, longest_run).withColumn("score", F.col("weight") + gumbel("doc_id", seed))
    rows = landed(scored, "resampling_scores")
    able = rows.where(F.col("n_words") >= least_words)
    k = able.count() * percent // 100
    key = F.struct((-F.col("score")).alias("low"), F.col("doc_id").alias("id"))
    last = kth_key(able, key, k)
    columns = ["doc_id", "n_features", "weight", "score"]
    if last is None:
        return rows.select(*columns, F.lit(None).cast("long").alias("rank"))
    chosen = (F.col("n_words") >= least_words) & (key <= F.struct(*map(F.lit, last)).cast("struct<low:bigint,id:bigint>"))
    ranked = numbered(rows.where(chosen), [F.col("score").desc(), F.col("doc_id")], "rank")
    # rows that repeat the last key can be more than there is room for
    rank = F.when(F.col("rank") < k, F.col("rank") + 1)
    return ranked.select(*columns, rank.alias("rank")).unionByName(rows.where(~chosen).select(*columns, F.lit(None).cast("long").alias("rank")))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark texts."""
    return resampled(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
