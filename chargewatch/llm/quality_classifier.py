"""Text quality by a vote of the nearest labelled neighbours.

A text's terms are its hashed character pairs and whether neighbouring words are equal. A
bounded labelled sample teaches how much each term tells the classes apart, and its singular
value decomposition turns the weighted terms into latent-semantic vectors. Every text is compared with all labelled vectors, block by block, and its nearest
neighbours vote with their cosine similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch.llm.common import is_share, unused
from chargewatch.sources.tables import read_table

#: Slots of hashed character pairs; two more terms count equal and different neighbouring words.
PAIRS = 2048
TERMS = PAIRS + 2
DIMENSIONS = 48
NEIGHBOURS = 15
#: Labelled texts of each class that the model keeps; this bounds what is broadcast.
SAMPLE = 1500
#: Added to each term's variance, so that terms of a few texts don't weigh much.
STEADY = 1e-4
#: Texts compared at once.
BLOCK = 512
#: Parts that the documents are dealt into, and the part whose labels aren't learnt.
FOLDS, HELD_OUT = 3, 1


def term_shares(texts: list[str | None]) -> np.ndarray:
    """Per text the square roots of each character pair's share of all pairs, and of both kinds of neighbouring words."""
    out = np.zeros((len(texts), TERMS), np.float32)
    for row, text in zip(out, texts, strict=True):
        raw = (text or "").encode("utf-8", "surrogatepass")
        codes = np.frombuffer(raw, np.uint8).astype(np.uint32)
        pairs = (codes[:-1] << 8 | codes[1:]) * np.uint32(2654435761) >> np.uint32(21)
        row[:PAIRS] = np.bincount(pairs, minlength=PAIRS)
        words = raw.split()
        row[PAIRS] = sum(map(eq, words, words[1:]))
        row[PAIRS + 1] = max(0, len(words) - 1) - row[PAIRS]
        row[:PAIRS] /= max(1, len(pairs))
        row[PAIRS:] /= max(1, len(words) - 1)
    return np.sqrt(out)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class NeighbourModel:
    """The projection into latent space, the labelled vectors, and the weight of each one's vote."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    votes: np.ndarray
    prior: float

    def latent(self, shares: np.ndarray) -> np.ndarray:
        return _unit((shares * self.weights) @ self.axes)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The weighted share of good neighbours, or of good labels where nothing is alike."""
        out = np.full(len(texts), self.prior)
        k = min(NEIGHBOURS, len(self.labels))
        for start in range(0, len(texts) if k else 0, BLOCK):
            alike = self.latent(term_shares(texts[start:start + BLOCK])) @ self.vectors.T
            near = np.argpartition(-alike, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(alike, near, 1), 0) * self.votes[near]
            total = weight.sum(1)
            some = total > 0
            out[start:start + BLOCK][some] = ((weight * self.labels[near]).sum(1)[some] / total[some]).clip(0, 1)
        return out


def term_weights(terms: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """How closely each term follows the label: their covariance over the term's deviation."""
    if not len(labels):
        return np.zeros(TERMS, np.float32)
    apart = (labels - labels.mean()) @ (terms - terms.mean(0)) / len(labels)
    return (np.abs(apart) / np.sqrt(terms.var(0) + STEADY)).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality") -> NeighbourModel:
    """Learn from ``labels`` (doc_id and a column of 0 and 1) of the documents that aren't held out.

    The sample of each class is the rows whose hashed doc_id is smallest. Votes are weighted
    back to the true share of each class. Other labels and nulls are passed over; without any
    label every text scores one half.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("doc_id").isNotNull() & ~is_share("doc_id", FOLDS, HELD_OUT))
    totals = dict(known.where("label in (0, 1)").groupBy("label").count().collect())
    chosen = [known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for c in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "label")

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [row.astype(np.float16).tobytes() for row in term_shares(batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(terms, pa.binary())], ["label", "terms"])

    sample = rows.mapInArrow(shares, "label int, terms binary").toPandas()
    found = np.stack([np.frombuffer(t, np.float16) for t in sample.terms]).astype(np.float32) if len(sample) else np.zeros((0, TERMS), np.float32)
    target = sample.label.to_numpy(int)
    weights = term_weights(found, target)
    weighted = found * weights
    axes = np.linalg.eigh((weighted.T @ weighted).astype(np.float64))[1][:, ::-1][:, :DIMENSIONS].astype(np.float32)
    counts = np.bincount(target, minlength=2)
    votes = np.array([totals.get(c, 0) / max(1, counts[c]) for c in (0, 1)])
    total = sum(totals.values())
    return NeighbourModel(weights, axes, _unit(weighted @ axes), target, votes[target], totals.get(1, 0) / total if total else 0.5)


def scored(model: NeighbourModel, text: Column) -> Column:
    """The score of each whole text, from 0 to 1; null counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.tolist()))

    return score(text)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, with the held-out third marked."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, tables_dir, "labels"))
    rows = docs.select("doc_id", is_share("doc_id", FOLDS, HELD_OUT).alias("held_out"), scored(model, F.col("text")).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any other columns) that score at least one half."""
    score = unused(docs, "score")
    return docs.withColumn(score, scored(fit(docs, labels), F.col("text"))).where(F.col(score) >= 0.5).drop(score)
