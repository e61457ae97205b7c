"""A class-based bigram language model, learnt from and applied to whole documents.

A word's probability is that of its class after the class of the word before it, times its
own within the class. Exchange clustering moves words between classes as long as that makes
the corpus likelier, in two steps. First the most frequent words are moved one at a time, by
the counts of their pairs. Then Spark counts after which of these classes each word of the
vocabulary occurs, and all words move at once to the class that explains theirs best, sweep
after sweep. The vocabulary grows with the corpus: what is known of rare words is too much
for any one machine and reaches the documents through a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.util import hash_array
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch.llm.common import is_share, landed, text_blocks
from chargewatch.sources.tables import read_table

#: Words that are moved one at a time, and the number of classes (fewer than 250).
SEEDS, CLASSES = 1000, 32
SWEEPS = 6
#: Sweeps over the whole vocabulary.
WIDE_SWEEPS = 3
#: Words seen less often share a class with those never seen, as their context says little.
LEAST_SEEN = 2
#: Words whose counts and classes every task holds; the others are looked up by a join.
FREQUENT = 20_000
#: Parts that the documents are dealt into, and the part that isn't learnt.
FOLDS, HELD_OUT = 5, 1

#: Ends each document; no word can be white space.
END = b"\n"
#: The class of the end, which also stands before the first word.
EDGE = 0
#: Holds the place of a class that is still to be looked up.
RARE = 255


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all texts in a row: each token's number, the 64-bit hash of each number, and where texts start.

    Tokens are runs of characters other than ASCII white space, A-Z in lower case, and an end.
    """
    parts = [[*(text or "").encode("utf-8", "surrogatepass").lower().split(), END] for text in texts]
    flat = np.empty(sum(map(len, parts)), object)
    flat[:] = [word for words in parts for word in words]
    codes, words = pd.factorize(flat)
    return codes, hash_array(words, categorize=False).view(np.int64), np.cumsum([0, *map(len, parts)])[:-1]


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each hashed word occurs in the texts of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for part in text_blocks(batch, 0):
                codes, hashes, _ = tokens(part.column(0).to_pylist())
                words, at = np.unique(np.concatenate([words, hashes]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([counts, np.bincount(codes)]), len(words)).astype(np.int64)
                if len(words) > 1 << 21:
                    yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "n"])
                    words, counts = words[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def bigram_counts(docs: DataFrame, groups: dict[int, int], size: int) -> np.ndarray:
    """How often a word of one group follows one of another; words without a group are in the last."""
    known = np.array(sorted(groups), np.int64)
    numbers = np.array([groups[w] for w in known], np.int64)

    def numbered(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in text_blocks(batch, 0):
            codes, hashes, _ = tokens(part.column(0).to_pylist())
            yield look_up(hashes, known, numbers, size - 1)[codes]

    return _followers(docs.select("text"), numbered, size)


def _followers(rows: DataFrame, numbered: Callable[[pa.RecordBatch], Iterable[np.ndarray]], size: int) -> np.ndarray:
    """How often each number below ``size`` follows each other one in the whole texts that ``numbered`` gives for a batch."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size * size, np.int64)
        for batch in batches:
            for own in numbered(batch):
                found += np.bincount(np.concatenate([[EDGE], own[:-1]]) * size + own, minlength=size * size)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["pair", "n"])

    pairs = rows.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size * size, np.int64)
    out[pairs["pair"].to_numpy()] = pairs["n"].to_numpy()
    return out.reshape(size, size)


def look_up(words: np.ndarray, known: np.ndarray, values: np.ndarray, other: float) -> np.ndarray:
    """The value of each word among the sorted ``known`` ones, or ``other``."""
    if not len(known):
        return np.full(len(words), other)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, values[at], other)


def _information(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def exchange_classes(pairs: np.ndarray, fixed: int, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each word, from the counts of word pairs.

    Word 0 and the last ``fixed`` words keep classes of their own: 0 and the last ones. Each
    sweep takes every other word out of its class and puts it where the likelihood of all
    class bigrams is greatest; it ends when no word moves.
    """
    words, total = len(pairs), classes + 1 + fixed
    own = np.concatenate([[0], 1 + np.arange(words - 1 - fixed) % classes, np.arange(total - fixed, total)])
    pairs = pairs.astype(np.float64)
    member = np.eye(total)[own]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = False
        for word in range(1, words - fixed):
            after, before, self_ = pairs[word] @ member, pairs[:, word] @ member, pairs[word, word]
            old = own[word]
            after[old] -= self_
            before[old] -= self_
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= self_
            rows = _information(table + after) - _information(table)
            columns = _information(table + before[:, None]) - _information(table)
            middle = _information(table.diagonal() + after + before + self_) - _information(table.diagonal())
            gain = rows.sum(1) - rows.diagonal() + columns.sum(0) - columns.diagonal() + middle
            for sizes, more in ((table.sum(1) + before, after.sum() + self_), (table.sum(0) + after, before.sum() + self_)):
                gain -= _information(sizes + more) - _information(sizes)
            new = 1 + int(np.argmax(gain[1:classes + 1]))
            if gain[new] <= gain[old] + 1e-6:
                new = old
            table[new] += after
            table[:, new] += before
            table[new, new] += self_
            if new != old:
                moved, own[word] = True, new
                member[word] = np.eye(total)[new]
        if not moved:
            break
    return own


@dataclass
class WordClasses:
    """The class of every word; ``known`` has all words with n and class, for the join.

    ``words`` are the frequent ones, sorted, with their counts and classes, for every task.
    ``inside`` holds log10 of the sum over all words of a class; the last class is that of
    words seen too rarely or never.
    """

    words: np.ndarray
    n: np.ndarray
    classes: np.ndarray
    inside: np.ndarray
    total: int
    distinct: int
    known: DataFrame


@dataclass
class ClassModel(WordClasses):
    """What it takes to score texts; ``steps`` holds log10 of each class after each class."""

    steps: np.ndarray


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """Words of ``counts`` that include the ``most`` most frequent ones, and few others.

    The words are counted by the power of two below their frequency, and a power is the
    least frequency taken; a sort of all words would bring many to one task.
    """
    power = F.floor(F.log2("n"))
    found, least = 0, 0
    for least, words in sorted(counts.groupBy(power).count().collect(), reverse=True):
        found += words
        if found >= most:
            break
    return counts.where(F.col("n") >= 2**least)


def context_counts(docs: DataFrame, words: np.ndarray, contexts: np.ndarray, other: int) -> DataFrame:
    """(word, context, n): how often each hashed word follows each context, over all texts.

    The sorted ``words`` give ``contexts`` to the next word, all others give ``other``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_blocks(batch, 0):
                codes, hashes, starts = tokens(part.column(0).to_pylist())
                before = _before(look_up(hashes, words, contexts, other)[codes], starts)
                pairs, n = np.unique(codes * (other + 1) + before, return_counts=True)
                columns = hashes[pairs // (other + 1)], (pairs % (other + 1)).astype(np.int32), n
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["word", "context", "n"])

    return docs.select("text").mapInArrow(count, "word long, context int, n long").groupBy("word", "context").agg(F.sum("n").alias("n"))


def _before(contexts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The context of each token, from those that tokens give to the next one."""
    before = np.concatenate([[EDGE], contexts[:-1]])
    before[starts] = EDGE
    return before


def likeliest_classes(own: np.ndarray, seen: pa.ListArray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class under which each word's contexts are likeliest, and the counts of these contexts.

    ``seen`` counts each word's contexts, and ``table`` how often each class follows each context.
    Words that have the first or last class keep it: the end, and words seen too rarely.
    """
    counts = table[:, 1:-1] + 0.5
    times = np.zeros((len(own), len(table)))
    pairs = seen.flatten()
    times[np.repeat(np.arange(len(own)), seen.value_lengths().to_numpy()), pairs.field(0).to_numpy()] = pairs.field(1).to_numpy()
    best = 1 + (times @ np.log(counts / counts.sum(0))).argmax(1)
    return np.where((own == EDGE) | (own == table.shape[1] - 1), own, best).astype(np.int32), times


def following_table(words: DataFrame, table: np.ndarray) -> np.ndarray:
    """The table that results when all words move to their likeliest class by ``table``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(table.shape[::-1])
        for batch in batches:
            classes, times = likeliest_classes(batch.column(0).to_numpy(), batch.column(1), table)
            sums += np.eye(len(sums))[classes].T @ times
        kind, context = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(context), pa.array(kind), pa.array(sums[kind, context].astype(np.int64))], ["context", "class", "n"])

    found = np.zeros_like(table)
    for context, kind, n in words.select("class", "seen").mapInArrow(add, "context long, class long, n long").groupBy("context", "class").agg(F.sum("n")).collect():
        found[context, kind] = n
    return found


def moved(words: DataFrame, table: np.ndarray) -> DataFrame:
    """(word, n, class) with all words in their likeliest class by ``table``."""
    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, n, own, seen = batch.columns
            yield pa.RecordBatch.from_arrays([word, n, pa.array(likeliest_classes(own.to_numpy(), seen, table)[0])], ["word", "n", "class"])

    return words.mapInArrow(move, "word long, n long, class int")


def word_classes(docs: DataFrame, seeds: int = SEEDS, classes: int = CLASSES, sweeps: int = WIDE_SWEEPS) -> WordClasses:
    """Put every word in the texts of ``docs`` into a class."""
    counts = landed(word_counts(docs), "word_counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    end = int(hash_array(np.array([END], object), categorize=False).view(np.int64)[0])
    top = most_frequent(counts, FREQUENT).union(counts.where(F.col("word") == end)).distinct()
    words = top.orderBy((F.col("word") == end).desc(), F.desc("n"), "word").limit(FREQUENT).toArrow()["word"].to_numpy()
    # groups of the pairs: the end, the seeds, other frequent words, all the rest
    seeds = min(seeds, max(0, len(words) - 1))
    group = np.minimum(np.arange(len(words)), seeds + 1)
    pairs = bigram_counts(docs, dict(zip(words.tolist(), group.tolist(), strict=True)), seeds + 3)
    own = exchange_classes(pairs, fixed=2, classes=classes)
    order = np.argsort(words)
    words, contexts = words[order], own[group][order]

    # the first table has only the seeds; the last class is that of words seen too rarely or never
    rest, shape = classes + 1, (classes + 3, classes + 2)
    table = np.zeros(shape, np.int64)
    np.add.at(table, (own[:, None], np.minimum(own, rest)), pairs)
    table[:, rest] = 0
    first = F.when(F.col("word") == end, EDGE).when(F.sum("n") < LEAST_SEEN, rest).otherwise(1).cast("int")
    seen = context_counts(docs, words, contexts, classes + 2).groupBy("word").agg(
        F.sum("n").alias("n"), first.alias("class"), F.collect_list(F.struct("context", "n")).alias("seen"))
    seen = landed(seen, "word_contexts")
    for _ in range(sweeps - 1):
        table = following_table(seen, table)
    known = landed(moved(seen, table), "word_classes")
    inside = np.zeros(rest + 1)
    for kind, n in known.groupBy("class").agg(F.sum(F.col("n") + 0.5)).collect():
        inside[kind] = n
    inside[rest] += 0.5
    frequent = docs.sparkSession.createDataFrame(pd.DataFrame({"word": words}), "word long")
    held = known.join(F.broadcast(frequent), "word").toArrow()
    place = np.argsort(held["word"].to_numpy())
    n, kinds = (held[name].to_numpy()[place] for name in ("n", "class"))
    return WordClasses(words, n, kinds, np.log10(np.maximum(inside, 0.5)), total, distinct, known)


def classed_texts(docs: DataFrame, found: WordClasses) -> DataFrame:
    """Per row: doc_id, n_tokens, n_known, ``logs`` (of the tokens' counts) and ``kinds``, a byte for each token's class.

    Tasks know the classes of frequent words and leave a gap for every other; a join fills the gaps.
    """
    words, n, classes, rest = found.words, found.n, found.classes, len(found.inside) - 1

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in text_blocks(batch, 1):
                codes, hashes, starts = tokens(part.column(1).to_pylist())
                kinds = look_up(hashes, words, classes, RARE).astype(np.uint8)[codes]
                rare = kinds == RARE
                logs = np.where(rare, 0, np.log10(look_up(hashes, words, n, 0) + 0.5)[codes])
                gaps = np.add.reduceat(rare.astype(np.int32), starts)
                missing = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *gaps]), pa.int32()), pa.array(hashes[codes[rare]]))
                sizes = np.diff([*starts, len(codes)])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + len(part))), part.column(0), pa.array(sizes), pa.array(sizes - gaps),
                    pa.array(np.add.reduceat(logs, starts)), _as_binary(kinds, starts), missing],
                    ["row", "doc_id", "n_tokens", "n_frequent", "logs", "kinds", "rare"])
                row += len(part)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                kinds, starts = _from_binary(batch.column(4))
                kinds[kinds == RARE] = batch.column(5).flatten().to_numpy() & 255
                yield pa.RecordBatch.from_arrays([*batch.columns[:4], _as_binary(kinds, starts)], ["doc_id", "n_tokens", "n_known", "logs", "kinds"])

    columns = "row long, doc_id long, n_tokens long, n_frequent long, logs double, kinds binary, rare array<long>"
    rows = landed(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tag, columns), "frequent_classes")
    rare = rows.select("row", F.posexplode("rare").alias("at", "word")).join(found.known, "word", "left")
    # the place of a gap stands above the byte of its class, so that sorting puts classes in order
    kind = F.shiftleft(F.col("at").cast("long"), 8) + F.coalesce("class", F.lit(rest))
    rare = rare.groupBy("row").agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"), F.sort_array(F.collect_list(kind)).alias("gaps"))
    rows = rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))).alias("logs"), "kinds", F.coalesce("gaps", F.array().cast("array<long>")).alias("gaps"))
    return landed(rows.mapInArrow(fill, "doc_id long, n_tokens long, n_known long, logs double, kinds binary"), "classed_texts")


def _as_binary(kinds: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One value for each text, with a byte for each of its tokens."""
    offsets = np.array([*starts, len(kinds)], np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(kinds)])


def _from_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where texts start."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.uint8).copy(), np.cumsum([0, *map(len, values)])[:-1]


def with_steps(found: WordClasses, texts: DataFrame) -> ClassModel:
    """Add how likely each class follows each other one, by all tokens of ``texts`` from ``classed_texts``."""
    size = len(found.inside)
    steps = _followers(texts.select("kinds"), lambda batch: [_from_binary(batch.column(0))[0].astype(np.int64)] if len(batch) else [], size) + 0.5
    return ClassModel(**vars(found), steps=np.log10(steps / steps.sum(1, keepdims=True)))


def fit(docs: DataFrame, seeds: int = SEEDS, classes: int = CLASSES, sweeps: int = WIDE_SWEEPS) -> ClassModel:
    """Learn from all texts of ``docs``; nulls are documents without words."""
    found = word_classes(docs, seeds, classes, sweeps)
    return with_steps(found, classed_texts(docs.select(F.lit(None).alias("doc_id"), "text"), found))


def text_scores(texts: DataFrame, model: ClassModel) -> DataFrame:
    """Score the rows of ``classed_texts``."""
    gain, each = model.steps - model.inside, float(np.log10(model.total + 0.5 * (model.distinct + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                kinds, starts = _from_binary(batch.column(4))
                size, logs = batch.column(1).to_numpy(), batch.column(3).to_numpy()
                steps = np.add.reduceat(gain[_before(kinds, starts), kinds], starts)
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(logs - size * each), pa.array(logs + steps)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return texts.mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def scored(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Per row: doc_id, n_tokens, n_known, base_score (single words) and score (the model), in log10.

    Null and empty texts are only an end. Repeated and null ids are scored row by row.
    """
    return text_scores(classed_texts(docs, model), model)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model of those that aren't held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = is_share("doc_id", FOLDS, HELD_OUT)
    found = word_classes(docs.where(~held_out))
    texts = classed_texts(docs, found)
    model = with_steps(found, texts.where(~held_out))
    return text_scores(texts, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
