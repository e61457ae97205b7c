"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles, and a document keeps its smallest hashes. Lists of
the documents that keep the same value generate overlaps, the two sketches of a pair
estimate its similarity, and the full shingle sets confirm it. Links then spread the
smallest document id through each connected group.

Equal shingle sets are handled as one document, so any number of copies costs one. Similar
texts share many values, so their lists hold mostly the same documents; such lists are
merged, and two documents meet once instead of once for each value. A long list is compared
in blocks, each with the next one, which joins the many texts of one kind. Only documents
that are still apart after that meet in the remaining pairs of blocks, so the work on a list
of similar texts grows with its length, not with its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch.llm.common import landed, text_blocks
from chargewatch.sources.tables import read_table

WORDS = 5
#: Documents are linked from this similarity on, in percent, unless the caller sets another.
PERCENT = 85
#: Hashes that a document keeps.
SKETCH = 48
#: The chance that the sketches of a pair at the lowest similarity hide its link.
MISSED = 1e-6
#: Documents, and bytes of their shingle sets, in one block of a long list.
BLOCK_ROWS, BLOCK_BYTES = 512, 16 << 20
#: So many bits for each listed document, and at most so many in all (128 MB), say which texts
#: to read again. Beyond 67 million listed documents more others are read too.
BITS, MOST_BITS = 16, 1 << 30

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: list[str | None], size: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of each text.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A
    text of fewer than ``size`` words is one shingle; one without words has none.
    """
    words = [(text or "").encode("utf-8", "surrogatepass").lower().split() for text in texts]
    counts = [len(w) for w in words]
    flat = np.empty(sum(counts), object)
    flat[:] = [word for w in words for word in w]
    hashes = hash_array(flat, categorize=True) if len(flat) else np.empty(0, np.uint64)
    out, start = [], 0
    for n in counts:
        own, start = hashes[start:start + n], start + n
        width = min(size, n)
        total = np.full(n - width + 1 if n else 0, width, np.uint64)
        for i in range(width):
            total = (total ^ (total >> np.uint64(29))) * _MIX + own[i:n - width + 1 + i]
        total ^= total >> np.uint64(32)
        out.append(np.unique(total * _MIX))
    return out


def signatures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, the size of its shingle set, a digest of the set, and its sketch."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_blocks(batch, 1):
                sets = shingle_sets(rows.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.md5(s.tobytes(), usedforsecurity=False).digest() for s in sets], pa.binary()),
                    pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "sketch"])

    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    return rows.mapInArrow(sign, "doc_id long, n_shingles long, set_key binary, sketch array<long>")


@cache
def least_shared(percent: int) -> int:
    """How many of the ``SKETCH`` smallest values of their union two linked documents share at least.

    Each of these values is in both documents with a chance equal to the similarity, also
    where one text is part of the other. Fewer are shared with a chance of at most ``MISSED``.
    """
    share, chance = percent / 100, 0.0
    for n in range(SKETCH):
        chance += comb(SKETCH, n) * share**n * (1 - share)**(SKETCH - n)
        if chance > MISSED:
            return n
    return SKETCH


def overlap_lists(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(value, doc_id) for sketch values that several documents keep.

    ``sets`` has one row for each distinct shingle set. Of each sketch only the rarest
    values count, as many as it takes to meet every linked partner in one of them. Lists of
    the same documents are kept once.
    """
    kept = sets.select("doc_id", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    # counts are stored before joins, so that Spark can split a very frequent value
    shared = landed(kept.groupBy("value").agg(F.count("*").alias("n")).where("n > 1"), "shared_values")
    prefix = F.col("size") - F.floor(F.col("size") * least_shared(percent) / SKETCH) + 1
    rarest = (kept.join(shared, "value").groupBy("doc_id", "size").agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("found"))
              .withColumn("left", prefix - (F.col("size") - F.size("found"))).where("left > 0")
              .select("doc_id", F.explode(F.slice("found", 1, F.col("left").cast("int"))).alias("at")).select("doc_id", "at.value"))
    rarest = landed(rarest, "overlap_values")
    members = F.xxhash64("doc_id").cast("decimal(38,0)")
    lists = (rarest.groupBy("value").agg(F.count("*").alias("n"), F.sum(members).alias("members")).where("n > 1")
             .groupBy("n", "members").agg(F.min("value").alias("value")).select("value", "n"))
    return rarest.join(landed(lists, "overlap_lists"), "value")


def merged_lists(lists: DataFrame) -> DataFrame:
    """(value, doc_id): ``lists`` with those put together that hold mostly the same documents.

    A list joins the longest list of its documents if that is the same one for more than half of
    them. All documents of a list stay together, so none of its pairs is lost. Lists under a
    quarter of that length stay alone: their other documents would meet too many.
    """
    lists = landed(lists.select("value", "doc_id"), "overlaps")
    lengths = landed(lists.groupBy("value").agg(F.count("*").alias("n")), "list_lengths")
    sized = lists.join(lengths, "value")
    longest = landed(sized.groupBy("doc_id").agg(F.max(F.struct("n", "value")).alias("longest")), "longest_lists")
    into = (sized.join(longest, "doc_id").groupBy("value", "n", "longest").agg(F.count("*").alias("inside"))
            .where("2 * inside > n and 4 * n >= longest.n").select("value", F.col("longest.value").alias("into")))
    return lists.join(landed(into, "merged_lists"), "value", "left").select(F.coalesce("into", "value").alias("value"), "doc_id").distinct()


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of each pair of sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = often[code] > 1
    column = np.cumsum(often > 1)[code[shared]] - 1
    owner, out = owner[shared], np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    width = max(1, (8 << 20) // len(sets))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [first, first + width]))
        block = np.zeros((len(sets), width if first + width <= column[-1] else int(column[-1]) + 1 - first), np.float32)
        block[owner[part], column[part] - first] = 1
        out += block @ block.T
    np.fill_diagonal(out, [len(s) for s in sets])
    return out


def similar(sets: list[np.ndarray], percent: float) -> np.ndarray:
    """Which pairs of sets have at least that similarity."""
    common, sizes = overlaps(sets).astype(np.int64), np.array([len(s) for s in sets])
    return 100 * common >= percent * (sizes[:, None] + sizes[None] - common)


def likely_linked(sketches: list[np.ndarray], least: int) -> np.ndarray:
    """Which sketches have a likely partner.

    Of the ``SKETCH`` smallest values of the union of both, or of all if there are fewer, at
    least ``least`` in ``SKETCH`` are in both.
    """
    sizes = np.array([len(s) for s in sketches])
    starts = np.cumsum([0, *sizes])
    _, code, often = np.unique(np.concatenate(sketches), return_inverse=True, return_counts=True)
    shared = often > 1
    column = np.where(shared, np.cumsum(shared) - 1, -1)[code]
    place = np.full((len(sketches), int(shared.sum())), 255, np.uint8)
    rank = np.arange(len(code)) - np.repeat(starts[:-1], sizes)
    there = column >= 0
    place[np.repeat(np.arange(len(sketches)), sizes)[there], column[there]] = rank[there]
    out = np.zeros(len(sketches), bool)
    for i in range(len(sketches) - 1):
        own = column[starts[i]:starts[i + 1]]
        mine = np.flatnonzero(own >= 0)
        other = place[i + 1:, own[mine]]
        both = other < 255
        common = np.cumsum(both, 1, dtype=np.int16)
        # a value's place in the union: those below it on either side, shared ones once
        low = both & (mine + other - common + 1 < SKETCH)
        union = np.minimum(sizes[i] + sizes[i + 1:] - both.sum(1), SKETCH)
        found = SKETCH * low.sum(1) >= least * union
        out[i + 1:] |= found
        out[i] |= found.any()
    return out


def joining_links(ids: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links between similar sets, only as many as it takes to join what they join."""
    some = np.flatnonzero(likely_linked([s[:SKETCH] for s in sets], least_shared(percent)))
    if len(some) < 2:
        return []
    linked, found, waiting = similar([sets[i] for i in some], percent), [], set(range(len(some)))
    while waiting:
        reached = [waiting.pop()]
        for i in reached:
            new = [j for j in np.flatnonzero(linked[i]).tolist() if j in waiting]
            waiting.difference_update(new)
            reached += new
            found += [(int(ids[some[i]]), int(ids[some[j]])) for j in new]
    return found


def compared(meetings: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Confirmed links (a, b), a > b, that join the documents of each meeting (meeting, doc_id)."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, ids, sets = None, [], []
        for batch in batches:
            found = []
            for at, doc, shingles in zip(*(batch[c] for c in batch.columns), strict=True):
                if at != key:
                    found += joining_links(np.array(ids), sets, percent) if len(ids) > 1 else []
                    key, ids, sets = at, [], []
                ids.append(doc)
                sets.append(np.frombuffer(shingles, np.uint64))
            yield pd.DataFrame(found, columns=["a", "b"])
        yield pd.DataFrame(joining_links(np.array(ids), sets, percent) if len(ids) > 1 else [], columns=["a", "b"])

    dealt = meetings.join(sets.select("doc_id", "shingles"), "doc_id").select("meeting", "doc_id", "shingles")
    found = dealt.repartition("meeting").sortWithinPartitions("meeting").mapInPandas(compare, "a long, b long")
    return found.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def blocks_needed() -> Column:
    """Into how many blocks a group of documents with the column ``size`` is cut."""
    return F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("size") / BLOCK_BYTES))


def neighbouring_blocks(lists: DataFrame) -> DataFrame:
    """(meeting, doc_id): each block of a list meets the next one, and the last the first."""
    own, n = F.pmod(F.xxhash64("doc_id"), "blocks"), F.col("blocks")
    other = F.explode(F.array_distinct(F.array(F.pmod(own + 1, n), F.pmod(own + n - 1, n))))
    return lists.select("value", "doc_id", own.alias("own"), other.alias("other")).select(
        F.xxhash64("value", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"), "doc_id")


def blocks_apart(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """(meeting, doc_id): all pairs of blocks whose documents aren't joined yet.

    ``lists`` has value, doc_id and size; ``groups`` gives the component_id of joined
    documents. In each list a large group has blocks of its own, which needn't meet each
    other. All other documents share the blocks of side -1.
    """
    rows = lists.join(groups, "doc_id", "left").select("value", "doc_id", "size", F.coalesce("component_id", "doc_id").alias("root"))
    rows = landed(rows, "long_lists")
    large = landed(rows.groupBy("value", "root").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_ROWS)
                   .select("value", "root", F.xxhash64("root").bitwiseAND(F.lit((1 << 63) - 1)).alias("side")), "large_groups")
    rows = rows.join(large, ["value", "root"], "left").select("value", "doc_id", "size", F.coalesce("side", F.lit(-1).cast("long")).alias("side"))
    sides = landed(rows.groupBy("value", "side").agg(blocks_needed().alias("blocks")), "list_sides")
    block = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    pairs = (sides.toDF("value", "low", "low_blocks").join(sides.toDF("value", "high", "high_blocks"), "value")
             .where("low < high or low = -1 and high = -1").withColumn("i", block("low_blocks")).withColumn("j", block("high_blocks"))
             .where("low < high or i <= j"))
    ends = F.array_distinct(F.array(F.struct(F.col("low").alias("side"), F.col("i").alias("block")), F.struct(F.col("high").alias("side"), F.col("j").alias("block"))))
    pairs = pairs.select("value", F.xxhash64("value", "low", "i", "high", "j").alias("meeting"), F.explode(ends).alias("end")).select("value", "meeting", "end.*")
    rows = rows.join(sides, ["value", "side"]).withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    return rows.join(pairs, ["value", "side", "block"]).select("meeting", "doc_id")


def lists_apart(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``value`` of each list whose documents aren't all joined in ``groups`` yet."""
    root = F.coalesce("component_id", "doc_id")
    rows = lists.join(groups, "doc_id", "left").groupBy("value").agg(F.min(root).alias("low"), F.max(root).alias("high"))
    return landed(rows.where("low < high").select("value"), "lists_apart")


def id_bits(ids: DataFrame) -> np.ndarray:
    """A bit for each hashed doc_id, packed into 64-bit words; their number is a power of two."""
    size = min(1 << (max(BITS * ids.count(), 64) - 1).bit_length(), MOST_BITS)
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(size))
    words = ids.select(cell.alias("cell")).groupBy(F.shiftright("cell", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 as int))")).alias("bits")).toArrow()
    found = np.zeros(size >> 6, np.int64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy()
    return found


def links(lists: DataFrame, docs: DataFrame, text: str = "text", percent: int = PERCENT) -> DataFrame:
    """Confirmed links (a, b), a > b, that join the documents of each list.

    ``docs`` gives the text of each listed document.
    """
    lists = landed(lists.select("value", "doc_id"), "listed")
    # with these bits the other texts are passed over where they are read, not moved to a join
    bits = id_bits(lists.select("doc_id").distinct())
    known = docs.sparkSession.sparkContext.broadcast(bits)

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column(2).to_numpy()
            for part in text_blocks(batch.filter(pa.array((known.value[cells >> 6] >> (cells & 63) & 1) == 1)), 1):
                sets = shingle_sets(part.column(1).to_pylist())
                sizes, shingles = pa.array([s.nbytes for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), sizes, shingles], ["doc_id", "size", "shingles"])

    texts = docs.select("doc_id", F.col(text), F.pmod(F.xxhash64("doc_id"), F.lit(64 * len(bits))).alias("cell"))
    sets = landed(texts.mapInArrow(full, "doc_id long, size long, shingles binary"), "listed_sets")
    lists = landed(lists.join(sets.select("doc_id", "size"), "doc_id"), "sized_lists")
    blocks = landed(lists.groupBy("value").agg(blocks_needed().alias("blocks")), "list_blocks")
    found = compared(neighbouring_blocks(lists.join(blocks, "value")), sets, percent)
    # up to three blocks have all met
    long = blocks.where("blocks > 3").select("value")
    if long.isEmpty():
        return found
    joined = components(found)
    lists = lists.join(long, "value", "left_semi")
    apart = blocks_apart(lists.join(lists_apart(lists, joined), "value", "left_semi"), joined)
    return joined.toDF("a", "b").union(compared(apart, sets, percent))


def components(edges: DataFrame) -> DataFrame:
    """(doc_id, component_id): the smallest id that links reach from each linked document.

    Each round first ties the larger neighbours of every document to its smallest one, then
    the smaller ones, until nothing changes; the number of rounds follows the logarithm of
    the longest path. Edges are (a, b) with a > b.
    """
    edges, before = landed(edges, "links"), None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = landed(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")), "least_neighbours")
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = landed(large.distinct(), "links")
        least = landed(large.groupBy("a").agg(F.min("b").alias("root")), "least_neighbours")
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "root"), F.struct(F.col("b").alias("a"), "root"))).alias("e"))
        edges = landed(small.select("e.a", F.col("e.root").alias("b")).where("a > b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))
        before = now


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """Per row: doc_id, n_shingles, component_id (the smallest doc_id reachable), kept.

    Documents are linked from a similarity of ``percent`` on.
    A row without words is linked with nothing. A row without a doc_id links nothing; it has
    no component and is kept. Rows that repeat a doc_id with the same words share one verdict.
    If their words differ, the id can't say which of them to drop: all are kept and link nothing.
    """
    docs = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    signed = landed(signatures(docs), "signatures")
    shared = signed.where("doc_id is not null").groupBy("doc_id").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high"))
    unclear = landed(shared.where("low <> high").select("doc_id", F.lit(True).alias("unclear")), "shared_ids")
    usable = signed.where("doc_id is not null and n_shingles > 0").join(unclear, "doc_id", "left_anti")
    sets = usable.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
    found = components(links(merged_lists(overlap_lists(sets, percent)), docs, percent=percent))
    sets = sets.select("set_key", F.col("doc_id").alias("first_id")).join(found.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
    # stored, so that Spark can split the join where one set has very many copies
    groups = landed(sets.select("set_key", F.coalesce("component_id", "first_id").alias("component_id")), "set_groups")
    out = signed.drop("sketch").join(groups, "set_key", "left").join(unclear, "doc_id", "left")
    root = F.when((F.col("n_shingles") > 0) & F.col("unclear").isNull(), F.col("component_id"))
    out = out.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(root, "doc_id")).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return duplicate_groups(read_table(spark, tables_dir, "documents"))


def without_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with one document of each group."""
    dropped = duplicate_groups(docs, percent=percent).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
