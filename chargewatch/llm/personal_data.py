"""Personal data in texts: known forms, and identifiers that stand where known forms stand.

E-mail and network addresses, card and phone numbers are found by their form and serve as
seeds. The two words before an identifier are a lexical pattern. Patterns and the values
that follow them form a graph, on which Spark scores patterns in rounds, by how much of what
follows them is known to be personal. Values with a digit that follow a pattern of high
confidence are known from then on, until a round finds no more. They are reported too,
wherever they stand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch.llm.common import count_where, landed, listed, per_text, text_blocks
from chargewatch.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: What the patterns find.
FOUND = "context"
#: A pattern needs so many different seeds.
LEAST_SEEDS = 5
#: 64-bit words of the bitmap that says which word pairs can be patterns.
BITMAP = 1 << 17
#: The score from which a pattern counts: the share of its occurrences before known values.
CONFIDENT = 0.5
#: The shortest value that a pattern can find.
LEAST_LENGTH = 5

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Digits before a match could only lengthen it, so looking back changes no match.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBERED = re.compile(r"[0-9]\S*")
#: Longer values are compared by a digest of the whole value.
_LONG = 200


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses; each @ is tried once, with all that can stand before it."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def luhn(digits: str) -> bool:
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """(start, rank of the kind, end) of all seeds, in that order."""
    found = [(start, 0, end) for start, end in emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for rank, pattern, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
        if rank == 3 and "+" not in text:
            continue
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0]) if m.end() - m.start() >= least else ""
            if least <= len(digits) <= most and (rank == 3 or luhn(digits)):
                found.append((m.start(), rank, m.end()))
    return sorted(found)


def pattern_before(text: str, start: int) -> str | None:
    """The two whole words before ``start``, in lower case."""
    width = 64
    while True:
        first = max(0, start - width)
        words = text[first:start].lower().split()
        if len(words) > 2 or not first:
            return " ".join(words[-2:]) if len(words) > 1 else None
        width *= 2


def comparable(value: str) -> str:
    """``value``, or for a long one its digest, so that the graph stays small."""
    return value if len(value) <= _LONG else sha256(value.encode("utf-8", "surrogatepass")).hexdigest()


def identifiers(text: str) -> tuple[list, ...]:
    """Starts, kind ranks, ends, patterns and values of the seeds and of other words with a digit."""
    known = known_forms(text)
    found, covered, at = list(known), 0, 0
    for m in _NUMBERED.finditer(text):
        start, end = m.span()
        while start > covered and not text[start - 1].isspace():
            start -= 1
        covered = end
        while at < len(known) and known[at][2] <= start:
            at += 1
        if end - start >= LEAST_LENGTH and not any(a < end and b > start for a, _, b in known[at:at + len(KINDS)]):
            found.append((start, len(KINDS), end))
    found.sort()
    columns = tuple(map(list, zip(*found, strict=True))) or ([], [], [])
    return *columns, [pattern_before(text, start) for start in columns[0]], [comparable(text[a:b]) for a, _, b in found]


def occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """(pattern, total): how often the two words of each pattern stand side by side.

    A bitmap of hashed patterns, of the same size for any number of them, keeps most other
    word pairs out of the join that counts.
    """
    bits = patterns.groupBy(F.expr(f"crc32(pattern) div 64 % {BITMAP}").alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(crc32(pattern) % 64 as int)))").alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP, np.int64)
    bitmap[bits["at"].to_numpy()] = bits["bits"].to_numpy()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_blocks(batch, 0):
                found = Counter()
                for text in part.column(0).to_pylist():
                    words = (text or "").lower().split()
                    found.update(zip(words, words[1:], strict=False))
                pairs = [" ".join(pair) for pair in found]
                hashes = np.fromiter((crc32(pair.encode()) for pair in pairs), np.int64, len(pairs))
                some = np.flatnonzero(bitmap[hashes // 64 % BITMAP] >> hashes % 64 & 1)
                totals = np.fromiter(found.values(), np.int64, len(pairs))[some]
                yield pa.RecordBatch.from_arrays([pa.array([pairs[i] for i in some], pa.string()), pa.array(totals)], ["pattern", "total"])

    counted = docs.select("text").mapInArrow(count, "pattern string, total long").groupBy("pattern").agg(F.sum("total").alias("total"))
    return counted.join(patterns, "pattern", "left_semi")


def personal_values(found: DataFrame, docs: DataFrame) -> DataFrame:
    """(value): what follows a pattern after which most words are personal data.

    ``found`` has the identifiers of each text in the column ``ids``. Values found in one
    round are seeds of the next, so they can make further patterns count.
    """
    edges = found.select(F.explode("ids").alias("i")).where("i.pattern is not null")
    edges = edges.groupBy("i.pattern", "i.value").agg(F.count("*").alias("n"), F.max(F.col("i.rank") < len(KINDS)).alias("seed"))
    edges = landed(edges, "pattern_graph")
    able = edges.groupBy("pattern").agg(F.count("*").alias("values")).where(F.col("values") >= LEAST_SEEDS).select("pattern")
    totals = landed(occurrences(docs, landed(able, "patterns")), "pattern_totals")
    edges = landed(edges.join(totals, "pattern"), "pattern_graph")
    values, before = landed(edges.where("seed").select("value").distinct(), "known_values"), -1
    while (now := values.count()) > before:
        scores = edges.join(values, "value").groupBy("pattern").agg((F.sum("n") / F.max("total")).alias("score"), F.count("*").alias("seeds"))
        sure = landed(scores.where((F.col("seeds") >= LEAST_SEEDS) & (F.col("score") >= CONFIDENT)).select("pattern"), "sure_patterns")
        values = landed(edges.join(sure, "pattern", "left_semi").select("value").union(values).distinct(), "known_values")
        before = now
    return values


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and the sorted spans (start, rank, end, kind).

    Null texts count as empty. Repeated and null ids are searched row by row.
    """
    columns = per_text("start array<int>, rank array<int>, end array<int>, pattern array<string>, value array<string>", lambda: identifiers)
    found = docs.select("doc_id", columns(F.col("text")).alias("i"))
    ids = F.arrays_zip("i.start", "i.rank", "i.end", "i.pattern", "i.value").alias("ids")
    found = landed(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", ids), "identifiers")
    span = lambda i, kind: F.struct(i["start"].alias("start"), i["rank"].alias("rank"), i["end"].alias("end"), kind.alias("kind"))
    others = found.select("row", F.explode("ids").alias("i")).where(F.col("i.rank") == len(KINDS)).select("row", "i.value", span(F.col("i"), F.lit(FOUND)).alias("span"))
    others = others.join(personal_values(found, docs), "value", "left_semi").groupBy("row").agg(F.collect_list("span").alias("others"))
    kind = lambda i: F.element_at(F.array(*map(F.lit, KINDS)), i["rank"] + 1)
    basic = F.transform(F.filter("ids", lambda i: i["rank"] < len(KINDS)), lambda i: span(i, kind(i)))
    spans = F.when(F.col("others").isNull(), basic).otherwise(F.array_sort(F.concat(basic, "others")))
    return found.join(others, "row", "left").select("doc_id", spans.alias("spans"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document has personal data, with counts and a digest of the known forms."""
    rows = with_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [count_where(F.col("spans"), "kind", kind).alias(f"n_{kind}") for kind in KINDS]
    basic = F.filter("spans", lambda s: s["rank"] < len(KINDS))
    return rows.select("doc_id", *counts, F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
