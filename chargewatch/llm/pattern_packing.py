"""Packing of tokenised documents into as few sequences as possible, cutting only long ones.

Nothing but the lengths decides how well documents fit together, and there are few lengths.
So the packing is planned on their histogram: all patterns of a few lengths that fill a
sequence exactly are listed, non-negative least squares says how often each should be used,
and what the rounded numbers leave over is packed longest first. The plan says which place in
the order of lengths goes where; each piece finds its sequence by its own place.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch.llm.byte_bpe import ByteBpe
from chargewatch.llm.common import landed
from chargewatch.operators.numbering import numbered
from chargewatch.sources.tables import read_table

LENGTH = 1024
#: The id that ends each document.
END = 2
#: Steps of the least-squares fit. More bring it closer, which the packing of the rest makes up for.
STEPS = 250

Use = tuple[dict[int, int], int]  # how often each length stands in a sequence, and the number of such sequences


def patterns(length: int) -> np.ndarray:
    """All ways to fill ``length`` with two or three pieces, longest first; a zero for none."""
    found = [np.empty((0, 3), np.int64)]
    for first in range(1, length):
        second = np.arange((length - first + 1) // 2, min(first, length - first) + 1)
        found.append(np.stack([np.full_like(second, first), second, length - first - second], 1))
    return np.concatenate(found)


def repeats(options: np.ndarray, histogram: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """How often to use each pattern, as fractions, to come close to ``histogram``.

    Non-negative least squares by projected gradient steps with momentum.
    """
    def missing(times: np.ndarray) -> np.ndarray:
        over = np.bincount(options.ravel(), np.repeat(times, options.shape[1]), len(histogram)) - histogram
        over[0] = 0
        return over

    def gradient(over: np.ndarray) -> np.ndarray:
        return over[options].sum(1)

    # no step is too long if its inverse is at least the product of the largest row and column sums
    bound = options.shape[1] * np.bincount(options[options > 0].ravel(), minlength=1).max()
    times = ahead = np.zeros(len(options))
    momentum = 1.0
    for _ in range(steps):
        slope = gradient(missing(ahead))
        following = np.maximum(ahead - slope / bound, 0)
        if slope @ (following - times) > 0:
            momentum = 1.0
        grown = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = following + (momentum - 1) / grown * (following - times)
        times, momentum = following, grown
    return times


def planned(histogram: np.ndarray, steps: int = STEPS) -> list[Use]:
    """Sequences that take up all pieces; ``histogram`` counts them by length, from 0 on."""
    left, uses = histogram.copy(), []

    def use(lengths: dict[int, int], most: int) -> None:
        times = min([most, *(int(left[size]) // copies for size, copies in lengths.items())])
        if times > 0:
            for size, copies in lengths.items():
                left[size] -= copies * times
            uses.append((lengths, times))

    length = len(histogram) - 1
    use({length: 1}, int(left[length]))  # these need no partner, and their number would drown the others in the fit
    options = patterns(length)
    options = options[((options == 0) | (left[options] > 0)).all(1)]
    if len(options):
        times = np.rint(repeats(options, left.astype(float), steps)).astype(np.int64)
        for at in np.argsort(-times, kind="stable")[:np.count_nonzero(times)]:
            use(dict(Counter(options[at][options[at] > 0].tolist())), int(times[at]))
    while left.any():
        room, lengths = length, {}
        for size in np.flatnonzero(left)[::-1].tolist():
            copies = min(room // size, int(left[size]))
            if copies:
                lengths[size] = copies
                room -= copies * size
        use(lengths, int(left.sum()))
    return uses


def slots(histogram: np.ndarray, uses: list[Use]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of places in the order of lengths: the first place, its sequence, and the offset there.

    The following places of a run lie at the same offset of the following sequences.
    """
    place, sequence, runs = np.concatenate([[0], np.cumsum(histogram)]), 0, []
    for lengths, times in uses:
        offset = 0
        for size, copies in lengths.items():
            for _ in range(copies):
                runs.append((place[size], sequence, offset))
                place[size] += times
                offset += size
        sequence += times
    return tuple(np.array(sorted(runs), np.int64).reshape(-1, 3).T)


def pieces(docs: DataFrame, length: int = LENGTH, folder: str | None = None, with_ids: bool = False) -> DataFrame:
    """The tokens of each document and one end id; only what is longer than ``length`` is cut.

    All pieces of a cut document have that length but the first. ``with_ids`` adds the ids.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    schema = pa.schema([*zip(names, types, strict=True), *([("ids", pa.list_(pa.int32()))] if with_ids else [])])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(folder, special=True)
        for batch in batches:
            rows = []
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(bpe.encode(value.as_py() or ""), np.uint32(END)).astype("<u4")
                ends = range((len(ids) - 1) % length + 1, len(ids) + 1, length)
                for number, end in enumerate(ends):
                    start = max(end - length, 0) if number else 0
                    rows.append((doc, number, start, end - start, zlib.crc32(ids[start:end].tobytes()), ids[start:end].astype(np.int32))[:len(schema)])
            columns = list(zip(*rows, strict=True)) or [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def packed_by_patterns(docs: DataFrame, length: int = LENGTH, folder: str | None = None, with_ids: bool = False) -> DataFrame:
    """One row for each piece of a document, with its sequence and the offset there.

    A null or empty text is its end id alone. Repeated and null ``doc_id``s are packed as they
    are. The ids are those of the ``tokenizers`` library, which gives the special token for its
    string. No documents give no rows.
    """
    rows = landed(pieces(docs, length, folder, with_ids), "pattern_pieces")
    histogram = np.zeros(length + 1, np.int64)
    for size, count in rows.groupBy("length").count().collect():
        histogram[size] = count
    first, sequence, offset = slots(histogram, planned(histogram))

    @F.pandas_udf("sequence_id long, offset long")
    def slot(place: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(first, place, "right") - 1
        return pd.DataFrame({"sequence_id": sequence[run] + place - first[run], "offset": offset[run]})

    placed = numbered(rows, [F.col("length"), F.col("doc_id"), F.col("piece"), F.col("ids_crc32")])
    return placed.withColumn("slot", slot("place")).select(*rows.columns, "slot.*")


def packed_whole(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into as few sequences of at most 1,024 tokens as possible."""
    return packed_by_patterns(read_table(spark, tables_dir, "documents"))
