"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargewatch.session import stored as landed

__all__ = ["count_where", "is_share", "landed", "listed", "per_text", "text_blocks", "unused"]


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def per_text(schema: str, prepare: Callable[[], Callable[[str], tuple]]) -> Callable[[Column], Column]:
    """A column function giving one struct for each whole text; a null text counts as empty.

    ``prepare`` runs once for each task, to load what the function needs.
    """
    names = [part.split()[0] for part in schema.split(",")]

    @F.pandas_udf(schema)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        function = prepare()
        for texts in batches:
            yield pd.DataFrame([function(text or "") for text in texts], columns=names)

    return apply


def text_blocks(rows: pa.RecordBatch, column: int, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part have about ``most`` bytes, or it has one row."""
    sizes = pc.fill_null(pc.binary_length(rows.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    block = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(rows)]
    for start, end in zip(cuts, cuts[1:], strict=False):
        if end > start:
            yield rows.slice(start, end - start)


def is_share(key: str, parts: int, part: int) -> Column:
    """True for rows whose key, as text, has a CRC-32 with remainder ``part``; null keys never."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_where(spans: Column, field: str, value: str | int) -> Column:
    """How many spans have that value."""
    return F.size(F.filter(spans, lambda s: s[field] == value)).cast("long")
