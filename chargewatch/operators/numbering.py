"""Places in a total order, without one task that sees every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargewatch.session import stored


def numbered(df: DataFrame, order: Sequence[Column], name: str = "place") -> DataFrame:
    """Add each row's place from 0 on in ``order``.

    Rows are numbered within range partitions and stored; the sizes of the partitions, one
    number each, then turn these numbers into places.
    """
    at = F.col("_at")
    rows = stored(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "numbered_rows")
    part = F.shiftright(at, 33)
    firsts, total = [], 0
    for number, size in sorted(rows.groupBy(part.alias("_part")).count().collect()):
        firsts.append((number, total))
        total += size
    known = F.broadcast(df.sparkSession.createDataFrame(firsts, "_part long, _first long"))
    rows = rows.withColumn("_part", part).join(known, "_part")
    return rows.withColumn(name, F.col("_first") + at.bitwiseAND(F.lit((1 << 33) - 1))).drop("_part", "_first", "_at")
