"""Newest row per key.

A ``row_number() == 1`` filter over a key-partitioned window. Spark plans
it with a partial ``WindowGroupLimit`` before the shuffle, so a hot key is
trimmed to one row per map partition before it is exchanged; null key
values form one group, as the pipeline requires.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per ``keys``: the first under ``order`` (a list of sort columns)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "_row_rank"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)
