"""Readers for the landed tables, by name, under one tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargewatch.session import prepare


#: Tables of landed JSON lines, by far the most costly to parse.
LINE_TABLES = ("station_lines", "weather_lines", "partner_lines")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table (Parquet) from ``tables_dir``.

    Lines are dealt out by their place in the feed. A row group is read by one task, which
    would otherwise parse all of its lines, and a busy file or station stays with no single task.
    """
    prepare(spark)
    rows = spark.read.parquet(table_path(tables_dir, name))
    return rows.repartition("file_path", "line_no") if name in LINE_TABLES else rows
