"""From raw documents to packed training sequences, in stages that are each written out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargewatch.llm import near_duplicates, packing, quality_classifier, quality_rules, secret_scan
from chargewatch.llm.common import landed
from chargewatch.sources.tables import read_table

#: Of documents at least this similar, in percent, one is kept.
SIMILAR = 80


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the classifier accepts; it learns from the table of labels."""
    return quality_classifier.good_documents(docs, read_table(spark, tables_dir, "labels"))


def drop_outliers(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents within the limits of their language and source."""
    return quality_rules.accepted_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_duplicates(docs, SIMILAR)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put asterisks in place of secrets."""
    return secret_scan.without_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences; one row for each piece."""
    return packing.packed(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", drop_outliers),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; each reads what the one before has written."""
    rows = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        rows = landed(stage(spark, rows, tables_dir), f"corpus_{name.replace(' ', '_')}")
    return rows
