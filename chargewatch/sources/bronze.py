"""Bronze: landed feed lines, parsed once into Variant records.

A landed line is one JSON text. Lines are classified as blank, unparsable,
non-object (valid JSON whose top level is not an object, such as a number,
null or a top-level array) or record. Records keep their parsed Variant in
column ``_v`` so every later field extraction reads the parse, not the text.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chargewatch.functions import json as J
from chargewatch.session import prepare

LINE_COLUMNS = ["file_path", "line_no", "landed_at", "line"]


def classify(lines: DataFrame, to: str = "variant") -> DataFrame:
    """Add ``_v`` (parsed Variant or null) and ``line_kind`` to landed lines.

    A line must be one whole JSON value. The parse is a projected column of its own that is
    used more than once, so the optimizer keeps it as a single evaluation. For a line that
    parses, its first character tells an object from an array or scalar.
    """
    line = F.col("line")
    blank = line.isNull() | line.rlike(r"^\s*$")
    parsed = lines.withColumn("_w", F.when(~blank, J.parse_wrapped(line))).withColumn("_v", J.parsed_value(F.col("_w"), to)).drop("_w")
    kind = (F.when(blank, F.lit("blank"))
            .when(F.col("_v").isNull(), F.lit("unparsable"))
            .when(line.rlike(r"^\s*\{"), F.lit("record"))
            .otherwise(F.lit("non_object")))
    return parsed.withColumn("line_kind", kind)


def records(lines: DataFrame, keep_line: bool = False, observation: Observation | None = None, to: str = "variant") -> DataFrame:
    """Lines that parse as JSON objects, with their Variant in ``_v``.

    ``observation`` gets the counts of lines and records. ``to`` may name a struct type instead,
    for jobs that need only some fields of a record.

    Records are emitted by a generator rather than a filter: filters are
    never pushed below a generator, so later predicates on record fields
    cannot copy the JSON parse into a pushed-down filter.
    """
    cls = classify(lines, to)
    if observation is not None:
        cls = cls.observe(observation, F.count(F.lit(1)).alias("lines"), F.count_if(F.col("line_kind") == "record").alias("records"))
    keep = [c for c in lines.columns if keep_line or c != "line"]
    one = F.when(F.col("line_kind") == "record", F.array(F.col("_v")))
    return cls.select(*keep, F.explode(one).alias("_v"))


def scan_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, records, blank, unparsable and non-object counts."""
    kinds = classify(lines).select("file_path", "landed_at", "line_kind")
    agg = kinds.groupBy("file_path").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line_kind") == "record").alias("records"),
        F.count_if(F.col("line_kind") == "blank").alias("blank"),
        F.count_if(F.col("line_kind") == "unparsable").alias("unparsable"),
        F.count_if(F.col("line_kind") == "non_object").alias("non_object"),
    )
    feed = F.split(F.col("file_path"), "/").getItem(0)
    return agg.select("file_path", feed.alias("feed"), "landed_at", "lines", "records", "blank", "unparsable",
                      "non_object")


def read_ndjson(spark: SparkSession, root: str, glob: str = "*.{json,txt}", root_prefix: str | None = None) -> DataFrame:
    """Read every NDJSON file under ``root`` as landed lines.

    ``file_path`` is relative to ``root_prefix`` (default ``root``) and ``landed_at`` is
    the file's modification time. ``line_no`` rises with the lines of a file but skips
    numbers: it is the start of the split plus the row's place in its task, which orders
    lines without a shuffle. Unreadable or vanished files are skipped, as a feed reader
    that tolerates partial landings would.
    """
    prepare(spark)
    raw = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
           .option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true").text(root))
    prefix = (root_prefix or root).rstrip("/") + "/"
    pattern = r"^.*?" + re.escape(prefix.replace("file://", "").lstrip("/"))
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return raw.select(
        F.regexp_replace("_metadata.file_path", pattern, "").alias("file_path"),
        (F.col("_metadata.file_block_start") + place + 1).alias("line_no"),
        F.col("_metadata.file_modification_time").alias("landed_at"), F.col("value").alias("line"))
