"""SimHash fingerprints of texts, and search for fingerprints that differ in few bits.

Every pair of neighbouring words is a term. Its hash votes on 64 signed bits, with more
weight when the first word is long, and the majority sets each bit of the fingerprint.
For the search, the bits are cut into blocks and tables are keyed by several blocks at
once: fingerprints within the radius agree on all blocks of at least one table.

All of it is DataFrame work; no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch.llm.common import landed
from chargewatch.operators.numbering import numbered
from chargewatch.sources.tables import read_table

RADIUS = 3
#: The bits of each block; a table takes as many blocks as the radius leaves untouched.
BLOCKS = (11, 11, 11, 11, 10, 10)
#: Words of up to so many characters weigh one, longer ones two.
SHORT = 3

#: Stands for a null doc_id, so that joins and groups treat it like any other.
NO_ID = -(1 << 63)

#: Two 32-bit counters fit into one sum: those of bit i and bit i + 32.
_LANES = 0x0000000100000001


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """The key columns and ``fingerprint`` (long) of each whole text; keys must tell the texts apart.

    Words are runs of characters other than ASCII white space, A-Z in lower case. All texts
    without words have the same fingerprint.
    """
    small = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.split(F.btrim(small, F.lit(" \t\n\x0b\f\r")), "[ \t-\r]+")
    rows = texts.select(*keys, words.alias("w"))
    rows = rows.select(*keys, F.explode(F.arrays_zip(F.col("w").alias("a"), F.slice("w", 2, F.size("w")).alias("b"))).alias("t"))
    rows = rows.select(*keys, F.xxhash64("t.a", "t.b").alias("h"), F.when(F.char_length("t.a") > SHORT, 2).otherwise(1).cast("long").alias("weight"))
    votes = [F.sum(F.shiftright("h", bit).bitwiseAND(F.lit(_LANES)) * F.col("weight")).alias(f"v{bit}") for bit in range(32)]
    counted = rows.groupBy(*keys).agg(F.sum("weight").alias("all"), *votes)
    low = lambda bit: F.col(f"v{bit}").bitwiseAND(F.lit(0xFFFFFFFF))
    high = lambda bit: F.shiftrightunsigned(f"v{bit}", 32)
    bits = [F.when(2 * count(bit) > F.col("all"), F.shiftleft(F.lit(1).cast("long"), bit + up)).otherwise(F.lit(0).cast("long"))
            for up, count in ((0, low), (32, high)) for bit in range(32)]
    return counted.select(*keys, reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits in which two fingerprints agree."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def block_masks(radius: int = RADIUS) -> list[int]:
    """For each table the bits that its key takes, as signed 64-bit numbers."""
    masks, start = [], 0
    for size in BLOCKS:
        masks.append(((1 << size) - 1) << start)
        start += size
    whole = [sum(chosen) for chosen in combinations(masks, len(BLOCKS) - radius)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in whole]


def within_radius(queries: DataFrame, known: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(query, fingerprint): all pairs of distinct fingerprints that differ in at most ``radius`` bits.

    Both frames have the column ``fingerprint``. A pair that meets in several tables comes
    from the first of them only. ``radius`` must be below the number of blocks.
    """
    masks = block_masks(radius)
    table = lambda rows, name: rows.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct().select(
        name, F.posexplode(F.array(*(F.col(name).bitwiseAND(F.lit(mask)) for mask in masks))).alias("table", "key"))
    differ = F.col("query").bitwiseXOR(F.col("fingerprint"))
    first = F.coalesce(*(F.when(differ.bitwiseAND(F.lit(mask)) == 0, F.lit(i)) for i, mask in enumerate(masks)))
    a, b = table(queries, "query").alias("a"), table(known, "fingerprint").alias("b")
    same = (F.col("a.table") == F.col("b.table")) & (F.col("a.key") == F.col("b.key"))
    return a.join(b, same & (F.bit_count(differ) <= radius) & (first == F.col("a.table"))).select("query", "fingerprint")


def neighbours(rows: DataFrame) -> DataFrame:
    """Each distinct row with the ids (next_...) of the next one by descending doc_id, the first after the last."""
    placed = numbered(rows.distinct(), [F.col("doc_id").desc(), F.col("text_key")])
    last = placed.agg(F.max("place")).first()[0] or 0
    before = F.when(F.col("place") == 0, last).otherwise(F.col("place") - 1)
    after = placed.select(before.alias("place"), *(F.col(c).alias(f"next_{c}") for c in rows.columns))
    return placed.join(after, "place").drop("place")


def edited_documents(docs: DataFrame) -> DataFrame:
    """Each document (doc_id, text) with a text whose last third comes from the next document.

    Returns doc_id, text_key, text, edited, next_doc_id and next_text_key. A null doc_id
    comes last in the order. Rows that repeat both id and text have one place in it.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    order = landed(neighbours(docs.select("doc_id", "text_key", F.floor(F.char_length("text") / 3).cast("int").alias("third"))), "neighbours")
    lent = order.select(F.col("doc_id").alias("to_doc_id"), F.col("text_key").alias("to_text_key"), "third", F.col("next_doc_id").alias("doc_id"), F.col("next_text_key").alias("text_key"))
    heads = docs.join(lent, ["doc_id", "text_key"]).select(
        "to_doc_id", "to_text_key", "third", F.col("doc_id").alias("next_doc_id"), F.col("text_key").alias("next_text_key"), F.expr("substring(text, 1, third)").alias("head"))
    heads = heads.dropDuplicates(["to_doc_id", "to_text_key"])
    rows = docs.join(heads, (F.col("doc_id") == F.col("to_doc_id")) & (F.col("text_key") == F.col("to_text_key")))
    kept = F.expr("substring(text, 1, char_length(text) - third)")
    return rows.select("doc_id", "text_key", "text", F.concat(kept, "head").alias("edited"), "next_doc_id", "next_text_key")


def _as_text(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def fingerprint_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each document's fingerprint moves when a third of its text is replaced.

    ``near_edited`` and ``near_next`` compare it with the edited text's and the next
    document's. For documents whose id is divisible by 100, ``n_near`` counts the other
    fingerprints in the whole table within the search radius.
    """
    keys = ["doc_id", "text_key"]
    rows = edited_documents(read_table(spark, tables_dir, "documents"))
    digest = F.sha2("edited", 256)
    parts = [F.conv(F.substring(digest, at, 16), 16, -10).cast("long").alias(f"d{at}") for at in (1, 17, 33, 49)]
    facts = ["n_chars", *(f"d{at}" for at in (1, 17, 33, 49)), "next_doc_id", "next_text_key"]
    texts = F.explode(F.array(F.struct(F.lit(False).alias("changed"), F.col("text").alias("text")), F.struct(F.lit(True).alias("changed"), F.col("edited").alias("text"))))
    rows = rows.select(*keys, F.char_length("text").cast("long").alias("n_chars"), *parts, "next_doc_id", "next_text_key", texts.alias("t"))
    found = landed(fingerprints(rows.select(*keys, *facts, "t.*"), [*keys, *facts, "changed"]), "fingerprints")

    own, edited = found.where("not changed"), found.where("changed").select(*keys, F.col("fingerprint").alias("edited_fingerprint"))
    after = own.select(F.col("doc_id").alias("next_doc_id"), F.col("text_key").alias("next_text_key"), F.col("fingerprint").alias("next_fingerprint"))
    searched = F.col("doc_id") % 100 == 0
    near = within_radius(own.where(searched), own).where("query <> fingerprint").groupBy(F.col("query").alias("fingerprint")).agg(F.count("*").alias("n"))
    near = landed(near, "near_fingerprints")  # so that Spark can split the join where very many texts are equal
    rows = own.join(edited, keys).join(after, ["next_doc_id", "next_text_key"]).join(near, "fingerprint", "left")
    sha = F.concat(*(_as_text(F.col(f"d{at}")) for at in (1, 17, 33, 49)))
    return rows.select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_chars", sha.alias("edited_sha256"), _as_text(F.col("fingerprint")).alias("fingerprint"),
        _as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"), likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"), F.when(searched, F.coalesce("n", F.lit(0))).alias("n_near"))
