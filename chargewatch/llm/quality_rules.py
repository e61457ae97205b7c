"""Quality rules whose limits follow each language and source.

Every text gets counts in one pass. Mergeable quantile sketches then describe how the
counts are spread within each language and source, and a text is rejected when it lies
far outside the bulk of its own group. The fewer rows a group has, the more its limits
lean on the merged sketches of its language and of the whole corpus.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch.llm.common import landed, per_text, unused
from chargewatch.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
#: For each signal the least spread that counts, so that uniform groups keep some slack.
SIGNALS = {"symbols_per_word": 0.05, "capital_share": 0.05, "dup_line_share": 0.075, "word_length": 0.5}
#: A limit lies this many interquartile ranges outside the quartiles.
FENCE = 4.0
#: At this size a group's own quartiles count as much as those of its language; likewise
#: for a language and the corpus.
HALF_TRUSTED = 20

QUARTILES = (0.25, 0.75)

_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long, n_dup_line_words long"


def text_counts(text: str) -> tuple[int, int, int, int, int, int, int]:
    """The counts of one text; words are runs of characters other than ASCII white space.

    The last one is of the words in lines that occur more than once, first occurrences included.
    """
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    again = inside = 0
    lines = text.split("\n")
    if len(lines) > 1:
        for line, n in Counter(lines).items():
            if n > 1 and line.strip(" \t\v\f\r"):
                again += n - 1
                inside += n * len(line.encode("utf-8", "surrogatepass").split())
    letters = np.frombuffer(raw, np.uint8)
    capitals = int(np.count_nonzero((letters - 65) < 26))
    return len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)), again, repeated_words(words), capitals, inside


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur more than once, first occurrences included."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    often = {window for window, n in Counter(windows).items() if n > 1}
    covered = end = 0
    for i, window in enumerate(windows):
        if window in often:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def measured(docs: DataFrame, text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with one more struct column holding the counts, and that column's name."""
    name = unused(docs, "text_counts")
    return docs.withColumn(name, per_text(_COUNTS, lambda: text_counts)(F.col(text))), name


def _signals(counts: str) -> dict[str, Column]:
    part = lambda top, below: F.col(f"{counts}.{top}") / F.greatest(F.col(f"{counts}.{below}"), F.lit(1))
    return {
        "symbols_per_word": part("n_symbols", "n_words"), "capital_share": part("n_capitals", "word_chars"),
        "dup_line_share": part("n_dup_line_words", "n_words"),
        "word_length": part("word_chars", "n_words"),
    }


def base_failed(counts: str) -> Column:
    """True for texts of fewer than 50 words, or with over half of the words in repeated windows."""
    words = F.col(f"{counts}.n_words")
    return (words < LEAST_WORDS) | (100 * F.col(f"{counts}.n_repeat_words") > 50 * words)


def _quartile(sketch: Column, q: float) -> Column:
    return F.kll_sketch_get_quantile_double(sketch, F.lit(q))


def limits(rows: DataFrame, counts: str, lang: str = "lang", source: str = "source") -> DataFrame:
    """Per language and source, the lowest and highest accepted value of each signal.

    Texts that fail the base rules are left out of the sketches. One sketch is built for
    each group and merged upwards, so each row is read once. A null language or source is
    a group of its own. No row at all gives no limits.
    """
    signals = _signals(counts)
    groups = rows.where(~base_failed(counts)).groupBy(F.col(lang).alias("lang"), F.col(source).alias("source")).agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(value).alias(name) for name, value in signals.items()))
    groups = landed(groups, "quality_sketches")
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(name).alias(name) for name in signals)]
    known = groups.alias("g").join(groups.groupBy("lang").agg(*merged).alias("l"), F.col("g.lang").eqNullSafe(F.col("l.lang")))
    corpus = groups.agg(*merged).select(*(F.when(F.col("n") > 0, _quartile(F.col(name), q)).alias(f"{name}_{q}") for name in signals for q in QUARTILES)).first()

    def blended(name: str, q: float) -> Column:
        value = F.lit(corpus[f"{name}_{q}"])
        for level in ("l", "g"):
            value += (_quartile(F.col(f"{level}.{name}"), q) - value) * F.col(f"{level}.n") / (F.col(f"{level}.n") + HALF_TRUSTED)
        return value

    def bounds(name: str, slack: float) -> Column:
        low, high = (blended(name, q) for q in QUARTILES)
        room = FENCE * F.greatest(high - low, F.lit(slack))
        return F.struct((low - room).alias("low"), (high + room).alias("high")).alias(name)

    return known.select("g.lang", "g.source", *(bounds(name, slack) for name, slack in SIGNALS.items()))


def judged(rows: DataFrame, counts: str, accepted: DataFrame, lang: str = "lang", source: str = "source") -> tuple[DataFrame, str]:
    """``rows`` with a struct column (base_failed, kept), and that column's name.

    A group without limits holds only texts that fail the base rules.
    """
    name, bounds = unused(rows, "verdict"), unused(rows, "group_limits")
    known = accepted.select(F.struct(*accepted.columns).alias(bounds))
    inside = F.lit(True)
    for signal, value in _signals(counts).items():
        inside &= F.coalesce(value.between(F.col(f"{bounds}.{signal}.low"), F.col(f"{bounds}.{signal}.high")), F.lit(True))
    same = F.col(lang).eqNullSafe(F.col(f"{bounds}.lang")) & F.col(source).eqNullSafe(F.col(f"{bounds}.source"))
    failed = base_failed(counts)
    return (rows.join(known, same, "left")
            .withColumn(name, F.struct(failed.alias("base_failed"), (~failed & inside).alias("kept"))).drop(bounds)), name


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document; null and empty texts fail."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text")
    rows, counts = measured(docs)
    rows = landed(rows.drop("text"), "quality_counts")
    out, verdict = judged(rows, counts, landed(limits(rows, counts), "quality_limits"))
    return out.select("doc_id", f"{counts}.n_words", f"{counts}.word_chars", f"{counts}.n_symbols", f"{counts}.n_dup_lines",
                      f"{counts}.n_repeat_words", f"{verdict}.base_failed", f"{verdict}.kept")


def accepted_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (text, lang, source and any other columns) that pass the rules.

    The limits come from all rows first; the counts are then taken again beside the texts,
    which is cheaper than moving the texts to a join.
    """
    rows, counts = measured(docs)
    small = landed(rows.select("lang", "source", counts), "quality_counts")
    out, verdict = judged(rows, counts, landed(limits(small, counts), "quality_limits"))
    return out.where(F.col(f"{verdict}.kept")).select(*(F.col(f"`{c}`") for c in docs.columns))
