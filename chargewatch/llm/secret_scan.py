"""Secrets in texts, found through a trigram index.

Each rule's pattern is turned into the literal strings of which every match holds at least
one, and those into trigrams. An inverted index says which documents have which trigram;
intersecting its lists leaves the documents that can match, and only these are searched
with the pattern. A pattern without such literals is searched in every document.

All of it is DataFrame work; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _constants as kinds
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch.llm.common import count_where, landed, listed, unused
from chargewatch.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of one of the pattern's groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: A run of the class that starts where the pattern can first match is the same as a match
#: of any length that is dropped when short, so the least length stands in the pattern.
BASE = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: A private key ends with its END line. Where that is missing, it ends with the last line
#: of nothing but base64 characters; line ends can be escaped, and lines quoted or indented.
_BREAK = r"[\x20\t]*+(?:\r?\n|(?:\\r)?\\n)[\x20\t>]*+"
_LINE = rf"{_BREAK}[A-Za-z0-9+/=]++(?![\x20\t]*+[^\r\n\\\"'\x20\t])"
_KEY_BODY = (r"(?:(?:[^-]|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
             rf"|[A-Za-z0-9+/=]*+(?:{_BREAK}[A-Za-z-]++:\x20[^\r\n\\]*+)*+(?:{_BREAK}(?=\r?\n|\\))?+(?:{_LINE})*+)")
MORE = (
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("signed", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----" + _KEY_BODY),
)
RULES = BASE + MORE

#: Marks matches inside a text; where a text has it already, another control character that
#: no rule can match takes its place, so positions stay.
_MARK, _OTHER = "\x01", "\x02"
#: Alternatives that a rule may need before it counts as one without literals.
_MOST = 64


def mandatory_strings(pattern: str) -> set[str] | None:
    """Lower-case strings of which every match of ``pattern`` contains one, or None."""
    found: list[set[str]] = []

    def exact(tokens: Iterable) -> set[str] | None:
        """All strings that the tokens match, if these are few."""
        now = {""}
        for token in tokens:
            some = one(*token)
            now = None if some is None else {a + b for a in now for b in some}
            if now is None or len(now) > _MOST:
                return None
        return now

    def one(kind, value) -> set[str] | None:
        if kind is kinds.LITERAL:
            return {chr(value).lower()}
        if kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
            return {chr(v).lower() for _, v in value}
        if kind is kinds.SUBPATTERN:
            return exact(value[3])
        if kind is kinds.BRANCH:
            parts = [exact(part) for part in value[1]]
            return None if None in parts else set().union(*parts)
        if kind is kinds.MAX_REPEAT and value[1] == 1:
            some = exact(value[2])
            return some if value[0] or some is None else {""} | some
        return None

    now = {""}
    for token in parser.parse(pattern):
        some = one(*token)
        longer = {a + b for a in now for b in some} if some and "" not in some else set()
        if not 0 < len(longer) <= _MOST:
            found.append(now)
            longer = some if some and "" not in some else {""}
        now = longer
    usable = [strings for strings in [*found, now] if min(map(len, strings)) >= 3]
    return max(usable, key=lambda strings: (min(map(len, strings)), -len(strings)), default=None)


def trigrams(text: str) -> set[str]:
    """Trigrams that cover the text; a document with the text has them all, and candidates are verified."""
    return {text[i:i + 3] for i in (*range(0, len(text) - 2, 3), len(text) - 3)}


def trigram_index(docs: DataFrame, wanted: Iterable[str]) -> DataFrame:
    """(trigram, doc_id) for each of the wanted trigrams that a text has, in any letter case."""
    # a column of its own, so that a text is put into lower case once and not for each trigram
    small = docs.select("doc_id", F.lower("text").alias("small"))
    there = F.array_compact(F.array(*(F.when(F.contains("small", F.lit(t)), F.lit(t)) for t in sorted(wanted))))
    return small.select("doc_id", F.explode(there).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, set[str]]) -> DataFrame:
    """(doc_id, kinds): the rules whose trigram query a document meets.

    A query is met when all trigrams of one of its strings are there.
    """
    has = lambda string: reduce(lambda a, b: a & b, (F.array_contains("found", t) for t in sorted(trigrams(string))))
    met = [F.when(reduce(lambda a, b: a | b, map(has, sorted(strings))), F.lit(kind)) for kind, strings in queries.items()]
    lists = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("found"))
    return lists.select("doc_id", F.array_compact(F.array(*met)).alias("kinds")).where(F.size("kinds") > 0)


def matches(text: Column, rule: Rule, order: int) -> Column:
    """Leftmost non-overlapping matches as (start, rank, end, kind), in code points."""
    marked = F.regexp_replace(F.translate(text, _MARK, _OTHER), F.lit(rule.pattern), F.lit(f"{_MARK}$0{_MARK}"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def step(so_far: Column, part: Column) -> Column:
        end = so_far["at"] + F.char_length(part)
        good = so_far["inside"]
        if rule.least:
            good &= F.char_length(F.regexp_extract(part, rule.pattern, rule.group)) >= rule.least
        span = F.struct(so_far["at"].alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), (~so_far["inside"]).alias("inside"), F.when(good, F.concat(so_far["found"], F.array(span))).otherwise(so_far["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), none.alias("found"))
    found = F.aggregate(F.split(marked, _MARK, -1), start, step, lambda done: done["found"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def with_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with one more column, the sorted spans of all secrets, and its name.

    Null texts count as empty. Rows that share a doc_id, or have none, are searched wherever
    one of them can match.
    """
    queries = {rule.kind: strings for rule in rules if (strings := mandatory_strings(rule.pattern))}
    small = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    wanted = {t for strings in queries.values() for s in strings for t in trigrams(s)}
    able = candidates(landed(trigram_index(small, wanted), "trigram_index"), queries)

    key, kinds_, name = unused(docs, "candidate_id"), unused(docs, "candidate_kinds"), unused(docs, "secrets")
    able = able.toDF(key, kinds_)
    # a merge join at every size: the candidates grow with the documents
    rows = docs.join(able.hint("merge"), F.col(doc_id).eqNullSafe(F.col(key)), "left")
    body = F.coalesce(F.col(text), F.lit(""))
    spans = []
    for order, rule in enumerate(rules):
        found = matches(body, rule, order)
        if rule.kind in queries:
            found = F.when(F.array_contains(kinds_, rule.kind), found)
        spans.append(F.coalesce(found, F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")))
    return rows.withColumn(name, F.array_sort(F.concat(*spans))).drop(key, kinds_), name


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document has secrets, with counts and a digest of the basic kinds."""
    rows, spans = with_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    rows = landed(rows.select("doc_id", F.col(spans).alias("found")), "secret_spans")
    counts = [count_where(F.col("found"), "kind", rule.kind).alias(f"n_{rule.kind}") for rule in BASE]
    basic = F.filter("found", lambda s: s["rank"] < len(BASE))
    return rows.select("doc_id", *counts, F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with an asterisk for each character of a secret."""
    rows, spans = with_secrets(docs)
    text = F.col("text")

    def step(so_far: Column, span: Column) -> Column:
        start = F.greatest(so_far["at"], span["start"])
        end = F.greatest(so_far["at"], span["end"])
        between = F.substring(text, so_far["at"] + 1, start - so_far["at"])
        return F.struct(end.alias("at"), F.concat(so_far["done"], between, F.repeat(F.lit("*"), end - start)).alias("done"))

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    masked = F.aggregate(spans, first, step, lambda last: F.concat(last["done"], F.substring(text, last["at"] + 1, F.char_length(text))))
    return rows.withColumn("text", F.when(F.size(spans) > 0, masked).otherwise(text)).select(*(F.col(f"`{c}`") for c in docs.columns))
