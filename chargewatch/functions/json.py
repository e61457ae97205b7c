"""Typed field extraction from Variant-parsed JSON records.

``try_variant_get`` alone casts text to numbers and truncates fractions, so
every extractor first checks the JSON type of the value: integer columns
take integral JSON numbers only, measures take numbers or numeric text,
flags take JSON booleans, and text takes JSON strings (numbers and booleans
are written as their JSON text).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGRAL = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

# Text up to a bare NaN: strings are passed over whole, so a NaN inside one stays.
# Each match starts where the last one ended.
_BARE_NAN = r'\G((?:[^"N]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|N(?!aN\b))*+)NaN\b'

# A number as JSON or Python text has it; Java's own reader also takes "7.2d".
_NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _sole_value(text: Column) -> Column:
    """``text`` as the first element of an array that only one whole value can complete."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))


def parse_wrapped(line: Column) -> Column:
    """Parse a line as [value, "end"]; pass the result to ``parsed_value``.

    The parser stops after the first value, so a line is wrapped in an array: two joined
    records, or text after a record, then break the array instead of being ignored. Bare
    ``NaN`` values are read as null. Repeated object keys keep the last value (a session
    setting applied by ``chargewatch.session.prepare``).
    """
    return F.coalesce(_sole_value(line), F.when(line.contains("NaN"), _sole_value(F.regexp_replace(line, _BARE_NAN, "$1null"))))


def parsed_value(wrapped: Column, to: str = "variant") -> Column:
    """The single value of a wrapped line as type ``to``; null where the line isn't exactly one value.

    A struct of Variants takes its fields in one pass and copies nothing else of a record.
    """
    sole = F.try_variant_get(wrapped, "$[1]", "string").eqNullSafe("end") & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    return F.when(sole, F.try_variant_get(wrapped, "$[0]", to))


def sub(v: Column, path: str) -> Column:
    """The Variant at ``path`` (SQL null when the path is missing)."""
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column) -> Column:
    """Type name of a Variant value ('BIGINT', 'STRING', 'OBJECT<..>', 'VOID'...)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(F.substring(json_type(v), 1, 6) == F.lit("OBJECT"), F.lit(False))


def is_present(v: Column) -> Column:
    """True when the key exists, even with a JSON null value."""
    return v.isNotNull()


def integral(v: Column, to: str = "bigint", t: Column | None = None) -> Column:
    """Integral JSON number as ``to``; 50.0 counts, 50.5, '50' and true do not."""
    t = json_type(v) if t is None else t
    d = F.try_variant_get(v, "$", "double")
    whole = F.when(t.rlike(_INTEGRAL), F.try_variant_get(v, "$", "bigint")).when(
        t.rlike(_NUMBER) & (d == F.floor(d)) & (F.abs(d) < F.lit(9.0e15)), d.cast("bigint")
    )
    return whole if to == "bigint" else whole.try_cast(to)


def number(v: Column, t: Column | None = None) -> Column:
    """A JSON number as double; anything else null. NaN becomes null."""
    t = json_type(v) if t is None else t
    d = F.when(t.rlike(_NUMBER), F.try_variant_get(v, "$", "double"))
    return F.when(~F.isnan(d), d)


def number_or_text(v: Column, t: Column | None = None) -> Column:
    """A JSON number, or text holding a number, as double; NaN becomes null."""
    t = json_type(v) if t is None else t
    text = F.try_variant_get(v, "$", "string")
    d = F.when(t.rlike(_NUMBER), F.try_variant_get(v, "$", "double")).when(
        (t == F.lit("STRING")) & text.rlike(_NUMERIC_TEXT), text.try_cast("double")
    )
    return F.when(~F.isnan(d), d)


def text(v: Column, t: Column | None = None) -> Column:
    """A JSON string's value; numbers and booleans as their JSON text."""
    t = json_type(v) if t is None else t
    return F.when(t.rlike(r"^(STRING|BOOLEAN|TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"),
                  F.try_variant_get(v, "$", "string"))


def boolean(v: Column, t: Column | None = None) -> Column:
    """A JSON boolean; anything else null."""
    t = json_type(v) if t is None else t
    return F.when(t == F.lit("BOOLEAN"), F.try_variant_get(v, "$", "boolean"))


def raw_text(v: Column, t: Column | None = None) -> Column:
    """The value as text: a string's content, any other value as JSON."""
    t = json_type(v) if t is None else t
    return F.when(t == F.lit("STRING"), F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))


def extract(df: DataFrame, src: str, specs: list[tuple[str, str, Callable]], keep: list[str]) -> DataFrame:
    """Typed fields of the Variant column ``src`` as stacked projections.

    ``specs`` holds (output name, JSON path, converter) where a converter
    takes the value's Variant and its JSON type name. Each path is looked
    up once and each type computed once, in projections Spark keeps apart
    (their expressions are used more than once), so generated code stays
    small however many fields are read.
    """
    subs = df.select(*keep, *[F.try_variant_get(F.col(src), path, "variant").alias(f"_s{i}")
                              for i, (_, path, _) in enumerate(specs)])
    typed = subs.select("*", *[json_type(F.col(f"_s{i}")).alias(f"_t{i}") for i in range(len(specs))])
    return typed.select(*keep, *[conv(F.col(f"_s{i}"), F.col(f"_t{i}")).alias(name)
                                 for i, (name, _, conv) in enumerate(specs)])
