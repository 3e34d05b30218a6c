"""Parsing of JSON record payloads into a key, a value and a rejection reason.

Payloads are parsed once per record with Spark's VARIANT parser, which stays in
the JVM and inside whole-stage code generation. A payload is accepted when its
text, with optional JSON white space around it, is one JSON object holding both
members (names match exactly; a repeated member counts by its last occurrence,
which needs ``spark.sql.variant.allowDuplicateKeys``). The key and value are the
members' JSON texts: strings keep their quotes and JSON null is the text null.

VARIANT holds plain integers exactly, but not every long integer, fraction or
exponent. Payloads with such numbers in the key or value are parsed again with
each number as a string between marks; marks and quotes go from what is written
out.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyforge.settings import ensure_json_settings

# Rejection reasons, in the order they are tested.
REASONS = ("null_value", "malformed_json", "not_object", "missing_field")

_SIMPLE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
_OBJECT_START = r"^[ \t\r\n]*\{"


def member_path(name: str) -> str:
    """JSON path of a top-level member, for ``variant_get``."""
    if _SIMPLE_NAME.match(name):
        return f"$.{name}"
    if "'" in name or "\\" in name:
        raise ValueError(f"unsupported member name {name!r}")
    return f"$['{name}']"


def _member(variant: Column, name: str) -> Column:
    return F.call_function("try_variant_get", variant, F.lit(member_path(name)), F.lit("variant"))


# A number with a fraction, an exponent or more than 18 digits, where a JSON value can stand.
_INEXACT = r"[:,\[\s]-?[0-9]++(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?+|[eE][+-]?[0-9]++)\s*+(?:[,}\]]|$)|[0-9]{19}"
# From the last match on: everything up to the next number outside strings, and that number.
_NEXT_NUMBER = (
    r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+(?:[,}\]]|$))"
)


def number_mark(payload: Column) -> Column:
    """What encloses the numbers of a payload that VARIANT can't hold exactly;
    null for other payloads. No text contains its own digest."""
    return F.when(payload.rlike(_INEXACT), F.concat(F.lit("m"), F.md5(payload)))


def with_marked_numbers(payload: Column, mark: Column) -> Column:
    """The payload with each number as a string between marks, if there is a
    mark. What wasn't valid JSON before still isn't."""
    marked = F.regexp_replace(payload, F.lit(_NEXT_NUMBER), F.concat(F.lit('$1"'), mark, F.lit("$2"), mark, F.lit('"')))
    return F.when(mark.isNull(), payload).otherwise(marked)


def without_marks(json_text: Column, mark: Column) -> Column:
    """JSON text from a marked payload with its numbers as they were written. A
    single number has one spelling for each value of up to 15 digits: without
    closing zeros, and without an exponent where it is short."""
    bare = F.replace(F.replace(json_text, F.concat(F.lit('"'), mark), F.lit("")), F.concat(mark, F.lit('"')), F.lit(""))
    short = F.regexp_replace(bare, r"^(-?[0-9]+\.[0-9]+?)0+$", "$1")
    exponent = bare.rlike(r"^-?[0-9.]{1,16}[eE]")
    one = F.when(exponent, bare.cast("double").cast("string")).otherwise(short)
    return F.when(mark.isNull(), json_text).when(bare.rlike("^[-0-9]"), one).otherwise(bare)


def _fence(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Add ``cols`` through a one-row generator so that later filters on them
    are not pushed below it and the expressions run once per row."""
    names = list(cols)
    packed = F.explode(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))).alias("_f")
    return df.select("*", packed).select(*df.columns, *[F.col(f"_f.{n}").alias(n) for n in names])


def render_text(json_text: Column) -> Column:
    """Text rendering of a JSON value: a string loses its quotes and escapes,
    anything else keeps its JSON text (JSON null stays the text ``null``)."""
    decoded = F.call_function(
        "variant_get", F.call_function("parse_json", json_text), F.lit("$"), F.lit("string")
    )
    return F.when(json_text.startswith('"'), decoded).otherwise(json_text)


def parse_once(text: Column) -> Column:
    """``try_parse_json(text)`` as the output of a one-row generator.

    Filters on values derived from the payload (such as ``reason IS NULL``)
    would otherwise be pushed below the projection and repeat the parse for
    every use; a generator's output cannot be pushed through, so each payload
    is parsed exactly once.
    """
    return F.explode(F.array(F.call_function("try_parse_json", text)))


def parse_exactly(df: DataFrame, text_col: str, out: str) -> DataFrame:
    """``df`` with the parsed payload in column ``out`` (null if it isn't JSON)
    and its mark, for :func:`without_marks`, in ``<out>_mark``."""
    marked = _fence(df, {f"{out}_mark": number_mark(F.col(text_col))})
    return marked.withColumn(out, parse_once(with_marked_numbers(F.col(text_col), F.col(f"{out}_mark"))))


def with_payload(
    df: DataFrame,
    text_col: str,
    key_field: str = "id",
    value_field: str = "name",
    render: str = "json",
) -> DataFrame:
    """Add ``kv_key``, ``kv_value`` and ``reason`` parsed from ``text_col``.

    ``reason`` is null for accepted payloads, else the first of ``REASONS`` that
    applies; ``kv_key`` and ``kv_value`` are null for rejected ones. With
    ``render="text"`` accepted strings lose their quotes (validity is still
    decided on the JSON form).
    """
    if render not in ("json", "text"):
        raise ValueError("render must be 'json' or 'text'")
    ensure_json_settings(df.sparkSession)
    text = F.col(text_col)
    parsed = df.withColumn("_payload", parse_once(text))
    v = F.col("_payload")
    members = _fence(parsed, {"_km": _member(v, key_field), "_vm": _member(v, value_field)})
    texts = _fence(members, {"_kt": F.to_json("_km"), "_vt": F.to_json("_vm")})
    may_hold_numbers = F.col("_kt").rlike(r"^[-0-9\[{]") | F.col("_vt").rlike(r"^[-0-9\[{]")
    texts = _fence(texts, {"_mark": F.when(may_hold_numbers, number_mark(text))})
    mark = F.col("_mark")
    exact = texts.withColumn("_exact", parse_once(F.when(mark.isNotNull(), with_marked_numbers(text, mark))))

    def written(json_text: str, name: str) -> Column:
        as_written = without_marks(F.to_json(_member(F.col("_exact"), name)), mark)
        return F.when(mark.isNull(), F.col(json_text)).otherwise(as_written)

    reason = (
        F.when(text.isNull(), F.lit("null_value"))
        .when(v.isNull(), F.lit("malformed_json"))
        .when(~text.rlike(_OBJECT_START), F.lit("not_object"))
        .when(F.col("_km").isNull() | F.col("_vm").isNull(), F.lit("missing_field"))
    )
    key_json, val_json = written("_kt", key_field), written("_vt", value_field)
    if render == "text":
        key_json, val_json = render_text(key_json), render_text(val_json)
    return exact.withColumn("reason", reason).withColumns(
        {
            "kv_key": F.when(F.col("reason").isNull(), key_json),
            "kv_value": F.when(F.col("reason").isNull(), val_json),
        }
    ).drop("_km", "_vm", "_kt", "_vt", "_payload", "_mark", "_exact")


def json_type(json_text: Column) -> Column:
    """JSON type name of a valid JSON text, from its first significant character."""
    first = F.regexp_extract(json_text, r"^[ \t\r\n]*(.)", 1)
    return (
        F.when(json_text.isNull(), F.lit(None).cast("string"))
        .when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(first == '"', F.lit("string"))
        .when(first.isin("t", "f"), F.lit("boolean"))
        .when(first == "n", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def _number_value(number: Column) -> Column:
    """Sign, digits and exponent of a JSON number; equal for equal values only."""
    fraction = F.regexp_extract(number, r"\.([0-9]+)", 1)
    written = F.regexp_replace(F.concat(F.regexp_extract(number, "^-?([0-9]+)", 1), fraction), "^0+", "")
    digits = F.regexp_replace(written, "0+$", "")
    power = F.coalesce(F.regexp_extract(number, "[eE]([+-]?[0-9]+)", 1).try_cast("decimal(38,0)"), F.lit(0))
    power = power - F.length(fraction) + F.length(written) - F.length(digits)
    sign = F.when(F.startswith(number, F.lit("-")), "-").otherwise("")
    return F.when(digits == "", F.lit("0")).otherwise(F.concat(sign, digits, F.lit("e"), power.cast("string")))


def _one_spelling(json_text: Column) -> Column:
    """JSON text with members in order and single escapes, numbers as written; null if invalid."""
    mark = F.concat(F.lit("m"), F.md5(json_text))
    parsed = F.call_function("try_parse_json", with_marked_numbers(json_text, mark))
    bare = F.replace(F.to_json(parsed), F.concat(F.lit('"'), mark), F.lit(""))
    return F.replace(bare, F.concat(mark, F.lit('"')), F.lit(""))


def json_values_equal(a: Column, b: Column) -> Column:
    """True when two JSON texts denote the same JSON value.

    Equal texts are equal. Otherwise both must parse: strings compare exactly,
    objects regardless of member order, numbers by value at any length and
    depth. A text that is not valid JSON equals only itself. Null when either
    side is null.
    """
    # Two JSON strings without escapes denote the same string only if their
    # texts are equal, which spares parsing the common case.
    plain_strings = a.startswith('"') & b.startswith('"') & ~a.contains("\\") & ~b.contains("\\")
    sides = [_one_spelling(side) for side in (a, b)]
    shapes = [F.regexp_replace(side, _NEXT_NUMBER, "$10") for side in sides]
    numbers = [F.transform(F.regexp_extract_all(side, F.lit(_NEXT_NUMBER), F.lit(2)), _number_value) for side in sides]
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("boolean"))
        .when(a == b, F.lit(True))
        .when(plain_strings, F.lit(False))
        .otherwise(F.coalesce((shapes[0] == shapes[1]) & (numbers[0] == numbers[1]), F.lit(False)))
    )


def record_order() -> Column:
    """Recency order of broker records: (timestamp, topic, partition, offset).

    Strings compare by UTF-8 bytes, which is code-point order.
    """
    return F.struct("timestamp", "topic", "partition", "offset")
