"""Strict JSON helpers built on Spark's VARIANT type.

Every record of the topic is parsed exactly once into a VARIANT.  The value is
wrapped in ``[ ... ]`` before parsing because Spark's JSON reader stops after
the first complete value and ignores whatever follows; inside an array, any
trailing garbage becomes a syntax error (or a second element, which we reject).
Spark's VARIANT parser already rejects what RFC 8259 forbids and the looser
``from_json`` reader accepts: repeated member names, single quotes, NaN,
leading zeros, raw control characters, comments and trailing commas.

All helpers return Column expressions, so they run inside whole-stage code
generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Name of the hidden column holding the parsed ``[value]`` array.
PARSED = "_parsed"

# Largest accepted epoch-millisecond value: 9999-12-31 23:59:59.999 UTC.
MAX_EPOCH_MS = 253402300799999

_JSON_WS = "[ \\t\\n\\r]*"


def parse_once(df: DataFrame, value: str = "value") -> DataFrame:
    """Append the parsed ``[value, hash of value]`` VARIANT as column ``_parsed``.

    The parser ignores what follows the first closing bracket; a record that closes it
    early loses the hash, which tells such records apart.

    The parse sits in a Generate node, which Catalyst never inlines into later
    filters or projections, so each record is parsed once however many fields
    and predicates read it.
    """
    wrapped = F.expr(f"try_parse_json(concat('[', `{value}`, ',', xxhash64(`{value}`), ']'))")
    return df.select("*", F.inline(F.array(F.struct(wrapped.alias(PARSED)))))


def extract_once(df: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Append ``fields`` (expressions over ``_parsed``), each evaluated once per row.

    Like :func:`parse_once`, the expressions sit in a Generate node, so later
    predicates and CASE branches that read them reuse the values instead of
    navigating the VARIANT again.
    """
    packed = F.struct(*[c.alias(n) for n, c in fields.items()])
    return df.select("*", F.inline(F.array(packed)))


def raw_text(path: str) -> Column:
    """The value at ``path`` cast to text (numbers, strings and booleans alike)."""
    return F.expr(f"try_variant_get({PARSED}, '{_path(path)}', 'string')")


def is_single_object(value: str = "value") -> Column:
    """True when ``value`` is exactly one JSON object, white space around it allowed."""
    v = F.col(value)
    return (
        F.col(PARSED).isNotNull()
        & F.coalesce(F.expr(f"try_variant_get({PARSED}, '$[1]', 'bigint') = xxhash64(`{value}`)"), F.lit(False))
        & v.rlike("^" + _JSON_WS + "\\{")
        & v.rlike("\\}" + _JSON_WS + "$")
    )


def _path(path: str) -> str:
    # paths are relative to the record object, element 0 of the parsed array
    return "$[0]" + (("." + path) if path else "")


def member(path: str) -> Column:
    """The VARIANT at ``path``; SQL NULL when missing, a VARIANT null for JSON null."""
    return F.expr(f"variant_get({PARSED}, '{_path(path)}')")


def type_of(path: str) -> Column:
    """Spark's name for the JSON type at ``path`` (STRING, BIGINT, DECIMAL(p,s), OBJECT<..>, VOID...)."""
    return F.expr(f"schema_of_variant(variant_get({PARSED}, '{_path(path)}'))")


def present_not_null(path: str) -> Column:
    """True when ``path`` exists and holds something other than JSON null."""
    m = member(path)
    return m.isNotNull() & ~F.expr(f"is_variant_null(variant_get({PARSED}, '{_path(path)}'))")


def string_member(path: str) -> Column:
    """The decoded string at ``path``; NULL when missing or not a JSON string."""
    return F.when(
        type_of(path) == "STRING",
        F.expr(f"variant_get({PARSED}, '{_path(path)}', 'string')"),
    )


def boolean_member(path: str) -> Column:
    """The boolean at ``path``; NULL when missing, null or not a boolean."""
    return F.when(
        type_of(path) == "BOOLEAN",
        F.expr(f"variant_get({PARSED}, '{_path(path)}', 'boolean')"),
    )


def integer_member(path: str) -> Column:
    """A JSON integer at ``path`` as BIGINT; NULL when missing, not an integer or out of range.

    Spark's VARIANT parser types every integer literal within BIGINT as BIGINT;
    DECIMAL(p,0) only comes from larger integers or from floats with a zero
    fraction (``5.0``), neither of which is a BIGINT integer.
    """
    return F.when(
        type_of(path) == "BIGINT",
        F.expr(f"try_variant_get({PARSED}, '{_path(path)}', 'bigint')"),
    )


def only_digits(text: Column) -> Column:
    """True for a non-empty string of ASCII digits; ``$`` would also accept a final newline."""
    return (text != "") & ~text.rlike("[^0-9]")


def id_member(path: str, max_value: int | None = None) -> Column:
    """A non-negative BIGINT sent either as a JSON integer or as a string of ASCII digits.

    NULL when missing, null, negative, fractional, of another type or beyond
    BIGINT (or beyond ``max_value`` when given).
    """
    text = raw_text(path)
    usable = type_of(path).isin("BIGINT", "STRING") & only_digits(text)
    as_long = F.when(usable, text.try_cast("bigint"))
    if max_value is not None:
        as_long = F.when(as_long <= F.lit(max_value), as_long)
    return as_long


def compact_member(path: str) -> Column:
    """The subtree at ``path`` as compact JSON text; NULL when missing."""
    return F.expr(f"to_json(variant_get({PARSED}, '{_path(path)}'))")


def has_top_level_member(name: str) -> Column:
    """True when the record object has a member ``name`` (any value, null included)."""
    return member(name).isNotNull()


def set_members(values: dict[str, Column]) -> Column:
    """The record object as compact JSON with the given top-level members set.

    Members of those names are replaced, every other member keeps its value.
    A NULL column value is written as JSON null.
    """
    names = ", ".join(f"'{k}'" for k in values)
    kept = F.expr(
        f"map_filter(try_cast(variant_get({PARSED}, '$[0]') as map<string,variant>), "
        f"(k, v) -> NOT k IN ({names}))"
    )
    pairs: list[Column] = []
    for k, col in values.items():
        pairs += [F.lit(k), col.cast("variant")]
    return F.to_json(F.map_concat(kept, F.create_map(*pairs)))


def null_members(names: Sequence[str]) -> Column:
    """The record object as compact JSON with those of the top-level members that it has set to JSON null."""
    listed = ", ".join(f"'{name}'" for name in names)
    return F.expr(
        f"to_json(transform_values(try_cast(variant_get({PARSED}, '$[0]') as map<string,variant>), "
        f"(k, v) -> CASE WHEN k IN ({listed}) THEN parse_json('null') ELSE v END))"
    )
