"""JSON inspection helpers over text columns.

Message values and API bodies arrive as JSON text. These helpers decide what
kind of JSON value a text holds and render values back as JSON text, without
Python UDFs. Objects are recognised with ``from_json`` into a string map,
which (unlike the VARIANT parser) accepts objects that repeat a key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_MAP = "map<string,string>"
STRING_ARRAY = "array<string>"
BLANKS = " \t\n\r"
"""White space that JSON allows between tokens."""
STRICT = {"allowNonNumericNumbers": "false"}
"""``from_json`` options: a string such as "NaN" is not a number."""


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text, schema) -> Column:
    """``from_json`` with strict number handling (typed fields: non-numbers give NULL)."""
    return F.from_json(_col(text), schema, STRICT)


def as_object_map(text) -> Column:
    """Parse text as a JSON object into ``map<string,string>``.

    Nested values stay JSON text; string values lose their quotes. Repeated
    keys are kept in document order. NULL when text is not a JSON object.
    """
    return F.from_json(_col(text), STRING_MAP)


def as_array(text) -> Column:
    """Parse text as a JSON array of raw element texts; NULL when not an array."""
    return F.from_json(_col(text), STRING_ARRAY)


def elements(text, fields: str) -> Column:
    """Elements of a JSON array, each parsed as the struct ``fields``; NULL when text is not an array.

    An element that is not an object has no fields and leaves the others as they are.
    """
    one_by_one = F.transform(as_array(text), lambda element: parse(element, fields))
    return F.when(first_char(text) == "[", F.coalesce(parse(text, f"array<{fields}>"), one_by_one))


def first_char(text) -> Column:
    """First non-blank character of a text, or '' for an empty text."""
    return F.substring(F.ltrim(_col(text), F.lit(BLANKS)), 1, 1)


def is_json(text) -> Column:
    """True when the whole text is one JSON value, possibly an object with repeated keys.

    Text after the value and single-quoted strings make it invalid.
    """
    return F.coalesce(F.size(parse_whole(text, STRING_MAP)) == 2, F.lit(False))


def parse_whole(text, schema: str) -> Column:
    """Parse a text as member ``value`` of an object whose last member is ``end``, which is missing if more text follows the value."""
    return F.from_json(F.concat(F.lit('{"value":'), _col(text), F.lit(',"end":1}')), schema, {"allowSingleQuotes": "false"})


def is_json_object(text) -> Column:
    """True when text is a JSON object (possibly with repeated keys)."""
    return (first_char(text) == "{") & is_json(text)


def is_json_array(text) -> Column:
    """True when text is a JSON array."""
    return (first_char(text) == "[") & is_json(text)


def json_kind(text) -> Column:
    """JSON type name of a text: object, array, string, number, boolean or null.

    NULL when the text is NULL or not valid JSON. Objects and arrays may
    repeat keys; scalars are validated with ``try_parse_json``.
    """
    c = _col(text)
    fc = first_char(c)
    return (
        F.when(c.isNull(), F.lit(None))
        .when(fc == "{", F.when(is_json(c), F.lit("object")))
        .when(fc == "[", F.when(is_json(c), F.lit("array")))
        .when(F.try_parse_json(c).isNull(), F.lit(None))
        .when(fc == '"', F.lit("string"))
        .when(fc.isin("t", "f"), F.lit("boolean"))
        .when(fc == "n", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def quote_json_string(text) -> Column:
    """Render a string column as a JSON string literal (quoted and escaped)."""
    rendered = F.to_json(F.array(_col(text)))
    return F.regexp_extract(rendered, r"^\[(.*)\]$", 1)


def as_json_text(raw) -> Column:
    """Turn a value taken from a ``map<string,string>`` parse back into JSON text.

    Objects, arrays, numbers, booleans and null keep their text; any other
    text was a JSON string whose quotes the map parse removed, so it is quoted
    again.
    """
    c = _col(raw)
    keep = first_char(c).isin("{", "[") | F.try_parse_json(c).isNotNull()
    return F.when(c.isNull(), F.lit(None)).when(keep, c).otherwise(quote_json_string(c))


def member_text(text, key: str) -> Column:
    """JSON text of an object's member ``key``; NULL when it is missing or null.

    A string stays a string, also when it reads like another JSON value.
    """
    raw = as_object_map(text).getItem(key)
    typed = lambda kind: F.from_json(_col(text), f"struct<`{key}`:{kind}>").getField(key)
    return (
        F.when(first_char(raw) == "{", F.when(typed("struct<`-`:int>").isNotNull(), raw).otherwise(quote_json_string(raw)))
        .when(first_char(raw) == "[", F.when(typed("array<string>").isNotNull(), raw).otherwise(quote_json_string(raw)))
        .otherwise(F.nullif(F.to_json(typed("variant")), F.lit("null")))
    )


def canonical_json(text) -> Column:
    """Canonical text of a JSON value, for comparing parsed JSON.

    The value is first re-rendered by the JSON parser, which drops white
    space and spells every number one way (``-0.0009`` and ``-9.0E-4``
    agree), then encoded as VARIANT, which sorts object keys. An object that
    repeats a key cannot be encoded and keeps the re-rendered text.
    """
    c = _col(text)
    rendered = F.from_json(F.concat(F.lit('{"v":'), c, F.lit("}")), STRING_MAP).getItem("v")
    return F.coalesce(F.to_json(F.try_parse_json(rendered)), rendered, c)
