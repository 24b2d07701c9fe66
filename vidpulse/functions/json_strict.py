"""Strict JSON decoding as column expressions over Spark's VARIANT type.

Spark's lenient readers accept inputs the gateway rejects (a bare object where an array is
required, numbers for strings, trailing text). These helpers parse with ``try_parse_json``
and then check shapes and types explicitly, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An escaped UTF-16 surrogate that has no partner. The gateway's decoder turns such an escape
# into U+FFFD, Spark's parser into '?', so the escape is rewritten before parsing. The prefix
# group keeps an even run of backslashes, so an escaped backslash followed by "u..." is left alone.
LONE_HIGH_SURROGATE_ESCAPE = r"(?<!\\)((?:\\\\)*)\\u[dD][89abAB][0-9a-fA-F]{2}(?!\\u[dD][c-fC-F][0-9a-fA-F]{2})"
LONE_LOW_SURROGATE_ESCAPE = r"(?<!\\u[dD][89abAB][0-9a-fA-F]{2})(?<!\\)((?:\\\\)*)\\u[dD][c-fC-F][0-9a-fA-F]{2}"
REPLACEMENT_ESCAPE = r"$1\\ufffd"


def clean_json_text(text: Column) -> Column:
    """``text`` with invalid UTF-8 and unpaired surrogate escapes turned into U+FFFD."""
    valid = F.make_valid_utf8(text)
    fixed = F.regexp_replace(
        F.regexp_replace(valid, LONE_HIGH_SURROGATE_ESCAPE, REPLACEMENT_ESCAPE),
        LONE_LOW_SURROGATE_ESCAPE, REPLACEMENT_ESCAPE)
    return F.when(F.instr(valid, "\\u") > 0, fixed).otherwise(valid)


def wrapped_parse(text: Column) -> Column:
    """Parse ``[text,"token"]`` where the token is a hash of ``text``.

    Returns a struct ``(w variant, tok string)``; pass it to :func:`single_document`.
    Keeping the parse in its own column lets Spark evaluate it once per row.
    """
    token = F.sha2(text, 256)
    wrapped = F.try_parse_json(F.concat(F.lit("["), clean_json_text(text), F.lit(',"'), token, F.lit('"]')))
    return F.struct(wrapped.alias("w"), token.alias("tok"))


def single_document(pair: Column) -> Column:
    """The VARIANT of the text if it is exactly one JSON value, else SQL NULL.

    White space around the value is allowed. Trailing text, truncation and bad syntax give
    NULL, because a value followed by anything else cannot parse into a two-element array
    that ends with the text's own hash. JSON ``null`` gives a variant null
    (``is_variant_null``), not SQL NULL.
    """
    w = pair.getField("w")
    ok = (F.try_variant_get(w, "$[1]", "string") == pair.getField("tok")) & \
        F.try_variant_get(w, "$[2]", "variant").isNull()
    return F.when(ok, F.variant_get(w, "$[0]", "variant"))


def int64_or_null(v: Column) -> Column:
    """The JSON integer held by variant ``v`` (within signed 64 bits), else NULL."""
    return F.when(F.schema_of_variant(v) == "BIGINT", F.variant_get(v, "$", "bigint"))


def string_or_null(v: Column) -> Column:
    """The JSON string held by variant ``v``, else NULL."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def is_int64_or_absent(v: Column) -> Column:
    """True when ``v`` is missing, JSON null or a JSON integer within signed 64 bits."""
    return v.isNull() | F.is_variant_null(v) | (F.schema_of_variant(v) == "BIGINT")


def is_string_or_absent(v: Column) -> Column:
    """True when ``v`` is missing, JSON null or a JSON string."""
    return v.isNull() | F.is_variant_null(v) | (F.schema_of_variant(v) == "STRING")
