"""JSON and base64 expressions for message payloads.

All of these are native Column expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only what the JSON standard allows.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Standard base64 alphabet with '=' padding to a multiple of four characters.
STRICT_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def utf8_text(raw: Column) -> Column:
    """Bytes as text; null when they are not valid UTF-8."""
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse_object(text: Column, fields: str) -> Column:
    """Parse ``text`` into a struct of ``fields``; null unless it is one JSON object and nothing else.

    Missing fields are null, extra fields are ignored, and a field of the wrong
    JSON type is null while the others keep their values. The parser stops
    after the first value it reads, so the text is parsed as the items of a
    list in an object: anything after the value breaks that list or adds to it,
    unless it closes the list itself. Such a text is no value of a plain field.
    """
    wrapped = F.from_json(F.concat(F.lit('{"items":['), text, F.lit("]}")), f"items array<struct<{fields}>>", STRICT)
    alone = F.from_json(F.concat(F.lit('{"item":'), text, F.lit("}")), "item string", STRICT)
    return F.when((F.size(wrapped["items"]) == 1) & alone["item"].isNotNull(), F.get(wrapped["items"], F.lit(0)))


def is_strict_base64(text: Column) -> Column:
    """Standard padded base64: the alphabet, '=' padding, length a multiple of 4."""
    return text.rlike(STRICT_BASE64)


def decode_base64(text: Column) -> Column:
    """Decoded bytes of base64 text, or null when it does not decode."""
    return F.try_to_binary(text, F.lit("base64"))


def json_encode(*columns: str | Column) -> Column:
    """A row as a JSON object in column order; null fields are left out."""
    return F.to_json(F.struct(*columns))
