"""Strict parsing of potentially malformed JSON records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}


def parse_json_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse top-level ``keys`` into a struct of strings; null unless ``text`` is one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the input is wrapped
    in an array and followed by a sentinel derived from its hash. The parser reaches the sentinel
    only if everything before it is valid.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_seal":"'), sentinel, F.lit('"}]')
    )
    fields = ", ".join(f"{key}: string" for key in [*keys, "_seal"])
    items = F.from_json(wrapped_json, f"array<struct<{fields}>>", _STRICT_JSON_OPTIONS)

    def get_first_if_valid(parsed: Column) -> Column:
        return F.when(F.get(parsed, 1)["_seal"] == sentinel, F.get(parsed, 0))

    # Bind the array to a lambda variable so it is parsed once rather than once per reference.
    return F.get(F.transform(F.array(items), get_first_if_valid), 0)


def parse_strict_bigint(text: Column) -> Column:
    """Cast digits with an optional minus sign to bigint. Other input or overflow returns null."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))
