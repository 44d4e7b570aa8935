"""Column expressions for rendering and parsing the chat template.

A turn is ``### role:``, a newline, the text, ``</turn>`` and a newline. Control strings in roles
and texts are escaped as a backslash and a letter, so message content cannot inject a turn.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN, AFTER_ROLE, CLOSE = "### ", ":\n", "</turn>\n"

# Maps control strings to escape sequences. The backslash comes first to avoid double escaping.
_TEXT_ESCAPES = {"\\": r"\b", "###": r"\h", "</turn>": r"\e"}
_ROLE_ESCAPES = {**_TEXT_ESCAPES, "\n": r"\n"}

# The decoder strips one leading BOM. Prepending this one preserves a BOM in the text itself.
_BYTE_ORDER_MARK = codecs.BOM_UTF32_BE


def heading(role: Column) -> Column:
    """Render the role heading that precedes a turn's text."""
    return F.concat(F.lit(OPEN), escape_text(role, _ROLE_ESCAPES), F.lit(AFTER_ROLE))


def escape_text(text: Column, escapes: dict[str, str] = _TEXT_ESCAPES) -> Column:
    for control, escape in escapes.items():
        text = F.replace(text, F.lit(control), F.lit(escape))
    return text


def unescape_text(text: Column, escapes: dict[str, str] = _TEXT_ESCAPES) -> Column:
    for control, escape in reversed(escapes.items()):
        text = F.replace(text, F.lit(escape), F.lit(control))
    return text


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(OPEN) + 1)), AFTER_ROLE, 2)
        role = unescape_text(parts[0], _ROLE_ESCAPES)
        text = unescape_text(parts[1])
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(F.array_remove(F.split(formatted, CLOSE), ""), parse_turn)


def extract_masked_text(formatted: Column | str, spans: Column | str) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated.

    Spans are sliced from fixed-width UTF-32. UTF-8 would need a scan from the start for each span.
    """

    def extract_spans(encoded: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = F.substring(encoded, 4 * span["start"] + 1, 4 * span["length"])
            return unescape_text(
                F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32")
            )

        return F.array_join(F.transform(spans, extract_span), "")

    # Binding the text to a lambda argument encodes it once instead of once per span.
    return F.transform(F.array(F.encode(formatted, "UTF-32")), extract_spans)[0]
