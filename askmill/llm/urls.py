"""Extract the URL host and section used to group pages. Both are empty for null or invalid URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*(?:/([^/?#]*)/)?"
)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host, without user info or port."""
    return F.lower(_extract_url_part(url, 1))


def extract_section(url: Column | str) -> Column:
    """Return the first directory of the path, such as ``blog`` for ``/blog/2024/post``."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)
