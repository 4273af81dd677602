"""Stable content keys for cached calls.

A key is ``<prefix>:`` plus the first 32 hex digits of the SHA-256 of the
call's arguments written as JSON text: ``[[args...], {kwargs}]`` with ', '
and ': ' separators and non-ASCII characters escaped as ``\\uXXXX`` (UTF-16
units, lower-case hex), the form a standard JSON encoder writes by default.
The escaping is built from native string functions, so keys are computed
inside the JVM.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters JSON writes with a short escape.
SHORT_ESCAPES = [('"', '\\"'), ("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t"), ("\b", "\\b"),
                 ("\f", "\\f")]


def _escape_char(c: Column) -> Column:
    out = None
    for ch, esc in SHORT_ESCAPES:
        out = F.when(c == ch, F.lit(esc)) if out is None else out.when(c == ch, F.lit(esc))
    units = F.lower(F.hex(F.encode(c, "UTF-16BE")))
    escaped = F.regexp_replace(units, r"([0-9a-f]{4})", r"\\u$1")
    return out.when(F.regexp_like(c, F.lit(r"^[ -~]$")), c).otherwise(escaped)


def json_string(c) -> Column:
    """A string as a JSON string literal with ASCII-only output."""
    col = F.col(c) if isinstance(c, str) else c
    chars = F.regexp_extract_all(col, F.lit(r"(?s)."), 0)
    return F.concat(F.lit('"'), F.array_join(F.transform(chars, _escape_char), ""), F.lit('"'))


def content_key(prefix: str, arg, kwargs: dict | None = None) -> Column:
    """``prefix:`` + 32 hex digits of the SHA-256 of ``[[arg], kwargs]`` as JSON text."""
    tail = json.dumps(kwargs or {}, sort_keys=True)
    text = F.concat(F.lit("[["), json_string(arg), F.lit("], " + tail + "]"))
    return F.concat(F.lit(prefix + ":"), F.substring(F.sha2(text, 256), 1, 32))
