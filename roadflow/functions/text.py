"""Splitting and stripping landed CSV lines, as Column expressions.

Two splitting rules:

- naive: split at every comma, quotes ignored (the landing cleaner's rule);
- quote-aware: a comma inside a double-quoted field does not split, ``""``
  inside a quoted field is one quote, and an unclosed quote makes the line
  invalid.

Both strip white space from every field. All of it runs as JVM regular
expressions inside whole-stage code generation; possessive quantifiers keep
long junk lines linear.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from fields: the code points Python's str.strip()
# removes (tab, line feed, vertical tab, form feed, carriage return, the
# file/group/record/unit separators U+001C-U+001F, space, U+0085, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000).
# The byte-order mark U+FEFF is not white space.
WS = "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"

_STRIP = f"\\A[{WS}]++|[{WS}]++\\z"

# A quoted field: optional white space, a double-quoted body where "" is an
# escaped quote, optional white space.
_QUOTED = f'[{WS}]*+"(?:[^"]|"")*+"[{WS}]*+'
# An unquoted field: anything up to the next comma, not opening with a quote.
_UNQUOTED = f'(?![{WS}]*+")[^,]*+'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED})"
_VALID_QUOTED_LINE = f"\\A{_FIELD}(?:,{_FIELD})*+\\z"
_EXTRACT_FIELD = f",({_QUOTED}|[^,]*+)"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip(text: str | Column) -> Column:
    """Remove leading and trailing white space (not the byte-order mark)."""
    return F.regexp_replace(_c(text), _STRIP, "")


def split_fields(line: str | Column) -> Column:
    """Pieces of a line split at every comma (quotes ignored), each stripped.
    A blank line gives one empty piece."""
    return F.transform(F.split(_c(line), ",", -1), lambda piece: strip(piece))


def quote_aware_valid(line: str | Column) -> Column:
    """True when every quote of the line opens and closes a whole field."""
    return _c(line).rlike(_VALID_QUOTED_LINE)


def split_quoted_fields(line: str | Column) -> Column:
    """Fields of a line split by CSV quoting, each stripped of white space
    outside its quotes (quotes kept). NULL when a quote is left open."""
    l = _c(line)
    pieces = F.regexp_extract_all(F.concat(F.lit(","), l), F.lit(_EXTRACT_FIELD), 1)
    return F.when(quote_aware_valid(l), F.transform(pieces, lambda piece: strip(piece)))


def unquote(field: str | Column) -> Column:
    """A field wrapped in double quotes loses them (``""`` inside becomes
    ``"``); other fields are unchanged."""
    f = _c(field)
    body = r'\A"((?:[^"]|"")*+)"\z'
    inner = F.regexp_replace(F.regexp_extract(f, body, 1), '""', '"')
    return F.when(f.rlike(body), inner).otherwise(f)
