r"""Column expressions for parsing and writing the landing folder's CSV dialect.

Fields are comma-delimited and surrounding spaces are trimmed. Inside double quotes, commas are
literal, `""` is an escaped quote and a backslash escapes the next character. An unquoted empty
field or `\N` is null; a quoted field is never null.

Spark's CSV data source does not support this dialect: it allows only one escape character, reads a
quoted `\N` as null and silently repairs malformed quoting.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    trim,
    when,
)

NULL_MARKER = r"\N"

# Possessive quantifiers keep matching linear and non-recursive on lines of any length.
_FIELD = r' *+(?:"(?:[^"\\]++|""|\\.)*+" *+|(?!")[^,]*+)'
_WHOLE_LINE = rf"(?s)\A{_FIELD}(?:,{_FIELD})*+\z"
_NEXT_FIELD = rf"(?s)\G({_FIELD}),"
_ESCAPE_SEQUENCE = r'(?s)\\(.)|"(")'
_NEEDS_BACKSLASH = r"(\\|(?<=\r)\n)"


def _contains_any(text: Column, characters: str) -> Column:
    return reduce(or_, map(text.contains, characters))


def split_line(line: Column) -> Column:
    """Split a line into raw, undecoded fields. Return null if its quoting is malformed.

    Regex parsing is slow, so lines with no quotes, or only simple quoted fields, take a fast path.
    """
    contents = replace(concat(lit('",'), line, lit(',"')), lit('","'))
    is_simple = ~line.contains('"') | ~_contains_any(contents, '",\\')
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD))
    return when(is_simple, split(line, ",")).when(
        line.rlike(_WHOLE_LINE), quoted_fields
    )


def decode_field(field: Column) -> Column:
    """Decode a raw field from `split_line`, handling quotes, escapes and nulls."""
    trimmed = trim(field)
    unquoted = trimmed.substr(lit(2), length(trimmed) - 2)
    return when(
        trimmed.startswith('"'), regexp_replace(unquoted, _ESCAPE_SEQUENCE, "$1$2")
    ).when(~trimmed.isin("", NULL_MARKER), trimmed)


def encode_field(value: Column) -> Column:
    """Quote and escape a value; the inverse of `decode_field`.

    The result never contains CRLF, so CRLF is safe to use as the record delimiter.
    """
    escaped = regexp_replace(value, _NEEDS_BACKSLASH, r"\\$1")
    quoted = concat(lit('"'), replace(escaped, lit('"'), lit('""')), lit('"'))
    return coalesce(quoted, lit(NULL_MARKER))
