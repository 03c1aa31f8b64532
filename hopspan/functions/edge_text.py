"""The edge file format: one ``src<TAB>dst`` per line, with no header and no comments.

Tab is the only delimiter. Double quotes around a whole field are stripped, and tabs inside them
are not delimiters; a quote anywhere else is a literal character. Everything else is kept verbatim.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    get,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    when,
)

_FIELD = r'\t("[^"]*"(?=\t|\z)|[^\t]*)'
_QUOTED_FIELD = r'\A"([^"]*)"\z'
_UNWRITABLE_ID_PATTERN = r'\A *\z|[\t\n\r"]'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces and tabs."""
    return btrim(line, lit(" \t")) == ""


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields without stripping their quotes."""
    quote_aware_fields = regexp_extract_all(concat(lit("\t"), line), lit(_FIELD), 1)
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, "\t"))


def field_value(fields: Column, index: int) -> Column:
    """Return the unquoted field at ``index``, or null if it is missing or empty once unquoted."""
    field = get(fields, index)
    unquoted = when(field.startswith('"'), regexp_replace(field, _QUOTED_FIELD, "$1"))
    return nullif(unquoted.otherwise(field), lit(""))


def classify_line(line: Column, fields: Column) -> Column:
    """Classify a line as 'blank', 'short', 'long', 'empty_end' or 'good', checked in that order."""
    return (
        when(is_blank(line), "blank")
        .when(size(fields) < 2, "short")
        .when(size(fields) > 2, "long")
        .when(
            field_value(fields, 0).isNull() | field_value(fields, 1).isNull(),
            "empty_end",
        )
        .otherwise("good")
    )


def is_writable_id(vertex_id: Column) -> Column:
    """Return whether an id can be written to an edge file. The result is never null."""
    return vertex_id.isNotNull() & ~vertex_id.rlike(_UNWRITABLE_ID_PATTERN)


def format_edge_line(src: Column, dst: Column) -> Column:
    """Format an edge as a line of text. Both ids must be writable."""
    # Text readers strip a byte order mark at the start of a file, so quote ids that begin with one.
    quoted_src = when(src.startswith(_BYTE_ORDER_MARK), concat(lit('"'), src, lit('"')))
    return concat(quoted_src.otherwise(src), lit("\t"), dst)
