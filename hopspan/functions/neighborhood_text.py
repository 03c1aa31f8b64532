"""The neighborhood file format: ``id<TAB>neighbor,distance<TAB>neighbor,distance...``.

Values are not escaped. A vertex without neighbors is written as its id followed by one tab.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    left,
    length,
    lit,
    nullif,
    raise_error,
    split,
    substr,
    substring_index,
    when,
    zip_with,
)

_DISTANCE_SUFFIX_PATTERN = r",-?[0-9]+\z"


def format_neighborhood_line(
    vertex_id: Column, neighbors: Column, distances: Column | None = None
) -> Column:
    """Format a vertex's neighborhood as a line. Without ``distances``, tokens are ids only."""
    tokens = neighbors
    if distances is not None:
        tokens = zip_with(
            neighbors,
            distances,
            lambda neighbor, hops: concat(neighbor, lit(","), hops),
        )
    return concat(vertex_id, lit("\t"), array_join(tokens, "\t"))


def parse_line_vertex(line: Column) -> Column:
    """Extract the vertex id from the start of a line."""
    return substring_index(line, "\t", 1)


def parse_line_tokens(line: Column) -> Column:
    """Extract the tokens after the vertex id, or null if there are none."""
    remainder = substr(line, length(parse_line_vertex(line)) + 2)
    return split(nullif(remainder, lit("")), "\t")


def parse_token_neighbor(token: Column) -> Column:
    """Extract the neighbor id before a token's last comma. Fails on a malformed token."""
    id_length = length(token) - length(substring_index(token, ",", -1)) - 1
    return _require_valid_token(token, left(token, id_length))


def parse_token_distance(token: Column) -> Column:
    """Extract the integer distance after a token's last comma. Fails on a malformed token."""
    return _require_valid_token(token, substring_index(token, ",", -1).cast("int"))


def _require_valid_token(token: Column, value: Column) -> Column:
    message = concat(lit("token does not end in a comma and a whole number: "), token)
    return when(token.rlike(_DISTANCE_SUFFIX_PATTERN), value).otherwise(
        raise_error(message)
    )
