"""Render multimodal conversations (text, images, audio and documents) as training text.

Each turn is rendered as ``<|im_start|>role\\nbody<|im_end|>\\n``. The body concatenates the content
parts in order: text is inlined, and each attachment becomes a placeholder such as ``<|image|>``,
which the model's encoder later expands into the recorded number of tokens.

Only the template can emit ``<|``. In content, a backslash is inserted after any ``<`` that is
followed by a pipe, a backslash or the end of the part. ``unescape`` reverses this.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ROLE_LINE_BREAK = "<|newline|>"
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
PART_TYPE = (
    f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in PART_FIELDS.items())}>"
)


@dataclass(frozen=True)
class PartVisitor:
    """Renders a content part as ``(text, kind, uri, tokens)``; ``kind`` is null for plain text.

    Override a method to customize how a part type is rendered. A null or non-positive size counts
    as one patch, second or page.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. A null part or type is treated as text."""
        part_type = coalesce(part.type, lit("text"))
        return (
            when(part_type == "text", self.text(part))
            .when(part_type == "image", self.image(part))
            .when(part_type == "audio", self.audio(part))
            .when(part_type == "document", self.document(part))
            .otherwise(self.unknown(part))
        )

    def text(self, part: Column) -> Column:
        null_string = lit(None).cast("string")
        return _rendered_part(escape(part.text), null_string, null_string, lit(0))

    def image(self, part: Column) -> Column:
        n_cols, n_rows = (
            _ceil_units(side / self.patch_pixels) for side in (part.width, part.height)
        )
        return attachment_placeholder("image", part, n_cols * n_rows)

    def audio(self, part: Column) -> Column:
        return attachment_placeholder(
            "audio", part, _ceil_units(part.seconds) * self.tokens_per_second
        )

    def document(self, part: Column) -> Column:
        return attachment_placeholder(
            "document", part, _ceil_units(part.pages) * self.tokens_per_page
        )

    def unknown(self, part: Column) -> Column:
        return attachment_placeholder("attachment", part, lit(1))


def attachment_placeholder(kind: str, part: Column, n_tokens: Column) -> Column:
    """Build the rendered part for an attachment that expands into ``n_tokens`` tokens."""
    return _rendered_part(lit(f"<|{kind}|>"), lit(kind), part.uri, n_tokens)


def text_parts(text: Column) -> Column:
    """Build the ``parts`` array for a text-only turn."""
    values = {"type": lit("text"), "text": text}
    return array(
        struct(*[values.get(name, lit(None)) for name in PART_FIELDS]).cast(PART_TYPE)
    )


def escape(text: Column) -> Column:
    """Escape ``text`` so that it contains no control tokens. Null becomes an empty string."""
    return regexp_replace(coalesce(text, lit("")), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return replace(text, lit("<\\"), lit("<"))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    page_turns: int = 256,
) -> DataFrame:
    """Render turns as ``(conv_id, page, text, loss_spans, attachments, attachment_tokens)``.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART_TYPE``);
    other columns are ignored. Each output row covers ``page_turns`` turn numbers, so a long
    conversation is split across rows whose texts concatenate in ``page`` order. Loss spans cover
    the bodies of ``trained_role`` turns. Span offsets and each attachment's ``start`` are measured
    in code points within the row's text.

    A null role, text or parts array is treated as empty, and text is never truncated. Null ids are
    grouped into one conversation, and null turn numbers into a null page that sorts first.
    Duplicate rows are preserved. Ties on turn number are broken by role, then content. Empty input
    produces empty output.
    """
    page_keys = ["conv_id", "page"]
    turn_window = Window.partitionBy(*page_keys).orderBy(
        "turn", "head", "body", "attachments"
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    text = concat("head", "body", lit(TURN_END))
    with_offsets = (
        _render_turns(turns, visitor)
        .withColumn("page", floor(col("turn") / page_turns))
        .withColumn("end", F.sum(length(text)).over(running_window) - len(TURN_END))
        .withColumn("start", col("end") - length("body"))
    )
    shifted_attachments = transform(
        "attachments", lambda item: item.withField("start", item.start + col("start"))
    )
    loss_span = when(col("role") == trained_role, struct("start", "end"))
    turn = struct(
        "start",
        text.alias("text"),
        loss_span.alias("loss"),
        shifted_attachments.alias("attachments"),
    )
    pages = with_offsets.groupBy(*page_keys).agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    attachments = flatten("turns.attachments")
    return pages.select(
        *page_keys,
        array_join("turns.text", "").alias("text"),
        array_compact("turns.loss").alias("loss_spans"),
        attachments.alias("attachments"),
        aggregate(
            attachments, lit(0).cast("long"), lambda acc, item: acc + item.tokens
        ).alias("attachment_tokens"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted ``text`` into ``(role, text)`` structs, preserving placeholders."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        role = replace(header, lit(ROLE_LINE_BREAK), lit("\n"))
        body = substr(turn, length(header) + 2)
        return struct(unescape(role).alias("role"), unescape(body).alias("text"))

    turn_pattern = lit(rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E")
    return transform(regexp_extract_all(text, turn_pattern, 1), parse_turn)


def extract_span_text(text: Column, spans: Column) -> Column:
    """Extract ``spans`` from formatted ``text``, concatenate them and unescape the result."""
    substrings = transform(
        spans, lambda span: substr(text, span.start + 1, span.end - span.start)
    )
    return unescape(array_join(substrings, ""))


def _render_turns(turns: DataFrame, visitor: PartVisitor) -> DataFrame:
    """Render each turn's ``head``, ``body`` and ``attachments``, with body-relative offsets."""

    def locate_attachment(part: Column, index: Column) -> Column:
        start = aggregate(
            F.slice("lengths", 1, index), lit(0).cast("long"), lambda acc, x: acc + x
        )
        fields = [part[name].alias(name) for name in ("kind", "uri", "tokens")]
        return when(part.kind.isNotNull(), struct(start.alias("start"), *fields))

    role = replace(escape(col("role")), lit("\n"), lit(ROLE_LINE_BREAK))
    parts = coalesce("parts", array())
    rendered = turns.select(
        "conv_id", "turn", "role", transform(parts, visitor.visit).alias("pieces")
    ).withColumn("lengths", transform("pieces", lambda part: length(part.text)))
    return rendered.select(
        "conv_id",
        "turn",
        "role",
        concat(lit(TURN_START), role, lit("\n")).alias("head"),
        array_join("pieces.text", "").alias("body"),
        when(
            F.size("lengths") > 0, array_compact(transform("pieces", locate_attachment))
        )
        .otherwise(array())
        .alias("attachments"),
    )


def _rendered_part(text: Column, kind: Column, uri: Column, n_tokens: Column) -> Column:
    return struct(
        text.alias("text"),
        kind.alias("kind"),
        uri.alias("uri"),
        n_tokens.cast("long").alias("tokens"),
    )


def _ceil_units(size: Column) -> Column:
    """Round ``size`` up to whole units, clamped to ``[1, 2**31 - 1]``."""
    return least(greatest(ceil(size), lit(1)), lit(2**31 - 1))
