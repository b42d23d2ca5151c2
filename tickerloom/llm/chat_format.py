r"""Chat template for conversations with typed content parts, using only DataFrame functions.

A turn is rendered as ``<|turn|>ROLE<|content|>BODY<|end|>``. The body has one part per line: the
text itself, or a placeholder such as ``<|image|>`` for an attachment. Control strings in roles and
texts are escaped with a backslash after their first character, as in ``<\/s>``; those that already
have backslashes there get one more. This prevents marker injection and keeps escaping reversible.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    lit,
    octet_length,
    regexp_replace,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from tickerloom.llm.columns import let

TURN = "<|turn|>"
CONTENT = "<|content|>"
END = "<|end|>"
PART_SCHEMA = "struct<type string, text string, uri string, width int, height int, seconds double, pages int>"

# Match what follows the first character of a control string. These cover this template's markers
# and the sequence and instruction markers that many tokenizers treat as special tokens.
_ANGLE_SUFFIX_PATTERN = r"(?:\||/?s>)"
_BRACKET_SUFFIX_PATTERN = r"/?INST\]"


def _control_prefix_pattern(escape_pattern: str) -> str:
    return rf"(<(?=\\*+{_ANGLE_SUFFIX_PATTERN})|\[(?=\\*+{_BRACKET_SUFFIX_PATTERN})){escape_pattern}"


def escape(text: Column) -> Column:
    """Escape control strings, leaving all other text unchanged."""
    return regexp_replace(text, _control_prefix_pattern(""), r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, _control_prefix_pattern(r"\\"), "$1")


def text_to_parts(text: Column) -> Column:
    """Wrap plain text in a single-element array of parts."""
    null_attachment_fields = [lit(None)] * 5
    return array(struct(lit("text"), text, *null_attachment_fields).cast(PART_SCHEMA))


@dataclass(frozen=True)
class PartVisitor:
    """Renders each part type as text and computes the number of tokens an attachment expands to.

    A missing, non-positive or non-finite size counts as one tile, second or page.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 1024

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. Null parts and unknown types are treated as text."""
        part_type = part["type"]
        return (
            when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Return the escaped text with a null attachment."""
        escaped = escape(coalesce(part["text"], lit("")))
        return struct(escaped.alias("shown"), lit(None).alias("attachment"))

    def visit_image(self, part: Column) -> Column:
        """Return an image placeholder, counting tokens by the tiles needed to cover the image."""
        tiles_x, tiles_y = (
            self._units(part[dim] / self.tile_pixels) for dim in ("width", "height")
        )
        return self._placeholder(
            "image", part, tiles_x * tiles_y * self.tokens_per_tile
        )

    def visit_audio(self, part: Column) -> Column:
        """Return an audio placeholder, counting tokens by duration rounded up to whole seconds."""
        n_tokens = self._units(part["seconds"]) * self.tokens_per_second
        return self._placeholder("audio", part, n_tokens)

    def visit_document(self, part: Column) -> Column:
        """Return a document placeholder, counting tokens by the number of pages."""
        n_tokens = self._units(part["pages"]) * self.tokens_per_page
        return self._placeholder("document", part, n_tokens)

    @staticmethod
    def _units(size: Column) -> Column:
        return when((size > 0) & (size < 1 << 31), ceil(size)).otherwise(1)

    @staticmethod
    def _placeholder(part_type: str, part: Column, n_tokens: Column) -> Column:
        attachment = struct(
            lit(part_type).alias("type"),
            part["uri"].alias("uri"),
            n_tokens.alias("tokens"),
        )
        return struct(
            lit(f"<|{part_type}|>").alias("shown"), attachment.alias("attachment")
        )


def _render_turns(
    turns: DataFrame, visitor: PartVisitor, loss_roles: Sequence[str]
) -> DataFrame:
    role = coalesce("role", lit(""))
    parts = coalesce("parts", array())
    flattened = turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        transform(parts, visitor.visit).alias("flat"),
    )
    return flattened.select(
        "conv_id",
        "turn",
        "role",
        concat(lit(TURN), escape(col("role")), lit(CONTENT)).alias("head"),
        array_join("flat.shown", "\n").alias("body"),
        array_compact("flat.attachment").alias("attachments"),
        col("role").isin(*loss_roles).alias("learned"),
    )


def format_chats(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_row: int | None = None,
) -> DataFrame:
    """Format rows of conv_id, turn, role and parts (an array of ``PART_SCHEMA``) in one shuffle.

    Returns conv_id, segment, and:

    - ``formatted``, the rendered text;
    - ``loss_spans``, the zero-based spans of the ``loss_roles`` bodies, in characters and bytes;
    - ``attachments``, the type, uri and expanded token count of each placeholder, in order;
    - ``attachment_tokens``, the sum of those token counts.

    By default each conversation becomes one row with segment 0. If a conversation may be too large
    for one row, pass ``turns_per_row``: each range of that many turn numbers becomes a segment that
    is formatted independently, and concatenating the segments gives the full text.

    Turns are ordered by turn number, nulls last, with ties broken by role and body. Duplicate rows
    are retained. A null role, text or parts array is treated as empty. Rows with a null conv_id
    form one conversation. Other columns are ignored.
    """
    segment = (
        floor(col("turn") / turns_per_row) if turns_per_row else lit(0).cast("long")
    )
    turn_window = Window.partitionBy("conv_id", "segment").orderBy(
        asc_nulls_last("turn"), "role", "body", "attachments"
    )
    cumulative_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)

    def build_body_span(length_fn, prefix: str) -> list[Column]:
        length = length_fn("body").cast("long")
        turn_end = F.sum(length_fn("head") + length + len(END)).over(cumulative_window)
        start = turn_end - len(END) - length
        return [start.alias(f"{prefix}start"), length.alias(f"{prefix}length")]

    span = struct(
        *build_body_span(F.length, ""), *build_body_span(octet_length, "byte_")
    )
    numbered_turn = struct(
        row_number().over(turn_window).alias("place"),
        concat("head", "body", lit(END)).alias("text"),
        when(col("learned"), span).alias("span"),
        "attachments",
    )
    attachments = flatten("turns.attachments")
    total_tokens = aggregate(
        attachments["tokens"], lit(0).cast("long"), lambda acc, x: acc + x
    )
    return (
        _render_turns(turns, visitor, loss_roles)
        .withColumn("segment", segment)
        .select("conv_id", "segment", numbered_turn.alias("placed"))
        .groupBy("conv_id", "segment")
        .agg(sort_array(collect_list("placed")).alias("turns"))
        .select(
            "conv_id",
            "segment",
            array_join("turns.text", "").alias("formatted"),
            array_compact("turns.span").alias("loss_spans"),
            attachments.alias("attachments"),
            total_tokens.alias("attachment_tokens"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of (role, text) structs, keeping placeholders in the text."""

    def parse(turn_text: Column) -> Column:
        role = substring(
            substring_index(turn_text, CONTENT, 1), len(TURN) + 1, (1 << 31) - 1
        )
        body = substring_index(turn_text, CONTENT, -1)
        return struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return transform(
        F.filter(split(formatted, rf"\Q{END}\E"), lambda turn: turn != ""), parse
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""

    def slice_span(data: Column, span: Column) -> Column:
        return substring(data, span["byte_start"] + 1, span["byte_length"]).cast(
            "string"
        )

    return let(
        formatted.cast("binary"),
        lambda data: transform(
            loss_spans, lambda span: unescape(slice_span(data, span))
        ),
    )


def audit_chats(chats: DataFrame) -> DataFrame:
    """Compute counts and checksums from formatted chats for reconciliation with their source."""
    parsed = chats.select(
        "conv_id",
        parse_turns(col("formatted")).alias("turns"),
        array_join(extract_loss_texts(col("formatted"), col("loss_spans")), "").alias(
            "loss"
        ),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "attachment_tokens",
    )
    newline = lit("\n")
    lines = transform("turns", lambda t: concat(t["role"], newline, t["text"], newline))
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "attachment_tokens",
    )
