"""Render canonical chat turns as training text with a loss mask, and parse that text back."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    flatten,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from rehearsal.functions.expressions import optimization_barrier, let, integer_divide

_SPANS = "array<struct<start: bigint, end: bigint>>"


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``opening``, role, ``middle``, text and ``closing``.

    Roles and texts are escaped by inserting a backslash after every backslash and after the first
    character of every marker. This prevents marker injection and is fully reversible.
    """

    opening: str = "<turn>"
    middle: str = "<text>"
    closing: str = "</turn>"
    loss_role: str = "assistant"

    def __post_init__(self):
        reserved = {marker[:1] for marker in self._markers} | {"\\"}
        for marker in self._markers:
            is_prefix = sum(other.startswith(marker) for other in self._markers) > 1
            if (
                len(marker) < 2
                or marker[0] == "\\"
                or reserved & set(marker[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"the marker {marker!r} could not be told from the text around it"
                )

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.opening, self.middle, self.closing

    def escape(self, text: Column) -> Column:
        patterns = [
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self._markers
        ]
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turns: Column) -> Column:
        """Render turns as ``text``, with ``loss_spans`` covering the ``loss_role`` messages."""

        def render_turn(turn: Column) -> Column:
            header = concat(
                lit(self.opening), self.escape(turn["role"]), lit(self.middle)
            )
            is_loss_role = turn["role"] == self.loss_role
            body = self.escape(turn["text"])
            return struct(
                header.alias("head"), body.alias("body"), is_loss_role.alias("trained")
            )

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["at"] + length(turn["head"])
            end = start + length(turn["body"])
            extended_spans = array_append(acc["spans"], _span(start, end))
            spans = when(turn["trained"], extended_spans).otherwise(acc["spans"])
            return struct((end + len(self.closing)).alias("at"), spans.alias("spans"))

        def concat_turns(rendered_turns: Column) -> Column:
            closing = lit(self.closing)
            texts = transform(
                rendered_turns, lambda t: concat(t["head"], t["body"], closing)
            )
            initial_acc = expr(
                f"named_struct('at', 0L, 'spans', cast(array() AS {_SPANS}))"
            )
            spans = aggregate(rendered_turns, initial_acc, accumulate_spans)["spans"]
            return struct(
                array_join(texts, "").alias("text"), spans.alias("loss_spans")
            )

        return let(transform(turns, render_turn), concat_turns)

    def parse(self, text: Column) -> Column:
        """Parse rendered text back into turns."""

        def parse_turn(segment: Column) -> Column:
            role = substring_index(segment, self.middle, 1)
            body = substring_index(
                substring_index(segment, self.closing, 1), self.middle, -1
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(body).alias("text")
            )

        return transform(
            array_remove(split(text, re.escape(self.opening)), ""), parse_turn
        )

    def loss_text(self, text: Column, spans: Column) -> Column:
        """Concatenate and unescape the rendered text covered by the loss spans."""
        bodies = transform(
            spans, lambda s: substr(text, s["start"] + 1, s["end"] - s["start"])
        )
        return self.unescape(array_join(bodies, ""))


def format_records(
    records: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each row's ``turns`` into ``text`` and ``loss_spans``, replacing existing columns.

    Spans are 0-based, end-exclusive code point offsets. Null ``turns`` yield null. No shuffle is
    needed, so use this on its own when each record holds a full conversation.
    """
    rendered_df = records.withColumn(
        "text", optimization_barrier(template.render(col("turns")))
    )
    return rendered_df.withColumns(
        {name: col("text")[name] for name in ("loss_spans", "text")}
    )


def format_conversations(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int | None = None,
) -> DataFrame:
    """Concatenate records per ``conv_id`` in ``turn`` order into ``text`` and ``loss_spans``.

    Records are rendered before the shuffle, then each conversation is aggregated into a single
    value. If that value could be too large, set ``part_turns`` to split it into rows covering that
    many turn numbers each. These are built in parallel and indexed by ``part``, which is
    otherwise 0.

    Null turn numbers sort last, and ties are broken by role and text. Duplicate records are kept.
    Rows with a null ``conv_id`` form one conversation. Records with null ``turns`` only count
    toward ``n_unmapped``. Empty input returns no rows. Other columns are ignored.
    """
    part = (
        integer_divide(col("turn"), part_turns) if part_turns else lit(0).cast("bigint")
    )
    rendered_df = format_records(
        records.select("conv_id", "turn", "turns"), template
    ).select("conv_id", "turn", "text", "loss_spans", part.alias("part"))
    running_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy(asc_nulls_last("turn"), template.parse(col("text")))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = col("at")
    spans = transform(
        "loss_spans", lambda s: _span(s["start"] + offset, s["end"] + offset)
    )
    segment = when(isnotnull("text"), struct(offset, "text", spans.alias("spans")))
    return (
        rendered_df.withColumn(
            "at", F.sum(length("text")).over(running_window) - length("text")
        )
        .groupBy("conv_id", "part")
        .agg(
            sort_array(collect_list(segment)).alias("pieces"),
            count_if(isnull("text")).alias("n_unmapped"),
        )
        .select(
            "conv_id",
            "part",
            array_join("pieces.text", "").alias("text"),
            flatten("pieces.spans").alias("loss_spans"),
            "n_unmapped",
        )
    )


def compute_round_trip_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and hash each formatted conversation for validation against the source data.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline.
    ``loss_sha256`` hashes the text covered by the loss spans.
    """
    text = col("text")
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    return formatted_df.withColumns(
        {
            "turns": template.parse(text),
            "loss": template.loss_text(text, col("loss_spans")),
        }
    ).select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length(text).cast("bigint").alias("formatted_chars"),
    )
