"""Render conversations in the ChatML template and compute the spans to train on."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    arrow_udf,
    coalesce,
    concat,
    length,
    lit,
    replace,
    struct,
    transform,
    when,
    zip_with,
)

from salesflow.llm.rows import pack_row, unpack_row
from salesflow.llm.transcripts import TranscriptModel, parse_transcripts

# ChatML special tokens that delimit a turn.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def format_transcripts(
    df: DataFrame, model: TranscriptModel | None = None
) -> DataFrame:
    """Parse each raw ``transcript`` into ``turns`` and render them as ChatML.

    See ``parse_transcripts`` and ``render_chats``. Uses an untrained model by default.
    """
    return render_chats(parse_transcripts(df, model or TranscriptModel.from_counts()))


def render_chats(df: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render ``turns`` as ChatML, adding the ``chat`` and ``trained_spans`` columns.

    Each span covers the text and end token of a ``trained_role`` turn. Offsets are zero-based code
    points, and ``end`` is exclusive. Pipes are stripped from special tokens inside a turn to
    prevent turn injection. Null ``turns`` yield null and an empty array yields an empty chat. Turns
    with a null role are dropped, and null text is treated as empty.
    """

    def render_turn(turn: Column) -> Column:
        header = concat(lit(TURN_START), _sanitize_special_tokens(turn.role), lit("\n"))
        body = concat(
            _sanitize_special_tokens(coalesce(turn.text, lit(""))), lit(TURN_END)
        )
        span_length = when(turn.role == trained_role, length(body))
        return struct(
            concat(header, body, lit("\n")).alias("text"), span_length.alias("trained")
        )

    def build_span(part: Column, end: Column) -> Column:
        bounds = struct((end - 1 - part.trained).alias("start"), (end - 1).alias("end"))
        return when(part.trained.isNotNull(), bounds)

    valid_turns = F.filter("turns", lambda turn: turn.role.isNotNull())
    lengths = transform("parts", lambda part: length(part.text))
    end_offsets = arrow_udf(_cumulative_sums, "array<int>")(lengths)
    rendered = pack_row(df, parts=transform(valid_turns, render_turn)).select(
        "row",
        array_join("parts.text", "").alias("chat"),
        array_compact(zip_with("parts", end_offsets, build_span)).alias(
            "trained_spans"
        ),
    )
    return unpack_row(rendered, "chat", "trained_spans")


def _sanitize_special_tokens(text: Column) -> Column:
    for token in (TURN_START, TURN_END):
        text = replace(text, lit(token), lit(token.replace("|", "")))
    return text


def _cumulative_sums(lists: pa.Array) -> pa.Array:
    sums = [list(accumulate(values or [])) for values in lists.to_pylist()]
    return pa.array(sums, pa.list_(pa.int32()))
