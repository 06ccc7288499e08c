"""Reconstruct chat transcripts from an event log and render them for training, using only built-in functions.

Each event has a `conv_id`, the `turn` and `message_id` of its target message, a sequence number
`seq`, a `kind`, a `role` and a `text`. The event kinds are:

    message      creates the message with this text
    delta        appends streamed text
    edit         replaces the text
    regenerate   discards the text; the new response is this text plus subsequent deltas
    delete       removes the message, unless a later non-delta event restores it

Conversations are split into parts of `TURNS_PER_PART` turns to distribute long ones across tasks. The log is
shuffled once, by conversation and part, and both event reduction and rendering reuse that partitioning. Parts
skewed by duplicate or null turns are reduced separately, ranked with a range sort, and split into chunks of that size.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    expr,
    instr,
    last,
    lead,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
)

from tallygrid.functions.columns import ColumnOrName
from tallygrid.operators.joins import join_null_safe
from tallygrid.operators.ranking import add_running_total_by_range
from tallygrid.operators.reshape import union_panels
from tallygrid.workspace import stage

# ChatML turn markers.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

TEXT_RESET_KINDS = ("message", "edit", "regenerate", "delete")
TURNS_PER_PART = 256
MESSAGES_PER_RANGE = 50_000
_NULL_TURN_PART = 2**63 - 1
_PART_KEYS = ["conv_id", "part"]


def escape(text: ColumnOrName) -> Column:
    r"""Add a backslash to every `<|`, `<\|`, `<\\|` and so on, so message text cannot inject a turn marker."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: ColumnOrName) -> Column:
    """Reverse `escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def resolve_final_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Reduce the log to one row per non-deleted message: `conv_id`, `part`, `turn`, `message_id`, `role`, `text`.

    The latest non-null role is used. Null text and missing roles become empty strings. Redelivered events (same
    message and `seq`) are deduplicated, keeping the last by kind, role and text. Events with a null `seq` or an
    unknown kind are ignored. Null ids and turns are treated as regular key values. Text length is unlimited,
    other columns are ignored, and an empty log returns no rows.
    """
    return _reduce_events(_select_valid_events(events, turns_per_part))


def _select_valid_events(events: DataFrame, turns_per_part: int) -> DataFrame:
    part = coalesce(
        call_function("div", col("turn"), lit(turns_per_part)), lit(_NULL_TURN_PART)
    )
    valid_events = events.filter(
        col("seq").isNotNull() & col("kind").isin("delta", *TEXT_RESET_KINDS)
    )
    return valid_events.select(
        "conv_id",
        part.alias("part"),
        "turn",
        "message_id",
        "seq",
        "kind",
        "role",
        "text",
    )


def _reduce_events(events: DataFrame) -> DataFrame:
    message_keys = [*_PART_KEYS, "turn", "message_id"]
    event_window = Window.partitionBy(*message_keys).orderBy(
        "seq", "kind", "role", "text"
    )
    full_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_next_seq = events.withColumn("next_seq", lead("seq").over(event_window))
    deduplicated = with_next_seq.filter(~col("seq").eqNullSafe(col("next_seq")))
    last_reset_seq = F.max(when(col("kind") != "delta", col("seq"))).over(full_window)
    annotated = deduplicated.withColumns(
        {
            "restart": last_reset_seq,
            "role": last("role", ignorenulls=True).over(full_window),
        }
    )
    active_events = annotated.filter(coalesce(col("seq") >= col("restart"), lit(True)))

    messages = active_events.groupBy(*message_keys).agg(
        coalesce(F.max("role"), lit("")).alias("role"),
        array_join(sort_array(collect_list(struct("seq", "text")))["text"], "").alias(
            "text"
        ),
        bool_or(col("kind") == "delete").alias("deleted"),
    )
    return messages.filter(~col("deleted")).drop("deleted")


def format_chats(
    events: DataFrame,
    learn_end_marker: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the output of `resolve_final_messages` as `formatted` text and `loss_spans` per `conv_id` and `part`.

    Concatenating parts in ascending order gives the full conversation. Messages are sorted by turn (nulls last),
    then role and text. Each loss span has the zero-based `start` and `length`, in code points, of an assistant
    message, including its end marker if `learn_end_marker`. Texts are escaped and roles URL-encoded, both reversibly.
    """
    valid_events = _select_valid_events(events, turns_per_part)
    part_sizes = valid_events.groupBy(*_PART_KEYS).agg(
        count_distinct(struct("turn", "message_id")).alias("messages")
    )
    skewed_keys = stage(
        part_sizes.filter(col("messages") > 2 * turns_per_part).select(*_PART_KEYS)
    )
    rendered_skewed = []
    if not skewed_keys.isEmpty():
        skewed_messages = stage(
            _reduce_events(
                join_null_safe(valid_events, skewed_keys, _PART_KEYS, "semi")
            ).withColumn("one", lit(1))
        )
        ranked = add_running_total_by_range(
            skewed_messages,
            _PART_KEYS,
            ["turn", "role", "text", "message_id"],
            "one",
            MESSAGES_PER_RANGE,
        )
        chunked = ranked.withColumn(
            "piece", expr(f"(one_so_far - 1) DIV {turns_per_part}")
        )
        rendered_skewed = [_render(chunked, learn_end_marker)]
        valid_events = join_null_safe(valid_events, skewed_keys, _PART_KEYS, "anti")
    unskewed_messages = _reduce_events(
        valid_events.repartition(*_PART_KEYS)
    ).withColumn("piece", lit(0).cast("bigint"))
    return union_panels(
        [_render(unskewed_messages, learn_end_marker), *rendered_skewed]
    )


def _render(messages: DataFrame, learn_end_marker: bool) -> DataFrame:
    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    turns = messages.withColumns({"head": header, "body": escape("text")})
    turns = turns.withColumn("rendered", concat("head", "body", lit(f"{TURN_END}\n")))

    turn_window = Window.partitionBy(*_PART_KEYS, "piece").orderBy(
        "turn", "role", "text"
    )
    end_offset = F.sum(length("rendered")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = turns.withColumn(
        "start", end_offset - length("rendered") + length("head")
    )
    loss_length = (length("body") + len(TURN_END) * learn_end_marker).cast("bigint")
    loss_span = when(
        col("role") == "assistant", struct("start", loss_length.alias("length"))
    )
    chunks = with_offsets.groupBy(*_PART_KEYS, "piece").agg(
        array_join(
            sort_array(collect_list(struct("start", "rendered")))["rendered"], ""
        ).alias("formatted"),
        sort_array(collect_list(loss_span)).alias("loss_spans"),
    )
    return chunks.withColumn("part", struct(col("part").alias("turns"), "piece")).drop(
        "piece"
    )


def parse_turns(formatted: ColumnOrName = "formatted") -> Column:
    """Parse a rendered conversation into an array of turns with their unescaped `role` and `text`."""

    def parse_turn(turn: Column) -> Column:
        header_end = instr(turn, "\n")
        role = substr(turn, lit(len(TURN_START) + 1), header_end - len(TURN_START) - 1)
        return struct(
            url_decode(role).alias("role"),
            unescape(substr(turn, header_end + 1)).alias("text"),
        )

    return transform(
        array_remove(split(formatted, re.escape(TURN_END) + "\n"), ""), parse_turn
    )


def extract_loss_text(
    formatted: ColumnOrName = "formatted", spans: ColumnOrName = "loss_spans"
) -> Column:
    """Concatenate the unescaped text of all loss spans, with no separator."""
    span_texts = transform(
        spans,
        lambda span: unescape(substr(formatted, span["start"] + 1, span["length"])),
    )
    return array_join(span_texts, "")
