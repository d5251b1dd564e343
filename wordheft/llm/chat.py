r"""Format conversations as training text with a loss mask, using only native Spark expressions.

Consecutive turns with the same role are merged into one message::

    <|im_start|>user
    first turn<|im_sep|>second turn<|im_end|>

Every ``<|`` in a role or text is escaped as ``<|\``, so content cannot be mistaken for a marker
and the original turns can always be recovered.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    expr,
    flatten,
    format_string,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from wordheft.llm.tables import text_or_empty
from wordheft.operators.joins import skew_aware_join, union_by_name
from wordheft.operators.ordering import with_running_totals
from wordheft.sources.scratch import parquet_snapshot, snapshot

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
_OPENER = "<|"
_ESCAPED_OPENER = "<|\\"
_LINE_BREAK_IN_ROLE = "<|n"


def format_chats(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int = 1024
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text.

    Returns ``conv_id``, ``part``, ``n_parts``, ``n_messages``, the formatted ``text`` and
    ``loss_spans``: the zero-based ``start`` and ``length``, in code points, of each
    ``trained_role`` text, excluding markers. Each conversation produces one row unless it exceeds
    ``turns_per_part`` turns, in which case it is split into consecutive parts so that no task has
    to hold the whole conversation.

    Concatenating the parts in order gives the text of the unsplit conversation. A part that starts
    mid-message begins with the separator and has that message's role in ``continued_role``, which
    is otherwise null. A message is counted in the part where it starts.

    A null role or text is treated as empty. Turns are sorted by ``turn`` with nulls last and ties
    broken by role and text. Duplicate rows are retained. Rows with a null ``conv_id`` form a single
    conversation. Other columns are ignored, and empty input produces no rows.
    """
    normalized_df = turns.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    sort_cols = ["unnumbered", "turn", "role", "text"]
    group_cols = ["conv_id", "part", "n_parts"]
    shift = col("shift")
    parts_df = _split_into_parts(normalized_df, sort_cols, turns_per_part)
    grouped_df = parts_df.groupBy(*group_cols).agg(
        sort_array(collect_list(when(shift == 0, struct(*sort_cols)))).alias("turns"),
        F.max(when(shift == 1, col("role"))).alias("role_before"),
        F.max(when(shift == -1, col("role"))).alias("role_after"),
    )
    messages_df = grouped_df.withColumn(
        "messages", _group_turns_into_messages(col("turns"))
    )
    starts_mid_message = element_at("messages", 1)["role"].eqNullSafe(
        col("role_before")
    )
    ends_mid_message = element_at("messages", -1)["role"].eqNullSafe(col("role_after"))

    def build_fragments(message: Column, index: Column) -> Column:
        is_first = index == 0
        is_last = index + 1 == size("messages")
        return _build_message_fragments(
            message,
            trained_role,
            ~(is_first & starts_mid_message),
            ~(is_last & ends_mid_message),
        )

    fragments_df = messages_df.select(
        *group_cols,
        (size("messages") - starts_mid_message.cast("int")).alias("n_messages"),
        flatten(transform("messages", build_fragments)).alias("bits"),
        when(starts_mid_message, col("role_before")).alias("continued_role"),
    )
    return fragments_df.select(
        *group_cols,
        "n_messages",
        array_join("bits.text", "").alias("text"),
        _compute_loss_spans(col("bits")).alias("loss_spans"),
        "continued_role",
    )


def parse_turns(text: Column, continued_role: Column | None = None) -> Column:
    """Parse formatted text into its original turns, as an array of ``role`` and ``text`` structs.

    If a part starts mid-message, that message's turns get ``continued_role``, or null if omitted.
    """

    def parse_message(message: Column) -> Column:
        header = substring_index(message, "\n", 1)
        has_header = message.startswith(START)
        role = _replace(substr(header, lit(len(START) + 1)), _LINE_BREAK_IN_ROLE, "\n")
        role = when(has_header, _unescape(role)).otherwise(continued_role)
        prefix_length = when(has_header, F.length(header) + 1).otherwise(len(SEPARATOR))
        escaped_texts = split(substr(message, prefix_length + 1), re.escape(SEPARATOR))
        texts = transform(escaped_texts, _unescape)
        return struct(role.alias("role"), texts.alias("texts"))

    def expand_to_turns(message: Column) -> Column:
        role = message["role"].alias("role")
        return transform(
            message["texts"], lambda turn_text: struct(role, turn_text.alias("text"))
        )

    messages = array_remove(split(text, re.escape(END)), "")
    return flatten(transform(transform(messages, parse_message), expand_to_turns))


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by the loss mask, in order."""
    return transform(
        loss_spans,
        lambda span: _unescape(substr(text, span["start"] + 1, span["length"])),
    )


def audit_chats(formatted_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests from :func:`format_chats` output alone.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the loss-masked texts concatenated without a delimiter. SHA-256 cannot be combined from
    partial results, so this is the only step that collects a long conversation into a single row.
    """
    parsed_df = formatted_df.withColumn(
        "turns", parse_turns(col("text"), col("continued_role"))
    )
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn["role"], turn["text"])
    )
    parts_df = parsed_df.select(
        "conv_id",
        "part",
        "n_parts",
        size("turns").cast("long").alias("n_turns"),
        F.length("text").cast("long").alias("formatted_chars"),
        col("n_messages").cast("long").alias("n_messages"),
        array_join(lines, "").alias("transcript"),
        array_join(extract_loss_texts(col("text"), col("loss_spans")), "").alias(
            "masked"
        ),
    )

    def concat_parts(name: str) -> Column:
        return array_join(sort_array(collect_list(struct("part", name)))[name], "")

    sum_aggs = [
        F.sum(name).alias(name) for name in ("n_turns", "formatted_chars", "n_messages")
    ]
    text_aggs = [concat_parts(name).alias(name) for name in ("transcript", "masked")]
    reassembled_df = (
        parts_df.where("n_parts > 1").groupBy("conv_id").agg(*sum_aggs, *text_aggs)
    )
    return union_by_name(parts_df.where("n_parts = 1"), reassembled_df).select(
        "conv_id",
        "n_turns",
        sha2("transcript", 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_messages",
    )


def _split_into_parts(
    df: DataFrame, sort_cols: list[str], turns_per_part: int
) -> DataFrame:
    """Add ``part`` and ``n_parts``. Only long conversations need distributed row numbering.

    A turn at a part boundary is also copied, with null text, to the adjacent part so that its role
    is available there. ``shift`` is 1 for a copy in the next part, -1 for a copy in the previous
    part and 0 for original rows.
    """
    n_parts = ceil(count("*") / turns_per_part).alias("n_parts")
    long_convs = snapshot(df.groupBy("conv_id").agg(n_parts).where("n_parts > 1"))
    single_part_cols = {
        "part": lit(0).cast("long"),
        "n_parts": lit(1).cast("long"),
        "shift": lit(0),
    }
    if long_convs.rows == 0:
        return df.withColumns(single_part_cols)

    short_df = skew_aware_join(df, long_convs, ["conv_id"], "left_anti", load="n_parts")
    long_df = skew_aware_join(df, long_convs, ["conv_id"], load="n_parts")
    keyed_df = parquet_snapshot(
        long_df.withColumn("row_key", monotonically_increasing_id())
    ).frame
    numbered_df = with_running_totals(
        keyed_df, ["conv_id"], [*sort_cols, "row_key"], place=lit(1)
    )
    split_df = numbered_df.withColumn("part", expr(f"(place - 1) DIV {turns_per_part}"))
    part = col("part")
    row_number = col("place")
    shift = col("shift")
    prev_shift = when(((row_number - 1) % turns_per_part == 0) & (part > 0), -1)
    next_shift = when(
        (row_number % turns_per_part == 0) & (part + 1 < col("n_parts")), 1
    )
    exploded_df = split_df.withColumn(
        "shift", explode(array_compact(array(lit(0), prev_shift, next_shift)))
    )
    exploded_df = exploded_df.withColumns(
        {"part": part + shift, "text": when(shift == 0, col("text"))}
    )
    return union_by_name(
        short_df.withColumns(single_part_cols), exploded_df.drop("row_key", "place")
    )


def _group_turns_into_messages(turns: Column) -> Column:
    """Group consecutive sorted turns with the same role into ``role`` and ``texts`` structs."""

    def append_turn(messages: Column, turn: Column) -> Column:
        def build_message(texts: Column) -> Column:
            return array(struct(turn["role"].alias("role"), texts.alias("texts")))

        last_message = try_element_at(messages, lit(-1))
        new_texts = array(turn["text"])
        earlier_messages = F.slice(messages, 1, size(messages) - 1)
        merged = concat(
            earlier_messages, build_message(concat(last_message["texts"], new_texts))
        )
        appended = concat(messages, build_message(new_texts))
        return when(last_message["role"] == turn["role"], merged).otherwise(appended)

    return aggregate(
        turns,
        array().cast("array<struct<role:string,texts:array<string>>>"),
        append_turn,
    )


def _build_message_fragments(
    message: Column, trained_role: str, has_header: Column, has_end: Column
) -> Column:
    """Build a message's string fragments, each flagged with whether the loss mask covers it.

    ``has_header`` and ``has_end`` indicate whether the message starts and ends in this part, and
    so whether to emit its header and end marker.
    """

    def build_fragment(text: Column, in_loss: Column = lit(False)) -> Column:
        return struct(text.alias("text"), in_loss.alias("in_loss"))

    def with_closing_marker(text: Column, index: Column) -> Column:
        marker = when(index + 1 < size(message["texts"]), SEPARATOR).otherwise(
            end_marker
        )
        return array(
            build_fragment(_escape(text), message["role"] == trained_role),
            build_fragment(marker),
        )

    role = _replace(_escape(message["role"]), "\n", _LINE_BREAK_IN_ROLE)
    header = build_fragment(
        when(has_header, concat(lit(START), role, lit("\n"))).otherwise(SEPARATOR)
    )
    end_marker = when(has_end, END).otherwise("")
    return concat(
        array(header), flatten(transform(message["texts"], with_closing_marker))
    )


def _compute_loss_spans(fragments: Column) -> Column:
    def build_state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def update_state(acc: Column, fragment: Column) -> Column:
        position = acc["position"]
        spans = acc["spans"]
        length = F.length(fragment["text"])
        span = array(struct(position.alias("start"), length.alias("length")))
        updated_spans = when(fragment["in_loss"], concat(spans, span)).otherwise(spans)
        return build_state(position + length, updated_spans)

    initial_state = build_state(
        lit(0), array().cast("array<struct<start:int,length:int>>")
    )
    return aggregate(fragments, initial_state, update_state, lambda acc: acc["spans"])


def _escape(text: Column) -> Column:
    return _replace(text, _OPENER, _ESCAPED_OPENER)


def _unescape(text: Column) -> Column:
    return _replace(text, _ESCAPED_OPENER, _OPENER)


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))
