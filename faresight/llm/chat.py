"""Format chat logs as training text, dropping conversations that are prefixes of others.

A service that logs the full history with every request stores a conversation once per turn, each
copy a prefix of the next. To find these snapshots, a rolling hash is computed over the turns of
each conversation. An anti-join drops those whose final hash matches a proper prefix of another.

Only Spark SQL is used. Deduplication runs on digests, and the text is shuffled only for rendering.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    isnull,
    length,
    lit,
    md5,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from faresight.errors import ConfigurationError
from faresight.llm.columns import as_text, or_empty
from faresight.llm.prefix_sums import with_row_numbers
from faresight.operators.lookup import GroupLookup
from faresight.sources.scratch import materialize

# Two independent 64-bit hashes make a collision unlikely even among trillions of turns.
_HASHES = ("hash_a", "hash_b")
# The columns that uniquely identify a turn, in sort order.
_TURN_COLUMNS = ("conv", "turn", "digest")


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn (ChatML by default) and the roles to train on."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Deduplicate and render the conversations in ``(conv_id, turn, role, text)``.

    Conversations are compared by the role and full text of each turn, not by turn number. Any
    that is a proper prefix of another is dropped. Among exact duplicates the smallest ``conv_id``
    is kept, and ``n_copies`` counts them. Each output row has ``n_turns``, the rendered ``text``
    and ``trained_spans``: the code point range (end exclusive) of each message from a trained
    role, including its closing marker. A conversation longer than ``turns_per_part`` turns is
    split into several rows, numbered by ``part``. Markers inside a message are escaped by
    inserting a space.

    Null text is treated as empty and a null role as ``missing_role``. Turns with a null
    ``conv_id`` form one conversation. Null turn numbers sort first, and ties are broken by digest.
    Duplicate rows count once. Empty input gives empty output. Other columns are ignored.
    """
    if turns_per_part < 1:
        raise ConfigurationError("turns_per_part must be positive")
    role = coalesce(as_text("role"), lit(template.missing_role))
    text = or_empty("text")
    messages = turns.select(
        # Wrapping the id in a struct makes the join key null-safe.
        struct("conv_id").alias("conv"),
        "turn",
        unhex(md5(concat(md5(role), text))).alias("digest"),
        _sanitize_text(role, template).alias("role"),
        _sanitize_text(text, template).alias("text"),
    )
    prefixes = materialize(_prefix_hashes(_positions(messages, turns_per_part)))
    overflow_turns = prefixes.filter("part > 0").select(
        *_TURN_COLUMNS, "part", lit(1).alias("size")
    )
    with_part = (
        GroupLookup(overflow_turns, _TURN_COLUMNS, "size")
        .attach(messages)
        .fillna(0, "part")
    )
    sorted_turns = sort_array(
        collect_set(struct("turn", F.hex("digest"), "role", "text"))
    )
    parts = with_part.groupBy("conv", "part").agg(sorted_turns.alias("turns"))
    part_numbers = explode(sequence(lit(0).cast("bigint"), "last_part")).alias("part")
    deduped_keys = _drop_prefix_conversations(prefixes).select(
        "conv", "n_copies", part_numbers
    )
    return parts.join(deduped_keys, ["conv", "part"]).select(
        "conv.conv_id",
        "part",
        size("turns").cast("bigint").alias("n_turns"),
        "n_copies",
        *_render(col("turns"), template),
    )


def _positions(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign ``position`` and ``part`` to distinct turns; long conversations span several tasks."""
    numbered = with_row_numbers(
        messages.select(*_TURN_COLUMNS).distinct(), "row_no", *_TURN_COLUMNS
    )
    spans = numbered.groupBy("conv").agg(
        F.min("row_no").alias("first"), count("*").alias("size")
    )
    position = col("row_no") - col("first")
    return (
        GroupLookup(spans, ["conv"], "size")
        .attach(numbered)
        .select(
            *_TURN_COLUMNS,
            position.alias("position"),
            floor(position / turns_per_part).alias("part"),
            (position == col("size") - 1).alias("is_last"),
        )
    )


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Hash each conversation prefix as the cumulative XOR of its (position, turn) hashes.

    The XOR is accumulated within each part, then combined with the total of the preceding parts.
    """
    turn_hashes = {name: xxhash64(lit(name), "position", "digest") for name in _HASHES}
    totals = turns.groupBy("conv", "part").agg(
        *(bit_xor(turn_hashes[n]).alias(n) for n in _HASHES)
    )
    preceding_parts = (
        Window.partitionBy("conv")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_hashes = totals.withColumns(
        {n: bit_xor(n).over(preceding_parts) for n in _HASHES}
    ).fillna(0, _HASHES)
    part_window = Window.partitionBy("conv", "part").orderBy("position")
    rolling_hashes = {
        name: bit_xor(turn_hashes[name]).over(part_window).bitwiseXOR(col(name))
        for name in _HASHES
    }
    return turns.join(initial_hashes, ["conv", "part"]).withColumns(rolling_hashes)


def _drop_prefix_conversations(prefixes: DataFrame) -> DataFrame:
    """Drop conversations that are duplicates or proper prefixes of another.

    Both sides of the anti-join are distinct, so a common prefix does not cause skew.
    """
    min_conv = F.min(struct(isnull("conv.conv_id"), "conv"))["conv"]
    conversations = (
        prefixes.filter("is_last")
        .groupBy(*_HASHES)
        .agg(
            min_conv.alias("conv"),
            count("*").alias("n_copies"),
            F.max("part").alias("last_part"),
        )
    )
    proper_prefixes = prefixes.filter("NOT is_last").select(*_HASHES).distinct()
    return conversations.join(proper_prefixes, list(_HASHES), "left_anti")


def _sanitize_text(text: Column, template: ChatTemplate) -> Column:
    for marker in (template.opening, template.closing):
        if len(marker) > 1:
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
    return text


def _render(turns: Column, template: ChatTemplate) -> list[Column]:
    def render_header(turn: Column) -> Column:
        return concat(lit(template.opening), turn.role, lit(template.after_role))

    def render_body(turn: Column) -> Column:
        return concat(turn.text, lit(template.closing))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.n_chars + length(render_header(turn))
        end = start + length(render_body(turn))
        appended = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn.role.isin(*template.trained_roles), appended).otherwise(
            acc.spans
        )
        return struct(
            (end + len(template.after_turn)).alias("n_chars"), spans.alias("spans")
        )

    suffix = lit(template.after_turn)
    rendered = transform(
        turns, lambda turn: concat(render_header(turn), render_body(turn), suffix)
    )
    acc_schema = (
        "struct<n_chars: bigint, spans: array<struct<start: bigint, end: bigint>>>"
    )
    spans = aggregate(
        turns, struct(lit(0), array()).cast(acc_schema), accumulate_spans
    ).spans
    return [array_join(rendered, "").alias("text"), spans.alias("trained_spans")]
