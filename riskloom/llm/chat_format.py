"""Deduplicate chat logs and render them for training using only DataFrame operations.

A service that logs the full history with every request stores many snapshots of a conversation,
each one turn longer than the last. These are detected with rolling hashes over all turn prefixes,
and only conversations that are not a proper prefix of another are rendered.
"""

from __future__ import annotations

from typing import NamedTuple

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
    expr,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from riskloom.llm.frames import null_to_empty
from riskloom.operators.joins import attach
from riskloom.operators.ranking import rank_rows
from riskloom.runtime import checkpoint

PART_KEYS = ["conv_id", "part"]
TURN_COLUMNS = ["turn", "role", "text"]
HASH_COLUMNS = ["high", "low"]


class ChatTemplate(NamedTuple):
    """Delimiters around the role and text of each turn."""

    before_role: str
    before_text: str
    after_text: str


# Delimiters of the public ChatML format.
CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = CHATML,
    trained_role: str = "assistant",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Deduplicate and render conversations from ``(conv_id, turn, role, text)`` rows.

    Conversations are compared by their sequence of roles and texts, ordered by ``turn``. Proper
    prefixes of another conversation are dropped, and the smallest id is kept among duplicates. The
    output columns are ``conv_id``, ``part``, ``n_turns``, ``n_copies`` (the number of identical
    conversations, including this one), ``text`` and ``trained_spans``: the zero-based, half-open
    character ranges of the `trained_role` messages, each including its closing delimiter.

    Each output row covers `turns_per_part` turn numbers, so a typical conversation is one row with
    part 0. Longer conversations span multiple rows, so no task has to hold one in full. If null or
    duplicate turn numbers would put more than `turns_per_part` input rows in a part, the
    conversation's turns are renumbered.

    Null texts become empty and null roles become ``unknown``. Null turn numbers sort first, ties
    are broken by role and text, and exact duplicate rows count once. Rows with a null ``conv_id``
    are dropped. Texts are never truncated, extra columns are ignored, and empty input yields empty
    output.
    """
    cleaned_df = turns_df.filter("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        null_to_empty("text").alias("text"),
    )
    part = expr(f"greatest(turn DIV {turns_per_part}, 0)").alias("part")
    parts_df = (
        _renumber_skewed_conversations(cleaned_df, part, turns_per_part)
        .groupBy("conv_id", part)
        .agg(sort_array(collect_set(struct(*TURN_COLUMNS))).alias("turns"))
    )

    def hash_turn(turn: Column) -> Column:
        fields = turn["role"], turn["text"]
        return struct(*[xxhash64(lit(h), *fields).alias(h) for h in HASH_COLUMNS])

    digests_df = checkpoint(
        parts_df.select(*PART_KEYS, transform("turns", hash_turn).alias("digests"))
    )
    maximal_df = _maximal_conversations(_prefix_hashes(digests_df))
    part_keys_df = attach(
        digests_df.select(*PART_KEYS), maximal_df, "conv_id", hot_keys=True
    ).dropna()
    return parts_df.join(part_keys_df, PART_KEYS).select(
        *PART_KEYS,
        size("turns").cast("long").alias("n_turns"),
        "n_copies",
        _render_turns(col("turns"), template).alias("text"),
        _role_spans(col("turns"), template, trained_role).alias("trained_spans"),
    )


def _renumber_skewed_conversations(
    turns_df: DataFrame, part: Column, max_rows: int
) -> DataFrame:
    """Deduplicate and renumber turns from 0 in conversations where a part exceeds `max_rows`."""
    sizes_df = turns_df.groupBy("conv_id", part).count()
    skewed_ids_df = checkpoint(
        sizes_df.filter(col("count") > max_rows).select("conv_id").distinct()
    )
    if skewed_ids_df.isEmpty():
        return turns_df
    skewed_turns_df = turns_df.join(skewed_ids_df, "conv_id", "left_semi").distinct()
    ranked_df = rank_rows(
        skewed_turns_df, ["conv_id"], [col(name) for name in TURN_COLUMNS]
    )
    renumbered_df = ranked_df.withColumn("turn", col("rank") - 1).select(
        *turns_df.columns
    )
    return turns_df.join(skewed_ids_df, "conv_id", "left_anti").unionByName(
        renumbered_df
    )


def _prefix_hashes(digests_df: DataFrame) -> DataFrame:
    """Compute the length and 128-bit hash of the prefixes ``before`` and ``through`` each turn.

    The rolling hash is a cumulative XOR of the hashes of each turn and its one-based position.
    Parts are scanned independently, and only their lengths and hashes carry over to later parts.
    """
    preceding_parts = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sizes_df = digests_df.select(*PART_KEYS, size("digests").alias("size"))
    offsets_df = sizes_df.select(
        *PART_KEYS, zeroifnull(F.sum("size").over(preceding_parts)).alias("start")
    )
    position = col("start") + col("place") + 1
    turn_hashes_df = (
        digests_df.join(offsets_df, PART_KEYS)
        .select(*PART_KEYS, "start", posexplode("digests").alias("place", "digest"))
        .select(
            *PART_KEYS,
            position.alias("position"),
            *[xxhash64(position, col("digest")[h]).alias(h) for h in HASH_COLUMNS],
        )
    )

    part_hashes_df = turn_hashes_df.groupBy(*PART_KEYS).agg(
        *[bit_xor(h).alias(h) for h in HASH_COLUMNS]
    )
    carry_df = part_hashes_df.select(
        *PART_KEYS,
        *[
            zeroifnull(bit_xor(h).over(preceding_parts)).alias(f"carried_{h}")
            for h in HASH_COLUMNS
        ],
    )
    part_window = Window.partitionBy(*PART_KEYS).orderBy("position")

    def compute_rolling_hash(frame_end: int) -> Column:
        frame = part_window.rowsBetween(Window.unboundedPreceding, frame_end)
        hash_cols = [
            zeroifnull(bit_xor(h).over(frame)).bitwiseXOR(col(f"carried_{h}")).alias(h)
            for h in HASH_COLUMNS
        ]
        return struct((col("position") + frame_end).alias("length"), *hash_cols)

    return turn_hashes_df.join(carry_df, PART_KEYS).select(
        "conv_id",
        compute_rolling_hash(-1).alias("before"),
        compute_rolling_hash(0).alias("through"),
    )


def _maximal_conversations(prefixes_df: DataFrame) -> DataFrame:
    """Return the smallest id and copy count of each conversation that no other one extends.

    Both sides of the anti-join are deduplicated by hash to avoid skew on the join key.
    """
    conv_hashes_df = prefixes_df.groupBy("conv_id").agg(F.max("through").alias("hash"))
    deduped_df = conv_hashes_df.groupBy("hash").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    proper_prefixes_df = prefixes_df.select(col("before").alias("hash")).distinct()
    return deduped_df.join(proper_prefixes_df, "hash", "left_anti").select(
        "conv_id", "n_copies"
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    before_role, before_text, after_text = map(lit, template)

    def render_turn(turn: Column) -> Column:
        return concat(before_role, turn["role"], before_text, turn["text"], after_text)

    return array_join(transform(turns, render_turn), "")


def _role_spans(turns: Column, template: ChatTemplate, role: str) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        header_length = len(template.before_role + template.before_text) + length(
            turn["role"]
        )
        start = acc["end"] + header_length
        end = start + length(turn["text"]) + len(template.after_text)
        new_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == role, new_spans).otherwise(acc["spans"])
        return struct(end.alias("end"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: long, end: long>>")
    initial_value = struct(lit(0).cast("long").alias("end"), empty_spans.alias("spans"))
    return aggregate(turns, initial_value, accumulate_spans)["spans"]
