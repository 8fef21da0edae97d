"""Deduplicate conversation logs and render them as training text.

Logs often store a snapshot of the conversation after every turn, so the same turns appear many times. A rolling hash
over the turns identifies each prefix. A conversation whose full hash matches a proper prefix of another is such a
snapshot, and an anti-join drops it before rendering.

Only hashes are sorted and compared, and map-side aggregation keeps a common prefix from becoming a hot key.
The rolling hash is a running sum, so a conversation that is too long for one task can be hashed in slices.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    floor,
    length,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hashmark.llm.checkpoints import lookup, written
from hashmark.operators.ordered import with_running_sums

UNKNOWN_ROLE = "unknown"

_TURN_SENTINEL = -(2**63)
_TURN_KEY = ["conv_id", "turn", "digest"]
_HASH_LANES = ["low", "high"]
_PREFIX_KEY = ["position", "running_low", "running_high"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the role whose turns contribute to the training loss."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>"
    after_turn: str = "\n"
    learned_role: str = "assistant"


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1000,
) -> DataFrame:
    """Render conversations (`conv_id`, `turn`, `role`, `text`), dropping any that are a prefix of a longer one.

    Roles and texts are compared in turn order; the turn numbers themselves may differ. Among duplicates, the lowest
    id is kept. Return one row per conversation and zero-based `part` of up to `turns_per_part` turns, with columns
    `conv_id`, `part`, the conversation's `n_turns` and `n_copies`, the rendered `text`, and `learned`: the character
    spans [start, stop) to compute loss on, covering each `learned_role` text and its end marker.

    Null text is treated as empty and a null role as "unknown". Null turn numbers sort first. Duplicate rows count once,
    and distinct rows with the same turn number are all kept, ordered by hash. Rows with a null `conv_id` are dropped
    and other columns are ignored.
    """
    role = coalesce("role", lit(UNKNOWN_ROLE))
    text = coalesce("text", lit(""))
    digest = struct(
        *[xxhash64(lit(lane), role, text).alias(lane) for lane in _HASH_LANES]
    )
    turn = coalesce(col("turn").cast("long"), lit(_TURN_SENTINEL)).alias("turn")
    turns_df = turns_df.filter(col("conv_id").isNotNull())
    turns_df = turns_df.select(
        "conv_id", turn, digest.alias("digest"), role.alias("role"), text.alias("text")
    )

    prefixes_df = written(_with_prefix_hashes(turns_df), "prefixes")
    is_last_turn = col("position") == col("n_turns")
    by_full_hash = prefixes_df.filter(is_last_turn).groupBy(*_PREFIX_KEY)
    deduped_df = by_full_hash.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    maximal_df = deduped_df.join(
        prefixes_df.filter(~is_last_turn).select(*_PREFIX_KEY).distinct(),
        _PREFIX_KEY,
        "left_anti",
    )

    turn_parts_df = prefixes_df.withColumn(
        "part", floor((col("position") - 1) / turns_per_part)
    )
    parts_df = turn_parts_df.filter((col("position") - 1) % turns_per_part == 0).select(
        "conv_id", "part", "n_turns"
    )
    output_parts_df = parts_df.join(
        written(maximal_df.select("conv_id", "n_copies"), "maximal"), "conv_id"
    )
    # Few turns fall beyond the first part. As long as they can be broadcast, the text is shuffled only once.
    overflow_df = lookup(
        turn_parts_df.filter(col("part") > 0).select(*_TURN_KEY, "part"), "parts"
    )
    turns_by_part = turns_df.join(overflow_df, _TURN_KEY, "left").groupBy(
        "conv_id", zeroifnull("part").alias("part")
    )
    turns_by_part = turns_by_part.agg(
        sort_array(collect_set(_render_turn(template))).alias("turns")
    )
    rendered_columns = {
        "text": array_join("turns.rendered", ""),
        "learned": _loss_ranges(col("turns")),
    }
    return (
        output_parts_df.join(turns_by_part, ["conv_id", "part"])
        .withColumns(rendered_columns)
        .drop("turns")
    )


def _with_prefix_hashes(turns_df: DataFrame) -> DataFrame:
    """Add each turn's one-based `position`, the conversation's `n_turns`, and two rolling prefix hashes."""
    order_by = ["turn", "digest"]
    distinct_df = written(
        turns_df.select(*_TURN_KEY, lit(1).alias("turns")).distinct(), "turns"
    )
    numbered_df = with_running_sums(distinct_df, ["conv_id"], order_by, ["turns"])
    numbered_df = numbered_df.withColumnsRenamed(
        {"running_turns": "position", "total_turns": "n_turns"}
    )
    turn_hashes = {
        lane: xxhash64(lit(lane), "position", "digest").cast("decimal(20, 0)")
        for lane in _HASH_LANES
    }
    return with_running_sums(
        numbered_df.withColumns(turn_hashes), ["conv_id"], order_by, _HASH_LANES
    ).select(*_TURN_KEY, "n_turns", *_PREFIX_KEY)


def _render_turn(template: ChatTemplate) -> Column:
    """Build a struct with the `rendered` turn and its loss span, if any."""
    header = concat(lit(template.before_role), "role", lit(template.after_role))
    body = concat("text", lit(template.after_text))
    return struct(
        "turn",
        "digest",
        concat(header, body, lit(template.after_turn)).alias("rendered"),
        when(col("role") == template.learned_role, length(header)).alias("start"),
        (length(header) + length(body)).alias("stop"),
    )


def _loss_ranges(turns: Column) -> Column:
    def merge_turn(acc: Column, turn: Column) -> Column:
        span = struct(
            *[(acc["offset"] + turn[field]).alias(field) for field in ("start", "stop")]
        )
        ranges = when(turn["start"].isNull(), acc["ranges"]).otherwise(
            array_append(acc["ranges"], span)
        )
        return struct(
            (acc["offset"] + length(turn["rendered"])).alias("offset"),
            ranges.alias("ranges"),
        )

    empty_ranges = array().cast("array<struct<start: long, stop: long>>")
    initial_value = struct(
        lit(0).cast("long").alias("offset"), empty_ranges.alias("ranges")
    )
    return aggregate(turns, initial_value, merge_turn)["ranges"]
