"""Data quality audits for records that the datasets silently deduplicate or drop."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_size,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnull,
    length,
    lit,
    rtrim,
    shiftright,
    split,
    when,
    zeroifnull,
)

from hashmark.conventions import PLAY, TRAJECTORY
from hashmark.functions.numeric import is_true
from hashmark.functions.orientation import attack_direction_from_quarterback
from hashmark.functions.situation import personnel_type
from hashmark.operators.dimensions import (
    is_pass_attempt,
    filter_pass_attempts,
    play_epa,
    build_roster,
)
from hashmark.operators.ordered import with_lag_columns
from hashmark.operators.relational import build_struct, union_with_source_label
from hashmark.operators.skew import (
    PLAY_ROW_LIMIT,
    apply_by_group_size,
    apply_by_play_size,
    repartition_by_row_limit,
)
from hashmark.operators.snapshots import build_wide_snapshots
from hashmark.operators.tracking import is_identified_player
from hashmark.plans.passes import ATTEMPT_PHASES
from hashmark.sources.specs import TableSpec
from hashmark.sources.tables import RawTables

# Expected unique key of each raw table known to contain duplicates.
RAW_KEYS = {
    "tracking": [*TRAJECTORY, "frame_id"],
    "plays": PLAY,
    "players": ["nfl_id"],
    "play_by_play": PLAY,
}


def required_field_audit(
    tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]
) -> DataFrame:
    """Count the nulls in every required column, scanning each table once."""

    def count_nulls(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
        null_counts = array(
            *[
                build_struct(column_name=name, null_count=count_if(isnull(name)))
                for name in required_columns
            ]
        )
        counts = df.agg(count("*").alias("row_count"), null_counts.alias("nulls"))
        return counts.select("row_count", inline("nulls")).select(
            "column_name", "row_count", "null_count"
        )

    audits = {
        name: count_nulls(tables[name], spec.required)
        for name, spec in specs.items()
        if spec.required
    }
    return union_with_source_label(audits, "table_name").withColumn(
        "passed", col("null_count") == 0
    )


def duplicate_key_audit(
    tables: Mapping[str, DataFrame],
    keys_by_table: Mapping[str, Sequence[str]] = RAW_KEYS,
) -> DataFrame:
    """Return exact per-table counts of duplicate keys and of keys with conflicting rows.

    Both counts share one shuffle. If the key includes the play, rows are partitioned by play for better compression.
    """

    def count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        partition_keys = PLAY if set(PLAY) <= set(keys) else keys

        def count_by_key(subset: DataFrame, oversized: bool) -> DataFrame:
            row_counts = (
                repartition_by_row_limit(subset, oversized, partition_keys)
                .groupBy(*subset.columns)
                .agg(count("*").alias("_copies"))
            )
            return row_counts.groupBy(*keys).agg(
                F.sum("_copies").alias("rows"), count("*").alias("versions")
            )

        return apply_by_group_size(
            df, partition_keys, PLAY_ROW_LIMIT, count_by_key
        ).agg(
            zeroifnull(F.sum("rows")).alias("row_count"),
            zeroifnull(F.sum("versions")).alias("distinct_rows"),
            count("*").alias("key_count"),
            count_if(col("rows") > 1).alias("repeated_keys"),
            count_if(col("versions") > 1).alias("conflicting_keys"),
        )

    return union_with_source_label(
        {
            name: count_duplicates(tables[name], keys)
            for name, keys in keys_by_table.items()
        },
        "table_name",
    )


def trajectory_gaps(tracking: DataFrame) -> DataFrame:
    """Find player trajectories with missing or duplicate frames, which make acceleration unreliable.

    Each block of 64 frames is pre-aggregated into a bitmask, so only about one row per trajectory is shuffled.
    """

    def summarise_gaps(readings: DataFrame, oversized: bool) -> DataFrame:
        blocks = (
            readings.filter(is_identified_player())
            .groupBy(*TRAJECTORY, shiftright("frame_id", 6).alias("block"))
            .agg(
                count("*").alias("rows"),
                F.min("frame_id").alias("first"),
                F.max("frame_id").alias("last"),
                bit_or(expr("shiftleft(1L, int(frame_id & 63))")).alias("seen"),
            )
        )
        gap_before_block = col("first") - col("lag_last") - 1
        distinct_frame_count = F.sum(bit_count("seen"))
        return (
            with_lag_columns(blocks, TRAJECTORY, ["block"], ["last"], oversized)
            .groupBy(*TRAJECTORY)
            .agg(
                F.min("first").alias("first_frame"),
                F.max("last").alias("last_frame"),
                (F.max("last") - F.min("first") + 1 - distinct_frame_count).alias(
                    "missing_frames"
                ),
                F.max(
                    greatest(gap_before_block, _longest_inner_gap(col("seen")))
                ).alias("longest_gap"),
                (F.sum("rows") - distinct_frame_count).alias("surplus_rows"),
            )
        )

    return apply_by_play_size(tracking, summarise_gaps).filter(
        "missing_frames > 0 OR surplus_rows > 0"
    )


def pass_attrition(tables: RawTables) -> DataFrame:
    """Label each pass attempt with the first step that excludes it from `expected_completion`, or `kept`."""
    attempts = filter_pass_attempts(tables.plays).select(
        *PLAY, "personnel_offense", lit(True).alias("attempted")
    )
    roster = build_roster(tables.players).select(
        "nfl_id", "position", lit(True).alias("rostered")
    )
    in_lineup = col("ball_seen") & col("rostered")
    attack_direction = attack_direction_from_quarterback(
        col("position"), col("snap_direction")
    )
    player_counts = (
        build_wide_snapshots(tables.tracking, attempts, ATTEMPT_PHASES, motion=False)
        .join(roster, "nfl_id", "left")
        .groupBy(*PLAY)
        .agg(
            count("*").alias("with_phases"),
            count_if("ball_seen").alias("with_ball"),
            count_if(in_lineup).alias("lined_up"),
            count_if(in_lineup & attack_direction.isNotNull()).alias("quarterbacks"),
        )
    )
    pass_keys = tables.plays.filter(is_pass_attempt()).select(*PLAY).distinct()
    games = tables.games.select("game_id", lit(True).alias("listed"))
    diagnostics = (
        pass_keys.join(games, "game_id", "left")
        .groupBy(*PLAY)
        .agg(count("listed").alias("games"))
    )
    tracked_plays = (
        tables.tracking.select(*PLAY).distinct().withColumn("tracked", lit(True))
    )
    for lookup in (
        attempts,
        tracked_plays,
        player_counts,
        play_epa(tables.play_by_play),
    ):
        diagnostics = diagnostics.join(lookup, PLAY, "left")

    enhanced_checks = {
        "filtered": col("attempted"),
        "no_game": col("games") > 0,
        "no_tracking": col("tracked"),
        "missing_phase": col("with_phases") > 0,
        "no_ball": col("with_ball") > 0,
        "unknown_players": col("lined_up") > 0,
        "no_quarterback": col("quarterbacks") > 0,
    }
    model_checks = {
        "non_conventional": personnel_type(col("personnel_offense")) == "conventional",
        "no_epa": col("play_epa").isNotNull(),
    }
    enhanced_drop_reason = _first_failed_check(enhanced_checks)
    return diagnostics.select(
        *PLAY,
        coalesce(
            enhanced_drop_reason, _first_failed_check(model_checks), lit("kept")
        ).alias("outcome"),
        when(enhanced_drop_reason.isNull(), col("lined_up") * col("games"))
        .otherwise(0)
        .alias("player_rows"),
    )


def pass_dataset_comparison(enhanced: DataFrame, base: DataFrame) -> DataFrame:
    """Compare player counts, direction of attack and air time for each play in either pass dataset."""

    def aggregate_by_play(passes: DataFrame, prefix: str) -> DataFrame:
        return passes.groupBy(*PLAY).agg(
            collect_list("nfl_id").alias(f"{prefix}_ids"),
            F.max("play_direction_multiplier").alias(f"{prefix}_direction"),
            F.max("pass_air_time").alias(f"{prefix}_air_time"),
        )

    player_ids = {
        "enhanced": "enhanced_ids",
        "base": "base_ids",
        "shared": array_intersect("enhanced_ids", "base_ids"),
    }
    joined = aggregate_by_play(enhanced, "enhanced").join(
        aggregate_by_play(base, "base"), PLAY, "full"
    )
    return joined.select(
        *PLAY,
        *[
            zeroifnull(array_size(ids)).cast("bigint").alias(f"{name}_players")
            for name, ids in player_ids.items()
        ],
        "enhanced_direction",
        "base_direction",
        (col("enhanced_direction") == col("base_direction")).alias("same_direction"),
        "enhanced_air_time",
        "base_air_time",
    )


def _longest_inner_gap(mask: Column) -> Column:
    """Return the length of the longest run of zero bits between two set bits."""
    zero_runs = split(rtrim(F.bin(mask), lit("0")), "1+")
    return length(array_max(zero_runs))


def _first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that is false or null, or null if all pass."""
    return coalesce(
        *[when(~is_true(condition), name) for name, condition in checks.items()]
    )
