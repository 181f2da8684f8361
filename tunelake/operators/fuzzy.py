"""An exact edit-distance join that avoids an all-pairs comparison within each key.

If two strings are at most k edits apart and one is split into k + 1 segments, then one segment appears unchanged in
the other at a nearby offset (Li et al., "Pass-Join", 2011). Only strings that share a segment are therefore compared.
A common segment such as "Symphony No." can produce a very large group. The strings are still at most k edits apart
once that segment is removed, so oversized groups are split again by applying the same rule to the remaining text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count_if,
    expr,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    substr,
    when,
    xxhash64,
)

from tunelake.functions.numbers import floor_div
from tunelake.operators.joins import lookup_join, tiled_join, union_all
from tunelake.storage.scratch import materialize

SPLIT_THRESHOLD = 32
# Each split multiplies a group's row count, so a group must be this many times larger to justify another split.
SPLIT_GROWTH_FACTOR = 3


def edit_distance_join(
    queries: DataFrame, targets: DataFrame, max_edits: int, crowd: int = SPLIT_THRESHOLD
) -> DataFrame:
    """Join ``(key, query)`` to ``(key, target)`` rows on key, keeping the distinct pairs within ``max_edits``.

    Returns ``key``, ``query``, ``target`` and ``edits``. An edit inserts, deletes or replaces one code point.
    """
    return (
        generate_candidate_pairs(queries, targets, max_edits, crowd)
        .withColumn("edits", levenshtein("query", "target", max_edits))
        .filter(col("edits") >= 0)
        .distinct()
    )


def generate_candidate_pairs(
    queries: DataFrame, targets: DataFrame, max_edits: int, crowd: int = SPLIT_THRESHOLD
) -> DataFrame:
    """Generate ``(key, query, target)`` candidates that include every pair within ``max_edits``.

    ``crowd`` is the initial split threshold: groups with more strings than this on both sides are split again.
    """
    tagged_dfs = (
        queries.select("key", "query", lit(False)),
        targets.select("key", "target", lit(True)),
    )
    texts = union_all(df.toDF("key", "text", "is_target") for df in tagged_dfs)
    pending = texts.withColumns({"group": xxhash64("key"), "rest": col("text")})
    final_groups = []
    while not final_groups or not pending.isEmpty():
        segmented = _split_by_segment(pending, max_edits)
        groups = materialize(
            lookup_join(
                segmented, _two_sided_groups(segmented, max_edits, crowd), ["group"]
            )
        )
        final_groups.append(groups.filter("NOT is_crowded"))
        pending = groups.filter("is_crowded").drop("is_crowded").distinct()
        crowd = crowd * SPLIT_GROWTH_FACTOR

    grouped_texts = union_all(final_groups)
    return tiled_join(
        grouped_texts.filter("NOT is_target").select(
            "key", "group", col("text").alias("query")
        ),
        grouped_texts.filter("is_target").select(
            "key", "group", col("text").alias("target")
        ),
        ["key", "group"],
    ).drop("group")


def _placements_array(placements: list[tuple[int, int, int]]) -> Column:
    return expr(f"array({', '.join(map(str, placements))})")


def _split_by_segment(texts: DataFrame, max_edits: int) -> DataFrame:
    """Assign each target to one group per segment of its ``rest``, and each query to every group it could match."""
    num_segments = max_edits + 1
    target_placements = [(0, segment, 0) for segment in range(num_segments)]
    # At least one unchanged segment has no more edits on either side of it than there are segments on that side.
    query_placements = [
        (length_diff, segment, shift)
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    placements = when(col("is_target"), _placements_array(target_placements)).otherwise(
        _placements_array(query_placements)
    )

    target_length = length("rest") - col("longer")
    start, end = (
        floor_div((col("segment") + offset) * target_length, num_segments)
        + col("shift")
        for offset in (0, 1)
    )
    segment_text = substr("rest", start + 1, end - start)
    return texts.select(
        "*", inline(placements).alias("longer", "segment", "shift")
    ).select(
        "key",
        "text",
        "is_target",
        xxhash64("group", target_length, "segment", segment_text).alias("group"),
        concat(left("rest", start), substr("rest", end + 1)).alias("rest"),
    )


def _two_sided_groups(texts: DataFrame, max_edits: int, crowd: int) -> DataFrame:
    """Return the groups that contain both queries and targets, flagging those that need another split."""
    is_target = col("is_target")
    group_stats = texts.groupBy("group").agg(
        least(count_if(is_target), count_if(~is_target)).alias("smaller_side"),
        bool_or(is_target & (length("rest") > max_edits)).alias("is_divisible"),
    )
    needs_split = (col("smaller_side") > crowd) & col("is_divisible")
    return group_stats.filter(col("smaller_side") > 0).select(
        "group", needs_split.alias("is_crowded")
    )
