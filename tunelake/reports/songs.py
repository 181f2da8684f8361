"""Song playback reports: skip rates and next-song transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    least,
    struct,
    try_divide,
    when,
)

from tunelake.functions.events import (
    SESSION_COLUMNS,
    SONG_COLUMNS,
    play_ms,
    has_valid_time_and_fields,
)
from tunelake.functions.numbers import total
from tunelake.jobs import job
from tunelake.operators.joins import asof_join
from tunelake.operators.ranking import top_per_group
from tunelake.operators.timeline import Timeline
from tunelake.schemas import EVENT_ORDER, PAGE_VIEWS
from tunelake.sources.export import read_listens, read_table
from tunelake.storage.scratch import materialize


def successors(listens: DataFrame, size: int = 3) -> DataFrame:
    """Return each song's ``size`` most frequent next songs within a session, excluding repeats of the same song."""
    timeline = Timeline.of(
        listens.filter(has_valid_time_and_fields(*SESSION_COLUMNS, *SONG_COLUMNS)),
        SESSION_COLUMNS,
        EVENT_ORDER,
    )
    transitions = timeline.previous("before", *SONG_COLUMNS).rows.filter(
        col("before") != struct(*SONG_COLUMNS)
    )
    pairs = transitions.select("before.*", *SONG_COLUMNS).toDF(
        *SONG_COLUMNS, "next_artist", "next_song"
    )
    pair_counts = materialize(
        pairs.groupBy(pairs.columns).agg(count("*").alias("transitions"))
    )
    outgoing_totals = pair_counts.groupBy(*SONG_COLUMNS).agg(
        F.sum("transitions").alias("leaving")
    )
    share = (col("transitions") / col("leaving")).alias("share")
    return (
        top_per_group(
            pair_counts,
            SONG_COLUMNS,
            [desc("transitions"), "next_artist", "next_song"],
            size,
        )
        .join(outgoing_totals, list(SONG_COLUMNS))
        .select(
            *SONG_COLUMNS, "position", "next_artist", "next_song", "transitions", share
        )
    )


@job
def next_song_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three songs most often played immediately after each song."""
    return successors(read_listens(spark, data_dir))


def skip_rates(listens: DataFrame, page_views: DataFrame) -> DataFrame:
    """Compute skip rates per song. A listen is a skip if the session's next page view precedes the song's midpoint."""
    valid_listens = listens.filter(
        has_valid_time_and_fields(*SESSION_COLUMNS, *SONG_COLUMNS)
        & play_ms().isNotNull()
    )
    listens_with_next_view = asof_join(
        valid_listens.select(*SESSION_COLUMNS, *EVENT_ORDER, *SONG_COLUMNS, "duration"),
        page_views.filter(has_valid_time_and_fields(*SESSION_COLUMNS)),
        SESSION_COLUMNS,
        EVENT_ORDER,
        forward=True,
        strict=True,
    )
    listened_ms = when(
        isnotnull("match"), least(col("match.ts") - col("ts"), "duration")
    )
    song_stats = listens_with_next_view.groupBy(*SONG_COLUMNS).agg(
        count("*").alias("plays"),
        count(listened_ms).alias("ended"),
        count_if(2 * listened_ms < col("duration")).alias("skips"),
        total(listened_ms).alias("heard_ms"),
    )
    return song_stats.withColumn("skip_rate", try_divide("skips", "ended"))


@job
def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each song is skipped before its midpoint."""
    return skip_rates(
        read_listens(spark, data_dir), read_table(spark, data_dir, PAGE_VIEWS)
    )
