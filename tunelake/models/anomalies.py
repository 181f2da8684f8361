"""Anomaly scores for detecting bot or abusive sessions.

Each session is measured on signals where higher values are more suspicious. The model is each signal's empirical
distribution over all sessions. A session's score is the sum of its rarity scores: for each signal, -ln of the
fraction of sessions with a value at least as high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    get,
    greatest,
    lit,
    log,
    log2,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tunelake.functions.events import (
    SESSION_COLUMNS,
    SONG_COLUMNS,
    known,
    play_ms,
    has_valid_time_and_fields,
)
from tunelake.functions.numbers import total
from tunelake.functions.time import MINUTE_MS
from tunelake.jobs import job
from tunelake.sources.export import read_events
from tunelake.storage.scratch import materialize

SIGNALS = (
    "events",
    "events_per_minute",
    "failed_logins",
    "errors",
    "places",
    "plays_per_song",
    "playback_speed",
)


def compute_session_signals(events: DataFrame) -> DataFrame:
    """Compute the `SIGNALS` per session. ``playback_speed`` is the ratio of started song duration to elapsed time."""
    song_hash = when(known(*SONG_COLUMNS), xxhash64(*SONG_COLUMNS))
    location_hash = when(known("city", "state"), xxhash64("city", "state"))
    # Pad by the length of one song to avoid inflated rates for very short sessions.
    duration_ms = F.max("ts") - F.min("ts") + 4 * MINUTE_MS
    return (
        events.filter(has_valid_time_and_fields(*SESSION_COLUMNS))
        .groupBy(*SESSION_COLUMNS)
        .agg(
            count("*").alias("events"),
            (count("*") * MINUTE_MS / duration_ms).alias("events_per_minute"),
            count_if(~col("success")).alias("failed_logins"),
            count_if(known("page") & (col("status") >= 400)).alias("errors"),
            count_distinct(location_hash).alias("places"),
            zeroifnull(try_divide(count(song_hash), count_distinct(song_hash))).alias(
                "plays_per_song"
            ),
            (total(play_ms()) / duration_ms).alias("playback_speed"),
        )
    )


def _log_bucket(signal: str) -> Column:
    """Bucket a signal on a log scale with eight buckets per doubling, giving at most about 500 buckets."""
    return floor(8 * log2(1 + col(signal))).cast("int")


def fit_rarity_scores(sessions: DataFrame) -> dict[str, dict[int, float]]:
    """For each signal and bucket, compute -ln of the fraction of sessions in that bucket or a higher one."""
    bucketed = sessions.select(
        *(_log_bucket(signal).alias(signal) for signal in SIGNALS)
    )
    histogram = (
        bucketed.unpivot([], None, "signal", "level").groupBy("signal", "level").count()
    )
    signal_window = Window.partitionBy("signal")
    rarity = log(
        F.sum("count").over(signal_window)
        / F.sum("count").over(signal_window.orderBy(desc("level")))
    )
    rarity_rows = histogram.select("signal", "level", rarity).collect()
    return {
        name: {
            bucket: value
            for row_signal, bucket, value in rarity_rows
            if row_signal == name
        }
        for name in SIGNALS
    }


def score_sessions(events: DataFrame) -> DataFrame:
    """Return each session's signals, its anomaly ``score`` and the top contributor as ``main_signal``."""
    sessions = materialize(compute_session_signals(events))
    rarities = {
        signal: get(
            lit(
                [
                    lookup.get(bucket, 0.0)
                    for bucket in range(max(lookup, default=0) + 1)
                ]
            ),
            _log_bucket(signal),
        )
        for signal, lookup in fit_rarity_scores(sessions).items()
    }
    contributions = (
        struct(rarity.alias("rarity"), lit(name).alias("name"))
        for name, rarity in rarities.items()
    )
    return sessions.withColumns(
        {
            "score": sum(rarities.values()),
            "main_signal": greatest(*contributions)["name"],
        }
    )


@job
def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline of normal session behavior and score each session for signs of bots or abuse."""
    return score_sessions(read_events(spark, data_dir))
