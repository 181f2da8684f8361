"""Tests for model accuracy on held-out data, temporal data leakage, and handling of edge cases and small inputs."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from tests.support.compare import to_sorted_rows
from tests.support.exports import (
    NEW_YEAR_MS,
    make_event_df,
    events,
    make_df,
    make_table_df,
    write_export,
)
from tunelake.functions.events import SONG_COLUMNS, has_valid_time_and_fields
from tunelake.functions.time import DAY_MS, HOUR_MS, MINUTE_MS, midnight_ms
from tunelake.layers.catalog import song_dimension
from tunelake.models.anomalies import session_anomaly_scores
from tunelake.models.churn import (
    churn_prediction,
    build_listener_snapshots,
    score_churn,
)
from tunelake.models.forecast import forecast_week, listen_volume_forecast
from tunelake.models.recommendations import (
    NUM_FACTORS,
    Factors,
    recommend_from_factors,
    recommend_songs,
    song_recommendations,
)
from tunelake.models.release_years import estimate_years, release_year_estimate
from tunelake.models.segments import listener_segments, segment_listeners
from tunelake.schemas import AUTHS, LISTENS
from tunelake.sources.export import read_listens

CUTOFF = date(2025, 3, 10)
CUTOFF_MS = midnight_ms(CUTOFF)


@pytest.fixture(scope="module")
def large_sample(data_root):
    return str(data_root / "sf0.1")


def songs_by_user(listens_df):
    songs = defaultdict(set)
    for user, *song in (
        listens_df.where(has_valid_time_and_fields("user_id", *SONG_COLUMNS))
        .select("user_id", *SONG_COLUMNS)
        .distinct()
        .collect()
    ):
        songs[user].add(tuple(song))
    return songs


def validate_recommendations(recommendations_df, history):
    """Assert that recommendations are complete, ranked by score and exclude played songs, then return them by user."""
    all_songs = set().union(*history.values())
    recs_by_user = defaultdict(list)
    for row in sorted(recommendations_df.collect()):
        recs_by_user[row.user_id].append(row)
    assert recs_by_user.keys() <= history.keys()
    for user, songs in history.items():
        rows, scores = recs_by_user[user], [row.score for row in recs_by_user[user]]
        assert [row.position for row in rows] == list(
            range(1, min(10, len(all_songs) - len(songs)) + 1)
        )
        assert len({(row.artist, row.song) for row in rows} & all_songs - songs) == len(
            rows
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
    return {
        user: {(row.artist, row.song) for row in rows}
        for user, rows in recs_by_user.items()
    }


def test_recommendations_outperform_popularity_baseline(spark, large_sample):
    listens_df = read_listens(spark, large_sample)
    is_before_cutoff = col("ts") < CUTOFF_MS
    history = songs_by_user(listens_df.where(is_before_cutoff))
    holdout = songs_by_user(listens_df.where(~is_before_cutoff))
    listener_counts = Counter(song for songs in history.values() for song in songs)
    ranked_songs = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )
    baseline = {
        user: set(
            islice((song for song in ranked_songs if song not in history[user]), 10)
        )
        for user in history
    }

    def count_hits(recs_by_user):
        return sum(len(songs & holdout[user]) for user, songs in recs_by_user.items())

    assert count_hits(
        validate_recommendations(song_recommendations(spark, large_sample), history)
    ) >= 1.25 * count_hits(baseline)


def test_recommends_remaining_songs_when_user_has_played_most_of_catalog(slicing_spark):
    rng = random.Random(0)
    history = {"all": range(600), "most": range(597), "many": range(585)}
    history |= {str(user): rng.sample(range(500), 40) for user in range(30)}
    plays = [(user, str(song), 0) for user, songs in history.items() for song in songs]
    plays += [(None, "guest's", 0), ("0", None, 0), ("1", "untimed", None)]
    records = [
        {"user_id": user, "artist": "Ona", "song": song, "ts": ts}
        for user, song, ts in plays
    ]
    listens_df = make_event_df(slicing_spark, LISTENS, records)
    recs_by_user = validate_recommendations(
        recommend_songs(listens_df), songs_by_user(listens_df)
    )
    assert [len(recs_by_user[user]) for user in ("all", "most", "many")] == [0, 3, 10]


def test_top_k_is_exact_when_best_items_do_not_rank_highest_on_any_factor(spark):
    rng = np.random.default_rng(0)
    single_factor_items = np.eye(NUM_FACTORS).repeat(150, axis=0) * rng.integers(
        20, 32, (1500, 1)
    )
    item_factors = (
        np.vstack([single_factor_items, rng.integers(5, 16, (300, NUM_FACTORS))])
        * (np.arange(NUM_FACTORS) < 9)
        / 32
    )
    user_factors = (
        np.vstack(
            [
                rng.integers(0, 8, (20, NUM_FACTORS)),
                np.eye(NUM_FACTORS),
                np.zeros(NUM_FACTORS),
            ]
        )
        / 8
    )
    interactions = {
        (user, int(item))
        for user in range(len(user_factors))
        for item in [*rng.integers(1, 1801, 200), 1, 3]
    }
    factors = Factors(
        make_df(
            spark, enumerate(user_factors.tolist()), user="int", likes="array<double>"
        ),
        make_df(
            spark,
            enumerate(item_factors.tolist(), 1),
            item="int",
            appeals="array<double>",
        ),
    )
    expected = []
    for user, scores in enumerate(user_factors @ item_factors.T):
        candidates = sorted(
            (-score, item)
            for item, score in enumerate(scores, 1)
            if (user, item) not in interactions
        )
        expected += [
            (user, position, item)
            for position, (_, item) in enumerate(candidates[:10], 1)
        ]
    actual_df = recommend_from_factors(
        factors, make_df(spark, interactions, user="int", item="int"), 10
    )
    assert sorted(actual_df.select("user", "position", "item").collect()) == expected


def test_churn_features_use_full_history(spark):
    listens_df = make_event_df(
        spark, LISTENS, [{"user_id": "7", "ts": day * DAY_MS} for day in (100, 999)]
    )
    assert build_listener_snapshots(listens_df, [1000]).first().features[
        1
    ] == pytest.approx(math.log(900))


def area_under_curve(scores, labels):
    pairwise_diffs = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def test_churn_scores_outperform_idle_days_baseline_without_leakage(
    spark, large_sample
):
    scores_pdf = (
        churn_prediction(spark, large_sample)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    assert (
        area_under_curve(scores_pdf.score, scores_pdf.churned)
        > area_under_curve(scores_pdf.idle_days, scores_pdf.churned) + 0.03
    )

    pre_cutoff_scores_df = score_churn(
        read_listens(spark, large_sample).where(col("ts") < CUTOFF_MS), CUTOFF
    )
    assert (
        dict(pre_cutoff_scores_df.select("user_id", "score").collect())
        == scores_pdf.score.to_dict()
    )


def test_churn_handles_window_boundaries_and_insufficient_training_history(spark):
    offsets_by_user = {
        "stays": [-1, 14 * DAY_MS - 1],
        "leaves": [-2 * DAY_MS, 14 * DAY_MS],
        "edge": [-28 * DAY_MS, 0],
        "gone": [-28 * DAY_MS - 1],
        "new": [0],
        None: [-1],
    }
    listens = [
        {"user_id": user, "ts": CUTOFF_MS + ms}
        for user, offsets in offsets_by_user.items()
        for ms in offsets
    ]
    scored_rows = to_sorted_rows(
        score_churn(
            make_event_df(spark, LISTENS, [*listens, {"user_id": "untimed"}]), CUTOFF
        )
    )
    assert [row[:3] for row in scored_rows] == [
        ("edge", 28, False),
        ("leaves", 2, True),
        ("stays", 1, False),
    ]
    assert all(0 < row[3] < 1 for row in scored_rows)


def test_kmeans_segmentation_converges(spark, data_root, awkward_dir):
    for data_dir in (str(data_root / "sf0.01"), awkward_dir):
        users_pdf = listener_segments(spark, data_dir).toPandas()
        features = np.c_[
            np.log1p(users_pdf[["plays", "active_days"]]),
            users_pdf.artists / users_pdf.plays,
            users_pdf.paid_share,
        ]
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        assert set(users_pdf.segment) == set(range(5))
        centroids = np.array(
            [
                features[users_pdf.segment == segment].mean(axis=0)
                for segment in range(5)
            ]
        )
        assert (
            np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1)
            == users_pdf.segment
        ).mean() >= 0.98


def test_listeners_with_identical_features_share_a_segment(spark):
    listens_df = make_event_df(
        spark, LISTENS, [{"user_id": user, "ts": 0} for user in "abccdd"]
    )
    segments = dict(
        segment_listeners(listens_df).select("user_id", "segment").collect()
    )
    assert segments["a"] == segments["b"] != segments["c"] == segments["d"]


def test_release_year_estimates_outperform_mean_baseline(spark, large_sample):
    songs_pdf = release_year_estimate(spark, large_sample).toPandas()
    labeled_pdf = songs_pdf.dropna(subset="known_year")
    test_pdf = labeled_pdf[labeled_pdf.held_out]
    mean_year = labeled_pdf[~labeled_pdf.held_out].known_year.mean()
    assert songs_pdf.estimated_year.between(1900, 2025).all()
    assert (test_pdf.estimated_year - test_pdf.known_year).abs().mean() <= 0.7 * (
        test_pdf.known_year - mean_year
    ).abs().mean()


@pytest.mark.parametrize(
    ("year", "estimate"), [("1990", pytest.approx(1990)), ("0", None)]
)
def test_release_year_training_excludes_held_out_songs(spark, year, estimate):
    catalog = [
        {"song_id": "b", "year": year, "loudness": "1e308"},
        {"song_id": "c", "year": year, "loudness": "-1e308"},
        {"song_id": "a", "year": "1950", "tempo": "n/a"},
        {"song_id": "a", "year": "2026"},
        {"song_id": None, "year": "1960"},
    ]
    songs_df = make_table_df(
        spark,
        "song_catalog",
        [{**row, "title": "Rain", "artist_name": "Ona"} for row in catalog],
    )
    estimates = to_sorted_rows(estimate_years(song_dimension(songs_df)))
    assert estimates[0][:3] == ("a", 1950, True)
    assert [row[3] for row in estimates] == [estimate] * 3


def test_forecast_outperforms_last_week_baseline(spark, large_sample):
    forecast_pdf = listen_volume_forecast(spark, large_sample).toPandas()
    assert (forecast_pdf.forecast - forecast_pdf.actual).abs().mean() < 0.8 * (
        forecast_pdf.last_week - forecast_pdf.actual
    ).abs().mean()


def test_forecast_captures_seasonality_and_ignores_spikes_and_future_data(spark):
    evening_timestamps = [
        NEW_YEAR_MS + day * DAY_MS + 20 * HOUR_MS for day in range(21)
    ] * 4
    noise_timestamps = (
        [NEW_YEAR_MS + 15 * DAY_MS] * 500
        + [NEW_YEAR_MS + 21 * DAY_MS] * 9
        + [NEW_YEAR_MS - 1, None]
    )
    listens_df = make_event_df(
        spark, LISTENS, [{"ts": ts} for ts in evening_timestamps + noise_timestamps]
    )
    forecast_rows = (
        forecast_week(listens_df, date(2025, 1, 1), date(2025, 1, 22))
        .orderBy("hour_start")
        .collect()
    )
    assert [row.forecast for row in forecast_rows] == pytest.approx(
        [4 * (hour % 24 == 20) for hour in range(168)]
    )
    assert (
        forecast_rows[0].actual,
        forecast_rows[20].last_week,
        forecast_rows[24].last_week,
    ) == (9, 4, 500)


def test_bots_get_the_highest_anomaly_scores(spark, tmp_path):
    def make_session(user, count, interval_ms, **values):
        return [
            {
                "user_id": user,
                "session_id": "1",
                "ts": NEW_YEAR_MS + n * interval_ms,
                **values,
            }
            for n in range(count)
        ]

    rng = random.Random(0)
    song_fields = {"artist": "Ona", "duration": 4 * MINUTE_MS}
    listens = [
        row
        for user in range(200)
        for row in make_session(
            str(user), rng.randint(1, 20), 4 * MINUTE_MS, **song_fields
        )
    ]
    listens = [{**row, "song": str(index)} for index, row in enumerate(listens)]
    listens += [
        *make_session("farm", 300, 1000, song="Rain", **song_fields),
        *make_session(None, 500, 1),
        {"user_id": "untimed"},
    ]
    failed_logins = make_session("guesser", 8, 5 * MINUTE_MS, success=False)
    tables = {LISTENS: events(LISTENS, listens), AUTHS: events(AUTHS, failed_logins)}

    scored_rows = (
        session_anomaly_scores(spark, write_export(tmp_path, **tables))
        .orderBy(desc("score"))
        .collect()
    )
    assert len(scored_rows) == 202
    assert [row.user_id for row in scored_rows[:2]] == ["farm", "guesser"]
    assert scored_rows[1].main_signal == "failed_logins"
    assert scored_rows[-1].score >= 0
