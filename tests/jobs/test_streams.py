"""Test that streaming jobs match their batch results regardless of arrival order or restarts."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from tabfit.errors import SchemaError
from tabfit.operators import partitioning
from tabfit.plans import streams
from tabfit.sources.trips import NUMERICS
from tabfit.streaming import feeds
from tests import brute_force as brute
from tests import odd_tables
from tests.compare import assert_same
from tests.jobs.test_readings import fit_summary, usable


def read_scored_messages(data_dir):
    feed = brute.read(data_dir, "trip_feed").drop_duplicates("message_id")
    predicted = brute.predict_ridge_costs(brute.labelled(data_dir), feed)
    return feed.assign(predicted_cost=predicted, day=feed["interviewed_at"].dt.date)


def read_latest_messages(data_dir):
    return (
        read_scored_messages(data_dir)
        .sort_values(["sent_at", "message_id"])
        .drop_duplicates("id", keep="last")
    )


def scores(data_dir):
    return read_scored_messages(data_dir)[["message_id", "id", "predicted_cost"]]


def current_predictions(data_dir):
    return read_latest_messages(data_dir)[
        ["id", "message_id", "sent_at", "predicted_cost"]
    ]


def daily_fits(data_dir):
    df = usable(data_dir)
    fits = [
        {"day": day, **fit_summary(group)}
        for day, group in df.groupby(df["observed_at"].dt.date)
    ]
    return pd.DataFrame(fits).drop(columns=["f_stat", "f_pvalue"])


def daily_drift(data_dir):
    train = brute.read(data_dir, "trips_train")[list(NUMERICS)]
    profile = train.fillna(train.median()).agg(["mean", "std"]).T.add_prefix("train_")
    values = (
        read_scored_messages(data_dir)
        .melt("day", list(NUMERICS), "feature")
        .groupby(["day", "feature"])["value"]
    )
    daily_stats = values.agg(
        n_messages="size",
        null_rate=lambda group: group.isna().mean(),
        mean="mean",
        std="std",
    )
    daily_stats = daily_stats.reset_index().join(profile, on="feature")
    return daily_stats.assign(
        shift=(daily_stats["mean"] - daily_stats["train_mean"])
        / daily_stats["train_std"]
    )


def daily_errors(data_dir):
    daily_metrics = []
    for day, group in read_scored_messages(data_dir).groupby("day"):
        labelled = group.dropna(subset="total_cost")
        counts = {"day": day, "n_messages": len(group), "n_labelled": len(labelled)}
        daily_metrics.append(
            counts | brute.scores(labelled["total_cost"], labelled["predicted_cost"])
        )
    return daily_metrics


def refitted(data_dir):
    trips = brute.labelled(data_dir)
    df = pd.concat([trips, read_latest_messages(data_dir).dropna(subset="total_cost")])
    encoder = brute.Terms(trips)
    b = brute.ridge(encoder.matrix(df), brute.to_log(df["total_cost"]), 10)
    return {"term": encoder.names, "coefficient": b, "n_rows": len(df)}


PARAMETRIZE_STREAM_JOBS = pytest.mark.parametrize(
    ("job", "expected", "key"),
    [
        pytest.param(job, expected, key, id=job.__name__)
        for job, expected, key in [
            (streams.stream_score_trips, scores, ["message_id"]),
            (streams.stream_upsert_predictions, current_predictions, ["id"]),
            (streams.stream_daily_regression, daily_fits, ["day"]),
            (streams.stream_drift_monitor, daily_drift, ["day", "feature"]),
            (streams.stream_error_monitor, daily_errors, ["day"]),
            (streams.stream_refit_ridge, refitted, ["term"]),
        ]
    ],
)


@PARAMETRIZE_STREAM_JOBS
def test_stream_matches_batch_result(spark, data_dir, job, expected, key):
    assert_same(job(spark, data_dir), expected(data_dir), key)


@PARAMETRIZE_STREAM_JOBS
def test_stream_recovers_from_restarts_and_replays(
    spark, odd_dir, tmp_path, out, monkeypatch, job, expected, key
):
    def write_input_files(*parts):
        for name, table in {
            "trip_feed": odd_tables.make_feed(),
            "observations": odd_tables.observations(),
        }.items():
            row_indices = np.array_split(
                np.random.default_rng(0).permutation(len(table)), 4
            )
            for part in parts:
                odd_tables.add_file(tmp_path, name, table.take(row_indices[part]), part)

    auckland_session = spark.newSession()
    auckland_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    input_dir = odd_tables.write_tables(
        tmp_path, trips_train=odd_tables.make_train_trips()
    )
    monkeypatch.setattr(feeds, "BATCH_BYTES_PER_CORE", 1)
    write_input_files(0, 1)
    job(auckland_session, input_dir, out)

    # Simulate a crash after the second micro-batch wrote its output but before Spark committed it.
    for commit_file in (Path(out) / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()
    # Parameters fitted on the first run must stay fixed even if the training data changes.
    odd_tables.write_tables(tmp_path, trips_train=odd_tables.make_train_trips(40))
    write_input_files(2, 3)
    assert_same(job(auckland_session, input_dir, out), expected(odd_dir), key)
    assert_same(job(auckland_session, input_dir, out), expected(odd_dir), key)


def test_refit_recovers_from_failure_between_writes(spark, odd_dir, out, monkeypatch):
    def fail_on_second_batch(self, moments, batch_id):
        if batch_id == 1:
            raise RuntimeError("stopped")
        original_store_sums(self, moments, batch_id)

    original_store_sums = streams.RunningFit._store_sums
    monkeypatch.setattr(feeds, "BATCH_BYTES_PER_CORE", 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(streams.RunningFit, "_store_sums", fail_on_second_batch)
        streams.stream_refit_ridge(spark, odd_dir, out)
    assert_same(
        streams.stream_refit_ridge(spark, odd_dir, out), refitted(odd_dir), ["term"]
    )


def test_rejects_feed_with_missing_feature_column(spark, tmp_path):
    input_dir = odd_tables.write_tables(
        tmp_path, trip_feed=odd_tables.make_feed().drop_columns("purpose")
    )
    with pytest.raises(SchemaError, match="trip_feed lacks the columns: purpose"):
        streams.stream_score_trips(spark, input_dir)


def test_stream_stores_state_on_disk_without_changing_session_conf(spark, odd_dir, out):
    original_conf = spark.conf.getAll
    streams.stream_drift_monitor(spark, odd_dir, out)
    assert (
        list(Path(out).glob("checkpoint/state/0/*/*.changelog"))
        and spark.conf.getAll == original_conf
    )


def test_stream_supports_salted_join_with_large_lookup(
    spark, odd_dir, out, monkeypatch
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 0)
    stream = feeds.read_stream(
        spark, odd_dir, "trip_feed", "message_id bigint, id string", ["id"]
    )
    joined = partitioning.join_lookup(
        stream,
        spark.createDataFrame([("fed_0", 1)], "id string, hot int"),
        "id",
        "left",
    )
    rows = feeds.append_to_table(joined, f"{out}/rows", f"{out}/checkpoint").collect()
    assert len(rows) == len(odd_tables.make_feed()) and all(
        (row.id == "fed_0") == (row.hot == 1) for row in rows
    )
