"""Tests that streams with window finalisation or key expiry produce correct results with bounded state."""

import os
from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tabfit.plans import streams
from tabfit.streaming import feeds
from tabfit.streaming.standing import build_changelog
from tabfit.streaming.windows import WindowAggregator, TumblingWindows
from tests import brute_force as brute
from tests import odd_tables
from tests.compare import assert_same
from tests.jobs.test_readings import fit_summary, usable
from tests.jobs.test_streams import read_latest_messages, read_scored_messages, scores

HOUR = 60 * odd_tables.MINUTE
SCHEMA = "key string, happened timestamp, sent timestamp"


def write_stream_files(data_dir, table_name, batches, first=0):
    """Write one file per batch, with increasing modification times so the stream reads them in order."""
    for part, batch in enumerate(batches, first):
        odd_tables.add_file(data_dir, table_name, batch, part)
        os.utime(
            Path(data_dir) / f"{table_name}.parquet" / f"part-{part}.parquet",
            (part + 1, part + 1),
        )


def make_events(*rows):
    """Build an events table from (key, event time, send time) tuples, with times given as hour offsets."""
    keys, *hours = zip(*rows)
    times = [
        [
            hour if hour is None else odd_tables.START + int(hour * HOUR)
            for hour in column
        ]
        for column in hours
    ]
    return pa.table(
        [keys, *(pa.array(column, odd_tables.TIMESTAMP) for column in times)],
        ["key", "happened", "sent"],
    )


@pytest.fixture
def narrow(spark):
    """Create a session with two state partitions and a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture
def in_order(tmp_path):
    """Write the generated tables, with the feed split into three files ordered by send time."""
    feed = odd_tables.make_feed().sort_by("sent_at")
    write_stream_files(
        tmp_path, "trip_feed", map(feed.take, np.array_split(range(len(feed)), 3))
    )
    return odd_tables.write_tables(tmp_path, trips_train=odd_tables.make_train_trips())


def expected_calibrations(data_dir):
    feed, (encoder, x, cost) = read_scored_messages(data_dir), brute.build_cost_design(
        brute.labelled(data_dir)
    )
    feed["z"] = encoder.matrix(feed) @ brute.ridge(x, brute.to_log(cost), 10)
    for start, window_rows in feed.groupby(feed["interviewed_at"].dt.floor("6h")):
        deadline = start + timedelta(hours=30)
        on_time = window_rows[window_rows["sent_at"] < deadline]
        labelled = on_time.dropna(subset="total_cost")
        can_fit = len(labelled) >= 3 and labelled["z"].std(ddof=0) >= 1e-6
        slope, intercept = (
            np.polyfit(labelled["z"], brute.to_log(labelled["total_cost"]), 1)
            if can_fit
            else (None, None)
        )
        counts = {
            "n_on_time": len(on_time),
            "n_late": len(window_rows) - len(on_time),
            "n_labelled": len(labelled),
        }
        metrics = {
            "mean_predicted": on_time["predicted_cost"].mean(),
            "intercept": intercept,
            "slope": slope,
        }
        if deadline <= feed["sent_at"].max():
            yield {"window_start": start, **counts, **metrics}


def test_closed_windows_match_batch_result(spark, data_dir):
    assert_same(
        streams.stream_closed_windows(spark, data_dir),
        list(expected_calibrations(data_dir)),
        ["window_start"],
        1e-6,
    )


def test_closed_windows_are_consistent_across_micro_batches_and_replay(
    narrow, odd_dir, in_order, out
):
    streams.stream_closed_windows(narrow, in_order, out, files_per_batch=1)
    commits_dir = Path(out) / "checkpoint" / "commits"
    for commit_file in list(
        commits_dir.glob(f"*{max(path.name for path in commits_dir.glob('[0-9]'))}*")
    ):
        commit_file.unlink()
    result = streams.stream_closed_windows(narrow, in_order, out, files_per_batch=1)
    assert_same(result, list(expected_calibrations(odd_dir)), ["window_start"], 1e-6)


def test_window_is_emitted_on_state_eviction_and_late_events_are_retained(
    narrow, tmp_path, out
):
    def run_stream(*batches):
        write_stream_files(
            tmp_path,
            "events",
            batches,
            first=len(list(tmp_path.glob("events.parquet/*"))),
        )
        stream = feeds.read_stream(
            narrow, str(tmp_path), "events", SCHEMA, [], files_per_batch=1
        )
        aggregator = WindowAggregator(out, stream, windows, {"last_key": "max(key)"})
        state_sizes = [
            operator.numRowsTotal for operator in aggregator.run()[-1].stateOperators
        ]
        return (
            [row[1:] for row in sorted(aggregator.read().collect())],
            sorted(state_sizes),
            aggregator.late.read(),
        )

    windows = TumblingWindows(
        "key", "happened", "sent", length=timedelta(hours=1), grace=timedelta(hours=2)
    )
    first_batch = make_events(
        ("a", 0, 0.5), ("a", 0, 0.5), ("b", 0.9, 2.9), ("c", 1, 1.5), ("ahead", 99, 2)
    )
    assert run_stream(first_batch)[:2] == ([], [3, 4])
    # Only a message with a null event time reaches the first deadline; the batch that closes the window still accepts `d`.
    next_batches = (
        make_events(("a", 0, 0.5), ("undated", None, 3)),
        make_events(("d", 0.2, 1)),
        make_events(("straggler", 0.3, 1)),
    )
    assert run_stream(*next_batches)[:2] == ([(3, 1, "d")], [2, 2])
    closed, state_sizes, late_df = run_stream(
        make_events(
            ("e", 0.1, 0.2),
            ("at deadline", 1, 4),
            ("at deadline", 1, 4),
            ("alone", 2, 50),
        )
    )
    assert (closed, state_sizes) == ([(3, 2, "d"), (1, 1, "c"), (0, 1, None)], [1, 1])
    assert sorted(row.key for row in late_df.collect()) == [
        "alone",
        "at deadline",
        "e",
        "straggler",
    ]


def test_closed_daily_regressions_match_batch_fits(spark, data_dir):
    readings = usable(data_dir)
    closed = readings[
        readings["observed_at"].dt.floor("D") + timedelta(2)
        <= readings["observed_at"].max()
    ]
    fits = pd.DataFrame(
        {"day": day, **fit_summary(group)}
        for day, group in closed.groupby(closed["observed_at"].dt.date)
    )
    expected = (
        fits.drop(columns=["f_stat", "f_pvalue"])
        .rename(columns={"n": "n_on_time"})
        .assign(n_late=0)
    )
    assert_same(streams.stream_closed_regressions(spark, data_dir), expected, ["day"])


def test_recent_ridge_matches_batch_fit_within_horizon(narrow, odd_dir, monkeypatch):
    monkeypatch.setattr(feeds, "BATCH_BYTES_PER_CORE", 1)
    trips = brute.labelled(odd_dir)
    latest = read_latest_messages(odd_dir)
    recent = latest[latest["sent_at"] > latest["sent_at"].max() - timedelta(2)].dropna(
        subset="total_cost"
    )
    rows = pd.concat([trips, recent])
    encoder = brute.Terms(trips)
    beta = brute.ridge(encoder.matrix(rows), brute.to_log(rows["total_cost"]), 10)
    expected = {"term": encoder.names, "coefficient": beta, "n_rows": len(rows)}
    assert_same(
        streams.stream_recent_ridge(narrow, odd_dir, horizon_days=2), expected, ["term"]
    )
    assert 0 < len(recent) < latest["total_cost"].count()


def test_scoring_with_horizon_evicts_old_ids_and_scores_each_message_once(
    narrow, odd_dir, in_order, out, monkeypatch
):
    monkeypatch.setattr(feeds, "BATCH_BYTES_PER_CORE", 1)
    assert_same(
        streams.stream_score_trips(narrow, in_order, out, horizon_days=1),
        scores(odd_dir),
        ["message_id"],
    )
    sent_at = read_scored_messages(odd_dir)["sent_at"]
    assert (
        narrow.read.format("statestore").load(f"{out}/checkpoint").count()
        == (sent_at == sent_at.max()).sum()
    )


@pytest.mark.parametrize("horizon, batches", [(None, 50), (timedelta(hours=3), 12)])
def test_batch_accesses_state_only_for_its_keys_regardless_of_history(
    narrow, tmp_path, out, horizon, batches
):
    def make_batch(hour):
        """Build a batch with 200 new keys and an update to the first key of the stream."""
        return make_events(
            *((f"key{200 * hour + i:06d}", hour, hour) for i in range(200)),
            ("key000000", hour, hour),
        )

    def count_changes(changes_df, _):
        change_counts.append(dict(changes_df.groupBy("stands").count().collect()))

    change_counts = []
    write_stream_files(tmp_path, "events", map(make_batch, range(batches)))
    stream = feeds.read_stream(
        narrow, str(tmp_path), "events", SCHEMA, [], files_per_batch=1
    ).drop("happened")
    reports = feeds.run_batches(
        build_changelog(stream, "key", ["sent"], horizon), count_changes, out
    )
    states = [report.stateOperators[0] for report in reports]
    if horizon:
        assert (
            sum(counts.get(True, 0) - counts.get(False, 0) for counts in change_counts)
            == 3 * 200 + 1
        )
        assert max(state.numRowsTotal for state in states) == 4 * 2 + 1
    else:
        assert (
            change_counts == [{True: 200}] + [{True: 201, False: 1}] * 49
            and states[-1].numRowsTotal == 100
        )
        access_counts = {
            (state.customMetrics["rocksdbGetCount"], state.numRowsUpdated)
            for state in states[1:]
        }
        assert len(access_counts) == 1 and not any(
            state.customMetrics["rocksdbTotalBytesReadThroughIterator"]
            for state in states
        )


def test_keys_without_common_prefix_share_bounded_state_entries_and_expire(
    narrow, tmp_path, out
):
    def count_changes(changes_df, _):
        change_counts.append(dict(changes_df.groupBy("stands").count().collect()))

    change_counts = []
    write_stream_files(
        tmp_path,
        "events",
        [
            make_events(*((f"{hour}-{i}-key", hour, hour) for i in range(300)))
            for hour in (1, 9)
        ],
    )
    stream = feeds.read_stream(
        narrow, str(tmp_path), "events", SCHEMA, [], files_per_batch=1
    ).drop("happened")
    reports = feeds.run_batches(
        build_changelog(stream, "key", ["sent"], timedelta(hours=3), 4),
        count_changes,
        out,
    )
    assert change_counts == [{True: 300}, {True: 300}, {False: 300}]
    assert max(report.stateOperators[0].numRowsTotal for report in reports) == 4


@pytest.mark.parametrize(
    "horizon, renewed, fallen", [(None, 0, []), (timedelta(hours=3), 1, ["a", "b"])]
)
def test_redeliveries_update_state_only_to_renew_timeout(
    narrow, tmp_path, out, horizon, renewed, fallen
):
    changes = []
    first_batch = make_events(("a", 2, 2), ("b", 2, 2))
    write_stream_files(
        tmp_path,
        "events",
        [
            first_batch,
            make_events(("a", 2, 2), ("b", 1, 1)),
            make_events(("other", 9, 9)),
        ],
    )
    stream = feeds.read_stream(
        narrow, str(tmp_path), "events", SCHEMA, [], files_per_batch=1
    ).drop("happened")
    changelog = build_changelog(stream, "key", ["sent"], horizon)
    reports = feeds.run_batches(
        changelog, lambda batch_df, _: changes.extend(batch_df.collect()), out
    )
    assert [report.stateOperators[0].numRowsUpdated for report in reports[:3]] == [
        1,
        renewed,
        1,
    ]
    assert sorted(row.key for row in changes if row.stands) == ["a", "b", "other"]
    assert sorted(row.key for row in changes if not row.stands) == fallen
