"""Streaming jobs for the trip feed and the readings.

Each call processes the available data and returns the current result. Rerunning with the same
`output_dir` resumes from the checkpoint, so scheduling a job keeps its result up to date.

By default late messages are never dropped, and results do not depend on arrival order or batch boundaries, so state
grows with the number of messages. Jobs that close windows or use a retention horizon keep state bounded.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tabfit.frames import project, split_array
from tabfit.functions import aggregates
from tabfit.operators.models import LinearModel
from tabfit.operators.table_model import TableModel
from tabfit.plans.readings import FORMULA
from tabfit.plans.series_models import build_ridge_series_model
from tabfit.plans.settings import COST_RIDGE, LOG_COST
from tabfit.sources import observations
from tabfit.sources.outputs import OutputFolder
from tabfit.sources.trips import (
    COST,
    FEATURES,
    FEED_SCHEMA,
    ID,
    NUMERICS,
    ROLES,
    read_labelled,
    read_train,
)
from tabfit.streaming import daily, frozen
from tabfit.streaming.feeds import (
    append_to_table,
    read_stream,
    run_batches,
    deduplicate_stream,
)
from tabfit.streaming.refit import RunningFit
from tabfit.streaming.upserts import UpsertTable
from tabfit.streaming.windows import WindowAggregator, TumblingWindows

MESSAGE_ID = "message_id"
EVENT_TIME = "interviewed_at"
SENT_AT = "sent_at"
# A trip's latest message is the one that sorts last by these columns.
ORDER_COLUMNS = (SENT_AT, MESSAGE_ID)
# Minimum labelled row count and standard deviation of fitted values required to fit a calibration line.
MIN_LABELLED, MIN_SPREAD = 3, 1e-6


def stream_score_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon_days: float | None = None,
) -> DataFrame:
    """Score messages with the frozen ridge model, deduplicate them, and append to the `predictions` table.

    If `horizon_days` is set, deduplication state expires after that period, and messages later than that are dropped.
    """
    outputs = OutputFolder(spark, output_dir, "stream_score_trips")
    time_columns, watermark = (
        ((SENT_AT,), (SENT_AT, timedelta(horizon_days))) if horizon_days else ((), None)
    )
    feed = _read_feed(spark, data_dir, ID, *time_columns, *FEATURES)
    scored = _load_or_fit_cost_model(outputs, data_dir).predict(feed, "predicted_cost")
    deduped = deduplicate_stream(
        scored.select(MESSAGE_ID, ID, "predicted_cost", *time_columns),
        MESSAGE_ID,
        watermark,
    )
    return append_to_table(
        deduped.drop(SENT_AT), outputs.path("predictions"), outputs.path("checkpoint")
    )


def stream_score_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each reading using a model with per-series offsets, and append to the `predictions` table.

    Uses the latest model that `predict_by_series` saved in `model_dir`, or else the default model, fitted once on the
    first run's readings. The offsets are looked up with a stream-static join, so the query is stateless.
    """
    outputs = OutputFolder(spark, output_dir, "stream_score_readings")
    if not model_dir and not TableModel.is_saved(spark, outputs.path("model")):
        build_ridge_series_model(spark, data_dir).save(outputs.path("model"))
    model = TableModel.load(spark, model_dir or outputs.path("model"))
    columns = [model.roles.id, *model.roles.features]
    scored = model.predict(
        read_stream(spark, data_dir, "observations", observations.SCHEMA, columns)
    )
    predictions = project(scored, model.roles.id, "prediction", "n_unseen")
    return append_to_table(
        predictions, outputs.path("predictions"), outputs.path("checkpoint")
    )


def stream_upsert_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the prediction for each trip's latest message into the `predictions` table."""
    outputs = OutputFolder(spark, output_dir, "stream_upsert_predictions")
    feed = _read_feed(spark, data_dir, ID, *ORDER_COLUMNS, *FEATURES)
    scored = _load_or_fit_cost_model(outputs, data_dir).predict(feed, "predicted_cost")
    scored = scored.select(ID, MESSAGE_ID, "sent_at", "predicted_cost")
    table = UpsertTable(
        spark, outputs.path("predictions"), scored.schema, [ID], ORDER_COLUMNS
    )
    run_batches(scored, table.upsert, outputs.path("checkpoint"))
    return table.read()


def stream_daily_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert one regression per UTC day into the `days` table; late readings update their day's fit."""
    outputs = OutputFolder(spark, output_dir, "stream_daily_regression")
    columns = ["observed_at", *FORMULA.columns]
    readings = read_stream(
        spark, data_dir, "observations", observations.SCHEMA, columns
    )
    fits = _upsert_results(
        outputs, daily.fit_regressions(readings, "observed_at", FORMULA), ["day"]
    )
    return split_array(fits, "coefficients", observations.COEFFICIENTS)


def stream_drift_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track daily numeric feature drift from the frozen training profile in the `days` table."""
    outputs = OutputFolder(spark, output_dir, "stream_drift_monitor")
    feed = project(
        _read_feed(spark, data_dir, EVENT_TIME, *NUMERICS),
        MESSAGE_ID,
        EVENT_TIME,
        *NUMERICS,
    )
    profile = frozen.load_or_fit_numeric_profile(
        spark, outputs.path("profile"), lambda: read_train(spark, data_dir), NUMERICS
    )
    drift = daily.compute_drift(
        deduplicate_stream(feed, MESSAGE_ID), EVENT_TIME, profile
    )
    return _upsert_results(outputs, drift, ["day", "feature"])


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the frozen ridge model's daily error metrics on labelled messages in the `days` table."""
    outputs = OutputFolder(spark, output_dir, "stream_error_monitor")
    feed = _read_feed(spark, data_dir, EVENT_TIME, *FEATURES, COST)
    scored = _load_or_fit_cost_model(outputs, data_dir).predict(feed)
    messages = project(
        scored, MESSAGE_ID, EVENT_TIME, "prediction", actual=LOG_COST.actual
    )
    metrics = daily.compute_error_metrics(
        deduplicate_stream(messages, MESSAGE_ID), EVENT_TIME, "actual", "prediction"
    )
    return _upsert_results(outputs, metrics, ["day"])


def stream_refit_ridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refit the ridge model on the training trips and each feed trip's latest, labelled message.

    The design terms are derived from the training trips and stay fixed. The current `coefficients` are written after
    every batch, along with the running `sums` that the next batch resumes from.
    """
    return _run_incremental_fit(
        OutputFolder(spark, output_dir, "stream_refit_ridge"), data_dir, horizon=None
    )


def stream_recent_ridge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon_days: float = 7,
) -> DataFrame:
    """Like `stream_refit_ridge`, but evict feed trips from the fit and state once the feed advances `horizon_days`."""
    return _run_incremental_fit(
        OutputFolder(spark, output_dir, "stream_recent_ridge"),
        data_dir,
        timedelta(horizon_days),
    )


def stream_closed_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window_hours: float = 6,
    grace_hours: float = 24,
    feed_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit the frozen ridge model's final calibration metrics once per interview-time window, when it closes.

    A window closes when any message is sent `grace_hours` after its end. The mean predicted cost is computed from its
    on-time messages, and the labelled ones are used to regress log cost on the fitted value (ideally intercept 0,
    slope 1). Metrics are appended to `windows`, and late messages go to `late`. The feed should arrive in
    `sent_at` order, and can be read from a separate `feed_dir`.
    """
    outputs = OutputFolder(spark, output_dir, "stream_closed_windows")
    feed = _read_feed(
        spark,
        feed_dir or data_dir,
        EVENT_TIME,
        SENT_AT,
        *FEATURES,
        COST,
        files_per_batch=files_per_batch,
    )
    messages = project(
        _load_or_fit_cost_model(outputs, data_dir).residuals(feed),
        MESSAGE_ID,
        EVENT_TIME,
        SENT_AT,
        predicted=LOG_COST.prediction("fitted"),
        y=LOG_COST.response,
        z=f"if({LOG_COST.actual} IS NULL, NULL, fitted)",
    )
    can_fit_line = f"count(z) >= {MIN_LABELLED} AND sqrt({aggregates.variance('z')}) >= {MIN_SPREAD}"
    slope = f"if({can_fit_line}, {aggregates.slope('y', 'z')}, NULL)"
    metrics = {"n_labelled": "count(z)", "mean_predicted": "avg(predicted)"}
    metrics |= {"intercept": f"avg(y) - {slope} * avg(z)", "slope": slope}
    windows = TumblingWindows(
        MESSAGE_ID,
        EVENT_TIME,
        SENT_AT,
        timedelta(hours=window_hours),
        timedelta(hours=grace_hours),
    )
    aggregator = WindowAggregator(outputs.root, messages, windows, metrics)
    aggregator.run()
    return aggregator.read().fillna({"n_labelled": 0})


def stream_closed_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grace_hours: float = 24,
) -> DataFrame:
    """Emit each day's final drift from the training profile `grace_hours` after the day ends; count late messages."""
    outputs = OutputFolder(spark, output_dir, "stream_closed_drift")
    columns = (EVENT_TIME, SENT_AT, *NUMERICS)
    feed = project(_read_feed(spark, data_dir, *columns), MESSAGE_ID, *columns)
    profile = frozen.load_or_fit_numeric_profile(
        spark, outputs.path("profile"), lambda: read_train(spark, data_dir), NUMERICS
    )
    windows = TumblingWindows(
        MESSAGE_ID, EVENT_TIME, SENT_AT, timedelta(days=1), timedelta(hours=grace_hours)
    )
    return daily.run_drift_stream(outputs.root, feed, windows, profile)


def stream_closed_regressions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grace_hours: float = 24,
) -> DataFrame:
    """Emit each day's final regression once event time is `grace_hours` past the day's end; count late readings."""
    outputs = OutputFolder(spark, output_dir, "stream_closed_regressions")
    columns = ["obs_id", "observed_at", *FORMULA.columns]
    readings = read_stream(
        spark, data_dir, "observations", observations.SCHEMA, columns
    ).select(columns)
    windows = TumblingWindows(
        "obs_id",
        "observed_at",
        "observed_at",
        timedelta(days=1),
        timedelta(hours=grace_hours),
    )
    fits = daily.run_regression_stream(outputs.root, readings, windows, FORMULA)
    return split_array(fits, "coefficients", observations.COEFFICIENTS)


def _read_feed(
    spark: SparkSession, data_dir: str, *needed: str, files_per_batch: int | None = None
) -> DataFrame:
    return read_stream(
        spark,
        data_dir,
        "trip_feed",
        FEED_SCHEMA,
        [MESSAGE_ID, *needed],
        files_per_batch,
    )


def _run_incremental_fit(
    outputs: OutputFolder, data_dir: str, horizon: timedelta | None
) -> DataFrame:
    spark = outputs.spark
    feed = _read_feed(spark, data_dir, ID, *ORDER_COLUMNS, *FEATURES, COST)
    trips = read_labelled(spark, data_dir)
    preparation = frozen.load_or_fit_preparation(
        spark, outputs.path("preparation"), lambda: trips, ROLES
    )
    fit = RunningFit(
        outputs.root,
        feed,
        preparation.design,
        LOG_COST,
        COST_RIDGE,
        ID,
        ORDER_COLUMNS,
        horizon,
    )
    fit.start_from(trips)
    run_batches(fit.changes, fit.update, outputs.path("checkpoint"))
    return fit.coefficients.read()


def _load_or_fit_cost_model(outputs: OutputFolder, data_dir: str) -> LinearModel:
    spark = outputs.spark
    return frozen.model(
        spark,
        outputs.path("model"),
        lambda: read_labelled(spark, data_dir),
        ROLES,
        LOG_COST,
        COST_RIDGE,
    )


def _upsert_results(
    outputs: OutputFolder, results: DataFrame, keys: list[str]
) -> DataFrame:
    table = UpsertTable(outputs.spark, outputs.path("days"), results.schema, keys)
    run_batches(results, table.upsert, outputs.path("checkpoint"), mode="update")
    return table.read()
