"""Tumbling window aggregations that finalise each window, keeping state bounded on an unbounded stream.

The watermark is based on each message's send time, while windows are assigned by event time.
Spark evicts a window's aggregates and deduplication keys when the watermark passes the window end.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from tabfit.frames import aggregate, cached, extend, project
from tabfit.functions.sql import ident
from tabfit.session import run_concurrently
from tabfit.streaming.feeds import deduplicate_within_partitions, run_batches, seconds
from tabfit.streaming.upserts import UpsertTable

_CLOCK_SCHEMA = "reached bigint, closed bigint"


@dataclass(frozen=True)
class TumblingWindows:
    """Epoch-aligned, end-exclusive windows over the event-time column `time`, each deduplicated by `key`.

    A window's deadline is its end plus `grace`. It closes when any message's send time (`clock`) reaches the
    deadline, and further messages for that window are late. `time` and `clock` may be the same column.
    """

    key: str
    time: str
    clock: str
    length: timedelta
    grace: timedelta

    def __post_init__(self) -> None:
        if seconds(self.length) < 1 or seconds(self.grace) < 0:
            raise ValueError(
                "a window lasts at least a second, and its grace cannot be negative"
            )

    @property
    def start(self) -> str:
        """SQL expression for the start of a message's window; null if its event time is null."""
        micros = f"unix_micros({ident(self.time)})"
        return f"timestamp_micros({micros} - pmod({micros}, {seconds(self.length)}000000L))"

    @property
    def deadline(self) -> str:
        """SQL expression for the deadline of a message's window, in epoch seconds."""
        return f"(unix_seconds({self.start}) + {seconds(self.length) + seconds(self.grace)})"

    @property
    def sent(self) -> str:
        """SQL expression for a message's send time, in epoch seconds."""
        return f"unix_seconds({ident(self.clock)})"


class WindowAggregator:
    """Appends each window's `metrics`, SQL aggregates of its on-time messages, to the `windows` table as it closes.

    The key, timestamps and `window_start` of late messages go to the `late` table. Input should be ordered
    by send time: a message that was sent on time but arrives after its window has closed also counts as late.
    Messages with a null event time belong to no window but still advance the watermark. Replays are idempotent.
    """

    def __init__(
        self,
        folder: str,
        stream: DataFrame,
        windows: TumblingWindows,
        metrics: Mapping[str, str],
    ) -> None:
        self._spark = stream.sparkSession
        self._folder = folder
        self._windows = windows
        closed_df = aggregate(
            _filter_on_time(stream, windows),
            ["_window"],
            n_on_time="count(*)",
            **metrics,
        )
        closed_df = closed_df.selectExpr(
            "_window.start AS window_start", "* EXCEPT (_window)"
        )
        messages_df = project(
            stream,
            *dict.fromkeys([windows.key, windows.time, windows.clock]),
            window_start=windows.start,
        )
        self._both = closed_df.unionByName(messages_df, allowMissingColumns=True)
        self.closed = UpsertTable(
            self._spark, f"{folder}/windows", closed_df.schema, ["window_start"]
        )
        self.late = UpsertTable(
            self._spark, f"{folder}/late", messages_df.schema, [windows.key]
        )
        self._clock = UpsertTable(
            self._spark,
            f"{folder}/clock",
            StructType.fromDDL(_CLOCK_SCHEMA),
            ["reached"],
        )

    def run(self) -> list[StreamingQueryProgress]:
        """Process all available data and return the query's recent progress."""
        return run_batches(self._both, self._publish, f"{self._folder}/checkpoint")

    def read(self) -> DataFrame:
        """Return `window_start`, `n_on_time`, `n_late` and the metrics (or nulls) per non-empty closed window."""
        closed_df = self.closed.read()
        late_df = aggregate(self.late.read(), ["window_start"], n_late="count(*)")
        counts = {name: f"coalesce({name}, 0)" for name in ("n_on_time", "n_late")}
        metrics = {name: ident(name) for name in closed_df.columns[2:]}
        return project(
            closed_df.join(late_df, "window_start", "full"),
            "window_start",
            **counts,
            **metrics,
        )

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's closed windows and late messages, and update the `clock` table.

        A batch closes windows with deadlines up to `reached`, the maximum send time of earlier batches.
        That value is then stored as `closed`, the next batch's cutoff for late data.
        """
        windows = self._windows
        max_sent, late_cutoff = (
            self._clock.read(before=batch_id).first() or (seconds(windows.grace),) * 2
        )
        with cached(batch_df):
            clock_df = aggregate(
                batch_df,
                reached=f"greatest(max({windows.sent}), {max_sent}L)",
                closed=f"{max_sent}L",
            )
            self._clock.replace(clock_df, batch_id)
            late_df = batch_df.filter(
                f"{windows.deadline} <= greatest({windows.sent}, {late_cutoff}L)"
            )
            run_concurrently(
                self._spark,
                lambda: self.closed.upsert(
                    batch_df.filter("n_on_time IS NOT NULL"), batch_id
                ),
                lambda: self.late.upsert(late_df, batch_id),
            )


def _filter_on_time(stream: DataFrame, windows: TumblingWindows) -> DataFrame:
    """Return deduplicated on-time messages with a `_window` column whose state the send-time watermark evicts."""
    watermarked_df = extend(
        stream, _clock=f"coalesce({ident(windows.clock)}, timestamp_seconds(0))"
    )
    watermarked_df = watermarked_df.withWatermark(
        "_clock", f"{seconds(windows.grace)} seconds"
    )
    events_df = extend(watermarked_df.drop("_clock"), _time=ident(windows.time))
    events_df = events_df.withMetadata(
        "_time", watermarked_df.schema["_clock"].metadata
    )
    # This Python step blocks predicate pushdown, so late messages and those with no event time advance the watermark.
    on_time_df = deduplicate_within_partitions(events_df, windows.key).filter(
        f"coalesce({windows.sent}, 0) < {windows.deadline}"
    )
    windowed_df = on_time_df.select(
        *map(ident, stream.columns),
        F.window("_time", f"{seconds(windows.length)} seconds"),
    )
    return windowed_df.toDF(*stream.columns, "_window").dropDuplicates(
        [windows.key, "_window"]
    )
