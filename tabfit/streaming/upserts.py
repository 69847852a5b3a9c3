"""Upsert streaming micro-batches into plain Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabfit.frames import extend, project
from tabfit.functions.sql import ident, idents
from tabfit.sources.files import get_file_system, glob_paths

# Batch ID for data loaded before the stream's first batch.
INITIAL_BATCH_ID = -1


class _Segment(NamedTuple):
    """A directory holding batches `first` through `last`, at compaction level `tier`."""

    last: int
    first: int
    tier: int


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per `keys`, chosen by highest `newest` values, then by latest batch.

    Each batch writes one segment named after its batch ID, so a replay overwrites its own output. When a tier
    would reach `fan_in` segments, they are compacted into one segment in the next tier. This keeps both
    write amplification and the number of segments per read logarithmic.

    Segments written by this instance are deleted once they are superseded and no longer needed for a replay.
    Superseded segments from earlier runs are never read again, and are left for the table's owner to clean up.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    newest: Sequence[str] = ()
    fan_in: int = 8
    _written: set[_Segment] = field(default_factory=set, init=False)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key."""
        active, to_compact, tier = self._folders(before=batch_id), [], 0
        while (
            len(
                tier_segments := [segment for segment in active if segment.tier == tier]
            )
            >= self.fan_in - 1
        ):
            to_compact, tier = tier_segments + to_compact, tier + 1
        first_batch_id = min([batch_id, *(segment.first for segment in to_compact)])
        combined_df = self._read(to_compact).unionByName(self._stamped(df, batch_id))
        self._write(self.latest(combined_df), _Segment(batch_id, first_batch_id, tier))

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table with `df`."""
        self._write(
            self._stamped(df, batch_id), _Segment(batch_id, INITIAL_BATCH_ID, 0)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding `before`, the ID of the batch being written."""
        segments = self._folders(before)
        stored_df = self._read(segments)
        return (self.latest(stored_df) if len(segments) > 1 else stored_df).drop(
            "_batch"
        )

    def latest(self, df: DataFrame) -> DataFrame:
        """Return the latest row for each key."""
        order_by = ", ".join(f"{ident(name)} DESC" for name in (*self.newest, "_batch"))
        ranked_df = extend(
            df,
            _place=f"row_number() OVER (PARTITION BY {idents(self.keys)} ORDER BY {order_by})",
        )
        # Spark also applies this filter before the shuffle, so a hot key shuffles only one row per task.
        return ranked_df.filter("_place = 1").drop("_place")

    def exists(self) -> bool:
        return bool(self._folders())

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        return project(df, *self.schema.names, _batch=f"bigint({batch_id})")

    def _path(self, segment: _Segment) -> str:
        return f"{self.path}/{segment.last - INITIAL_BATCH_ID:010d}-{segment.first - INITIAL_BATCH_ID:010d}-{segment.tier}"

    def _folders(self, before: int | None = None) -> list[_Segment]:
        """List the committed segments that have not been superseded by a later one."""
        active: list[_Segment] = []
        for marker in glob_paths(self.spark, f"{self.path}/*/_SUCCESS"):
            last, first, tier = map(int, marker.split("/")[-2].split("-"))
            segment = _Segment(last + INITIAL_BATCH_ID, first + INITIAL_BATCH_ID, tier)
            if before is None or segment.last < before:
                active = [
                    *(earlier for earlier in active if earlier.last < segment.first),
                    segment,
                ]
        return active

    def _read(self, segments: Sequence[_Segment]) -> DataFrame:
        schema = StructType([*self.schema, *StructType.fromDDL("_batch bigint")])
        return self.spark.read.schema(schema).parquet(*map(self._path, segments))

    def _write(self, df: DataFrame, segment: _Segment) -> None:
        writer = df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._path(segment))
        # Retain the previous snapshot in case this batch is replayed; anything older can be deleted.
        superseded = self._written - {segment, *self._folders(before=segment.last)}
        for stale_segment in superseded:
            fs, path = get_file_system(self.spark, self._path(stale_segment))
            fs.delete(path, True)
        self._written.difference_update(superseded)
        self._written.add(segment)
