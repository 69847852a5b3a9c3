"""Detect which window hashes in each corpus block also occur in other blocks.

Hashes are shuffled as packed arrays rather than individual rows. Each block (the `asker`) sends one request per
bucket with its distinct hashes for that bucket, and receives one flag byte per hash. Even a very frequent window
therefore appears once per block. With very many blocks, relays pre-aggregate the requests to bound group size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tabfit.frames import extend
from tabfit.llm.tokens import sizes_to_offsets

# Bit flags per occurrence: REPEATED if its key is duplicated, PRECEDED if the key also has a smaller holder ID.
REPEATED, PRECEDED = 1, 2
MAX_ASKERS = 1 << 16

REQUEST_SCHEMA = "bucket bigint, asker bigint, keys binary, holders binary"
_RESPONSE_SCHEMA = "bucket bigint, asker bigint, flags binary"


@dataclass(frozen=True)
class OccurrenceGroups:
    """Key occurrences, sorted by the permutation `order` into runs of equal keys. `opens` marks each run's start.

    `flags` has one entry per occurrence, in sorted order. `buckets` (ascending), `keys` and `holders` have one
    entry per run. `holders` stores each run's minimum holder ID, and is empty if only duplicate detection is needed.
    """

    order: np.ndarray
    opens: np.ndarray
    flags: np.ndarray
    buckets: np.ndarray
    keys: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, holders: np.ndarray, bucket: int) -> OccurrenceGroups:
        """Group the occurrences in a single bucket into exactly one run per key."""
        _, approx_order = _sort_by_high_bits(
            np.left_shift(keys, 64 - 8 * keys.itemsize, dtype=np.uint64)
        )
        order = approx_order.take(np.argsort(keys.take(approx_order), kind="stable"))
        return cls._in_order(order, keys, holders, np.broadcast_to(bucket, len(keys)))

    @classmethod
    def routed(
        cls,
        keys: np.ndarray,
        holders: np.ndarray,
        routing_hashes: np.ndarray,
        buckets: int,
    ) -> OccurrenceGroups:
        """Group keys and partition them into `buckets` buckets by 64-bit `routing_hashes`, which are overwritten.

        Keys with nearly equal hashes may interleave and split each other's runs. The later per-bucket grouping
        corrects this.
        """
        bucket_ids, order = _sort_by_high_bits(routing_hashes)
        bucket_ids >>= 32
        bucket_ids *= buckets
        bucket_ids >>= 32
        return cls._in_order(
            order, keys, holders, bucket_ids.astype(np.min_scalar_type(buckets))
        )

    @classmethod
    def _in_order(
        cls,
        order: np.ndarray,
        keys: np.ndarray,
        holders: np.ndarray,
        buckets: np.ndarray,
    ) -> OccurrenceGroups:
        keys, is_boundary = keys.take(order), np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = (keys[1:] != keys[:-1]) | (buckets[1:] != buckets[:-1])
        is_run_start = is_boundary[:-1]
        run_starts = np.flatnonzero(is_boundary[:-1])
        flags = np.uint8(REPEATED) * ~(is_run_start & is_boundary[1:])
        min_holders = holders
        if len(holders):
            holders = holders.take(order)
            min_holders = np.minimum.reduceat(holders, run_starts)
            flags |= np.uint8(PRECEDED) * (
                _expand_runs(min_holders, is_run_start) < holders
            )
        return cls(
            order,
            is_run_start,
            flags,
            buckets[run_starts],
            keys.take(run_starts),
            min_holders,
        )

    def questions(self, asker: int) -> pa.Table:
        """Build one `REQUEST_SCHEMA` row per bucket."""
        bucket_starts = np.flatnonzero(
            np.append(True, self.buckets[1:] != self.buckets[:-1])
        )
        sizes = np.diff(bucket_starts, append=len(self.keys))
        holders = _packed(self.holders, sizes if len(self.holders) else 0 * sizes)
        columns = {
            "bucket": self.buckets[bucket_starts].astype(np.int64),
            "asker": np.full(len(bucket_starts), asker),
        }
        return pa.table(
            columns | {"keys": _packed(self.keys, sizes), "holders": holders}
        )

    def settled(self, responses: pa.Table | None = None) -> np.ndarray:
        """Return the flags in input order: local to these occurrences, or corpus-wide if `responses` is given."""
        sorted_flags = self.flags
        flags = np.empty_like(self.flags)
        if responses is not None:
            sorted_flags = sorted_flags | _expand_runs(
                _unpack_binary(responses.sort_by("bucket")["flags"], np.uint8),
                self.opens,
            )
        flags[self.order] = sorted_flags
        return flags


def answer(questions: DataFrame, askers: int, key_type: type) -> DataFrame:
    """Return duplicate `flags` per `bucket` and `asker`, comparing each request's keys with the other requests'."""

    def group_keys(requests: pa.Table) -> OccurrenceGroups:
        keys = _unpack_binary(requests["keys"], key_type)
        holders = _unpack_binary(requests["holders"], np.int64)
        return OccurrenceGroups.of(keys, holders, requests["bucket"][0].as_py())

    def build_responses(requests: pa.Table, flags: np.ndarray) -> pa.Table:
        sizes = (
            pc.binary_length(requests["keys"]).to_numpy() // np.dtype(key_type).itemsize
        )
        return requests.select(["bucket", "asker"]).append_column(
            "flags", _packed(flags, sizes)
        )

    def merge_requests(requests: pa.Table) -> pa.Table:
        return group_keys(requests).questions(requests["relay"][0].as_py())

    def fan_out_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return build_responses(requests, group_keys(requests).settled(responses))

    if askers <= MAX_ASKERS:
        return questions.groupBy("bucket").applyInArrow(
            lambda requests: build_responses(requests, group_keys(requests).settled()),
            _RESPONSE_SCHEMA,
        )
    n_relays = -(-askers // MAX_ASKERS)
    relay_groups = extend(
        questions, relay=f"pmod(xxhash64(asker), {n_relays})"
    ).groupBy("bucket", "relay")
    responses_df = answer(
        relay_groups.applyInArrow(merge_requests, REQUEST_SCHEMA), n_relays, key_type
    )
    return relay_groups.cogroup(responses_df.groupBy("bucket", "asker")).applyInArrow(
        fan_out_responses, _RESPONSE_SCHEMA
    )


def _sort_by_high_bits(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace each 64-bit value's low bits with its index, sort in place, and return the values and indices.

    A plain sort is vectorised, and several times faster than an argsort or building a hash table.
    """
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    values &= ~index_mask
    values |= np.arange(len(values), dtype=np.uint32)
    values.sort()
    return values, (values & index_mask).view(np.int64)


def _expand_runs(run_values: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    run_ids = np.cumsum(is_run_start)
    run_ids -= 1
    return run_values.take(run_ids)


def _packed(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack consecutive slices of `values`, with lengths `sizes`, into one binary value each."""
    offsets = (sizes_to_offsets(sizes) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _unpack_binary(binary_column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(binary_column.to_pylist()), kind)
