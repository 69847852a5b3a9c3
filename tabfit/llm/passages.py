"""Dictionary-encoded document passages, so that texts are tokenised once and reused across searches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tabfit.llm.tokens import NON_WHITESPACE, sizes_to_offsets, expand_ranges, tokenise

_LOCATION_COLUMNS = ["row_key", "holder", "first_word"]


@dataclass(frozen=True)
class Passages:
    """A batch of tokenised, dictionary-encoded passages.

    Passage `i` spans words `firsts[i]` to `firsts[i + 1]` (exclusive). Word `j` has the hash `vocabulary[codes[j]]`.
    Row `i` of `places` holds the source document's `row_key` and `holder`, and the passage's `first_word` offset in it.
    The vocabulary is ordered by first occurrence.
    """

    places: pa.Table
    firsts: np.ndarray
    codes: np.ndarray
    vocabulary: np.ndarray

    @classmethod
    def of(cls, docs: pa.RecordBatch) -> Passages:
        """Build one passage per row from the location columns and `text`."""
        words = tokenise(docs["text"], NON_WHITESPACE)
        return cls(
            pa.table(docs.select(_LOCATION_COLUMNS)),
            words.firsts,
            words.codes,
            words.vocabulary_hashes(),
        )

    @classmethod
    def opened(cls, payload: pa.BinaryScalar) -> Passages:
        """Deserialise the output of `closed`."""
        options = pa.ipc.IpcReadOptions(use_threads=False)
        locations, *arrays = (
            pa.ipc.open_stream(payload.as_py(), options=options)
            .read_next_batch()
            .columns
        )
        offsets, planes, vocabulary = (array.values.to_numpy() for array in arrays)
        return cls(
            pa.Table.from_struct_array(locations.values),
            offsets,
            _decode_byte_planes(planes),
            vocabulary,
        )

    def closed(self) -> bytes:
        """Serialise the passages to a compressed Arrow IPC stream."""
        planes = _encode_byte_planes(self.codes)
        locations = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in self.places.columns],
            _LOCATION_COLUMNS,
        )
        arrays = {
            "places": locations,
            "firsts": self.firsts,
            "planes": planes,
            "vocabulary": self.vocabulary,
        }
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(array)], array)
                for name, array in arrays.items()
            }
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    def window_counts(self, length: int) -> np.ndarray:
        """Return the number of sliding windows of `length` words in each passage."""
        return np.maximum(np.diff(self.firsts) - length + 1, 0)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of `length` words that fits within a passage."""
        counts = self.window_counts(length)
        starts = np.repeat(self.firsts[:-1] - sizes_to_offsets(counts)[:-1], counts)
        starts += np.arange(len(starts), dtype=np.int32)
        return starts

    def window_hashes(self, length: int, multiplier: np.uint64) -> np.ndarray:
        """Hash the window of `length` words at each position by combining the hashes of its two halves."""
        hashes = self.vocabulary.take(self.codes)
        width = 1
        buffer = np.empty_like(hashes)
        while width < length:
            step = min(width, length - width)
            mixed = np.right_shift(
                hashes[:-step], np.uint64(32), out=buffer[: len(hashes) - step]
            )
            mixed ^= hashes[:-step]
            mixed *= multiplier
            mixed += hashes[step:]
            hashes, buffer, width = mixed, hashes, width + step
        return hashes

    def runs(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge consecutive windows within each passage into spans, and return their starts and exclusive ends."""
        is_passage_start = np.zeros(len(self.codes) + 1, bool)
        is_passage_start[self.firsts] = True
        is_span_start = (np.diff(starts, prepend=-2) > 1) | is_passage_start[starts]
        return starts[is_span_start], starts[np.roll(is_span_start, -1)] + length

    def placed(self, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
        """Return the location of each word span in its source document, with an exclusive `end_word`."""
        passage_ids = np.searchsorted(self.firsts, starts, "right") - 1
        shift = (
            self.places["first_word"].to_numpy()[passage_ids] - self.firsts[passage_ids]
        )
        doc_keys = self.places.select(["row_key", "holder"]).take(passage_ids)
        return doc_keys.append_column("first_word", [starts + shift]).append_column(
            "end_word", [ends + shift]
        )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> Passages:
        """Extract word spans as new passages, dropping unused vocabulary entries."""
        encoded = pa.array(
            self.codes[expand_ranges(starts, ends)[1]]
        ).dictionary_encode()
        locations = self.placed(starts, ends).select(_LOCATION_COLUMNS)
        vocabulary = self.vocabulary[encoded.dictionary.to_numpy()]
        return Passages(
            locations,
            sizes_to_offsets(ends - starts),
            encoded.indices.to_numpy(),
            vocabulary,
        )


def _encode_byte_planes(codes: np.ndarray) -> np.ndarray:
    """Encode each word's first occurrence as 0 and split the codes into byte planes for better compression."""
    encoded = codes.astype("<i4") + 1
    encoded *= np.diff(np.maximum.accumulate(encoded), prepend=np.int32(0)) == 0
    return encoded.view(np.uint8).reshape(-1, 4).T.ravel()


def _decode_byte_planes(planes: np.ndarray) -> np.ndarray:
    codes = np.stack(planes.reshape(4, -1), axis=1).view("<i4").ravel()
    first_occurrences = np.flatnonzero(codes == 0)
    codes -= 1
    codes[first_occurrences] = np.arange(len(first_occurrences))
    return codes
