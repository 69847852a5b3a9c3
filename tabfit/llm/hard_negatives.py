"""Mine hard negatives for contrastive training using exact Kronecker-packed inner products.

Anchors are sent to tasks in size-bounded blocks, and each block scans all rows twice: first for positives,
then for negatives within their score bands. Each task keeps only the top k candidates per band,
so a score is only shuffled if it could be part of the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tabfit.frames import aggregate, extend, project
from tabfit.llm.kronecker import SCORE_LIMIT, PackedVectors, quantise
from tabfit.llm.positions import with_row_index
from tabfit.llm.vectors import IS_FINITE_EMBEDDING, as_matrix
from tabfit.roles import require_columns
from tabfit.sources.scratch import scratch_tables, stored

BLOCK_BYTES = 16 << 20
SCORES_PER_CHUNK = 1 << 18
_FIRST_PIECE = 48

_NO_SCORE = -SCORE_LIMIT - 1
_TRIPLES_SCHEMA = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


@dataclass(frozen=True)
class MiningConfig:
    """Hard negative mining settings. Each vector element `x` is quantised to `floor(scale * x)`.

    Each anchor gets up to `positives` rows with the same label. Each positive gets up to `negatives` rows with other
    labels, scoring between `min_percent` and `max_percent` of the positive's score. Easier negatives provide little
    training signal, and harder ones are too often mislabelled positives.
    """

    scale: float = 256
    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.min_percent <= self.max_percent <= 100
        ):
            raise ValueError(
                "ask for at least one positive and one negative, in a band within 0 to 100 percent"
            )


def mine_hard_negatives(
    embeddings: DataFrame,
    anchor_predicate: str,
    config: MiningConfig = MiningConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Build training triples for the (`vec_id`, `embedding`, `label`) rows that match the SQL `anchor_predicate`.

    Returns `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and `negative_score`.
    A score is the exact integer inner product with the anchor. Candidates rank by descending score, then
    ascending id. An anchor is never its own positive, and a positive with no negative in its band produces no row.

    Rows with a null id, label or vector, or a null or non-finite element, are excluded. Rows are deduplicated
    by id, keeping the minimum by label and vector. Short and empty vectors are zero-padded.
    Other columns are ignored, and empty input returns an empty DataFrame. Scores that overflow 64 bits fail the job.
    """
    spark = embeddings.sparkSession
    columns = ("vec_id", "label", "embedding")
    valid_df = require_columns(embeddings, columns).filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {IS_FINITE_EMBEDDING}"
    )
    keyed_df = project(
        valid_df,
        vec_id="bigint(vec_id)",
        row="struct(label, embedding)",
        anchor=anchor_predicate,
    )
    deduplicated_df = aggregate(
        keyed_df, ["vec_id"], row="min(row)", anchor="bool_or(anchor)"
    )
    triples = [spark.createDataFrame([], _TRIPLES_SCHEMA).limit(0)]
    with scratch_tables(spark) as store:
        rows = store(
            deduplicated_df.selectExpr(
                "vec_id", "row.*", "anchor", "size(row.embedding) AS width"
            )
        )
        width = aggregate(rows, width="coalesce(max(width), 0)").first()["width"]
        anchors, n_anchors = with_row_index(
            rows.filter("anchor").select(*columns), ["vec_id"], "place", store
        )
        block_size = max(
            block_bytes // (8 * width + 16 * config.positives * config.negatives), 1
        )
        for start in range(0, n_anchors, block_size):
            block = anchors.filter(
                f"place >= {start} AND place < {start + block_size}"
            ).toArrow()
            triples.append(
                stored(
                    _AnchorBlock(block, width, config).triples(rows.select(*columns))
                )
            )
    return reduce(DataFrame.unionByName, triples)


class _TopKCandidates:
    """The running top `k` candidates per score band. `low` and `high` have shape (anchors, bands per anchor)."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int) -> None:
        self._low, self._high = low, high
        self.scores, self.ids = np.full((2, low.size, k), _NO_SCORE)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge in a chunk's scores for all anchors. Only candidates that could enter the top k are sorted."""
        k = self.scores.shape[1]
        bands_per_anchor = self._low.shape[1]
        thresholds = (self.scores[:, -1] + (self.ids[:, -1] < ids.min())).reshape(
            self._low.shape
        )
        lower = np.maximum(self._low, thresholds)[..., None]
        upper = self._high[..., None]
        band_idx, row_idx = np.divmod(
            np.flatnonzero((scores[:, None] >= lower) & (scores[:, None] <= upper)),
            len(ids),
        )
        updated_bands = np.unique(band_idx)
        bands = np.append(updated_bands.repeat(k), band_idx)
        scores = np.append(
            self.scores[updated_bands], scores[band_idx // bands_per_anchor, row_idx]
        )
        ids = np.append(self.ids[updated_bands], ids[row_idx])
        order = np.lexsort((ids, -scores, bands))
        top_idx = order[
            np.searchsorted(bands[order], updated_bands)[:, None] + np.arange(k)
        ]
        self.scores[updated_bands], self.ids[updated_bands] = (
            scores[top_idx],
            ids[top_idx],
        )


class _AnchorBlock:
    """A block of quantised anchor vectors that are scored together."""

    def __init__(self, block: pa.Table, width: int, config: MiningConfig) -> None:
        self._mining = config
        self._width = width
        self._ids = block["vec_id"].to_numpy()
        self._vectors, self._longest = quantise(
            as_matrix(block["embedding"].combine_chunks(), width), config.scale
        )
        self._labels = block["label"].combine_chunks().dictionary_encode()

    def triples(self, rows: DataFrame) -> DataFrame:
        config = self._mining
        score_limits = np.full((len(self._ids), 1), SCORE_LIMIT)
        metadata = {"anchor": np.arange(len(self._ids))}
        positives = self._ranked(
            rows,
            -score_limits,
            score_limits,
            config.positives,
            metadata,
            same_label=True,
        ).toArrow()

        shape = (len(self._ids), config.positives)
        indices = (positives["anchor"], positives["rank"].to_numpy() - 1)
        ids = np.zeros(shape, np.int64)
        scores = np.zeros(shape, object)
        low = np.full(shape, SCORE_LIMIT)
        ids[indices], scores[indices] = (
            positives["vec_id"],
            positives["score"].to_pylist(),
        )
        low[indices], high = (
            -(-config.min_percent * scores[indices] // 100),
            config.max_percent * scores // 100,
        )
        metadata = {
            "anchor_id": self._ids.repeat(shape[1]),
            "positive_id": ids,
            "positive_score": np.int64(scores),
        }
        negatives = self._ranked(
            rows, low, np.int64(high), config.negatives, metadata, same_label=False
        )
        return project(
            negatives, *metadata, "rank", negative_id="vec_id", negative_score="score"
        )

    def _ranked(
        self,
        rows: DataFrame,
        low: np.ndarray,
        high: np.ndarray,
        k: int,
        metadata: dict,
        same_label: bool,
    ) -> DataFrame:
        """Return the `rank`, `vec_id` and `score` of each band's top `k` rows, with that band's `metadata` columns."""

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = _TopKCandidates(low, high, k)
            for chunk in _iter_growing_chunks(batches, SCORES_PER_CHUNK // len(low)):
                top_k.offer(self._scores(chunk, same_label), chunk["vec_id"].to_numpy())
            bands, _ = filled_idx = np.nonzero(top_k.scores != _NO_SCORE)
            columns = {
                name: values.ravel()[bands] for name, values in metadata.items()
            } | {"band": bands}
            yield pa.record_batch(
                columns
                | {"vec_id": top_k.ids[filled_idx], "score": top_k.scores[filled_idx]}
            )

        candidates = rows.mapInArrow(
            search_partition,
            ", ".join(
                f"{name} bigint" for name in (*metadata, "band", "vec_id", "score")
            ),
        )
        ranked = extend(
            candidates,
            rank="row_number() OVER (PARTITION BY band ORDER BY score DESC, vec_id)",
        )
        return ranked.filter(f"rank <= {k}")

    def _scores(self, piece: pa.RecordBatch, same_label: bool) -> np.ndarray:
        """Score each anchor against a chunk, masking self-matches and pairs that fail the `same_label` filter."""
        vectors, max_norm = quantise(
            as_matrix(piece["embedding"], self._width), self._mining.scale
        )
        scores = PackedVectors(vectors, max_norm * self._longest).scores(self._vectors)
        labels = (
            pc.index_in(piece["label"], self._labels.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        label_mask = (self._labels.indices.to_numpy()[:, None] == labels) == same_label
        return np.where(
            label_mask & (self._ids[:, None] != piece["vec_id"].to_numpy()),
            scores,
            _NO_SCORE,
        )


def _iter_growing_chunks(
    batches: Iterator[pa.RecordBatch], largest: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch in id order in chunks that start small, so few rows per chunk enter the top k, even on ties."""
    chunk_size = _FIRST_PIECE
    for batch in batches:
        remaining = batch.sort_by("vec_id")
        while len(remaining):
            yield remaining[:chunk_size]
            remaining = remaining[chunk_size:]
            chunk_size = max(min(2 * chunk_size, largest), _FIRST_PIECE)
