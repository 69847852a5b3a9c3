"""Near-duplicate clustering with MinHash LSH, verifying every edge against the full shingle sets.

Candidate pairs are never materialised as rows. Documents with identical shingle sets collapse into one node.
Buckets with the same minimum node (their hub) form a neighbourhood, which one task reduces to a spanning forest.
A neighbourhood too large for one task is first compared in random blocks. Components that remain disconnected
are regrouped by their rarest shingles, which loses no edges, and contracted until an exact pass is cheap.
"""

from __future__ import annotations

import math
from itertools import count

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tabfit.frames import aggregate, extend, project
from tabfit.llm.columns import ROW_KEY, set_aside
from tabfit.llm.components import connected_components
from tabfit.llm.minhash import MinHash, find_spanning_edges
from tabfit.llm.texts import map_texts
from tabfit.operators.partitioning import broadcast_if_small, join_lookup
from tabfit.sources.scratch import Store, scratch_tables, stored

BLOCK_DOCS = 192
# When sizing blocks, this many shingles count as one additional document.
SHINGLES_PER_DOC = 2048
# Maximum oversized neighbourhoods per document in the initial random pass. The rest are deferred to the exact pass.
RANDOM_TRIES = 2
# The exact pass replicates each block once per block pair, so it uses blocks that are larger by this factor.
EXACT_BLOCK_FACTOR = 4
# Run the exact pass once it needs at most CHEAP_COPIES per block, or contraction saves less than MIN_SAVING of them.
CHEAP_COPIES, MIN_SAVING = 2, 0.05

_DOC_COST = f"1 + n_shingles DIV {SHINGLES_PER_DOC}"
_HAS_MULTIPLE_LABELS = "min(label) < max(label)"


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest id in the connected component, and the document with that id is kept.
    Texts are tokenised in full on ASCII whitespace, with A to Z lower-cased. The similarity threshold is
    inclusive. Null texts and texts without words never match. Rows with a null id never match either; they
    get a null component and are kept. Duplicate rows get identical results, while different texts that
    share an id are matched independently. Ids may be numeric or strings. Other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    clustered = _with_representatives(docs, minhash, block_docs)
    return project(
        clustered,
        "doc_id",
        "n_shingles",
        component_id="leader.doc_id",
        kept="doc_id <=> leader.doc_id",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one document per near-duplicate cluster, choosing the smallest id and preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id and texts without words are retained.
    """
    rows, restore = set_aside(docs, "doc_id", "text")
    clustered = _with_representatives(rows, minhash, BLOCK_DOCS).filter(
        "doc_id IS NOT NULL"
    )
    key_stats = aggregate(
        clustered,
        ["row_key"],
        kept="bool_or(row_key = leader.row_key)",
        rows="count(*)",
    )
    duplicate_keys = stored(key_stats.filter("NOT kept OR rows > 1"))
    rows = extend(rows, row_key=ROW_KEY)
    remaining = join_lookup(rows, duplicate_keys.select("row_key"), "row_key", "anti")
    retained_keys = duplicate_keys.filter("kept").select("row_key")
    if not retained_keys.isEmpty():
        remaining = remaining.unionByName(
            join_lookup(rows, retained_keys, "row_key", "semi").dropDuplicates(
                ["row_key"]
            )
        )
    return restore(remaining)


def _with_representatives(
    docs: DataFrame, minhash: MinHash, block_docs: int
) -> DataFrame:
    """Return each row's `doc_id`, `row_key`, `n_shingles` and `leader`, the minimum (id, key) in its cluster."""
    docs = project(docs, "doc_id", "text", row_key=ROW_KEY)
    identity_expr = "struct(doc_id, row_key)"
    with scratch_tables(docs.sparkSession) as store:
        sketches = store(_compute_sketches(docs, minhash))
        is_eligible = "doc_id IS NOT NULL AND n_shingles > 0"
        agg_exprs = {
            "first": f"min({identity_expr})",
            "n_shingles": "first(n_shingles)",
            "bands": "first(bands)",
        }
        unique_sketches = aggregate(
            sketches.filter(is_eligible), ["fingerprint"], **agg_exprs
        )
        nodes = store(extend(unique_sketches, node="monotonically_increasing_id()"))
        parents = _ComponentFinder(docs, nodes, minhash, block_docs, store).components()

        roots = project(parents, node="parent", parent="parent").distinct()
        connected = store(
            nodes.select("node", "fingerprint", "first").join(
                parents.unionByName(roots), "node"
            )
        )
        leaders = join_lookup(
            connected,
            store(aggregate(connected, ["parent"], leader="min(first)")),
            "parent",
        )
        leader_candidates = leaders.select("fingerprint", "leader").union(
            nodes.select("fingerprint", "first")
        )
        leader_lookup = store(
            aggregate(leader_candidates, ["fingerprint"], leader="min(leader)")
        )
        rows = join_lookup(sketches.filter(is_eligible), leader_lookup, "fingerprint")
        rows = rows.unionByName(
            extend(sketches.filter(f"NOT ({is_eligible})"), leader=identity_expr)
        )
        return stored(rows.select("doc_id", "row_key", "n_shingles", "leader"))


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> tuple:
        shingle_sets = minhash.shingle_sets(texts)
        band_keys = minhash.band_keys(minhash.signatures(shingle_sets))
        return (
            list(map(len, shingle_sets)),
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            list(band_keys),
        )

    return map_texts(
        docs,
        sketch_batch,
        "n_shingles bigint, fingerprint binary, bands array<bigint>",
        ["doc_id", "row_key"],
    )


def _build_neighbourhoods(nodes: DataFrame, store: Store) -> DataFrame:
    """Return the distinct (`hub`, `node`) pairs of all LSH buckets that contain more than one node."""
    banded = project(nodes, "node", "n_shingles", bucket="explode(bands)")
    buckets = store(
        aggregate(banded, ["bucket"], hub="min(node)", size="count(*)")
        .filter("size > 1")
        .drop("size")
    )
    return store(
        join_lookup(banded, buckets, "bucket")
        .select("hub", "node", "n_shingles")
        .distinct()
    )


def _with_component_labels(df: DataFrame, parents: DataFrame) -> DataFrame:
    """Set `label` to the smallest node in each node's current component."""
    return extend(
        df.join(parents, "node", "left"), label="coalesce(parent, node)"
    ).drop("parent")


class _ComponentFinder:
    """Finds the connected components among the members of all neighbourhoods.

    Aggregates are materialised before being joined back so that adaptive query execution can split skewed keys.
    """

    def __init__(
        self,
        docs: DataFrame,
        nodes: DataFrame,
        minhash: MinHash,
        block_docs: int,
        store: Store,
    ) -> None:
        self._minhash = minhash
        self._block_docs = block_docs
        self._store = store
        self._members = _build_neighbourhoods(nodes, store)

        def compute_features(texts: pa.Array) -> tuple:
            shingle_sets = minhash.shingle_sets(texts)
            return shingle_sets, [
                signature.tobytes() for signature in minhash.signatures(shingle_sets)
            ]

        candidates = store(
            nodes.select("node", "first.row_key").join(self._members, "node", "semi")
        )
        texts = (
            join_lookup(docs, candidates, "row_key").select("node", "text").distinct()
        )
        self._sets = store(
            map_texts(
                texts,
                compute_features,
                "shingles array<bigint>, signature binary",
                ["node"],
            )
        )

    def components(self) -> DataFrame:
        hub_sizes = aggregate(
            self._members,
            ["hub"],
            blocks=f"ceil(sum({_DOC_COST}) / {self._block_docs})",
        )
        oversized = self._store(
            self._members.join(self._store(hub_sizes.filter("blocks > 1")), "hub")
        )
        # A large near-duplicate cluster also produces many small neighbourhoods, which can be deferred with it.
        deferred_hubs = self._store(project(oversized, hub="node").distinct())
        single_block = project(
            self._members.join(deferred_hubs, "hub", "anti"), "hub", "node", tile="0L"
        )
        ranked = extend(
            oversized,
            turn="row_number() OVER (PARTITION BY node ORDER BY blocks DESC, hub)",
        )
        block_ids = "if(node = hub, sequence(0, blocks - 1), array(pmod(xxhash64(hub, node), blocks)))"
        random_blocks = project(
            ranked.filter(f"turn <= {RANDOM_TRIES}"),
            "hub",
            "node",
            tile=f"explode({block_ids})",
        )
        tiles = self._with_sets(single_block.unionByName(random_blocks))
        edges = self._links(
            extend(tiles, label="node", side="0", reach="bigint(size(shingles))")
        )
        parents = connected_components(edges, self._store)
        if deferred_hubs.isEmpty():
            return parents

        members = self._store(
            _with_component_labels(
                self._members.join(deferred_hubs, "hub", "semi"), parents
            )
        )
        unresolved_hubs = self._store(
            aggregate(members, ["hub"], mixed=_HAS_MULTIPLE_LABELS).filter("mixed")
        )
        return self._settled(
            self._by_rare_shingles(members.join(unresolved_hubs, "hub", "semi")),
            parents,
        )

    def _by_rare_shingles(self, members: DataFrame) -> DataFrame:
        """Regroup members by prefix filtering (Xiao et al., 2008), adding `reach`, an upper bound on their overlap.

        Only shingles shared by two components can connect them. Two sets are grouped under their rarest shared
        shingle, and any further overlap is limited to the shingles after it. Each set therefore only needs to be
        indexed by its few rarest shingles, not by the boilerplate or passage that made it a candidate.
        """
        docs = self._with_sets(members.select("node", "label", "n_shingles").distinct())
        postings = project(
            docs, "node", "label", "n_shingles", shingle="explode(shingles)"
        )
        doc_freqs = self._store(
            aggregate(
                postings, ["shingle"], holders="count(*)", mixed=_HAS_MULTIPLE_LABELS
            ).filter("mixed")
        )
        max_overlap = (
            "row_number() OVER (PARTITION BY node ORDER BY holders DESC, shingle)"
        )
        overlap_filter = (
            f"100L * reach >= {self._minhash.min_percent} * (n_shingles + {{}} - reach)"
        )
        ranked = project(
            join_lookup(postings, doc_freqs, "shingle"),
            *postings.columns,
            reach=max_overlap,
        )
        prefixes = self._store(ranked.filter(overlap_filter.format("reach")))

        min_sizes = aggregate(
            prefixes.filter(overlap_filter.format("n_shingles")),
            ["shingle"],
            smallest="min(n_shingles)",
        )
        candidates = join_lookup(prefixes, self._store(min_sizes), "shingle").filter(
            overlap_filter.format("smallest")
        )
        hubs = self._store(
            aggregate(
                candidates, ["shingle"], hub="min(node)", mixed=_HAS_MULTIPLE_LABELS
            ).filter("mixed")
        )
        regrouped = join_lookup(candidates, hubs, "shingle")
        return self._store(
            aggregate(
                regrouped,
                ["hub", "node", "label", "n_shingles"],
                reach="bigint(max(reach))",
            )
        )

    def _settled(self, members: DataFrame, parents: DataFrame) -> DataFrame:
        """Merge components within random blocks while it is cost-effective, then run an exact pass over block pairs."""
        n_copies = math.inf
        for attempt in count():
            layouts = self._store(self._layouts(members))
            costs = aggregate(
                layouts,
                copies="sum(minor * (minor + 2 * major))",
                blocks="sum(minor + major)",
            )
            prev_copies, (n_copies, n_blocks) = n_copies, costs.first()
            if not n_blocks:
                return parents
            run_exact = (
                n_copies <= CHEAP_COPIES * n_blocks
                or n_copies > (1 - MIN_SAVING) * prev_copies
            )
            salted = extend(
                members.join(layouts, "hub"), draw=f"xxhash64(node, hub, {attempt})"
            )
            random_blocks = extend(salted, tile="pmod(draw, minor + major)", side="0")
            tiles = (_build_block_pairs(salted) if run_exact else random_blocks).select(
                *members.columns, "tile", "side"
            )
            edges = self._store(self._links(self._with_sets(tiles)))
            if not edges.isEmpty():
                parents = connected_components(parents.unionByName(edges), self._store)
            if run_exact:
                return parents
            members = self._store(
                _with_component_labels(
                    salted.filter("major > 0").select(members.columns), parents
                )
            )

    def _layouts(self, members: DataFrame) -> DataFrame:
        """Count the blocks of each multi-component hub: `major` for its `largest` component, `minor` for the rest.

        A neighbourhood that fits in one block gets a single minor block.
        """
        block_size = self._block_docs * EXACT_BLOCK_FACTOR
        return aggregate(
            aggregate(members, ["hub", "label"], load=f"sum({_DOC_COST})"),
            ["hub"],
            largest=f"if(sum(load) > {block_size}, max(struct(load, label)).label, NULL)",
            major=f"if(sum(load) > {block_size}, ceil(max(load) / {block_size}), 0)",
            minor=f"ceil((sum(load) - max(load)) / {block_size})",
        ).filter("minor > 0")

    def _with_sets(self, members: DataFrame) -> DataFrame:
        """Join each member's shingle set and signature. The sets dominate the data size, so they are joined last."""
        return self._sets.join(broadcast_if_small(self._store(members)), "node")

    def _links(self, tiles: DataFrame) -> DataFrame:
        thresholds = self._minhash.min_percent, self._minhash.min_agreement()
        grouped = tiles.groupBy("hub", "tile")
        return grouped.applyInArrow(
            lambda tile: find_spanning_edges(tile, *thresholds),
            "node bigint, parent bigint",
        )


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Replicate members across block pairs so that any two from different components share a `tile`.

    A neighbourhood's largest component gets dedicated blocks, which need not be compared with each other.
    """
    paired = extend(
        members,
        own="if(label = largest, minor + pmod(draw, major), pmod(draw, minor))",
        other="explode(sequence(0, if(label = largest, minor, minor + major) - 1))",
    )
    tile_expr = "least(own, other) * (minor + major) + greatest(own, other)"
    return extend(paired, tile=tile_expr, side="int(sign(own - other))")
