"""Jobs that run each corpus operator on the full tables of an input directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding, label).
Texts and spans are reported as hash digests.
"""

from __future__ import annotations

from itertools import compress

from pyspark.sql import DataFrame, SparkSession

from tabfit.frames import aggregate, extend, project
from tabfit.functions.sql import ident, texts
from tabfit.llm.decontamination import find_contamination
from tabfit.llm.hard_negatives import mine_hard_negatives
from tabfit.llm.language import fit_languages
from tabfit.llm.line_dedup import drop_shared_lines
from tabfit.llm.mixing import mix_sources, repeating_weights
from tabfit.llm.near_duplicates import near_duplicate_groups
from tabfit.llm.quality import fit_quality
from tabfit.llm.secret_scan import SHAPE_RULES, find_secrets
from tabfit.llm.sharding import assign_shards
from tabfit.llm.substring_dedup import drop_repeated_passages
from tabfit.llm.toxicity import ClassifierChain, fit_chain, labelled_sample
from tabfit.llm.warc import archive_pages, base32, read_records
from tabfit.llm.whitening import fit_whitening
from tabfit.operators.partitioning import broadcast_if_small
from tabfit.sources.outputs import OutputFolder
from tabfit.sources.scratch import stored
from tabfit.sources.tables import read_table

SOURCE_WEIGHTS = repeating_weights((5, 2, 1))
MIX_BUDGET = 1.5
MAX_COPIES = 2
SHARDS = 16
NUM_TOXICITY_CLUSTERS = 2


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and report the matching benchmark items."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return project(
        find_contamination(docs, benchmark, keep=["doc_id"]),
        "doc_id",
        "n_words",
        "n_hit",
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="n_hit > 0",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-category and overall toxicity scores for each document, and flag the `toxic` ones."""
    docs = read_table(spark, data_dir, "documents")
    chain = fit_toxicity_chain(docs, read_table(spark, data_dir, "labels"))
    return chain.score(docs, keep=["doc_id"]).withColumnRenamed("rejected", "toxic")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest of those detected by pattern alone."""
    findings = find_secrets(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    kinds = [rule.kind for rule in SHAPE_RULES]
    spans_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    pattern_spans = f"filter(spans, span -> array_contains({texts(kinds)}, span.kind))"
    return project(
        findings,
        "doc_id",
        **{
            f"n_{kind}": f"bigint(size(filter(spans, span -> span.kind = '{kind}')))"
            for kind in kinds
        },
        base_sha256=f"sha2({spans_template.format(pattern_spans)}, 256)",
        spans=spans_template.format("spans"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document on repetition and on similarity to the documents labelled as high quality."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    high_quality_ids = (
        read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    reference_docs = docs.join(broadcast_if_small(high_quality_ids), "doc_id", "semi")
    return fit_quality(reference_docs, docs).assess(docs, keep=["doc_id"])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a 150% budget, with source weights cycling through 5, 2, 1."""
    mixed = mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, MIX_BUDGET, MAX_COPIES
    )
    report = extend(mixed, taken="size * copies")
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of equal row count, clustered by source, language and size."""
    metadata = project(
        read_table(spark, data_dir, "documents"),
        "doc_id",
        "source",
        "lang",
        size="coalesce(octet_length(text), 0) + 1L",
        text_crc32="crc32(coalesce(text, ''))",
    )
    sharded = assign_shards(stored(metadata), ["source", "lang", "size"], SHARDS)
    sharded = extend(sharded, law="'rows'", grown_shard="int(NULL)")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
        "curve_index",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% Jaccard similarity on five-word shingles, keeping the first of each group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines that occur in three or more documents, and hash each remaining text."""
    cleaned = drop_shared_lines(read_table(spark, data_dir, "documents"))
    return project(
        cleaned,
        "doc_id",
        "n_lines",
        "n_dropped",
        kept_sha256="sha2(coalesce(text, ''), 256)",
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents, and predict the language of every document."""
    docs = project(read_table(spark, data_dir, "documents"), "doc_id", "text", "lang")
    docs = extend(docs, held_out="crc32(string(doc_id)) % 4 <=> 2")
    return fit_languages(docs.filter("NOT held_out")).identify(
        docs, keep=["doc_id", "held_out"]
    )


def page_archive_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to indexed, seekable WARC files, then read them back and report each record's metadata."""
    output = OutputFolder(spark, output_dir, "page_archive_report")
    records = read_records(
        archive_pages(read_table(spark, data_dir, "pages"), output.root)
    )
    page_id_template = (
        "try_cast(regexp_extract(fields['{}'], '<urn:page:(.*)>') AS bigint)"
    )
    declared_bytes = "bigint(regexp_extract(http_header, 'Content-Length: ([0-9]+)'))"
    declared_digest = "substring_index(fields['warc-payload-digest'], ':', -1)"
    return project(
        extend(
            records, revisit="fields['warc-type'] = 'revisit'", digest="sha1(payload)"
        ),
        page_id=page_id_template.format("warc-record-id"),
        payload_bytes=f"if(revisit, {declared_bytes}, octet_length(payload))",
        payload_digest=f"if(revisit, {declared_digest}, {base32('digest')})",
        record_type="fields['warc-type']",
        refers_to=page_id_template.format("warc-refers-to"),
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that occur in an earlier document, and hash the remaining words."""
    deduplicated = drop_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalised_text = r"trim(regexp_replace(coalesce(text, ''), r'[\x20\x09-\x0D]{2,}|[\x09-\x0D]', ' '))"
    hashed = extend(deduplicated, kept_sha256=f"sha2({normalised_text}, 256)")
    return hashed.select(
        "doc_id", "n_words", "n_removed", "kept_sha256", "longest_repeat"
    )


def training_triples(
    spark: SparkSession, data_dir: str, is_anchor: str = "vec_id % 100 = 0"
) -> DataFrame:
    """Find each anchor's five nearest neighbours with the same label, and ten hard negatives per positive."""
    return mine_hard_negatives(read_table(spark, data_dir, "embeddings"), is_anchor)


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int | None = None
) -> DataFrame:
    """Append each embedding's leading components (all by default), decorrelated and scaled to unit variance."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return fit_whitening(embeddings, components).transform(embeddings)


def fit_toxicity_chain(docs: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Fit a classifier chain ending in `toxic` on a bounded sample of the labelled documents.

    The categories are the other binary columns of `labels`, excluding `quality`. If there are none, two are learned.
    """
    extra_dtypes = labels.drop("doc_id", "text", "quality", "toxic").dtypes
    candidate_cols = [
        name
        for name, dtype in extra_dtypes
        if dtype in ("boolean", "tinyint", "smallint", "int", "bigint")
    ]
    binary_checks = aggregate(
        labels,
        **{
            name: f"bool_and(bigint({ident(name)}) IN (0, 1))"
            for name in candidate_cols
        },
    )
    categories = (
        list(compress(candidate_cols, binary_checks.first())) if candidate_cols else []
    )
    valid_labels = project(
        labels.filter("toxic IS NOT NULL"), "doc_id", *categories, "toxic"
    )
    return fit_chain(
        labelled_sample(docs, valid_labels),
        [*categories, "toxic"],
        kinds=0 if categories else NUM_TOXICITY_CLUSTERS,
    )
