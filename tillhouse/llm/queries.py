"""Queries that run each operator with production settings. Each takes (spark, source_dir) and reads Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.embedding_duplicates import group_similar_vectors
from tillhouse.llm.exact_duplicates import DigestIndex
from tillhouse.llm.language_id import fit_language_model, identify_languages
from tillhouse.llm.mixing import assign_round_robin_weights, mix_sources
from tillhouse.llm.packing import explode_pieces, pack_examples
from tillhouse.llm.quality import fit_quality_model, score_quality
from tillhouse.llm.secret_scan import SECRET_PATTERNS, find_secrets
from tillhouse.llm.simhash import group_near_duplicates
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.url_filter import Rule, filter_urls
from tillhouse.operators.columns import assign, project
from tillhouse.session import create_scratch_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2

SOURCE_WEIGHTS = (5, 2, 1)

URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
), grouped AS (
    SELECT doc_id, text_sha256, count(*) OVER (PARTITION BY text_sha256) AS group_size,
           first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY size DESC, doc_id) AS keep_id
    FROM hashed
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM grouped
"""


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _fold_condition(fold: int, num_folds: int) -> str:
    return f"crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % {num_folds} <=> {fold}"


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, source_dir, "documents"), COUNTING_TOKENIZER
    )
    return assign(counts, over_limit=f"n_tokens > {CONTEXT_TOKENS}")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identify the document to keep in each exact-duplicate group, treating the input as a new index's first batch."""
    return DigestIndex(spark, create_scratch_folder(spark).path).deduplicate(
        read_table(spark, source_dir, "documents")
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return an allow or block decision for each page."""
    return filter_urls(read_table(spark, source_dir, "pages"), URL_RULES)


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's match count per secret pattern, a digest of those matches' spans, and all detected spans."""

    def format_spans_expr(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    counts = {
        f"n_{kind}": f"CAST(size(filter(secrets, span -> span.kind = '{kind}')) AS BIGINT)"
        for kind in kinds
    }
    pattern_spans = f"filter(secrets, span -> span.kind IN {tuple(kinds)})"
    findings = find_secrets(read_table(spark, source_dir, "documents"))
    return project(
        findings,
        "doc_id",
        **counts,
        base_sha256=f"sha2({format_spans_expr(pattern_spans)}, 256)",
        spans=format_spans_expr("secrets"),
    )


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, source_dir, "documents"))
    return assign(groups, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the quality of every document, holding out a third of the labels for evaluation."""
    holdout_condition = _fold_condition(1, 3)
    documents = read_table(spark, source_dir, "documents")
    model = fit_quality_model(
        documents,
        read_table(spark, source_dir, "labels").filter(f"NOT {holdout_condition}"),
    )
    scores = score_quality(documents, model)
    return project(
        scores,
        "doc_id",
        held_out=holdout_condition,
        score="score",
        predicted="IF(score >= 0.5, 1, 0)",
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix the same size as the corpus."""
    documents = read_table(spark, source_dir, "documents")
    mix = mix_sources(documents, assign_round_robin_weights(documents, SOURCE_WEIGHTS))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences, with a checksum of its token ids."""
    return explode_pieces(
        pack_examples(
            read_table(spark, source_dir, "documents"), PACKING_TOKENIZER, END_ID
        )
    ).drop("ids")


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group."""
    return group_similar_vectors(read_table(spark, source_dir, "embeddings"))


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a fifth of them from training for evaluation."""
    holdout_condition = _fold_condition(0, 5)
    documents = read_table(spark, source_dir, "documents")
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(f"NOT {holdout_condition}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{holdout_condition} AS held_out", "lang_pred", "score", "rejected"
    )
