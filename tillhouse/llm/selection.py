"""Apply operator decisions, keyed by doc_id, to the source documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.columns import project, repeat_rows, summarize
from tillhouse.operators.joins import join_skewed
from tillhouse.session import materialize_to_parquet


def _wrap_in_struct(documents: DataFrame) -> DataFrame:
    """Wrap each row in a struct alongside its doc_id to avoid name collisions with temporary columns."""
    return project(documents, "doc_id", document="struct(*)")


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and deduplicate the rest, keeping the row whose text sorts last for each id.

    Duplicates are detected from the id column alone, so only rows with duplicate ids are compared.
    """
    non_null_docs = documents.filter("doc_id IS NOT NULL")
    duplicate_ids = (
        summarize(non_null_docs, "doc_id", size="count(*)")
        .filter("size > 1")
        .select("doc_id")
    )
    if not duplicate_ids.count():
        return non_null_docs
    wrapped = _wrap_in_struct(non_null_docs)
    duplicate_ids = materialize_to_parquet(duplicate_ids)
    max_document_expr = (
        "max_by(document, struct(document.text, CAST(document AS STRING)))"
    )
    deduped = summarize(
        join_skewed(wrapped, duplicate_ids, "doc_id", "left_semi"),
        "doc_id",
        document=max_document_expr,
    )
    return (
        join_skewed(wrapped, duplicate_ids, "doc_id", "left_anti")
        .unionByName(deduped)
        .select("document.*")
    )


def replicate_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Replicate each document according to ``decisions`` (doc_id, copies), defaulting to one copy.

    Only decisions with ``copies <> 1`` are joined. They are materialized first so that Spark knows their size and can
    broadcast them instead of shuffling the text.
    """
    overrides = materialize_to_parquet(
        decisions.filter("copies <> 1").select("doc_id", "copies")
    )
    with_copies = (
        _wrap_in_struct(documents)
        .join(overrides, "doc_id", "left")
        .fillna(1, ["copies"])
    )
    return repeat_rows(with_copies, "copies").select("document.*")
