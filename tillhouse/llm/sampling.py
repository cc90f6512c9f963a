"""Deterministic, size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import select_id_and_text
from tillhouse.operators.columns import assign, summarize
from tillhouse.operators.joins import join_skewed
from tillhouse.session import materialize_to_parquet

_UNIFORM_HASH_EXPR = "(shiftrightunsigned(xxhash64(doc_id), 11) / pow(2, 53))"


def collect_stratified_sample(
    documents: DataFrame, labels: DataFrame, features: Column, max_rows: int
) -> tuple[list, list]:
    """Collect the labels and ``features`` of up to ``max_rows`` documents, ordered by a hash of doc_id.

    ``labels`` has columns (doc_id, label). Classes are roughly balanced where enough documents are available. Null
    ids, labels and features are dropped, and ids are deduplicated by taking the maximum label and features. Ids are
    sampled from the narrow labels table, so no text is shuffled and features are computed only for the sample.
    """
    deduped_labels = summarize(labels.dropna(), "doc_id", label="max(label)")
    with_class_size = join_skewed(
        deduped_labels,
        materialize_to_parquet(summarize(labels, "label", size="count(*)")),
        "label",
    )
    sampled_labels = (
        assign(with_class_size, place=f"size * {_UNIFORM_HASH_EXPR}")
        .orderBy("place", "doc_id")
        .limit(max_rows)
    )
    sampled_docs = select_id_and_text(documents).join(
        F.broadcast(sampled_labels.select("doc_id", "label")), "doc_id"
    )
    with_features = sampled_docs.select("doc_id", "label", features.alias("features"))
    sample = summarize(
        with_features,
        "doc_id",
        "label",
        features="max(features)",
        draw=f"min({_UNIFORM_HASH_EXPR})",
    ).toArrow()
    sample = sample.drop_null().sort_by("draw")
    return sample["label"].to_pylist(), sample["features"].to_pylist()
