"""Weighted source mixing that samples by thresholding a hash of the document id, so documents are never sorted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import select_id_and_text
from tillhouse.operators.columns import assign, project, summarize, union_all
from tillhouse.operators.joins import find_hot_keys, join_salted, join_skewed
from tillhouse.operators.ordering import number_rows
from tillhouse.session import materialize_to_parquet

SAMPLING_HASH_BITS = 60
BUCKET_BITS = 10

_WORD_COUNT_SQL = r"CAST(regexp_count(text, '[^\\x20\\x09-\\x0D]+') AS BIGINT)"
# Null-safe join key, so that documents with a null source join like any others.
_SOURCE_KEY_SQL = "coalesce(concat('=', source), '')"


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Return (source, weight), assigning ``weights`` round-robin to the sources in code point order, nulls last."""
    ranked = number_rows(
        documents.select("source").distinct(),
        [F.asc_nulls_last("source")],
        "place",
        start=0,
    )
    weight = F.lit([float(value) for value in weights])[F.col("place") % len(weights)]
    return ranked.select("source", weight.alias("weight"))


def _allocate_word_budgets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate ``share`` of all words by weight, iteratively redistributing any excess over a source's epoch cap."""
    cap_sql = f"{max_epochs:d}D * source_size"
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped_sql = f"weight * {words_per_weight!r}D > {cap_sql}"
        num_capped, remaining_words, uncapped_weight = summarize(
            sources,
            now_full=f"count_if({is_capped_sql})",
            remaining=f"{share!r}D * sum(source_size) - sum(IF({is_capped_sql}, {cap_sql}, 0))",
            open_weight=f"sum(IF({is_capped_sql}, 0, weight))",
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return assign(
                sources,
                share=f"{share!r}D",
                target=f"least(weight * {words_per_weight!r}D, {cap_sql})",
            )
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_num_capped = num_capped


def _compute_sampling_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each (origin, share, missing), find the hash threshold whose sample is closest to ``missing`` words.

    A histogram over the leading bits of the hash (``draw``) locates the bucket where the cumulative word count crosses
    the target. Only that bucket is refined using the next bits, until it contains a single hash value.
    """
    docs = doc_sizes.filter("size > 0")
    targets = assign(targets, prefix="0L")
    thresholds = []
    for shift in range(SAMPLING_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucketed = assign(
            docs,
            prefix=f"shiftright(draw, {shift + BUCKET_BITS})",
            bucket=f"shiftright(draw, {shift})",
        )
        if thresholds:
            bucketed = join_skewed(
                bucketed,
                targets.select("origin", "prefix"),
                ["origin", "prefix"],
                "left_semi",
            )
        histogram = summarize(
            bucketed,
            "origin",
            "prefix",
            "bucket",
            words="sum(size)",
            low="min(draw)",
            high="max(draw)",
        )
        cumulative = assign(
            histogram,
            below="sum(words) OVER (PARTITION BY origin, prefix ORDER BY bucket) - words",
        )
        residuals = assign(
            cumulative.join(targets, ["origin", "prefix"]), missing="missing - below"
        )
        boundaries = materialize_to_parquet(
            residuals.filter("0 <= missing AND missing < words")
        )

        threshold_sql = "low + IF(2 * missing >= words, 1, 0)"
        thresholds.append(
            project(
                boundaries.filter("low = high"),
                "origin",
                "share",
                threshold=threshold_sql,
            )
        )
        targets = project(
            boundaries.filter("low < high"),
            "origin",
            "share",
            "missing",
            prefix="bucket",
        )
        if targets.isEmpty():
            break
    return union_all(thresholds)


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    shares: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each (doc_id, text, source) row, given ``weights`` (source, weight).

    Each value in ``shares`` is a budget, as a multiple of the total word count. Returns one row per document and
    budget: (doc_id, source, share, size, source_size, target, copies, taken). A source's ``target`` is its weighted
    portion of the budget, capped at ``max_epochs`` times its size. Each document is included once per full epoch, and
    once more if its hash is below a threshold, which meets the target to within half a document. The hash depends
    only on ``seed`` and the id, so sampling is deterministic and a smaller budget's mix is a subset of a larger one's.

    ``size`` is the word count of the full text split on ASCII whitespace, or 0 for null or empty text. Null is treated
    as a regular source. Multiple weights for a source are summed, and a source without a positive weight is not
    sampled. Rows that share an id, including null, are counted and returned separately but get the same number of
    copies. Empty input returns no rows.
    """
    hash_sql = (
        f"shiftrightunsigned(xxhash64({seed:d}, doc_id), {64 - SAMPLING_HASH_BITS})"
    )
    docs = select_id_and_text(documents, source="CAST(source AS STRING)")
    doc_sizes = assign(
        materialize_to_parquet(project(docs, "doc_id", "source", size=_WORD_COUNT_SQL)),
        origin=_SOURCE_KEY_SQL,
        draw=hash_sql,
    )
    weight_sums = summarize(
        project(weights, "weight", origin=_SOURCE_KEY_SQL),
        "origin",
        weight="sum(CAST(weight AS DOUBLE))",
    )
    totals = summarize(
        doc_sizes, "origin", source_size="sum(size)", documents="count(*)"
    )
    sources = materialize_to_parquet(
        assign(
            totals.join(weight_sums, "origin", "left"), weight="greatest(weight, 0D)"
        )
    )

    targets = assign(
        union_all(
            _allocate_word_budgets(sources, share, max_epochs)
            for share in sorted(set(map(float, shares)))
        ),
        epochs="CAST(round(target) AS BIGINT) DIV greatest(source_size, 1)",
        missing="CAST(round(target) AS BIGINT) % greatest(source_size, 1)",
    )
    thresholds = _compute_sampling_thresholds(
        doc_sizes, targets.filter("missing > 0").select("origin", "share", "missing")
    )
    sampling_plan = materialize_to_parquet(
        targets.join(thresholds, ["origin", "share"], "left")
    )

    joined = join_salted(
        doc_sizes,
        sampling_plan,
        "origin",
        find_hot_keys(sources, "origin", "documents"),
    )
    with_copies = assign(joined, copies="epochs + IF(draw < threshold, 1, 0)")
    return project(
        with_copies,
        "doc_id",
        "source",
        "share",
        "size",
        "source_size",
        "target",
        "copies",
        taken="copies * size",
    )
