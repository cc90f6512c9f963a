"""Convert raw documents into packed training sequences in five stages, materializing the output of each.

Each stage has the signature (spark, docs, sf_dir). It takes the previous stage's output as ``docs`` and needs no other
table from ``sf_dir``. All stages except the last preserve the input columns exactly, regardless of their names.

``doc_id`` is the primary key until source mixing intentionally upsamples documents. The first four stages drop rows
with a null ID and deduplicate by ID, keeping the row whose text sorts last. Null text is treated as empty, long texts
are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.exact_duplicates import DigestIndex
from tillhouse.llm.language_id import fit_language_model, predict_language_column
from tillhouse.llm.mixing import assign_round_robin_weights, mix_sources
from tillhouse.llm.packing import explode_pieces, pack_examples
from tillhouse.llm.queries import END_ID, PACKING_TOKENIZER, SOURCE_WEIGHTS, read_table
from tillhouse.llm.selection import deduplicate_by_id, replicate_documents
from tillhouse.llm.simhash import group_near_duplicates
from tillhouse.operators.columns import assign
from tillhouse.session import create_scratch_folder, materialize_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on ``lang`` and drop the documents it rejects, such as those without letters.

    Unlabelled documents are classified too. If there are no labels, no language is known and all documents are dropped.
    """
    docs = deduplicate_by_id(docs)
    return docs.filter(
        ~predict_language_column(spark, fit_language_model(docs))["rejected"]
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts, including empty ones, ignoring whitespace. Keep the longest, breaking ties by smallest ID."""
    docs = deduplicate_by_id(docs)
    dedup_results = DigestIndex(spark, create_scratch_folder(spark).path).deduplicate(
        docs
    )
    return replicate_documents(docs, assign(dedup_results, copies="IF(kept, 1, 0)"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each connected component of SimHash matches. Empty texts form one component."""
    docs = deduplicate_by_id(docs)
    components = group_near_duplicates(docs, shingle_words=3, max_distance=3)
    return replicate_documents(
        docs, assign(components, copies="IF(doc_id = component_id, 1, 0)")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Copies keep their ID, and null counts as a source."""
    docs = deduplicate_by_id(docs)
    return replicate_documents(
        docs, mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates and null IDs. Return one row per piece with its position and token IDs."""
    return explode_pieces(pack_examples(docs, PACKING_TOKENIZER, END_ID))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents. Each result is written as Parquet under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
