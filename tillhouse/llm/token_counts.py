"""Count tokens without materializing token ids: tokenize each distinct pre-token once, then join and sum the counts."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillhouse.llm.batches import select_id_and_text, split_batches_by_bytes
from tillhouse.llm.tokenizing import BLOCK_BYTES, split_words, broadcast_tokenizer
from tillhouse.operators.columns import assign, project, repeat_rows, summarize
from tillhouse.operators.joins import join_skewed
from tillhouse.session import materialize_to_parquet

MAX_COMMON = 1 << 19
MAX_COMMON_BYTES = 48

# Sentinel for any added token, which counts as one token. Real pre-tokens are never empty.
_ADDED_TOKEN = ""


def _pre_tokenize(
    tokenizer: Tokenizer, cache: list, texts: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct pre-tokens, the dictionary index of each occurrence, and per-text offsets into those indices."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = sorted(
        (token.content for token in tokenizer.get_added_tokens_decoder().values()),
        key=len,
        reverse=True,
    )
    added_token_regex = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")

    def pre_tokenize_word(word: str) -> list[str]:
        parts = added_token_regex.split(word)
        normalized = (
            map(normalizer.normalize_str, parts) if normalizer is not None else parts
        )
        sentinels = [_ADDED_TOKEN] * (len(parts) - 1)
        return sentinels + [
            token
            for part in normalized
            for token, _ in pre_tokenizer.pre_tokenize_str(part)
        ]

    words = split_words(texts)
    word_pre_tokens = words.convert(
        lambda word_batch: list(map(pre_tokenize_word, word_batch)), pa.string(), cache
    )
    encoded = word_pre_tokens.values.dictionary_encode()
    return encoded.dictionary, *words.spell(
        pa.LargeListArray.from_arrays(word_pre_tokens.offsets, encoded.indices)
    )


def _block_frequencies(
    tokenizer: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, BLOCK_BYTES):
        pre_tokens, indices, _ = _pre_tokenize(*tokenizer.value, batch["text"])
        yield pa.record_batch(
            {"pre_token": pre_tokens, "frequency": np.bincount(indices)}
        )


def _add_piece_counts(
    tokenizer: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = tokenizer.value[0].model
    for batch in batches:
        piece_counts = [
            1 if text == _ADDED_TOKEN else len(model.tokenize(text))
            for text in batch["pre_token"].to_pylist()
        ]
        yield batch.append_column("pieces", pa.array(piece_counts, pa.int32()))


def _build_vocabulary(texts: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return each distinct pre-token in the corpus with its ``frequency`` and subword count (``pieces``)."""
    schema = "pre_token string, frequency long"
    batch_frequencies = texts.select("text").mapInArrow(
        partial(_block_frequencies, tokenizer), schema
    )
    frequencies = summarize(batch_frequencies, "pre_token", frequency="sum(frequency)")
    return frequencies.mapInArrow(
        partial(_add_piece_counts, tokenizer), f"{schema}, pieces int"
    )


def _get_most_common(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent short pre-tokens, using a histogram to avoid a sort."""
    short_pre_tokens = vocabulary.filter(
        f"octet_length(pre_token) <= {MAX_COMMON_BYTES}"
    )
    bucketed = assign(short_pre_tokens, band="floor(4 * log2(frequency))")
    histogram = summarize(bucketed, "band", size="count(*)").collect()
    excluded_bands = [
        band
        for band, _ in histogram
        if sum(size for other_band, size in histogram if other_band >= band) > limit
    ]
    return (
        bucketed.filter(f"band > {max(excluded_bands, default=-1)}")
        .select("pre_token", "pieces")
        .toArrow()
    )


def _document_frequencies(
    tokenizer: Broadcast, common: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each document's token count from common pre-tokens and the frequencies of its rare pre-tokens."""
    for batch in split_batches_by_bytes(batches, BLOCK_BYTES):
        pre_tokens, indices, offsets = _pre_tokenize(*tokenizer.value, batch["text"])
        common_indices = pc.index_in(pre_tokens, value_set=common.value["pre_token"])
        piece_counts = (
            common.value["pieces"].take(common_indices).fill_null(0).to_numpy()
        )
        is_rare = common_indices.is_null().to_numpy(zero_copy_only=False)

        common_tokens = []
        rare_indices = []
        rare_frequencies = []
        for doc_indices in np.split(indices, offsets[1:-1]):
            unique_indices, frequencies = np.unique(doc_indices, return_counts=True)
            common_tokens.append(piece_counts[unique_indices] @ frequencies)
            rare_indices.append(unique_indices[is_rare[unique_indices]])
            rare_frequencies.append(frequencies[is_rare[unique_indices]])

        rare_arrays = [
            pre_tokens.take(np.concatenate(rare_indices)),
            np.concatenate(rare_frequencies),
        ]
        rare_lists = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, rare_indices)]),
            pa.StructArray.from_arrays(rare_arrays, ["pre_token", "frequency"]),
        )
        with_counts = batch.drop_columns("text").append_column(
            "common_tokens", pa.array(common_tokens, pa.int64())
        )
        yield with_counts.append_column("rare", rare_lists)


def count_tokens(
    documents: DataFrame, tokenizer_file: str, max_common: int = MAX_COMMON
) -> DataFrame:
    """Compute exact token counts for (doc_id, text) rows and return (doc_id, n_bytes, n_tokens).

    The first pass finds the distinct pre-tokens in the corpus and counts the subwords of each one once. The second
    pass joins those counts to each document's pre-token frequencies. Up to ``max_common`` of the most frequent
    pre-tokens are broadcast and joined map-side, since they would be hot keys and dominate the shuffle. The rest use
    a shuffle join, so ``max_common`` does not affect the result.

    No special tokens are added, but one that appears in the text counts as a single token. Null or empty text has
    0 bytes and 0 tokens. Long text is not truncated. Returns one row per input row, including rows with null or
    duplicate ids. Empty input produces empty output.
    """
    spark = documents.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    # The version hash distinguishes texts that share a doc_id. There can be billions of these when the id is null.
    texts = assign(
        select_id_and_text(documents),
        version="xxhash64(text)",
        n_bytes="CAST(octet_length(text) AS BIGINT)",
    )
    vocabulary = materialize_to_parquet(_build_vocabulary(texts, tokenizer))
    common = spark.sparkContext.broadcast(_get_most_common(vocabulary, max_common))

    schema = "doc_id long, version long, n_bytes long, common_tokens long"
    schema += ", rare array<struct<pre_token: string, frequency: long>>"
    doc_counts = materialize_to_parquet(
        texts.mapInArrow(partial(_document_frequencies, tokenizer, common), schema)
    )
    rare_counts = join_skewed(
        project(doc_counts, "doc_id", "version", "inline(rare)"),
        vocabulary.drop("frequency"),
        "pre_token",
    )
    subtotals = project(
        doc_counts, "doc_id", "version", "n_bytes", tokens="common_tokens"
    ).unionByName(
        project(rare_counts, "doc_id", "version", tokens="frequency * pieces"),
        allowMissingColumns=True,
    )
    totals = summarize(
        subtotals,
        "doc_id",
        "version",
        copies="count(n_bytes)",
        n_bytes="max(n_bytes)",
        total="sum(tokens)",
    )
    return project(
        repeat_rows(totals, "copies"), "doc_id", "n_bytes", n_tokens="total DIV copies"
    )
