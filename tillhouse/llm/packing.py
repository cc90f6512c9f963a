"""Pack examples into training sequences using vector bin packing (Panigrahy, Talwar, Uyeda and Wieder, 2011).

Token ids are stored in binary columns as little-endian uint32 values, the format that trainers read.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    select_id_and_text,
    rebatch_by_rows,
    split_batches_by_bytes,
)
from tillhouse.llm.tokenizing import BLOCK_BYTES, encode_texts, broadcast_tokenizer
from tillhouse.operators.columns import assign, project
from tillhouse.session import shuffle_partitions

ID_TYPE = np.dtype("<u4")
WINDOW_PIECES = 2048

_SEGMENT_FIELDS = ("doc_id", "start", "length", "loss_tokens", "doc_tokens", "offset")


class PackingLimits(NamedTuple):
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


def _slice_expr(ids: str, start: str, length: str) -> str:
    """Build a SQL expression that slices ``length`` tokens from ``ids`` at the zero-based offset ``start``."""
    return f"substring({ids}, int({ID_TYPE.itemsize} * {start} + 1), int({ID_TYPE.itemsize} * {length}))"


def _tokenize(
    tokenizer: Broadcast, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    end_token = np.array([end_id], ID_TYPE)
    for batch in split_batches_by_bytes(batches, BLOCK_BYTES):
        ids, offsets = encode_texts(
            *tokenizer.value, pa.concat_arrays([batch["prompt"], batch["text"]])
        )
        encoded = [ids[start:end] for start, end in pairwise(offsets)]
        prompt_ids, text_ids = encoded[: len(batch)], encoded[len(batch) :]
        serialized = [
            np.concatenate([*parts, end_token], dtype=ID_TYPE).tobytes()
            for parts in zip(prompt_ids, text_ids)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "prompt_tokens": list(map(len, prompt_ids)),
                "ids": serialized,
            }
        )


def _split_examples(examples: DataFrame, limits: PackingLimits) -> DataFrame:
    """Split examples that exceed the sequence limits into pieces that fit, leaving the rest intact."""
    with_size = assign(examples, doc_tokens=f"length(ids) DIV {ID_TYPE.itemsize}")
    fits_expr = f"doc_tokens <= {limits.tokens:d} AND doc_tokens - prompt_tokens <= {limits.loss_tokens:d}"
    with_step = assign(
        with_size,
        step=f"IF({fits_expr}, doc_tokens, {min(limits.tokens, limits.loss_tokens):d})",
    )
    exploded = project(
        with_step, "*", start="explode(sequence(0L, doc_tokens - 1, step))"
    )
    return project(
        assign(exploded, length="least(step, doc_tokens - start)"),
        *("doc_id", "start", "length", "doc_tokens"),
        loss_tokens="greatest(0, least(length, start + length - prompt_tokens))",
        ids=_slice_expr("ids", "start", "length"),
    )


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> Iterator[list[int]]:
    """Pack items using the dot-product heuristic and yield the item indices of each bin.

    ``demands`` has one row per resource and one column per item. Every item must fit within ``capacity``.

    Bins are filled one at a time. Among the items that fit, each step picks the one whose demand has the largest dot
    product with the remaining capacity, both normalized by ``capacity``. Ties go to the first item. This favours large
    items and those that use the bin's most available resource.
    """
    scaled_demands = demands / capacity[:, None] ** 2
    unassigned = np.arange(demands.shape[1])
    while len(unassigned):
        remaining = capacity
        candidates = unassigned
        bin_items = []
        while len(candidates):
            best = candidates[
                np.argmax(remaining @ scaled_demands.take(candidates, axis=1))
            ]
            bin_items.append(int(best))
            remaining = remaining - demands[:, best]
            unassigned = unassigned[unassigned != best]
            candidates = candidates[
                (candidates != best)
                & (demands.take(candidates, axis=1) <= remaining[:, None]).all(axis=0)
            ]
        yield bin_items


def _build_sequence(pieces: list[dict], limits: PackingLimits, pad_id: int) -> dict:
    num_tokens = 0
    for piece in pieces:
        piece["offset"] = num_tokens
        num_tokens += piece["length"]
    padding = np.full(
        0 if num_tokens.bit_count() == 1 else limits.tokens - num_tokens,
        pad_id,
        ID_TYPE,
    )
    return {
        "ids": b"".join([*(piece["ids"] for piece in pieces), padding.tobytes()]),
        "segments": pieces,
    }


def _pack_batches(
    limits: PackingLimits, pad_id: int, window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segment_type = pa.struct(dict.fromkeys(_SEGMENT_FIELDS, pa.int64()))
    schema = pa.schema({"ids": pa.binary(), "segments": pa.list_(segment_type)})
    for batch in rebatch_by_rows(batches, window):
        pieces = batch.to_pylist()
        demands = np.array(
            [batch["length"], np.ones(len(batch), np.int64), batch["loss_tokens"]]
        )
        bins = pack_bins(demands, np.array(limits))
        sequences = [
            _build_sequence([pieces[index] for index in bin_items], limits, pad_id)
            for bin_items in bins
        ]
        yield pa.RecordBatch.from_pylist(sequences, schema)


def pack_examples(
    examples: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: PackingLimits = PackingLimits(),
    prompt: str | None = None,
    pad_id: int = 0,
    window: int = WINDOW_PIECES,
) -> DataFrame:
    """Pack (doc_id, text) rows into sequences within all three ``limits`` and return (sequence_id, ids, segments).

    Each example consists of the tokens of the optional ``prompt`` column (excluded from the loss), the text tokens and
    ``end_id``. It is split only if it cannot fit in one sequence. Each piece has an entry in ``segments`` with doc_id,
    start (within the example), length, loss_tokens (at the end of the piece), doc_tokens and offset (within the
    sequence). ``ids`` is padded to the token limit unless its length is a power of two. Sequence ids are unique but
    not consecutive.

    Pieces are repartitioned round-robin, sorted by hash within each partition, and packed ``window`` at a time. The
    sort order also breaks ties. This mixes the corpus, bounds memory usage, and keeps task retries deterministic.

    Null or empty text is encoded as just ``end_id``, and long text is never truncated. Duplicate rows are each packed,
    which preserves upsampling from source mixing. Null ids are passed through. Empty input produces no sequences.
    """
    if min(limits) < 1:
        raise ValueError("Every limit must be positive.")
    spark = examples.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    texts = select_id_and_text(
        examples, prompt=f"coalesce(`{prompt}`, '')" if prompt else "''"
    )
    tokenized = texts.mapInArrow(
        partial(_tokenize, tokenizer, end_id),
        "doc_id long, prompt_tokens long, ids binary",
    )

    # Each partition ends with a partially filled sequence, so use fewer partitions for small inputs.
    num_partitions = max(
        1, min(shuffle_partitions(spark), math.ceil(examples.count() / window))
    )
    pieces = _split_examples(tokenized, limits).repartition(num_partitions)
    sorted_pieces = pieces.sortWithinPartitions(
        F.xxhash64("doc_id", "start"), *pieces.columns
    )
    schema = f"ids binary, segments array<struct<{', '.join(f'{name}: long' for name in _SEGMENT_FIELDS)}>>"
    sequences = sorted_pieces.mapInArrow(
        partial(_pack_batches, limits, pad_id, window), schema
    )
    return sequences.selectExpr("monotonically_increasing_id() AS sequence_id", "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its position, token ``ids`` and their CRC-32."""
    pieces = assign(
        project(sequences, "sequence_id", "ids", "inline(segments)"),
        ids=_slice_expr("ids", "offset", "length"),
    )
    piece_exprs = ("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens")
    return pieces.selectExpr(
        *piece_exprs, "sequence_id", "offset", "loss_tokens", "ids"
    )
