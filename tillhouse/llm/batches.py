"""Helpers for passing text to Python UDFs and processing Arrow batches in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.operators.columns import project

# Spark strings can hold arbitrary bytes, and a single invalid UTF-8 value would fail the job when Python decodes it.
VALID_TEXT_SQL = "make_valid_utf8(coalesce(CAST(text AS STRING), ''))"


def select_id_and_text(documents: DataFrame, /, **extra_columns: str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text``, and the ``extra_columns`` SQL expressions over the input columns.

    Null text becomes an empty string, and invalid UTF-8 bytes become the replacement character U+FFFD.
    """
    return project(
        documents, doc_id="CAST(doc_id AS BIGINT)", text=VALID_TEXT_SQL, **extra_columns
    )


def apply_text_udf(func: Callable[[str], object], return_type: str) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, decoding one value at a time and treating null as empty."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return F.arrow_udf(apply_to_batch, spark_type)(F.expr(VALID_TEXT_SQL))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly into chunks of up to ``max_bytes`` of ``text``, plus the row that crosses the limit."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        total_bytes = int(sizes.sum()) + 1
        chunk_ids = (
            (np.cumsum(sizes) - sizes) * -(-total_bytes // max_bytes) // total_bytes
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def rebatch_by_rows(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of exactly ``batch_size`` rows. The final batch may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        while len(batch) >= (rows_needed := batch_size - sum(map(len, pending))):
            yield pa.concat_batches([*pending, batch.slice(0, rows_needed)])
            pending, batch = [], batch.slice(rows_needed)
        pending.append(batch)
    if any(map(len, pending)):
        yield pa.concat_batches(pending)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a string or binary array, and each value's start offset followed by the final end offset."""
    _, offset_buffer, data_buffer = values.buffers()
    is_large = values.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        offset_buffer,
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """Return a matrix view with one row per binary value. Requires a non-empty array of equal-length values."""
    return get_bytes_and_offsets(values)[0].view(dtype).reshape(len(values), -1)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialise each matrix row to a binary value. This is the inverse of ``binary_to_matrix``."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm without overflow or underflow. Zero rows stay zero."""
    max_abs = np.abs(matrix).max(axis=-1, keepdims=True, initial=0)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=-1, keepdims=True), 1)
