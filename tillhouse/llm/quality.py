"""Score text quality using k-nearest neighbours over labelled documents in a latent semantic space."""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.batches import (
    select_id_and_text,
    apply_text_udf,
    rebatch_by_rows,
    l2_normalize_rows,
)
from tillhouse.llm.sampling import collect_stratified_sample

WORD_BUCKETS = 512
SHAPE_BUCKETS = 256
BANDS = 16
TERMS = WORD_BUCKETS + SHAPE_BUCKETS + 4 * BANDS
BLOCK_ROWS = 256

# Maps uppercase letters to "A", lowercase letters and non-ASCII bytes to "a", and digits to "0". Other ASCII is unchanged.
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 128,
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _hashes(values: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, values), np.uint32)


def _hash_trigrams(items: np.ndarray) -> np.ndarray:
    return (
        (items[:-2] * _HASH_MULTIPLIER + items[1:-1]) * _HASH_MULTIPLIER + items[2:]
    ) * _HASH_MULTIPLIER


def _frequency_histogram(hashes: np.ndarray) -> np.ndarray:
    """Sum occurrences by log2 frequency bucket: items seen once, 2-3 times, 4-7 times and so on."""
    counts = np.unique(hashes, return_counts=True)[1]
    return np.bincount(
        np.minimum(np.log2(counts).astype(int), BANDS - 1), counts, BANDS
    )


def term_vector(text: str) -> np.ndarray:
    """Compute square-root-scaled term frequencies for the full text, weighting each feature group equally.

    The groups are hashed words, hashed character-shape trigrams, word lengths, and repetition histograms for words,
    word trigrams and lines. Vocabulary alone would identify the language but would not separate noise from prose.
    """
    data = text.encode()
    words = data.lower().split()
    word_hashes = _hashes(words)
    feature_groups = [
        np.bincount(word_hashes % WORD_BUCKETS, minlength=WORD_BUCKETS),
        np.bincount(
            _hash_trigrams(np.frombuffer(data.translate(_CHAR_SHAPE_TABLE), np.uint8))
            >> 24,
            minlength=SHAPE_BUCKETS,
        ),
        np.bincount(
            np.fromiter(map(len, words), int).clip(max=BANDS - 1), minlength=BANDS
        ),
        _frequency_histogram(word_hashes),
        _frequency_histogram(_hash_trigrams(word_hashes)),
        _frequency_histogram(_hashes(filter(None, data.splitlines()))),
    ]
    return np.sqrt(
        np.concatenate([counts / max(counts.sum(), 1) for counts in feature_groups]),
        dtype=np.float32,
    )


class QualityModel(NamedTuple):
    """A truncated SVD of IDF-weighted term vectors, with the labelled examples projected to unit vectors."""

    centre: np.ndarray
    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def score(self, term_matrix: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the mean label of each row's nearest neighbours, weighted by cosine similarity."""
        if not len(self.labels):
            return np.full(len(term_matrix), 0.5)
        similarities = (
            l2_normalize_rows((term_matrix - self.centre) @ self.projection)
            @ self.examples.T
        )
        k = min(neighbours, len(self.labels))
        kth_similarity = np.partition(similarities, -k, axis=1)[:, [-k]]
        weights = np.where(
            similarities >= np.maximum(kth_similarity - 1e-6, 0), similarities, 0
        )
        scores = (weights @ self.labels + 1e-6 * self.labels.mean()) / (
            weights.sum(axis=1) + 1e-6
        )
        return scores.astype(float).clip(0, 1)


def _fit_svd(
    term_matrix: np.ndarray, labels: np.ndarray, dimensions: int
) -> QualityModel:
    mean = term_matrix.sum(axis=0) / max(len(term_matrix), 1)
    idf = (
        1 + np.log((1 + len(term_matrix)) / (1 + np.count_nonzero(term_matrix, axis=0)))
    ).astype(np.float32)
    weighted = (term_matrix - mean) * idf
    projection = (
        idf[:, None]
        * np.linalg.eigh(weighted.T @ weighted).eigenvectors[:, -dimensions:]
    )
    return QualityModel(
        mean, projection, l2_normalize_rows((term_matrix - mean) @ projection), labels
    )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 4096,
    dimensions: int = 64,
) -> QualityModel:
    """Fit a model on the full text of up to ``max_examples`` documents, roughly balanced between the two classes.

    ``labels`` has columns (doc_id, quality). Values other than 0 and 1, and labels with no matching document, are ignored.
    """
    valid_labels = labels.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "quality AS label"
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    features = apply_text_udf(lambda text: term_vector(text).tobytes(), "binary")
    sample_labels, vectors = collect_stratified_sample(
        documents, matched_labels, features, max_examples
    )
    term_matrix = np.frombuffer(b"".join(vectors), np.float32).reshape(-1, TERMS)
    return _fit_svd(term_matrix, np.array(sample_labels, np.float32), dimensions)


def score_quality(
    documents: DataFrame, model: QualityModel, neighbours: int = 7
) -> DataFrame:
    """Score each (doc_id, text) row on its text alone and return (doc_id, score), from 0 (worst) to 1 (best).

    The model is broadcast and each batch is multiplied against all training examples, so the nearest-neighbour search
    is exact and needs no shuffle. Examples tied with the k-th neighbour are also included.

    Null or empty text is scored normally. Text with no similar example gets the mean training label, or 0.5 if the
    model has no examples. Long text is not truncated. Returns one row per input row, including rows with null or
    duplicate ids. Empty input produces empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = QualityModel(*broadcast_model.value)
        for batch in rebatch_by_rows(batches, BLOCK_ROWS):
            term_matrix = np.array(
                [term_vector(text.as_py()) for text in batch["text"]]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": local_model.score(term_matrix, neighbours),
                }
            )

    return select_id_and_text(documents).mapInArrow(
        score_batches, "doc_id long, score double"
    )
