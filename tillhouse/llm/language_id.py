"""Language identification by averaged embeddings of hashed subwords and a linear softmax (Joulin et al., 2017)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.llm.batches import apply_text_udf
from tillhouse.llm.sampling import collect_stratified_sample

UNDETERMINED_LANGUAGE = "und"
BUCKETS = 1 << 16
EMBEDDING_DIM = 16
MAX_NGRAM_LENGTH = 4
LEARNING_RATE = 0.1
CALIBRATION_STRIDE = 5

_SPACE_CODE_POINT = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARACTERS_AT_ONCE = 1 << 16


def _hash_subwords(text: str) -> Iterator[np.ndarray]:
    """Yield chunks of hash buckets for all character n-grams of the lower-cased words, including word boundaries."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    in_word = (code_points > 127) | (
        (code_points >= ord("a")) & (code_points <= ord("z"))
    )
    code_points = np.where(in_word, code_points, _SPACE_CODE_POINT)[
        in_word | np.append(True, in_word[:-1])
    ]
    for start in range(0, len(code_points), _CHARACTERS_AT_ONCE):
        chunk = code_points[start : start + _CHARACTERS_AT_ONCE + MAX_NGRAM_LENGTH - 1]
        is_letter = chunk != _SPACE_CODE_POINT
        hashes = chunk[:_CHARACTERS_AT_ONCE] * _HASH_MULTIPLIER
        ngram_hashes = [hashes[is_letter[: len(hashes)]]]
        is_valid = np.ones(len(hashes), bool)
        for offset in range(1, min(MAX_NGRAM_LENGTH, len(chunk))):
            next_chars = chunk[offset : offset + len(hashes)]
            hashes = (
                (hashes ^ hashes >> 15)[: len(next_chars)] + next_chars
            ) * _HASH_MULTIPLIER
            ngram_hashes.append(hashes[is_valid[: len(hashes)]])
            is_valid = (
                is_valid[: len(hashes)] & is_letter[offset : offset + len(hashes)]
            )
        yield np.concatenate(ngram_hashes) >> 16


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _encode_subword_counts(text: str) -> bytes | None:
    """Serialise the text's distinct buckets followed by their counts as uint32, or return None if it has no letters."""
    if not _has_letter(text):
        return None
    counts = sum(
        np.bincount(buckets, minlength=BUCKETS) for buckets in _hash_subwords(text)
    )
    return np.array([np.flatnonzero(counts), counts[counts > 0]], np.uint32).tobytes()


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class LanguageModel(NamedTuple):
    """A fitted language classifier.

    The logit scale approaches ``sharpness`` for long texts and is half of that at ``half_length`` subwords.
    """

    languages: Sequence[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0

    def probabilities(
        self, logits: np.ndarray, num_subwords: np.ndarray | int
    ) -> np.ndarray:
        """Convert raw logits to calibrated probabilities."""
        return _softmax(
            logits.astype(float)
            * self.sharpness
            * num_subwords
            / (num_subwords + self.half_length)
        )

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its calibrated probability."""
        if not (self.languages and _has_letter(text)):
            return UNDETERMINED_LANGUAGE, 0.0
        embedding_sum = np.zeros(EMBEDDING_DIM)
        num_subwords = 0
        for buckets in _hash_subwords(text):
            embedding_sum += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            num_subwords += len(buckets)
        probs = self.probabilities(
            embedding_sum / num_subwords @ self.output, num_subwords
        )
        return self.languages[probs.argmax()], float(probs.max())


def _train_sgd(
    bags: Sequence[np.ndarray], labels: np.ndarray, languages: Sequence[str], steps: int
) -> LanguageModel:
    """Train by SGD, one example per step, with a per-bucket AdaGrad learning rate so that rare subwords are learned."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((BUCKETS, EMBEDDING_DIM), np.float32)
    output_weights = rng.standard_normal((EMBEDDING_DIM, len(languages)), np.float32)
    grad_sq_sums = np.full(BUCKETS, 1e-6, np.float32)
    for step, example_idx in enumerate(
        rng.integers(len(bags), size=steps) if bags else ()
    ):
        buckets, counts = bags[example_idx].astype(np.intp)
        frequencies = (counts / counts.sum()).astype(np.float32)
        bucket_embeddings = embeddings.take(buckets, axis=0)
        hidden = frequencies @ bucket_embeddings
        error = _softmax(hidden @ output_weights)
        error[labels[example_idx]] -= 1
        gradient = output_weights @ error
        lr = LEARNING_RATE * (1 - step / steps)
        grad_sq_sums[buckets] = bucket_sq_sums = grad_sq_sums[
            buckets
        ] + frequencies**2 * (gradient @ gradient)
        embeddings[buckets] = bucket_embeddings - np.outer(
            lr * frequencies / np.sqrt(bucket_sq_sums), gradient
        )
        output_weights -= lr * np.outer(hidden, error)
    return LanguageModel(languages, embeddings, output_weights)


def _calibrate(
    model: LanguageModel, bags: Sequence[np.ndarray], labels: np.ndarray
) -> LanguageModel:
    """Grid-search the logit scale that minimises holdout log loss. A weak prior keeps it near 1 on small samples."""
    if not bags:
        return model
    num_subwords = np.array([[counts.sum()] for _, counts in bags])
    logits = (
        np.array([counts @ model.embeddings[buckets] for buckets, counts in bags])
        / num_subwords
        @ model.output
    )

    def loss(candidate: LanguageModel) -> float:
        label_probs = candidate.probabilities(logits, num_subwords)[
            np.arange(len(labels)), labels
        ]
        return np.log(candidate.sharpness) ** 2 - np.log(label_probs + 1e-3).sum()

    grid = [
        (2 ** (power / 4), length)
        for power in range(-12, 13)
        for length in (0, *4 ** np.arange(1, 6))
    ]
    return min(
        (
            model._replace(sharpness=scale, half_length=float(length))
            for scale, length in grid
        ),
        key=loss,
    )


def fit_language_model(
    documents: DataFrame, max_examples: int = 4000, steps: int = 6000
) -> LanguageModel:
    """Fit a classifier on up to ``max_examples`` untruncated (doc_id, text, lang) rows, sampled evenly by language.

    Every fifth example of each language is held out to calibrate the probabilities. Rows with no id, no language or
    no letters are ignored, and duplicate rows count once. If there are no examples, the model has no languages.
    """
    labels = documents.selectExpr("doc_id", "CAST(lang AS STRING) AS label")
    names, encoded = collect_stratified_sample(
        documents,
        labels,
        apply_text_udf(_encode_subword_counts, "binary"),
        max_examples,
    )
    languages, label_ids = np.unique(np.array(names, object), return_inverse=True)
    bags = [np.frombuffer(bag, np.uint32).reshape(2, -1) for bag in encoded]
    is_holdout = np.zeros(len(bags), bool)
    for label_id in range(len(languages)):
        is_holdout[
            np.flatnonzero(label_ids == label_id)[
                CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE
            ]
        ] = True

    model = _train_sgd(
        [bags[i] for i in np.flatnonzero(~is_holdout)],
        label_ids[~is_holdout],
        list(languages),
        steps,
    )
    return _calibrate(
        model, [bags[i] for i in np.flatnonzero(is_holdout)], label_ids[is_holdout]
    )


def predict_language_column(
    spark: SparkSession, model: LanguageModel, min_confidence: float = 0.5
) -> Column:
    """Return a (lang_pred, score, rejected) struct for the ``text`` column. See ``identify_languages`` for details."""
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    def predict_language(text: str) -> tuple[str, float, bool]:
        language, score = LanguageModel(*broadcast_model.value).predict(text)
        return language, score, score <= min_confidence

    return apply_text_udf(
        predict_language, "struct<lang_pred: string, score: double, rejected: boolean>"
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_confidence: float = 0.5
) -> DataFrame:
    """Predict the language of each (doc_id, text) row from its text and return (doc_id, lang_pred, score, rejected).

    ``score`` is the calibrated probability of ``lang_pred``, with ties broken by language name. A prediction is
    ``rejected`` unless its score exceeds ``min_confidence``; by default it must be more likely right than wrong.

    The result is ``und`` with score 0 if the text is null, empty or has no letters, or if the model has no languages.
    Long texts are not truncated. Each input row produces one output row, even if its id is null or duplicated, and
    empty input returns no rows. The model has a fixed size and is broadcast, so no shuffle is needed.
    """
    prediction = predict_language_column(
        documents.sparkSession, model, min_confidence
    ).alias("judged")
    return documents.select("doc_id", prediction).select("doc_id", "judged.*")
