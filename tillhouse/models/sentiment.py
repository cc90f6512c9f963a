"""Detects negative reviews from their text using logistic regression on hashed unigrams and bigrams."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tillhouse.models.evaluation import EvaluationResult
from tillhouse.operators.columns import assign, project, summarize
from tillhouse.session import materialize, create_scratch_folder

# Feature hashing needs no vocabulary, so the model size is fixed regardless of corpus size.
NUM_FEATURES = 2**16
REGULARIZATION = 0.01
ITERATIONS = 15


def _with_features(reviews: DataFrame) -> DataFrame:
    """Add hashed unigram and bigram features. Bigrams let the model distinguish 'not bad' from 'bad'."""
    tokenized = assign(
        reviews,
        words=r"regexp_extract_all(lower(text), r'[\p{L}\p{M}\p{N}]+|\p{So}', 0)",
    )
    bigrams_expr = "transform(slice(words, 2, size(words)), (word, index) -> words[index] || ' ' || word)"
    terms = assign(tokenized, terms=f"concat(words, {bigrams_expr})")
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    ).transform(terms)


def _has_both_classes(negative_rate: float | None) -> bool:
    return negative_rate is not None and 0 < negative_rate < 1


def _train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit the model, then save and reload it to drop its training summary.

    The summary references the session, which Spark 4.1 cannot serialize for executors once it has observed any metric.
    """
    path = (create_scratch_folder(examples.sparkSession) / "model").path
    LogisticRegression(
        maxIter=ITERATIONS, regParam=REGULARIZATION, standardization=False
    ).fit(examples).save(path)
    return LogisticRegressionModel.load(path)


def predict_review_sentiment(
    reviews: DataFrame, held_out_from: date = date(2018, 7, 1)
) -> EvaluationResult:
    """Train on silver reviews created before ``held_out_from`` and predict the probability that the rest are negative.

    A negative review has a score of 1 or 2. Only distinct reviews with a message, a creation date and a score of 1 to 5
    are used.
    """
    valid_reviews = reviews.filter(
        "review_comment_message <> '' AND review_creation_date IS NOT NULL AND review_score BETWEEN 1 AND 5"
    )
    labelled = project(
        valid_reviews.distinct(),
        "review_id",
        "order_id",
        text="concat_ws(' ', review_comment_title, review_comment_message)",
        label="double(review_score <= 2)",
        held_out=f"review_creation_date >= DATE '{held_out_from}'",
    )
    examples = materialize(
        _with_features(labelled).select(
            "review_id", "order_id", "label", "held_out", "features"
        )
    )
    train_negative_rate, held_out_negative_rate = summarize(
        examples,
        training="avg(label) FILTER (WHERE NOT held_out)",
        held_out="avg(label) FILTER (WHERE held_out)",
    ).first()

    held_out = examples.filter("held_out")
    if _has_both_classes(train_negative_rate):
        scored = _train(examples.filter("NOT held_out")).transform(held_out)
        scored = scored.withColumn("p_negative", vector_to_array("probability")[1])
    else:
        scored = assign(
            held_out,
            p_negative=f"double({0.5 if train_negative_rate is None else train_negative_rate})",
        )

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_negative", numBins=0)
    auc = (
        evaluator.evaluate(scored)
        if _has_both_classes(held_out_negative_rate)
        else None
    )
    predictions = scored.selectExpr(
        "review_id", "order_id", "label = 1 AS is_negative", "p_negative"
    )
    return EvaluationResult(predictions, {"auc": auc})
