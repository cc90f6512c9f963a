"""Predicts an order's delivery time in days at the time of purchase.

A linear regression is fitted on log-transformed days, so outliers such as lost parcels do not inflate every prediction.
Predictions are then adjusted by the mean residuals of the destination state and the order's sellers.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tillhouse import schemas
from tillhouse.analytics.logistics import ROUTE_DISTANCE, get_party_locations
from tillhouse.functions.dates import days_between
from tillhouse.layers.silver import SilverLayer
from tillhouse.models.evaluation import EvaluationResult
from tillhouse.operators.columns import assign, project, summarize
from tillhouse.operators.joins import join_skewed
from tillhouse.session import materialize

# Smoothing strength: each correction is shrunk as if the group had this many extra orders with zero residual.
PRIOR_ORDERS = 5

# All features are known at purchase time. Nulls are imputed with 0 and flagged by a missing-value indicator.
FEATURE_EXPRS = {
    "promised": "log1p(abs(promised_days))",
    "farthest": "farthest_km / 1000",
    "mean_distance": "mean_km / 1000",
    "root_distance": "sqrt(mean_km / 1000)",
    "sellers": "log(seller_count)",
    "lines": "log(line_count)",
    "freight": "log1p(freight / line_count)",
}

_ORDER_COLUMNS = (
    "order_id",
    "held_out",
    "actual_days",
    "promised_days",
    "customer_state",
)


def _build_shipments(silver: SilverLayer, held_out_from: date) -> DataFrame:
    """Return one row per seller of each training or held-out order. Orders without lines get one null-seller row."""
    purchased_col = "order_purchase_timestamp"
    delivered_col = "order_delivered_customer_date"
    cutoff = f"TIMESTAMP_NTZ '{held_out_from}'"
    is_eligible = f"{delivered_col} >= {purchased_col} AND ({delivered_col} < {cutoff} OR {purchased_col} >= {cutoff})"
    orders = project(
        silver.table(schemas.ORDERS).filter(is_eligible),
        "order_id",
        "customer_id",
        held_out=f"{purchased_col} >= {cutoff}",
        actual_days=days_between(purchased_col, delivered_col),
        promised_days=days_between(purchased_col, "order_estimated_delivery_date"),
    )
    located_orders = join_skewed(
        orders, get_party_locations(silver, "customer"), "customer_id", "left"
    )
    items = silver.table(schemas.ORDER_ITEMS)
    shipments = summarize(
        items,
        "order_id",
        "seller_id",
        line_count="count(*)",
        freight="double(sum(freight_value))",
    )
    located_shipments = join_skewed(
        shipments, get_party_locations(silver, "seller"), "seller_id", "left"
    )
    orders_without_lines = located_orders.join(
        items.select("order_id").distinct(), "order_id", "left_anti"
    )
    routes = join_skewed(located_shipments, located_orders, "order_id").unionByName(
        orders_without_lines, allowMissingColumns=True
    )
    return project(
        routes, *_ORDER_COLUMNS, "seller_id", "line_count", "freight", km=ROUTE_DISTANCE
    )


def _build_examples(shipments: DataFrame) -> DataFrame:
    """Aggregate shipments to one row per order, with ``label`` and ``features`` columns."""
    orders = summarize(
        shipments,
        *_ORDER_COLUMNS,
        farthest_km="max(km)",
        mean_km="avg(km)",
        seller_count="count(*)",
        line_count="sum(line_count)",
        freight="sum(freight)",
    )
    input_exprs = {name: f"coalesce({expr}, 0)" for name, expr in FEATURE_EXPRS.items()}
    input_exprs |= {
        f"no_{name}": f"double({expr} IS NULL)" for name, expr in FEATURE_EXPRS.items()
    }
    order_features = project(
        orders, *_ORDER_COLUMNS, label="log1p(actual_days)", **input_exprs
    )
    return (
        VectorAssembler(inputCols=list(input_exprs), outputCol="features")
        .transform(order_features)
        .drop(*input_exprs)
    )


def _compute_group_residuals(scored: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's mean residual on the training orders, shrunk toward 0 for small groups."""
    smoothed_residual = f"sum(label - prediction) / (count(*) + {PRIOR_ORDERS})"
    return summarize(
        scored.filter("NOT held_out"), group_col, correction=smoothed_residual
    )


def _predict(examples: DataFrame, shipments: DataFrame) -> DataFrame:
    """Fit the model and return the held-out orders with a log-scale ``prediction``."""
    model = LinearRegression(solver="normal", regParam=1e-4).fit(
        examples.filter("NOT held_out")
    )
    scored = model.transform(examples).drop("features")
    scored = join_skewed(
        scored,
        _compute_group_residuals(scored, "customer_state"),
        "customer_state",
        "left",
    )
    scored = assign(scored, prediction="prediction + coalesce(correction, 0)").drop(
        "correction"
    )

    per_seller = join_skewed(
        shipments.select("order_id", "seller_id"), scored, "order_id"
    )
    corrected = join_skewed(
        per_seller.filter("held_out"),
        _compute_group_residuals(per_seller, "seller_id"),
        "seller_id",
        "left",
    )
    return summarize(
        corrected,
        "order_id",
        "actual_days",
        prediction="avg(prediction + coalesce(correction, 0))",
    )


def predict_delivery_days(
    silver: SilverLayer, held_out_from: date = date(2018, 7, 1)
) -> EvaluationResult:
    """Train on orders delivered before ``held_out_from`` and score the delivered orders purchased on or after it.

    The metrics are the mean absolute error of the model and of a baseline that always predicts the training median.
    """
    shipments = materialize(_build_shipments(silver, held_out_from))
    examples = materialize(_build_examples(shipments))
    median_days, max_days = summarize(
        examples.filter("NOT held_out"),
        median="coalesce(median(actual_days), 0)",
        longest="max(actual_days)",
    ).first()

    if max_days is None:
        predictions = project(examples, "order_id", "actual_days", predicted_days="0D")
    else:
        clipped_days = f"least(greatest(expm1(prediction), 0), {max_days})"
        scored = _predict(examples, shipments)
        predictions = materialize(
            project(scored, "order_id", "actual_days", predicted_days=clipped_days)
        )
    metrics = summarize(
        predictions,
        mae="avg(abs(predicted_days - actual_days))",
        baseline_mae=f"avg(abs({median_days}D - actual_days))",
    )
    return EvaluationResult(predictions, metrics.first().asDict())
