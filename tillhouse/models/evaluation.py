"""Predictions and evaluation metrics for a held-out period."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

METRICS_TABLE = "models.metrics"


class EvaluationResult(NamedTuple):
    """Held-out predictions and their metrics. A metric is None if there is insufficient data to compute it."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def log_metrics(
    warehouse: Warehouse, model_name: str, result: EvaluationResult
) -> DataFrame:
    """Log the held-out metrics, append them to the warehouse's metrics table, and return the predictions."""
    logger.info("%s on held-out data: %s", model_name, result.metrics)
    map_entries = ", ".join(
        f"'{name}', CAST(:{name} AS double)" for name in result.metrics
    )
    query = f"SELECT :model AS model, explode(map({map_entries})) AS (metric, value), current_timestamp() AS measured_at"
    warehouse.append(
        METRICS_TABLE,
        warehouse.spark.sql(query, args={"model": model_name, **result.metrics}),
    )
    return result.predictions
