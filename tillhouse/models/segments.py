"""Clusters buyers by recency, frequency and monetary value (RFM) with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.columns import assign, project, summarize
from tillhouse.session import materialize

FEATURE_EXPRS = ("double(recency_days)", "log1p(order_count)", "log1p(revenue)")

SEED = 1
ITERATIONS = 15


def segment_customers(profiles: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster buyer profiles on standardized features and add a ``segment`` column, numbered by increasing spend."""
    profiles = materialize(profiles)
    stats_exprs = ", ".join(
        f"array(avg({feature}), stddev_pop({feature}))" for feature in FEATURE_EXPRS
    )
    buyer_count, feature_stats = summarize(
        profiles, buyers="count(*)", scales=f"array({stats_exprs})"
    ).first()
    if not buyer_count:
        return assign(profiles, segment="0")

    scaled_exprs = (
        f"({feature} - {mean}D) / {stddev}D" if stddev else "0D"
        for feature, (mean, stddev) in zip(FEATURE_EXPRS, feature_stats)
    )
    with_features = profiles.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(scaled_exprs)})"))
    )
    model = KMeans(k=num_segments, seed=SEED, maxIter=ITERATIONS, tol=0.01).fit(
        with_features
    )

    centroid_spend = [center[-1] for center in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment_expr = f"int(array_position(array({', '.join(map(str, clusters_by_spend))}), prediction) - 1)"
    return project(
        model.transform(with_features), *profiles.columns, segment=segment_expr
    )
