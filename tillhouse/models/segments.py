"""Customer segmentation."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.layers import open_layers
from tillhouse.reports.customers import compute_customer_rfm

_RFM_COLUMNS = ("recency_days", "frequency", "net_amount")


def customer_segments(spark: SparkSession, source: str, segments: int = 5) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM) using k-means.

    Features are log-transformed and standardised so that a few heavy buyers do not form their own cluster and no
    single feature dominates.
    """
    customers = compute_customer_rfm(open_layers(spark, source)).select(
        "customer_id", *_RFM_COLUMNS
    )
    log_columns = {
        f"log_{column}": F.expr(f"log1p(greatest({column}, 0))")
        for column in _RFM_COLUMNS
    }
    features = customers.withColumns(log_columns)
    num_clusters = features.select(*log_columns).distinct().limit(segments).count()
    if num_clusters < 2:
        return customers.selectExpr("*", "0 AS segment")
    stages = [
        VectorAssembler(inputCols=list(log_columns), outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(k=num_clusters, predictionCol="segment", seed=0, tol=0.01, maxIter=50),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features)
        .transform(features)
        .select(*customers.columns, "segment")
    )
