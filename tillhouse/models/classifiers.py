"""Logistic regression classifiers for customer churn and late deliveries."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, FeatureHasher, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.layers import open_layers
from tillhouse.model import CUSTOMER
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import stage
from tillhouse.transforms.silver import SERVICE_LEVEL_DAYS

CHURN_DAYS = 90

# L2 regularisation strength, expressed as a number of examples so that its effect shrinks as the training set grows.
_PRIOR_WEIGHT = 1.0


def customer_churn_model(
    spark: SparkSession, source: str, cut_off: date = date(2024, 10, 1)
) -> DataFrame:
    """Predict which customers will make no purchases in the 90 days from ``cut_off``.

    The model trains on a snapshot from 90 days earlier, whose labels are fully observed by the cut-off.
    """
    layers = open_layers(spark, source)
    snapshot_dates = f"DATE '{cut_off - timedelta(days=CHURN_DAYS)}', DATE '{cut_off}'"
    receipts = layers.receipts().selectExpr(
        "customer_key", "sale_date", f"explode(array({snapshot_dates})) AS asked_on"
    )
    histories = (
        receipts.selectExpr("*", "datediff(asked_on, sale_date) AS days_ago")
        .groupBy("customer_key", "asked_on")
        .agg(
            F.expr("min(days_ago) FILTER (WHERE days_ago > 0) AS recency_days"),
            F.expr("max(days_ago) AS known_days"),
            F.expr("count_if(days_ago > 0) AS receipts"),
            F.expr("count_if(days_ago BETWEEN 1 AND 365) AS year_receipts"),
            F.expr(f"count_if(days_ago BETWEEN 1 AND {CHURN_DAYS}) AS recent_receipts"),
            F.expr(f"count_if(days_ago BETWEEN {1 - CHURN_DAYS} AND 0) = 0 AS churned"),
        )
    )
    customers = stage(
        layers.describe(histories.filter("receipts > 0"), CUSTOMER, "customer_id")
    )
    # Expected number of receipts since the last purchase, given the customer's historical purchase rate.
    missed_receipts = (
        f"recency_days * receipts / (known_days - recency_days + {CHURN_DAYS})"
    )
    measures = (
        "recency_days",
        "known_days",
        "receipts",
        "year_receipts",
        "recent_receipts",
        missed_receipts,
    )
    features = {
        f"feature_{i}": F.expr(f"log1p({measure})")
        for i, measure in enumerate(measures)
    }
    examples = customers.withColumns(features).selectExpr(
        "*", f"asked_on < DATE '{cut_off}' AS is_past"
    )
    encoder = VectorAssembler(inputCols=list(features), outputCol="features")
    return _fit_and_predict(examples, encoder, "churned").selectExpr(
        "customer_id", "recency_days", "churned", "chance AS churn_probability"
    )


def late_delivery_model(
    spark: SparkSession, source: str, cut_off: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict whether orders placed on or after ``cut_off`` will miss the delivery SLA with their assigned provider."""
    layers = open_layers(spark, source)
    deliveries = layers.silver("deliveries").filter("total_delivery_days IS NOT NULL")
    outcomes = deliveries.groupBy("order_id", "provider_id").agg(
        F.expr(f"max(total_delivery_days) > {SERVICE_LEVEL_DAYS} AS is_late")
    )
    categorical_features = {
        "provider": "provider_id",
        "warehouse": "warehouse_id",
        "weekday": "dayofweek(order_date)",
        "season": "month(order_date)",
    }
    numeric_features = {
        "time_of_day": "hour(order_time) / 12 - 1",
        "order_size": "log10(1 + greatest(order_total, 0))",
    }
    examples = lookup_join(
        outcomes, layers.silver("online_orders"), "order_id"
    ).selectExpr(
        *outcomes.columns,
        *(f"string({expr}) AS {name}" for name, expr in categorical_features.items()),
        *(f"{expr} AS {name}" for name, expr in numeric_features.items()),
        f"order_date < DATE '{cut_off}' AS is_past",
    )
    # Feature hashing needs no category vocabulary, so an unseen provider simply has no learned effect.
    encoder = FeatureHasher(
        inputCols=[*categorical_features, *numeric_features],
        outputCol="features",
        numFeatures=2**14,
    )
    return _fit_and_predict(stage(examples), encoder, "is_late").selectExpr(
        *outcomes.columns, "chance AS late_probability"
    )


def _fit_and_predict(
    examples: DataFrame, encoder: Transformer, label_col: str
) -> DataFrame:
    """Fit a logistic regression on ``is_past`` rows and return the rest with a predicted probability in ``chance``."""
    encoded = encoder.transform(examples)
    train_df = encoded.filter("is_past").selectExpr(
        "features", f"double({label_col}) AS label"
    )
    scoring_df = encoded.filter("NOT is_past")
    num_examples, num_positives = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if num_positives in (0, num_examples):
        return scoring_df.withColumn(
            "chance", F.lit((num_positives + 1) / (num_examples + 2))
        )
    model = LogisticRegression(
        regParam=_PRIOR_WEIGHT / num_examples, standardization=False, tol=1e-4
    ).fit(train_df)
    # ``model.transform`` would send the session to the executors, which fails in Spark 4.1 once it has an Observation.
    scaler = ElementwiseProduct(
        scalingVec=model.coefficients, inputCol="features", outputCol="terms"
    )
    terms = F.unwrap_udt("terms")["values"]
    log_odds = F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
    return scaler.transform(scoring_df).withColumn("chance", 1 / (1 + F.exp(-log_odds)))
