"""Customer reports: RFM scores, cohort retention, sales by loyalty tier and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_columns, total
from tillhouse.functions.text import ascii_lower
from tillhouse.functions.times import month_index
from tillhouse.layers import Layers, open_layers
from tillhouse.model import CHANNELS, CUSTOMER
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.numbering import quantile_scores
from tillhouse.operators.stacking import union_by_name
from tillhouse.storage.scratch import stage
from tillhouse.transforms.history import build_customer_versions

RFM_LEVELS = 5


def compute_customer_rfm(layers: Layers) -> DataFrame:
    """Compute recency (days before the latest sale overall), receipt counts and spend for each customer with sales."""
    receipts_by_customer = layers.receipts().groupBy("customer_key")
    totals = receipts_by_customer.agg(
        F.expr("max(unix_date(sale_date)) AS last_day"),
        *(
            F.expr(f"count_if(channel = '{channel.name}') AS {channel.name}_receipts")
            for channel in CHANNELS
        ),
        F.count("*").alias("frequency"),
        total("net_amount"),
    )
    customers = stage(layers.describe(totals, CUSTOMER, "customer_id"))
    latest_sale_day = customers.selectExpr("coalesce(max(last_day), 0)").first()[0]
    return customers.selectExpr(
        "customer_id",
        f"{latest_sale_day} - last_day AS recency_days",
        "* EXCEPT (customer_id, customer_key, last_day)",
    )


def customer_rfm(spark: SparkSession, source: str) -> DataFrame:
    """Score each customer with sales from 1 to 5 on recency, frequency and monetary value across both channels."""
    measures = {
        "recency_score": "-recency_days",
        "frequency_score": "frequency",
        "monetary_score": "net_amount",
    }
    return quantile_scores(
        compute_customer_rfm(open_layers(spark, source)), measures, RFM_LEVELS
    )


def customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first-purchase month."""
    monthly_sales = (
        open_layers(spark, source)
        .sales()
        .groupBy("customer_key", "month")
        .agg(total("net_sales_amount"))
    )
    with_cohort = monthly_sales.selectExpr(
        "*", "min(month) OVER (PARTITION BY customer_key) AS cohort_month"
    )
    months_since = F.expr(
        f"{month_index('month')} - {month_index('cohort_month')} AS months_since"
    )
    cohorts = with_cohort.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers"), total("net_sales_amount", "net_amount")
    )
    with_cohort_size = cohorts.selectExpr(
        "cohort_month",
        "months_since",
        "first(active_customers) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cohort_size",
        "active_customers",
        "net_amount",
    )
    return with_cohort_size.selectExpr(
        "*", "active_customers / cohort_size AS retention"
    )


def sales_by_tier_at_sale_time(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate monthly sales by the customer's loyalty tier as of the sale date and by their current tier.

    Sales that predate a customer's first version use that version. Sales are aggregated by day before the as-of
    lookup against the version history, so the window sorts at most two rows per customer per day.
    """
    layers = open_layers(spark, source)
    sales_by_day = layers.sales().groupBy("customer_key", "sale_date", "month")
    daily_sales = sales_by_day.agg(
        F.count("*").alias("lines"), total("net_sales_amount", "net_amount")
    )
    purchases = layers.describe(
        daily_sales, CUSTOMER, "customer_id", "loyalty_level AS tier_now"
    )
    tier_history = build_customer_versions(layers.bronze("customers")).selectExpr(
        "customer_id",
        "if(version_no = 1, NULL, valid_from) AS sale_date",
        "loyalty_level AS tier",
    )
    as_of_window = "PARTITION BY customer_id ORDER BY sale_date NULLS FIRST, tier NULLS LAST ROWS UNBOUNDED PRECEDING"
    with_tier = union_by_name([purchases, tier_history]).selectExpr(
        "*", f"last(tier, true) OVER ({as_of_window}) AS tier_at_sale"
    )
    group_columns = ("month", "tier_at_sale", "tier_now")
    customer_totals = (
        with_tier.filter("lines > 0")
        .groupBy("customer_id", *group_columns)
        .agg(*sum_columns("lines"), total("net_amount"))
    )
    return customer_totals.groupBy(*group_columns).agg(
        *sum_columns("lines"), F.count("*").alias("customers"), total("net_amount")
    )


def customer_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster customer ids that match transitively on email or on name and city.

    Each customer is linked only to the lowest id with the same match key, so the edge count stays linear even for
    very common keys.
    """
    match_columns = ("email", "first_name", "last_name", "city")
    customers = open_layers(spark, source).silver("customers")
    normalised = stage(
        customers.selectExpr(
            "customer_id",
            *(f"{ascii_lower(column)} AS {column}" for column in match_columns),
        )
    )
    emails = normalised.filter("contains(email, '@')").selectExpr(
        "customer_id", "email"
    )
    names = normalised.filter(
        "first_name <> '' AND last_name <> '' AND city <> ''"
    ).drop("email")
    match_keys = union_by_name([emails, names]).fillna("")
    match_groups = match_keys.groupBy(*match_columns).agg(
        F.min("customer_id").alias("first_id"), F.count("*").alias("holders")
    )
    edges = lookup_join(
        match_keys, match_groups.filter("holders > 1"), *match_columns
    ).selectExpr("first_id AS a", "customer_id AS b")

    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    clusters = components.groupBy("component").agg(
        F.min("customer_id").alias("master_id"), F.count("*").alias("members")
    )
    with_cluster = normalised.select("customer_id").join(
        lookup_join(components, clusters, "component"), "customer_id", "left"
    )
    return with_cluster.selectExpr(
        "customer_id",
        "coalesce(master_id, customer_id) AS master_id",
        "coalesce(members, 1) AS cluster_size",
    )
