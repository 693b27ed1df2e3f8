"""Build SCD Type 2 customer history from successive extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.dedup import get_latest_records
from tillhouse.operators.screening import accepted
from tillhouse.transforms.silver import standardise_customers

# Applied after deduplication, so each customer has at most one row per day regardless of resends.
_CUSTOMER_HISTORY_WINDOW = "(PARTITION BY customer_id ORDER BY extract_date)"


def build_customer_versions(bronze_df: DataFrame) -> DataFrame:
    """Create a version whenever a customer's city or loyalty level changes; ``valid_to`` is the next version's start."""
    daily_snapshots = accepted(
        standardise_customers(
            get_latest_records(bronze_df, "customer_id", "extract_date")
        )
    )
    tracked_attributes = "struct(city, loyalty_level)"
    changes = daily_snapshots.selectExpr(
        "*",
        f"{tracked_attributes} <=> lag({tracked_attributes}) OVER {_CUSTOMER_HISTORY_WINDOW} AS unchanged",
    ).filter("NOT unchanged")
    versions = changes.selectExpr(
        "customer_id",
        f"row_number() OVER {_CUSTOMER_HISTORY_WINDOW} AS version_no",
        "city",
        "loyalty_level",
        "extract_date AS valid_from",
        f"lead(extract_date) OVER {_CUSTOMER_HISTORY_WINDOW} AS valid_to",
    )
    return versions.selectExpr("*", "valid_to IS NULL AS is_current")
