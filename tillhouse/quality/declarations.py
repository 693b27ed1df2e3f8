"""Column lengths and nullability declared to downstream systems. Loads never truncate values."""

from __future__ import annotations

from tillhouse.model import BRONZE, GOLD, KEY_COLUMNS

# Maximum string lengths by column name, across all tables. Bronze allows longer values for raw codes and timestamps.
_DEFAULT_MAX_LENGTH = 100
_COLUMNS_BY_MAX_LENGTH = {
    10: "gender",
    20: "loyalty_level day_name month_name",
    50: "sku state phone transaction_id transaction_number order_status delivery_status",
    150: "name employee_name store_name warehouse_name supplier_name",
    200: "full_name email product_name",
}
_BRONZE_COLUMNS_BY_MAX_LENGTH = {
    20: "gender",
    50: "loyalty_level transaction_time order_time payment_time last_updated opening_date hire_date start_date end_date"
    " ship_date delivery_date",
}

# Columns that are nullable in every silver and gold table, followed by table-specific nullable columns.
_NULLABLE_COLUMNS = (
    "city state region email loyalty_level package_size start_date end_date promo_duration_days opening_date"
    " register_number position hire_date tenure_years last_updated payment_time country phone"
)
_NULLABLE_COLUMNS_BY_TABLE = {
    **dict.fromkeys(
        ("products", "dim_product"), "brand_id brand_name department_id department_name"
    ),
    **dict.fromkeys(("employees", "dim_employee"), "store_id"),
    **dict.fromkeys(
        ("transaction_items", "online_order_items"),
        "discount_percent discount_amount net_sales_amount",
    ),
    "pos_transactions": "register_id employee_id customer_id",
    "deliveries": "ship_date delivery_date delivery_status days_to_ship days_to_deliver total_delivery_days"
    " on_time_flag",
}


def declared_length(layer: str, column: str) -> int:
    """Return the declared maximum length of a string column, in code points."""
    rules = [
        *(_BRONZE_COLUMNS_BY_MAX_LENGTH.items() if layer == BRONZE else ()),
        *_COLUMNS_BY_MAX_LENGTH.items(),
    ]
    return next(
        (length for length, columns in rules if column in columns.split()),
        _DEFAULT_MAX_LENGTH,
    )


def is_nullable(layer: str, table: str, column: str) -> bool:
    return (
        layer == BRONZE
        or column in _NULLABLE_COLUMNS.split()
        or column in _NULLABLE_COLUMNS_BY_TABLE.get(table, "").split()
    )


def is_primary_key(layer: str, table: str, column: str) -> bool:
    return layer == GOLD and column == KEY_COLUMNS[table]
