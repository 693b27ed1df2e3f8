"""Cleaning transformations from the bronze layer to the silver layer.

A row is *dropped* if it has no key, is superseded by a later extract, or does not represent a sale. It is
*quarantined* if it is relevant but lacks data that the warehouse requires. Master data is deduplicated before it is
cleaned, so an invalid latest record never falls back to an older version.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.codes import (
    DELIVERY_STATUSES,
    ORDER_STATUSES,
    gender,
    loyalty_level,
    standardise_code,
)
from tillhouse.functions.evaluation import evaluate_once
from tillhouse.functions.money import discount_amount, gross_amount, net_amount
from tillhouse.functions.text import normalise_id, trim_columns
from tillhouse.functions.times import parse_date, read_time
from tillhouse.model import NO_PROMOTION_ID
from tillhouse.operators.dedup import get_latest_records
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.screening import REJECT_REASON_COLUMN, validate_rows

# Stock below REORDER_LEVEL is flagged for reorder. A delivery is on time within SERVICE_LEVEL_DAYS of the order.
REORDER_LEVEL = 50
SERVICE_LEVEL_DAYS = 7

# Sort order that ranks the current stock count first for each store and product.
LATEST_STOCK_COUNT_ORDER = (
    "last_updated DESC NULLS LAST",
    "inventory_id DESC",
    "stock_level",
)


def clean_named_list(bronze: DataFrame) -> DataFrame:
    """Clean a reference table with an ID, a name and optional text columns, such as brands or warehouses."""
    key_col, name_col, *other_cols = bronze.drop("extract_date").columns
    return validate_rows(
        get_latest_records(bronze, key_col).selectExpr(
            key_col, *trim_columns(name_col, *other_cols)
        ),
        required=[name_col],
    )


def clean_customers(bronze: DataFrame) -> DataFrame:
    """Clean the latest record for each customer, quarantining rows missing a first or last name."""
    return standardise_customers(get_latest_records(bronze, "customer_id")).drop(
        "extract_date"
    )


def standardise_customers(df: DataFrame) -> DataFrame:
    """Standardise and validate customer records without deduplicating them."""
    customers = df.selectExpr(
        "customer_id",
        *trim_columns("first_name", "last_name"),
        "concat(trim(first_name), ' ', trim(last_name)) AS full_name",
        f"{gender('gender')} AS gender",
        *trim_columns("city"),
        f"{loyalty_level('loyalty_level')} AS loyalty_level",
        *trim_columns("email"),
        "extract_date",
    )
    return validate_rows(customers, required=["first_name", "last_name"])


def clean_employees(bronze: DataFrame, as_of: date) -> DataFrame:
    """Clean the latest record for each employee, quarantining rows missing a name."""
    employees = get_latest_records(bronze, "employee_id").selectExpr(
        "employee_id",
        *trim_columns("name"),
        f"{gender('gender')} AS gender",
        *trim_columns("position"),
        "store_id",
        f"{parse_date('hire_date')} AS hire_date",
    )
    return validate_rows(with_tenure(employees, as_of), required=["name"])


def with_tenure(employees: DataFrame, as_of: date) -> DataFrame:
    """Add ``tenure_years`` as the difference in calendar years, not the number of completed years."""
    return employees.withColumn(
        "tenure_years", F.expr(f"{as_of.year} - year(hire_date)")
    )


def clean_stores(bronze: DataFrame) -> DataFrame:
    """Clean the latest record for each store. Unparseable opening dates become null."""
    return clean_named_list(bronze).withColumn(
        "opening_date", F.expr(parse_date("opening_date"))
    )


def clean_registers(bronze: DataFrame) -> DataFrame:
    """Return the latest record for each register. ``store_id`` is required but not checked against the stores table."""
    return validate_rows(
        get_latest_records(bronze, "register_id").drop("extract_date"),
        required=["store_id"],
    )


def validate_products(bronze: DataFrame) -> DataFrame:
    """Validate the latest record for each product. Brand and department do not affect validity."""
    return validate_rows(
        get_latest_records(bronze, "product_id"), required=["sku", "product_name"]
    )


def clean_products(
    bronze: DataFrame, brands: DataFrame, departments: DataFrame
) -> DataFrame:
    """Clean the latest record for each product and add brand and department names, defaulting to 'Unknown'."""
    with_brand_df = lookup_join(
        validate_products(bronze), brands, "brand_id", how="left"
    )
    return lookup_join(
        with_brand_df, departments, "department_id", how="left"
    ).selectExpr(
        "product_id",
        *trim_columns("sku", "product_name"),
        "brand_id",
        "coalesce(brand_name, 'Unknown') AS brand_name",
        "department_id",
        "coalesce(department_name, 'Unknown') AS department_name",
        "coalesce(trim(package_size), 'N/A') AS package_size",
        REJECT_REASON_COLUMN,
    )


def clean_promotions(bronze: DataFrame) -> DataFrame:
    """Clean the latest record for each promotion. Negative durations are kept to expose reversed date ranges."""
    promotions = get_latest_records(bronze, "promotion_id").selectExpr(
        "promotion_id",
        *trim_columns("promo_type"),
        "coalesce(discount_percent, 0.00) AS discount_percent",
        f"{parse_date('start_date')} AS start_date",
        f"{parse_date('end_date')} AS end_date",
    )
    return validate_rows(
        promotions.selectExpr(
            "*", "datediff(end_date, start_date) AS promo_duration_days"
        ),
        required=["promo_type"],
        faults={"reserved_id": f"promotion_id = {NO_PROMOTION_ID}"},
    )


def clean_product_suppliers(bronze: DataFrame) -> DataFrame:
    """Return rows with a product ID, a supplier ID and a positive price, without deduplicating."""
    return bronze.filter(
        "product_id IS NOT NULL AND supplier_id IS NOT NULL AND supply_price > 0"
    ).drop("extract_date")


def with_canonical_transaction_id(df: DataFrame) -> DataFrame:
    """Normalise ``transaction_id``, the join key between transaction headers and line items."""
    return df.withColumn(
        "transaction_id", F.expr(evaluate_once(normalise_id("transaction_id")))
    )


def clean_pos_transactions(bronze: DataFrame) -> DataFrame:
    """Clean the latest header per transaction, dropping unparseable times. A null customer means an anonymous sale."""
    latest_df = get_latest_records(
        with_canonical_transaction_id(bronze), "transaction_id"
    )
    parsed_df = (
        with_parsed_timestamp(latest_df, "transaction_time")
        .filter("transaction_time IS NOT NULL")
        .drop("extract_date")
    )
    return validate_rows(
        parsed_df.selectExpr("*", "date(transaction_time) AS transaction_date"),
        required=["store_id"],
    )


def clean_online_orders(bronze: DataFrame) -> DataFrame:
    """Clean the latest record for each online order, dropping rows with an unparseable order time."""
    return standardise_online_orders(get_latest_records(bronze, "order_id")).filter(
        "order_time IS NOT NULL"
    )


def standardise_online_orders(latest_df: DataFrame) -> DataFrame:
    """Standardise and validate deduplicated online orders, keeping rows with an unparseable order time."""
    orders = with_parsed_timestamp(latest_df, "order_time").selectExpr(
        "order_id",
        "customer_id",
        "warehouse_id",
        "order_time",
        "date(order_time) AS order_date",
        f"{standardise_code('order_status', ORDER_STATUSES)} AS order_status",
        "coalesce(order_total, 0.00) AS order_total",
    )
    return validate_rows(
        orders, required=["customer_id", "warehouse_id", "order_status"]
    )


def clean_transaction_items(bronze: DataFrame, promotions: DataFrame) -> DataFrame:
    """Calculate amounts for POS line items. Duplicates are resolved when the fact tables are built."""
    return _price_lines(
        with_canonical_transaction_id(bronze), promotions, "line_id", "transaction_id"
    )


def clean_online_order_items(bronze: DataFrame, promotions: DataFrame) -> DataFrame:
    """Calculate amounts for online order line items. Duplicates are resolved when the fact tables are built."""
    return _price_lines(bronze, promotions, "order_item_id", "order_id")


def clean_inventory(bronze: DataFrame) -> DataFrame:
    """Clean stock counts that have inventory, store and product IDs. Null stock levels default to zero."""
    stock_counts = bronze.dropna(
        subset=["inventory_id", "store_id", "product_id"]
    ).selectExpr(
        "inventory_id",
        "store_id",
        "product_id",
        "coalesce(stock_level, 0) AS stock_level",
        f"{read_time('last_updated')} AS last_updated",
    )
    return stock_counts.selectExpr(
        "*", f"int(stock_level < {REORDER_LEVEL}) AS reorder_flag"
    )


def clean_deliveries(bronze: DataFrame, online_orders: DataFrame) -> DataFrame:
    """Clean deliveries and add durations in calendar days. A null total duration counts as not on time."""
    parsed_df = bronze.filter("delivery_id IS NOT NULL").selectExpr(
        "delivery_id",
        "order_id",
        "provider_id",
        f"{read_time('ship_date')} AS ship_date",
        f"{read_time('delivery_date')} AS delivery_date",
        f"{standardise_code('delivery_status', DELIVERY_STATUSES)} AS delivery_status",
    )
    with_durations_df = lookup_join(
        parsed_df,
        online_orders.select("order_id", "order_date"),
        "order_id",
        how="left",
    ).selectExpr(
        *parsed_df.columns,
        "datediff(date(ship_date), order_date) AS days_to_ship",
        "datediff(date(delivery_date), date(ship_date)) AS days_to_deliver",
        "datediff(date(delivery_date), order_date) AS total_delivery_days",
    )
    flagged_df = with_durations_df.selectExpr(
        "*", f"if(total_delivery_days <= {SERVICE_LEVEL_DAYS}, 1, 0) AS on_time_flag"
    )
    return validate_rows(flagged_df, required=["order_id", "provider_id"])


def clean_payments(bronze: DataFrame) -> DataFrame:
    """Clean payments that have an ID and a positive amount, keeping rows with an unparseable payment time."""
    payments = bronze.filter(
        "payment_id IS NOT NULL AND payment_amount > 0"
    ).selectExpr(
        "payment_id",
        "order_id",
        *trim_columns("payment_method"),
        "payment_amount",
        f"{read_time('payment_time')} AS payment_time",
    )
    return validate_rows(payments, required=["order_id", "payment_method"])


def with_parsed_timestamp(df: DataFrame, column: str) -> DataFrame:
    """Parse a string column as a timestamp. Unparseable values become null."""
    return df.withColumn(column, F.expr(evaluate_once(read_time(column))))


def _price_lines(
    bronze: DataFrame, promotions: DataFrame, line_id_col: str, header_id_col: str
) -> DataFrame:
    """Calculate amounts for sales line items. Unmatched promotions give no discount; promotion dates are ignored."""
    sales_df = bronze.filter(
        f"{line_id_col} IS NOT NULL AND quantity > 0 AND unit_price > 0"
    ).withColumns(
        {
            "promotion_id": F.expr(f"coalesce(promotion_id, {NO_PROMOTION_ID})"),
            "sales_amount": F.expr(gross_amount("quantity", "unit_price")),
        }
    )
    discount_rates = promotions.selectExpr("promotion_id", "discount_percent AS rate")
    percent_expr = "coalesce(rate, 0.00)"
    priced_df = lookup_join(
        sales_df, discount_rates, "promotion_id", how="left"
    ).selectExpr(
        line_id_col,
        header_id_col,
        "product_id",
        "promotion_id",
        "quantity",
        "unit_price",
        "sales_amount",
        f"{percent_expr} AS discount_percent",
        f"{discount_amount('sales_amount', percent_expr)} AS discount_amount",
        f"{net_amount('sales_amount', percent_expr)} AS net_sales_amount",
        "extract_date",
    )
    overflow_condition = "discount_amount IS NULL OR net_sales_amount IS NULL"
    return validate_rows(
        priced_df,
        required=[header_id_col, "product_id"],
        faults={"amount_overflow": overflow_condition},
    )


@dataclass(frozen=True)
class SilverTableSpec:
    """Silver table definition. ``clean`` takes the bronze table, then the silver dependencies listed in ``needs``."""

    clean: Callable[..., DataFrame]
    needs: tuple[str, ...] = ()
    takes_as_of: bool = False


# Listed in dependency order, with large tables first where possible because they take longest.
SILVER_TABLES = {
    "promotions": SilverTableSpec(clean_promotions),
    "online_orders": SilverTableSpec(clean_online_orders),
    "brands": SilverTableSpec(clean_named_list),
    "departments": SilverTableSpec(clean_named_list),
    "pos_transactions": SilverTableSpec(clean_pos_transactions),
    "transaction_items": SilverTableSpec(
        clean_transaction_items, needs=("promotions",)
    ),
    "inventory": SilverTableSpec(clean_inventory),
    "payments": SilverTableSpec(clean_payments),
    "customers": SilverTableSpec(clean_customers),
    "online_order_items": SilverTableSpec(
        clean_online_order_items, needs=("promotions",)
    ),
    "product_suppliers": SilverTableSpec(clean_product_suppliers),
    "deliveries": SilverTableSpec(clean_deliveries, needs=("online_orders",)),
    "products": SilverTableSpec(clean_products, needs=("brands", "departments")),
    "suppliers": SilverTableSpec(clean_named_list),
    "delivery_providers": SilverTableSpec(clean_named_list),
    "employees": SilverTableSpec(clean_employees, takes_as_of=True),
    "stores": SilverTableSpec(clean_stores),
    "registers": SilverTableSpec(clean_registers),
    "warehouses": SilverTableSpec(clean_named_list),
}


def clean_table(
    table: str, bronze: DataFrame, read_silver: Callable[[str], DataFrame], as_of: date
) -> DataFrame:
    """Return the cleaned and validated rows of a silver table. ``read_silver`` loads its dependencies by name."""
    spec = SILVER_TABLES[table]
    return spec.clean(
        bronze, *map(read_silver, spec.needs), *([as_of] if spec.takes_as_of else [])
    )
