"""Medallion layers and the gold dimensional model: two sales fact tables and eight dimensions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

LAYERS = BRONZE, SILVER, GOLD = "bronze", "silver", "gold"

# Default as-of date for reports and trial runs. Fixed so that reruns are reproducible.
DEFAULT_AS_OF = date(2025, 3, 1)

NO_PROMOTION_ID = 0
MEASURES = (
    "quantity",
    "unit_price",
    "gross_sales_amount",
    "discount_amount",
    "net_sales_amount",
)
RECEIPT_AMOUNTS = ("gross_amount", "discount_amount", "net_amount")


@dataclass(frozen=True)
class Dimension:
    """A gold dimension table with one row per ``business_key``, referenced from fact tables by ``key``."""

    table: str
    key: str
    business_key: str
    silver_table: str | None


DATE = Dimension("dim_date", "date_key", "full_date", None)
CUSTOMER = Dimension("dim_customer", "customer_key", "customer_id", "customers")
PRODUCT = Dimension("dim_product", "product_key", "product_id", "products")
PROMOTION = Dimension("dim_promotion", "promotion_key", "promotion_id", "promotions")
STORE = Dimension("dim_store", "store_key", "store_id", "stores")
REGISTER = Dimension("dim_register", "register_key", "register_id", "registers")
EMPLOYEE = Dimension("dim_employee", "employee_key", "employee_id", "employees")
WAREHOUSE = Dimension("dim_warehouse", "warehouse_key", "warehouse_id", "warehouses")

DIMENSIONS = {
    dimension.table: dimension
    for dimension in (
        DATE,
        CUSTOMER,
        PRODUCT,
        PROMOTION,
        STORE,
        REGISTER,
        EMPLOYEE,
        WAREHOUSE,
    )
}

# Dimensions referenced by line items in both channels. All others are referenced by the receipt header.
LINE_DIMENSIONS = (PROMOTION, PRODUCT)


@dataclass(frozen=True)
class SalesChannel:
    """A sales channel's silver header and line item tables, and the fact table built from them."""

    name: str
    headers: str
    lines: str
    receipt_id: str
    line_id: str
    receipt_time: str
    receipt_date: str
    fact: str
    surrogate_key: str
    receipt_number: str
    line_number: str
    dimensions: tuple[Dimension, ...]
    header_dimensions: tuple[Dimension, ...]
    header_attributes: tuple[str, ...] = ()

    @property
    def grain(self) -> tuple[str, str]:
        """The columns that uniquely identify a fact row."""
        return self.receipt_number, self.line_number

    @property
    def fact_columns(self) -> tuple[str, ...]:
        """The fact table's columns, excluding its surrogate key."""
        keys = (dimension.key for dimension in self.dimensions)
        return *keys, *self.grain, *self.header_attributes, *MEASURES


IN_STORE = SalesChannel(
    name="store",
    headers="pos_transactions",
    lines="transaction_items",
    receipt_id="transaction_id",
    line_id="line_id",
    receipt_time="transaction_time",
    receipt_date="transaction_date",
    fact="fact_store_sales",
    surrogate_key="store_sales_sk",
    receipt_number="transaction_number",
    line_number="transaction_line_no",
    dimensions=(DATE, CUSTOMER, PRODUCT, STORE, REGISTER, EMPLOYEE, PROMOTION),
    header_dimensions=(STORE, REGISTER, EMPLOYEE, CUSTOMER),
)

ONLINE = SalesChannel(
    name="online",
    headers="online_orders",
    lines="online_order_items",
    receipt_id="order_id",
    line_id="order_item_id",
    receipt_time="order_time",
    receipt_date="order_date",
    fact="fact_online_sales",
    surrogate_key="online_sales_sk",
    receipt_number="order_number",
    line_number="order_item_number",
    dimensions=(DATE, CUSTOMER, PRODUCT, WAREHOUSE, PROMOTION),
    header_dimensions=(WAREHOUSE, CUSTOMER),
    header_attributes=("order_status",),
)

CHANNELS = (IN_STORE, ONLINE)
FACTS = {channel.fact: channel for channel in CHANNELS}
GOLD_TABLES = (*DIMENSIONS, *FACTS)

# Surrogate key column and silver source table for each gold table.
KEY_COLUMNS = {table: dimension.key for table, dimension in DIMENSIONS.items()} | {
    table: channel.surrogate_key for table, channel in FACTS.items()
}
SILVER_SOURCE_TABLES = {
    table: dimension.silver_table for table, dimension in DIMENSIONS.items()
} | {table: channel.lines for table, channel in FACTS.items()}

# Silver dependencies of each gold table, and of the gold layer as a whole.
SILVER_INPUTS = {
    **{table: (dimension.silver_table,) for table, dimension in DIMENSIONS.items()},
    DATE.table: tuple(channel.headers for channel in CHANNELS),
    **{table: (channel.lines, channel.headers) for table, channel in FACTS.items()},
}
GOLD_INPUTS = tuple(
    dict.fromkeys(table for inputs in SILVER_INPUTS.values() for table in inputs)
)
