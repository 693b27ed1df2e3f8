"""Explicit schemas for every source. Schema inference is never used."""

from __future__ import annotations

ID = "bigint"
TEXT = "string"
PRICE = "decimal(10,2)"

# Column names and types in source order. Timestamps and dates remain strings until the silver layer parses them.
TABLE_SOURCES = {
    "transaction_items": dict(
        line_id=ID,
        transaction_id=TEXT,
        product_id=ID,
        promotion_id=ID,
        quantity="int",
        unit_price=PRICE,
    ),
    "pos_transactions": dict(
        transaction_id=TEXT,
        store_id=ID,
        register_id=ID,
        employee_id=ID,
        customer_id=ID,
        transaction_time=TEXT,
    ),
    "online_order_items": dict(
        order_item_id=ID,
        order_id=ID,
        product_id=ID,
        promotion_id=ID,
        quantity="int",
        unit_price=PRICE,
    ),
    "online_orders": dict(
        order_id=ID,
        customer_id=ID,
        warehouse_id=ID,
        order_time=TEXT,
        order_status=TEXT,
        order_total=PRICE,
    ),
    "customers": dict(
        customer_id=ID,
        first_name=TEXT,
        last_name=TEXT,
        gender=TEXT,
        city=TEXT,
        loyalty_level=TEXT,
        email=TEXT,
    ),
    "products": dict(
        product_id=ID,
        sku=TEXT,
        product_name=TEXT,
        brand_id=ID,
        department_id=ID,
        package_size=TEXT,
    ),
    "stores": dict(
        store_id=ID,
        store_name=TEXT,
        city=TEXT,
        state=TEXT,
        region=TEXT,
        opening_date=TEXT,
    ),
    "registers": dict(register_id=ID, store_id=ID, register_number="int"),
    "employees": dict(
        employee_id=ID,
        name=TEXT,
        gender=TEXT,
        position=TEXT,
        store_id=ID,
        hire_date=TEXT,
    ),
    "warehouses": dict(warehouse_id=ID, warehouse_name=TEXT, city=TEXT, state=TEXT),
    "promotions": dict(
        promotion_id=ID,
        promo_type=TEXT,
        discount_percent="decimal(5,2)",
        start_date=TEXT,
        end_date=TEXT,
    ),
}

# Partner feeds delivered as text and stored in a shared raw lines table, one row per line.
LINE_SOURCES = {
    "inventory": dict(
        inventory_id=ID,
        store_id=ID,
        product_id=ID,
        stock_level="int",
        last_updated=TEXT,
    ),
    "payments": dict(
        payment_id=ID,
        order_id=ID,
        payment_method=TEXT,
        payment_amount=PRICE,
        payment_time=TEXT,
    ),
    "deliveries": dict(
        delivery_id=ID,
        order_id=ID,
        provider_id=ID,
        ship_date=TEXT,
        delivery_date=TEXT,
        delivery_status=TEXT,
    ),
    "product_suppliers": dict(product_id=ID, supplier_id=ID, supply_price=PRICE),
    "brands": dict(brand_id=ID, brand_name=TEXT),
    "departments": dict(department_id=ID, department_name=TEXT),
    "suppliers": dict(supplier_id=ID, supplier_name=TEXT, country=TEXT, phone=TEXT),
    "delivery_providers": dict(provider_id=ID, provider_name=TEXT, phone=TEXT),
    "data_quality_report": dict(table_name=TEXT, row_count="bigint"),
}

GROWING_LINE_SOURCES = ("inventory", "payments", "deliveries", "product_suppliers")

SOURCES = TABLE_SOURCES | LINE_SOURCES

# Control totals: the row counts reported upstream for the other sources. This source has no silver table.
CONTROL_SOURCE = "data_quality_report"

LINES_TABLE = "csv_lines"
_LINES_COLUMNS = dict(file_id=ID, source_name=TEXT, line_no="int", line_text=TEXT)


def get_extract_columns(table: str) -> dict[str, str]:
    """Return an extract table's column names and types: its declared columns followed by ``extract_date``."""
    return (_LINES_COLUMNS if table == LINES_TABLE else SOURCES[table]) | {
        "extract_date": "date"
    }


def get_extract_schema(table: str) -> str:
    return ", ".join(
        f"{column} {data_type}"
        for column, data_type in get_extract_columns(table).items()
    )
