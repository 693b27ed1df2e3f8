"""Synthetic data for a retail chain, small enough to calculate expected results by hand.

The five POS line items have net amounts of 20.00 (T1), 10.00 and 9.00 (T2, at half price), 30.00 (T3) and 6.00 (T4).
The online line item nets 40.00. T1 is in January 2023, T2 in February 2023, and T3, T4 and the order in February 2024.
"""

from datetime import date
from decimal import Decimal

FIRST_DAY = date(2024, 3, 1)
LATER_DAY = date(2025, 1, 1)


def make_customer(customer_id, tier="Gold", day=FIRST_DAY):
    return customer_id, "Ash", f"Birch{customer_id}", "F", "Elmton", tier, None, day


def make_product(product_id, day=FIRST_DAY):
    return product_id, f"S{product_id}", "Jar", 1, 1, None, day


def store(store_id, name="Yard", day=FIRST_DAY):
    return store_id, name, "Elmton", "EL", "North", None, day


def header(transaction_id, store_id, customer_id, timestamp, day=FIRST_DAY):
    return transaction_id, store_id, 1, 1, customer_id, timestamp, day


def make_line_item(
    line_id, receipt_id, product_id, quantity, price, promotion_id=None, day=FIRST_DAY
):
    return line_id, receipt_id, product_id, promotion_id, quantity, Decimal(price), day


def make_small_tables() -> dict[str, list[tuple]]:
    csv_files = {
        "brands": ["1,Oak"],
        "departments": ["1,Pantry"],
        "product_suppliers": ["10,1,4.00", "10,2,3.50"],
        "inventory": [
            "1,10,10,60,2023-01-05 08:00:00",
            "2,10,10,7,2024-02-10 09:00:00",
        ],
    }
    return {
        "customers": [make_customer(10), make_customer(20, "Silver")],
        "products": [make_product(10), make_product(20)],
        "stores": [store(10), store(20)],
        "registers": [(1, 10, 1, FIRST_DAY)],
        "employees": [(1, "Elm", "M", "Clerk", 10, "2020-06-01", FIRST_DAY)],
        "warehouses": [(1, "Depot", None, None, FIRST_DAY)],
        "promotions": [
            (5, "Half price", Decimal(50), "2023-02-01", "2023-02-28", FIRST_DAY)
        ],
        "pos_transactions": [
            header("T1", 10, 10, "2023-01-10 10:00:00"),
            header("T2", 10, 20, "2023-02-10 10:00:00"),
            header("T3", 10, 10, "2024-02-10 10:00:00"),
            header("T4", 20, 10, "2024-02-11 10:00:00"),
        ],
        "transaction_items": [
            make_line_item(1, "T1", 10, 2, "10.00"),
            make_line_item(2, "T2", 10, 2, "10.00", promotion_id=5),
            make_line_item(3, "T2", 20, 3, "6.00", promotion_id=5),
            make_line_item(4, "T3", 10, 3, "10.00"),
            make_line_item(5, "T4", 20, 1, "6.00"),
        ],
        "online_orders": [
            (1, 20, 1, "2024-02-12 10:00:00", "Delivered", Decimal(40), FIRST_DAY)
        ],
        "online_order_items": [make_line_item(1, 1, 10, 4, "10.00")],
        "csv_lines": [
            (file_id, source, line_no, text, FIRST_DAY)
            for file_id, (source, texts) in enumerate(csv_files.items())
            for line_no, text in enumerate(["header", *texts], start=1)
        ],
    }
