"""Small extracts with many edge cases. All data is synthetic and deliberately dirty.

Keys are drawn from narrow ranges so that duplicates, same-day conflicts, ties and orphaned foreign keys are common.
"""

import random
from datetime import date
from decimal import Decimal

EXTRACT_DAYS = [
    date(2023, 1, 1),
    date(2023, 7, 1),
    date(2024, 3, 10),
    date(2024, 7, 1),
    date(2024, 12, 1),
]

TEXTS = [
    "Ash",
    "ash",
    " Ash ",
    "Birch",
    "Cedar",
    "Élan",
    "élan",
    "",
    "\U0001d538",
    "\N{FULLWIDTH TILDE}",
]
EDGE_CASE_TEXTS = [
    None,
    "  ",
    "\tAsh",
    "Ash\N{NO-BREAK SPACE}",
    'say "hi',
    "back\\slash",
    "x" * 210,
]

SALE_DAYS = [
    "2023-01-01",
    "2023-03-10",
    "12/31/2023",
    "2024-02-29",
    "2024-03-09",
    "2024-03-10",
    "03/11/2024",
]
TIME_SUFFIXES = [
    "",
    " 00:00:00",
    " 02:30:00",
    "T02:30:00.000001",
    " 12:00:00.5",
    " 23:59:59  ",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024",
    "2024-3-10",
    "2023-02-29",
    "13/01/2024",
    "1752-12-31",
    "2024-03-10 24:00:00",
    "2024-03-10 23:59:60",
    "2024-03-10 12:00",
    "2024-03-10t12:00:00",
    "2024-03-10 12:00:00Z",
    "2024-03-10 12:00:00.1234567",
    "2024-03-10\n",
    "\t2024-03-10",
    "2024-03-1\N{ARABIC-INDIC DIGIT ONE}",
]
BOUNDARY_TIMESTAMPS = ["1753-01-01", "12/30/9999 23:59:59"]
MALFORMED_NUMBERS = [
    "+1",
    " 1",
    "1.234",
    "1.",
    "-",
    "1e3",
    "1" * 19,
    "\N{ARABIC-INDIC DIGIT ONE}",
]


class _ExtractGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, typical_values, edge_cases=(None,), odd_share=0.08):
        return self.random.choice(
            edge_cases if self.random.random() < odd_share else typical_values
        )

    def rows(self, count: int, make_row) -> list[tuple]:
        """Generate rows with a random extract date and duplicate 5% of them."""
        generated_rows = [
            (*make_row(), self.random.choice(EXTRACT_DAYS)) for _ in range(count)
        ]
        return generated_rows + self.random.sample(generated_rows, count // 20)

    def id(self, max_id: int):
        return self.pick(
            range(1, max_id + 1),
            (None, None, 0, -1, 10**17, max_id + 50),
            odd_share=0.06,
        )

    def text(self):
        return self.pick(TEXTS, EDGE_CASE_TEXTS, odd_share=0.2)

    def time(self, *extra_edge_cases: str):
        valid_timestamps = [
            day + suffix for day in SALE_DAYS for suffix in TIME_SUFFIXES
        ]
        return self.pick(
            valid_timestamps,
            [*INVALID_TIMESTAMPS, *extra_edge_cases * 3],
            odd_share=0.12,
        )

    def code(self, *codes: str):
        code = self.random.choice(codes)
        homoglyph_code = code.replace("i", "\N{LATIN SMALL LETTER DOTLESS I}")
        return self.pick(
            [code, code.upper(), f" {code.lower()} "],
            [None, "", f"{code}\t", homoglyph_code],
            odd_share=0.15,
        )

    def receipt(self):
        number = self.random.randrange(120)
        return self.pick(
            [f"TX{number}", f" tx{number}  "],
            [None, "", " ", "é1", "É1", "ß", "SS", "a,b", '"q\\'],
        )

    def sale(self) -> tuple:
        promotion_id = self.pick([None, 0, self.id(10), self.id(10)])
        quantity = self.pick([1, 1, 2, 3, 100], [None, 0, -1, 2**31 - 1])
        price = self.pick(
            ["10.10", "0.01", "2.50", "0.05"], [None, "0.00", "-2.50", "99999999.99"]
        )
        return self.id(14), promotion_id, quantity, price and Decimal(price)

    def files(
        self, source: str, count: int, make_row, first_file_id: int
    ) -> list[tuple]:
        """Generate lines for three files: one clean, one just within the error threshold and one just over it."""
        lines = []
        for file_id, error_count in enumerate((0, 10, 11), start=first_file_id):
            texts = [self._line(make_row()) for _ in range(count)] + [
                self._broken_line(make_row()) for _ in range(error_count)
            ]
            self.random.shuffle(texts)
            extract_date = self.random.choice(EXTRACT_DAYS)
            numbered_lines = enumerate(["\N{BYTE ORDER MARK}a,header", *texts], start=1)
            lines += [
                (file_id, source, line_no, text, extract_date)
                for line_no, text in numbered_lines
            ]
        return lines

    def _line(self, fields) -> str:
        return ",".join("" if field is None else str(field) for field in fields)

    def _broken_line(self, fields) -> str:
        int_indices = [
            index for index, field in enumerate(fields) if isinstance(field, int)
        ]
        if not int_indices or self.random.random() < 0.4:
            return self.random.choice(["", "a;b", f"{self._line(fields)},"])
        index = self.random.choice(int_indices)
        return self._line(
            [
                *fields[:index],
                self.random.choice(MALFORMED_NUMBERS),
                *fields[index + 1 :],
            ]
        )


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every extract table, keyed by table name."""
    gen = _ExtractGenerator(seed)

    def make_customer():
        email = gen.pick(
            [f"{gen.id(150)}@shop.example", f" {gen.id(150)}@SHOP.example"],
            [None, "", "none"],
            0.3,
        )
        tier = gen.code("Bronze", "Silver", "Gold", "Platinum", "Iron")
        return (
            gen.id(40),
            gen.text(),
            gen.text(),
            gen.code("M", "Female"),
            gen.text(),
            tier,
            email,
        )

    def make_promotion():
        percent = gen.pick(["5.00", "33.33", "50.00", "100.00", "-10.00", "999.99"])
        return (
            gen.id(10),
            gen.text(),
            percent and Decimal(percent),
            gen.time(*BOUNDARY_TIMESTAMPS),
            gen.time(*BOUNDARY_TIMESTAMPS),
        )

    def make_order():
        status = gen.code(
            "Delivered", "Shipped", "Pending", "Cancelled", "Canceled", "Lost"
        )
        total = gen.pick([Decimal("0.00"), Decimal("2.50"), Decimal("10.10")])
        return gen.id(80), gen.id(40), gen.id(3), gen.time(), status, total

    def make_delivery():
        status = gen.code("Delivered", "Pending", "Failed", "Lost")
        return (
            gen.id(90),
            gen.id(80),
            gen.id(4),
            gen.time(*BOUNDARY_TIMESTAMPS),
            gen.time(*BOUNDARY_TIMESTAMPS),
            status,
        )

    def make_payment():
        return (
            gen.id(90),
            gen.id(80),
            gen.text(),
            gen.pick(["2.5", "10.10", "007"], [None, "-0", "-3.00"]),
            gen.time(),
        )

    csv_sources = {
        "deliveries": (70, make_delivery),
        "payments": (120, make_payment),
        "inventory": (
            250,
            lambda: (
                gen.id(9),
                gen.id(3),
                gen.id(8),
                gen.pick([-1, 3, 49, 50, 80]),
                gen.time(),
            ),
        ),
        "product_suppliers": (
            20,
            lambda: (
                gen.id(16),
                gen.id(5),
                gen.pick(["1", "1.00", "2.5"], [None, "0"]),
            ),
        ),
        "brands": (6, lambda: (gen.id(5), gen.text())),
        "departments": (4, lambda: (gen.id(3), gen.text())),
        "suppliers": (6, lambda: (gen.id(5), gen.text(), gen.text(), gen.text())),
        "delivery_providers": (3, lambda: (gen.id(3), gen.text(), gen.text())),
        "data_quality_report": (
            6,
            lambda: (gen.code("Stores", "Brands", "Inventory", "Coupons"), gen.id(20)),
        ),
        "Payments": (3, make_payment),
    }
    return {
        "transaction_items": gen.rows(
            900, lambda: (gen.id(8), gen.receipt(), *gen.sale())
        ),
        "pos_transactions": gen.rows(
            300,
            lambda: (
                gen.receipt(),
                gen.id(4),
                gen.id(5),
                gen.id(6),
                gen.id(40),
                gen.time(),
            ),
        ),
        "online_order_items": gen.rows(
            300, lambda: (gen.id(5), gen.id(80), *gen.sale())
        ),
        "online_orders": gen.rows(200, make_order),
        "customers": gen.rows(160, make_customer),
        "products": gen.rows(
            60,
            lambda: (
                gen.id(14),
                gen.text(),
                gen.text(),
                gen.id(5),
                gen.id(3),
                gen.text(),
            ),
        ),
        "stores": gen.rows(
            20,
            lambda: (
                gen.id(4),
                *(gen.text() for _ in range(4)),
                gen.time(*BOUNDARY_TIMESTAMPS),
            ),
        ),
        "registers": gen.rows(25, lambda: (gen.id(5), gen.id(4), gen.pick([1, 2]))),
        "employees": gen.rows(
            30,
            lambda: (
                gen.id(6),
                gen.text(),
                gen.code("Male", "F"),
                gen.text(),
                gen.id(4),
                gen.time(*BOUNDARY_TIMESTAMPS),
            ),
        ),
        "warehouses": gen.rows(
            15, lambda: (gen.id(3), gen.text(), gen.text(), gen.text())
        ),
        "promotions": gen.rows(45, make_promotion),
        "csv_lines": [
            line
            for index, (source, (count, make_row)) in enumerate(csv_sources.items())
            for line in gen.files(source, count, make_row, first_file_id=3 * index)
        ],
    }
