import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.odd_rows import INVALID_TIMESTAMPS
from tillhouse.functions import codes, money, text, times
from tillhouse.operators.stacking import create_literal_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark, configure):
    """Return a function that maps each input value to the result of a SQL expression over column ``x``."""
    configure({"spark.sql.ansi.enabled": request.param})

    def evaluate_expression(expression, values, data_type="string"):
        df = create_literal_df(spark, f"x {data_type}", [(value,) for value in values])
        return dict(df.selectExpr("x", expression).collect())

    return evaluate_expression


def test_id_normalisation_only_trims_spaces_and_folds_ascii_case(evaluate):
    expected = {
        " tx1 ": "TX1",
        "\ttx1": "\tTX1",
        "straße é": "STRAßE é",
        "  ": "",
        None: None,
    }
    assert evaluate(text.normalise_id("x"), expected) == expected
    assert evaluate(text.ascii_lower("x"), ["AB", "ÉB"]) == {"AB": "ab", "ÉB": "Éb"}


def test_codes_are_standardised(evaluate):
    genders = {" m ": "Male", "FEMALE": "Female", "x": "Unknown", None: "Unknown"}
    tiers = {
        "gold ": "Gold",
        "s\N{LATIN SMALL LETTER DOTLESS I}lver": "Bronze",
        "Gold\t": "Bronze",
        None: "Bronze",
    }
    statuses = {"canceled": "Cancelled", " On Hold ": "On Hold", None: None}
    assert evaluate(codes.gender("x"), genders) == genders
    assert evaluate(codes.loyalty_level("x"), tiers) == tiers
    assert (
        evaluate(codes.standardise_code("x", codes.ORDER_STATUSES), statuses)
        == statuses
    )


def test_only_supported_timestamp_formats_are_parsed(evaluate):
    expected = dict.fromkeys(INVALID_TIMESTAMPS) | {
        " 2024-02-29 ": datetime(2024, 2, 29),
        "01/05/2024 13:00:01": datetime(2024, 1, 5, 13, 0, 1),
        "2024-03-10T02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500_000),
        "1753-01-01": datetime(1753, 1, 1),
    }
    assert evaluate(times.read_time("x"), expected) == expected


def test_hour_in_session_time_zone_dst_gap_is_preserved(evaluate):
    expected = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2)}
    assert evaluate(times.hour_start(times.read_time("x")), expected) == expected


def test_weeks_start_on_sunday_and_week_one_contains_january_first(evaluate):
    expected = {
        date(2023, 1, 1): 1,
        date(2024, 1, 6): 1,
        date(2024, 1, 7): 2,
        date(2028, 12, 31): 54,
    }
    assert evaluate(times.week_of_year("x"), expected, "date") == expected


def test_date_keys_round_trip(evaluate):
    expected = {
        day: day for day in (date(1753, 1, 1), date(2024, 2, 29), date(9999, 12, 31))
    }
    assert (
        evaluate(times.date_from_key(times.date_key("x")), expected, "date") == expected
    )


def test_discount_and_net_are_rounded_separately(evaluate):
    amounts_expr = f"array({money.discount_amount('10.10', 'x')}, {money.net_amount('10.10', 'x')})"
    expected = {
        5: ["0.51", "9.60"],
        -5: ["-0.51", "10.61"],
        0: ["0.00", "10.10"],
        100: ["10.10", "0.00"],
    }
    assert (
        evaluate(f"cast({amounts_expr} AS array<string>)", expected, "decimal(5,2)")
        == expected
    )


def test_amount_overflow_returns_null(evaluate):
    expected = {999_999_999: Decimal("9999999990.00"), 1_000_000_000: None}
    assert evaluate(money.gross_amount("x", "10.00"), expected, "int") == expected


def test_amounts_match_exact_decimal_arithmetic_across_magnitudes(spark):
    def round_to_cents(amount: Decimal) -> Decimal | None:
        rounded = amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
        return rounded if abs(rounded) < 10**10 else None

    rng = random.Random(0)
    gross_amounts = [
        Decimal(rng.randrange(1, 10 ** rng.randint(1, 12))) / 100 for _ in range(5_000)
    ]
    pairs = [
        (gross, Decimal(rng.choice([5000, rng.randint(-99_999, 99_999)])) / 100)
        for gross in gross_amounts
    ]
    df = create_literal_df(spark, "gross decimal(12,2), rate decimal(5,2)", pairs)
    actual = df.selectExpr(
        money.discount_amount("gross", "rate"), money.net_amount("gross", "rate")
    ).collect()
    assert actual == [
        (round_to_cents(gross * rate / 100), round_to_cents(gross - gross * rate / 100))
        for gross, rate in pairs
    ]
