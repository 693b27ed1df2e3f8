"""Fuzz tests comparing Spark timestamp and CSV parsing with Python reference parsers. All inputs are synthetic."""

import random
import re
from datetime import datetime
from decimal import Decimal

from tillhouse.functions.times import read_time
from tillhouse.operators.stacking import create_literal_df
from tillhouse.sources.delimited import parse_lines

NOISE_CHARACTERS = (
    "0123456789" * 3
    + '-/:.,+ TZe"\\\t\r\n\N{NO-BREAK SPACE}\N{LINE SEPARATOR}\N{FULLWIDTH DIGIT ONE}'
)


def damaged(originals: list[str], count: int = 20_000) -> set[str]:
    """Return copies of the originals with up to two random character insertions, deletions or substitutions."""
    rng, texts = random.Random(0), set()
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randint(0, 2)):
            position = rng.randint(0, len(text))
            noise_char = rng.choice(NOISE_CHARACTERS)
            insertion, delete_count = rng.choice(
                [(noise_char, 0), ("", 1), (noise_char, 1)]
            )
            text = text[:position] + insertion + text[position + delete_count :]
        texts.add(text)
    return texts


def reference_parse_timestamp(text: str) -> datetime | None:
    digit_mask = re.sub("[0-9]", "9", text.strip(" "))
    date_format = {"9999-99-99": "%Y-%m-%d", "99/99/9999": "%m/%d/%Y"}.get(
        digit_mask[:10]
    )
    if not date_format or not re.fullmatch(
        r"([ T]99:99:99(\.9{1,6})?)?", digit_mask[10:]
    ):
        return None
    time_format = (
        digit_mask[10:11]
        and f"{digit_mask[10]}%H:%M:%S{'.%f' if '.' in digit_mask else ''}"
    )
    try:
        timestamp = datetime.strptime(text.strip(" "), date_format + time_format)
    except ValueError:
        return None
    return timestamp if timestamp.year >= 1753 else None


def reference_parse_offer(line: str) -> tuple | str:
    fields = line.split(",")
    if len(fields) != 3:
        return "field_count"
    patterns = ["-?[0-9]{1,18}", "-?[0-9]{1,18}", r"-?[0-9]{1,8}(\.[0-9]{1,2})?"]
    if any(
        field and not re.fullmatch(pattern, field)
        for pattern, field in zip(patterns, fields, strict=True)
    ):
        return "bad_number"
    return tuple(Decimal(field) if field else None for field in fields)


def test_fuzzed_timestamps_match_reference_parser(spark):
    texts = damaged(
        [
            "2024-02-29",
            " 12/31/1753 ",
            "2023-10-30T23:59:59.12345",
            "02/28/2100 20:50:50",
        ]
    )
    parsed_df = create_literal_df(spark, "text string", zip(texts)).selectExpr(
        "text", read_time("text")
    )
    assert dict(parsed_df.collect()) == {
        text: reference_parse_timestamp(text) for text in texts
    }


def test_fuzzed_csv_lines_match_reference_parser(spark):
    lines = damaged(["-1,22,3.5", "999999999999999999,,-99999999.99", ",,"])
    parsed_df = parse_lines(
        create_literal_df(spark, "line_text string", zip(lines)), "product_suppliers"
    )
    actual = {
        line: reason or tuple(fields) for line, *fields, reason in parsed_df.collect()
    }
    assert actual == {line: reference_parse_offer(line) for line in lines}
