from __future__ import annotations

import hashlib
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tests.support.frames import create_df
from tillhouse.functions import dates, numeric, text
from tillhouse.functions.records import records_to_df


def evaluate_expression(expression: Column, schema: str, *rows: object) -> list:
    df = create_df(schema, [row if isinstance(row, tuple) else (row,) for row in rows])
    return [row[0] for row in df.select(expression).collect()]


def test_title_case_splits_words_on_spaces_only():
    names = ("  aNNa  maRÍA ", "o'neil-SMITH", "ΕΛΈΝΗ", "a\tb", "", None)
    assert evaluate_expression(text.title_case("v"), "v string", *names) == [
        "Anna  María",
        "O'neil-smith",
        "Ελένη",
        "A\tb",
        "",
        None,
    ]


def test_trimming_removes_only_ascii_spaces():
    assert evaluate_expression(text.upper_case("v"), "v string", " é\t ", "\xa0x") == [
        "É\t",
        "\xa0X",
    ]


def test_is_email_requires_full_string_match():
    # These email addresses are synthetic.
    valid = ("user@example.test", "first.last+tag@mail.example.test")
    invalid = (
        "plain",
        "@example.test",
        "user@",
        "a@b",
        "a b@c.test",
        "a@b.test\t",
        "a@b.test\n",
        "",
    )
    results = evaluate_expression(
        text.is_email("v"), "v string", *valid, *invalid, None
    )
    assert results == [True] * len(valid) + [False] * len(invalid) + [None]


def test_surrogate_key_keeps_separator_before_null():
    keys = evaluate_expression(
        text.surrogate_key("id", "mail"), "id int, mail string", (7, "é"), (7, None)
    )
    assert keys == [
        hashlib.sha256(source.encode()).hexdigest() for source in ("7|é", "7|")
    ]


def test_rounded_ratio_rounds_half_away_from_zero_without_double_rounding():
    rng = Random(1)
    just_below_midpoint = (Decimal("4999999999.99"), 10**12)
    cases = [
        (Decimal("0.01"), 2),
        (Decimal("-0.01"), 2),
        (Decimal("0.01"), -2),
        just_below_midpoint,
    ]
    for _ in range(500):
        cases.append((Decimal(rng.randint(-9999, 9999)).scaleb(-2), rng.randint(1, 40)))

    ratio = numeric.rounded_ratio(col("top"), col("bottom"), 28, 2)
    assert evaluate_expression(ratio, "top decimal(28,2), bottom bigint", *cases) == [
        (numerator / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for numerator, denominator in cases
    ]


def test_ratios_are_null_for_zero_denominator_or_null_numerator():
    numerator = col("top")
    denominator = col("bottom")
    for ratio in (
        numeric.percentage(numerator, denominator, 2),
        numeric.float_ratio(numerator, denominator),
    ):
        assert evaluate_expression(
            ratio, "top bigint, bottom bigint", (1, 0), (None, 1)
        ) == [None, None]


def test_age_is_rounded_down_even_when_negative():
    age = dates.age_in_years("born", dates.date_literal(datetime(2025, 7, 1, 23, 59)))
    birth_dates = ("2001-07-01", "2001-07-02", "2025-07-02", None)
    assert evaluate_expression(age, "born date", *birth_dates) == [24, 23, -1, None]


def test_calendar_labels():
    year = F.year("at")
    quarter = F.quarter("at")
    month = F.month("at")
    labels = struct(
        dates.date_key("at"),
        dates.month_label(year, month),
        dates.quarter_label(year, quarter),
        dates.fiscal_label(year, quarter),
    )
    assert evaluate_expression(labels, "at timestamp_ntz", "2024-03-31 23:59:59") == [
        (20240331, "2024-03", "2024-Q1", "FY2024Q1")
    ]


def test_recent_quarter_starts_cross_year_boundary():
    assert dates.recent_quarter_starts(datetime(2025, 6, 30, 12), 3) == [
        datetime(2024, 10, 1),
        datetime(2025, 1, 1),
        datetime(2025, 4, 1),
    ]


def test_records_to_df_preserves_timestamp_in_session_dst_gap(spark):
    record = {
        "at": datetime(2024, 3, 10, 2, 30, 0, 1),
        "day": date(1900, 1, 1),
        "amount": Decimal("0.10"),
        "note": '"quoted"\n🙂',
        "nothing": None,
    }
    schema = "at timestamp_ntz, day date, amount decimal(5,2), note string, nothing int"
    df = records_to_df(spark, [record], schema).filter(
        col("at") == dates.instant(record["at"])
    )
    assert df.first().asDict() == record
