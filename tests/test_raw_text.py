"""Test that type patterns match exactly the castable strings and casts return correct values."""

from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.by_hand import parse_raw_value
from tests.support import make_df, collect_tuples
from wardlens.functions import raw_text
from wardlens.schema import Field, Table

CELLS = Table("cells", key=(), fields=(Field("text"), Field("other")))

# Synthetic edge cases for every type.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        "  ",
        "N/A",
        " Not Available ",
        "Suppressed",
        "suppressed",
        "N/A,",
        ",",
        ";",
        "1;",
    ),
    *("Yes", " nO ", "ye\N{LATIN SMALL LETTER LONG S}", "y", "true"),
    *("3.0", "3.", ".5", "3.01", "+1", "-0", "1e2", "0x1", "0" * 60 + "7", "9" * 60),
    *(
        "1\n",
        "\t1",
        "1 000",
        "1,000",
        "\N{ARABIC-INDIC DIGIT THREE}",
        "\N{NO-BREAK SPACE}1",
    ),
    *("1.00004", "1.00005", "-1.00005", "1." + "5" * 60),
    *("99.99994999", "99.99995", "-099.99995", "100"),
    *("7/1/2021", "07/01/21", "2021-07-01", "07/01/2021 "),
    *("01/01/0000", "10/10/1582", "12/31/9999"),
]


def assert_converts_like_python(spark, texts, sql_type):
    castable = raw_text.all_castable([Field("text", sql_type)])
    df = make_df(spark, CELLS, ({"text": text} for text in texts))
    result_df = df.selectExpr(
        "text",
        castable,
        f"if({castable}, {raw_text.cast_text('text', sql_type)}, NULL)",
    )
    for text, is_valid, value in collect_tuples(result_df):
        try:
            expected = parse_raw_value(text, sql_type)
        except ValueError:
            assert not is_valid, text
        else:
            assert (is_valid, value) == (True, expected), text


@pytest.mark.parametrize("sql_type", raw_text.TYPE_PATTERNS)
def test_edge_case_strings(spark, sql_type):
    assert_converts_like_python(spark, EDGE_CASE_TEXTS, sql_type)


@pytest.mark.parametrize(("sql_type", "bits"), raw_text.INTEGER_BITS.items())
def test_integer_boundary_values(spark, sql_type, bits):
    offsets = [
        digit * 10**exponent for exponent in range(20) for digit in range(-9, 10)
    ]
    texts = [
        f"{prefix}{abs(2 ** (bits - 1) + offset)}"
        for prefix in ("", "-", "00")
        for offset in offsets
    ]
    assert_converts_like_python(spark, texts, sql_type)


def test_leap_days_and_all_month_day_combinations(spark):
    leap_days = [f"02/29/{year:04d}" for year in range(10_000)]
    days = [
        f"{m:02d}/{d:02d}/{y}"
        for m, d, y in product(range(14), range(33), (2023, 2024))
    ]
    assert_converts_like_python(spark, leap_days + days, "date")


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(st.text("01599.- ", max_size=9), min_size=150, max_size=150),
    sql_type=st.sampled_from(["smallint", "decimal(6,4)"]),
)
def test_random_numeric_strings(spark, texts, sql_type):
    assert_converts_like_python(spark, texts, sql_type)


def test_embedded_delimiter_does_not_shift_columns(spark):
    rows = [
        {"text": "1;2"},
        {"text": "1;", "other": "2"},
        {"text": "1", "other": "2"},
        {},
    ]
    castable = raw_text.all_castable([Field("text", "int"), Field("other", "int")])
    actual = collect_tuples(make_df(spark, CELLS, rows).selectExpr(castable))
    assert actual == [(False,), (False,), (True,), (True,)]


def test_clean_text_trims_only_spaces_and_is_case_sensitive(spark):
    expected = {
        " a b ": "a b",
        "\ta": "\ta",
        " N/A": None,
        "n/a": "n/a",
        "N/A,": "N/A,",
        " ": None,
    }
    df = make_df(spark, CELLS, ({"text": text} for text in expected))
    assert (
        dict(collect_tuples(df.selectExpr("text", raw_text.clean_text("text"))))
        == expected
    )


def test_decimal_cast_rounds_half_away_from_zero(spark):
    df = make_df(spark, CELLS, [{"text": "1.00005", "other": "-1.00005"}])
    rounded_df = df.selectExpr(
        *(raw_text.cast_text(name, "decimal(6,4)") for name in CELLS.columns)
    )
    assert collect_tuples(rounded_df) == [(Decimal("1.0001"), Decimal("-1.0001"))]
