"""Test column expressions against hand-computed values and pure-Python references."""

import itertools
import random

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, exists, lit, transform, when

from tests.comparison import rows_of
from tests.plain_loader import parse_csv, parse_number
from wardlens.functions import delimited, numbers, ratings, text
from wardlens.functions.quoting import identifier, literal
from wardlens.session import create_local_dataframe


@pytest.fixture
def evaluate(spark):
    """Evaluate an expression over the column `x`, and map each value to its result."""

    def evaluate_expression(
        expression: Column, values, data_type: str = "string"
    ) -> dict:
        df = create_local_dataframe(
            spark, [(value,) for value in values], f"x {data_type}"
        )
        return dict(rows_of(df.select("x", expression)))

    return evaluate_expression


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product(alphabet, repeat=n)
    ]


def test_strip_matches_python_whitespace_handling(evaluate):
    characters = map(chr, range(0x3100))
    values = [
        *(f"{char}a{char}b{char}" for char in characters),
        *generate_all_strings(" \xa0a~é", 4),
    ]
    assert evaluate(text.strip("x"), values) == {
        value: value.strip() for value in values
    }


def test_title_case_capitalises_after_any_non_letter(evaluate):
    cases = {"ST JOHN'S 3RD  o-neil": "St John'S 3Rd  O-Neil", "UT": "Ut", None: None}
    assert evaluate(text.title_case("x"), cases) == cases


def test_title_case_matches_python_on_latin_1(evaluate):
    rng = random.Random(0)
    alphabet = [*map(chr, range(256)), *" aB" * 50]
    values = ["".join(rng.choices(alphabet, k=8)) for _ in range(3000)]
    assert evaluate(text.title_case("x"), values) == {
        value: value.title() for value in values
    }


def test_ids_are_zero_padded_without_truncation(evaluate):
    cases = {
        "12": "000012",
        " 01F ": "00001F",
        "12345\xa0": "012345",
        "1234567": "1234567",
        "éééé": "00éééé",
        "\t": "000000",
        None: None,
    }
    assert evaluate(text.pad_hospital_id("x"), cases) == cases


def test_header_fields_are_normalised_to_column_names(evaluate):
    cases = {
        " City/Town\t": "city_town",
        "ZIP Code": "zip_code",
        "A-b.c  d": "a-b.c__d",
    }
    assert evaluate(text.normalised_name(col("x")), cases) == cases


def test_to_number_accepts_only_finite_decimal_strings(evaluate):
    valid = {"1": 1, " 3 ": 3, "1e3": 1000, "+5": 5, "-.5": -0.5, "4.": 4, "\t2\r\n": 2}
    invalid = [
        "1,234",
        "12%",
        "1d",
        "1f",
        "NaN",
        "inf",
        "0x1p3",
        "1e999",
        "\xa01",
        "٣",
        "",
        None,
    ]
    cases = {**valid, **dict.fromkeys(invalid)}
    assert evaluate(numbers.to_number("x"), cases) == cases


def test_to_number_matches_python_on_all_short_strings(evaluate):
    values = generate_all_strings("19.e-+ d", 4)
    assert evaluate(numbers.to_number("x"), values) == {
        text: parse_number(text) for text in values
    }


def test_to_long_rejects_overflow_and_non_integer_strings(evaluate):
    cases = {
        " 007 ": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "1.0": None,
        "1e1": None,
    }
    assert evaluate(numbers.to_long("x"), cases) == cases


def test_round_half_even_tolerates_floating_point_error(evaluate):
    cases = {
        0.0625: 0.062,
        0.1875: 0.188,
        -0.0625: -0.062,
        0.0625 + 1e-15: 0.062,
        1e300: 1e300,
    }
    assert evaluate(numbers.round_half_even("x"), cases, "double") == cases


def test_round_half_up_tolerates_floating_point_error(evaluate):
    cases = {
        0.0625: 0.063,
        -0.0625: -0.063,
        13.7675 - 1e-14: 13.768,
        13.76749: 13.767,
        None: None,
    }
    assert evaluate(numbers.round_half_up(col("x"), 3), cases, "double") == cases


def test_safe_ratio_returns_null_for_zero_denominator(spark):
    counts_df = create_local_dataframe(
        spark, [(1.0, 16.0), (0.0, 0.0), (None, 2.0)], "part double, whole double"
    )
    ratios = rows_of(counts_df.select(numbers.safe_ratio("part", "whole")))
    assert ratios == [(0.062,), (None,), (None,)]


def test_format_decimal_is_compact_without_scientific_notation(evaluate):
    cases = {
        3.5: "3.5",
        640.0: "640.0",
        0.0: "0.0",
        1e-5: "0.00001",
        -1e7: "-10000000.0",
    }
    cases |= {2216.972: "2216.972", None: None}
    assert evaluate(numbers.format_decimal("x"), cases, "double") == cases


def test_average_tier_requires_exactly_three_stars(evaluate):
    high, below = "High Performing", "Below Average"
    cases = {
        None: "Unrated",
        6.0: high,
        4.0: high,
        3.5: below,
        3.0: "Average",
        1.0: below,
    }
    assert evaluate(ratings.performance_tier(col("x")), cases, "double") == cases


def test_flags_are_false_for_null(evaluate):
    types = {"Childrens": True, "CHILDRENS": False, None: False}
    assert evaluate(ratings.is_rating_eligible(col("x")), types) == types
    measures = {"H_STAR_RATING": True, "x_start_y": True, "H_CLEAN": False, None: False}
    assert evaluate(ratings.is_star_measure("x"), measures) == measures


def test_csv_splitting_matches_reference_parser(evaluate):
    texts = generate_all_strings('a,"\r\n', 6)
    records = delimited.split_records("x")
    unterminated = exists(records, delimited.ends_inside_quotes)
    actual = evaluate(
        when(~unterminated, transform(records, delimited.split_fields)), texts
    )
    too_wide = evaluate(delimited.has_record_wider_than("x", lit(2)), texts)
    for content in texts:
        expected, open_quote = parse_csv(content)
        assert actual[content] == (None if open_quote else expected), repr(content)
        if not open_quote:
            assert too_wide[content] == any(
                len(record) > 2 for record in expected
            ), repr(content)


def test_very_long_fields_are_not_truncated(evaluate):
    long_field = 'line "one",\n' * 100_000
    content = 'id,"' + long_field.replace('"', '""') + '"\n'
    fields = transform(delimited.split_records("x"), delimited.split_fields)
    assert evaluate(fields, [content])[content] == [["id", long_field]]


def test_quoted_identifiers_and_literals_round_trip_through_sql(spark):
    special_chars = "a.`b' \\n"
    df = spark.range(1).selectExpr(
        f"{literal(special_chars)} AS {identifier(special_chars)}"
    )
    assert df.first().asDict() == {special_chars: special_chars}
