import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, struct, transform

from calltally.functions.addresses import parse_address, postcode_district
from calltally.functions.csv_fields import field_value, split_fields
from calltally.functions.dates import utc_date, utc_month_start, utc_week_start
from calltally.functions.names import (
    normalize_company_name,
    normalize_person_name,
    abbreviate_given_name,
)
from calltally.functions.numbers import (
    as_count,
    as_id,
    as_money,
    floor_divide,
    format_money,
    integer_percentage,
)
from tests.support import at, create_df, collect_rows, settings


def evaluate(spark, expression, inputs, data_type="string"):
    """Evaluate an expression over column ``x`` and return a mapping of input to result."""
    return dict(
        collect_rows(
            create_df(spark, [(value,) for value in inputs], f"x {data_type}").select(
                "x", expression
            )
        )
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_parsers_return_null_for_invalid_input(spark, ansi):
    invalid_inputs = [
        None,
        "",
        " ",
        "n/a",
        "12,5",
        "1e3",
        "1 2",
        "12\n",
        "\t3",
        "+",
        "--1",
        "５",
        "0x10",
        "5.",
        ".5",
        "1L",
    ]
    count_cases = {
        " 12 ": 12,
        "012": 12,
        "+12": 12,
        "-7": -7,
        "999999999": 999999999,
        "1234567890": None,
        "1.5": None,
    }
    money_cases = {
        " -0.5": Decimal("-0.5"),
        "999999999.99": Decimal("999999999.99"),
        "7": 7,
        "1.234": None,
        "8 EUR": None,
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        for parse, cases in [(as_count, count_cases), (as_money, money_cases)]:
            expected = cases | dict.fromkeys(invalid_inputs)
            assert evaluate(spark, parse("x"), expected) == expected


def test_as_id_returns_null_on_too_many_digits_or_overflow(spark):
    assert evaluate(spark, as_id("x"), ["9" * 18, "1" * 19]) == {
        "9" * 18: 10**18 - 1,
        "1" * 19: None,
    }
    assert evaluate(spark, as_id("x", 19), ["1" * 19, "9" * 19]) == {
        "1" * 19: int("1" * 19),
        "9" * 19: None,
    }


def test_format_money_rounds_half_even_and_adds_thousands_separators(spark):
    cases = {
        "0.50": "0",
        "1.50": "2",
        "2.50": "2",
        "-0.40": "0",
        "-1234.56": "-1,235",
        "1234567.50": "1,234,568",
    }
    expected = {Decimal(amount): text for amount, text in cases.items()} | {None: None}
    assert evaluate(spark, format_money("x"), expected, "decimal(18,2)") == expected


def test_integer_percentage_truncates_and_returns_null_when_undefined(spark):
    cases = [
        (6901, 9768, 70),
        (29, 100, 28),
        (-2, 3, -66),
        (1, 0, None),
        (None, 5, None),
        (999999999, 1, None),
    ]
    df = create_df(spark, cases, "part bigint, whole bigint, expected int")
    assert (
        collect_rows(df.select("part", "whole", integer_percentage("part", "whole")))
        == cases
    )


def test_floor_divide_is_exact_for_negative_and_large_numbers(spark):
    numbers = [-(2**63), -11, -10, -1, 0, 9, 10, 2**63 - 1]
    assert evaluate(spark, floor_divide(col("x"), 10), numbers, "bigint") == {
        n: n // 10 for n in numbers
    }


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "America/Los_Angeles"])
def test_utc_date_functions_ignore_session_time_zone(spark, zone):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        timestamps = [
            (at("2025-11-30T23:59:59"),),
            (at("2025-12-01"),),
            (at("1969-12-31T23:00"),),
        ]
        df = create_df(spark, timestamps, "x timestamp")
        assert collect_rows(
            df.select(utc_date("x"), utc_week_start("x"), utc_month_start("x"))
        ) == [
            (date(2025, 11, 30), date(2025, 11, 24), date(2025, 11, 1)),
            (date(2025, 12, 1), date(2025, 12, 1), date(2025, 12, 1)),
            (date(1969, 12, 31), date(1969, 12, 29), date(1969, 12, 1)),
        ]


def test_parse_address_splits_around_first_postcode_field(spark):
    # Synthetic addresses.
    expected = {
        "Laan 5, 9876zz , Ede, ring twice": ("Laan 5", "9876 ZZ", "Ede"),
        "Huis, Laan 1204 II, 1048   VV": ("Laan 1204 II", "1048 VV", None),
        "1111 AA,2222 BB": (None, "1111 AA", "2222 BB"),
        ",5555 EE,": ("", "5555 EE", ""),
        "Weg 1, 12345 AB, Oss": (None, None, None),
    }
    actual = evaluate(spark, struct(*parse_address("x")), expected)
    assert {
        address: tuple(parts.values()) for address, parts in actual.items()
    } == expected


def test_postcode_district_uses_leftmost_postcode(spark):
    expected = {"12345 ABC": "23", "1111AA, 2222 BB": "11", "1234 ab": None, None: None}
    assert evaluate(spark, postcode_district("x"), expected) == expected


def test_normalizes_and_abbreviates_names(spark):
    # Synthetic names.
    person_cases = {
        'JAN "Jo" de  Vos ': "jan de vos",
        "de Vos, J.": "j de vos",
        "Zoë\xa0Ek": "zoe ek",
        " ": "",
    }
    assert evaluate(spark, normalize_person_name("x"), person_cases) == person_cases
    assert evaluate(spark, abbreviate_given_name("x"), ["jan de vos", "vos"]) == {
        "jan de vos": "j de vos",
        "vos": "vos",
    }
    assert evaluate(spark, normalize_company_name("x"), ['"MÖBEL" B.V., X']) == {
        '"MÖBEL" B.V., X': "möbelbv,x"
    }


def reference_split_fields(line):
    fields, rest = [], line + ","
    while rest:
        if rest[0] != '"':
            value, rest = rest.split(",", 1)
            if '"' in value:
                return None
        else:
            value, rest = "", rest[1:]
            while rest and rest[0] != '"':
                step = 2 if rest[:2] in ('\\"', "\\\\") else 1
                value, rest = value + rest[step - 1], rest[step:]
            if not rest.startswith('",'):
                return None
            rest = rest[2:]
        fields.append(value or None)
    return fields


def test_split_fields_matches_reference_parser(spark):
    # Randomly generated CSV lines, most of them malformed.
    rng = random.Random(1)
    lines = {
        "".join(rng.choices('"""\\,,,a \n😀', k=rng.randint(0, 10)))
        for _ in range(5000)
    }
    lines |= {'"' + '\\"x' * 50_000 + '",1', '"a",' * 50_000, '"' + "a" * 200_000}
    actual = evaluate(spark, transform(split_fields(col("x")), field_value), lines)
    assert actual == {line: reference_split_fields(line) for line in lines}
