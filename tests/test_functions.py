"""Tests for parsing currency strings, delimited roles and CSV lines. All malformed text is synthetic."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paygrain.functions import csv_text, money, roles
from paygrain.functions.text import SPACES, clean_text
from tests.tables import make_df


def apply_column_function(spark, function, inputs, data_type="string") -> dict:
    df = make_df(spark, f"given {data_type}", [(value,) for value in inputs])
    return dict(
        zip(inputs, (row[0] for row in df.select(function(F.col("given"))).collect()))
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_pay_parses_amounts_and_rounds_half_away_from_zero(
    spark, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    expected = {
        "$1,234.50": "1234.50",
        "$1,2,34.505": "1234.51",
        "\xa0$7\N{THIN SPACE}": "7",
        "$ 7\t": "7",
        "-$5.00": "-5",
        "$-0.005": "-0.01",
        "+.5": "0.50",
        "1.": "1",
        "1.2E+04": "12000",
        "$9,999,999,999.994": "9999999999.99",
        "0e999": "0",
        "1e-99999999999": "0",
    }
    assert apply_column_function(spark, money.parse_pay, expected) == {
        text: Decimal(pay) for text, pay in expected.items()
    }


def test_unparseable_pay_returns_null_with_failure_reason(spark):
    non_numeric = [
        "$",
        "  ",
        "N/A",
        "($5.00)",
        "1_000",
        "1 000",
        "1e",
        ".",
        "NaN",
        "1d",
        "0x1F",
        "١٢",
        "\x011",
    ]
    expected = {
        **dict.fromkeys([None, ""], "missing"),
        **dict.fromkeys(["$9,999,999,999.995", "-1e10", "1e99999999999"], "too_large"),
        **dict.fromkeys(non_numeric, "not_a_number"),
    }
    assert set(apply_column_function(spark, money.parse_pay, expected).values()) == {
        None
    }
    assert apply_column_function(spark, money.why_unparsed, expected) == expected


def test_cents_truncate_toward_zero_and_dollars_round_half_away_from_zero(spark):
    truncated = apply_column_function(
        spark, money.cut_to_cents, ["1.015", "-1.015"], "decimal(13,3)"
    )
    assert list(truncated.values()) == [Decimal("1.01"), Decimal("-1.01")]
    assert list(
        apply_column_function(
            spark, money.whole_dollars, ["2.5", "-2.5", "2.495"], "decimal(13,3)"
        ).values()
    ) == [3, -3, 2]


def test_trimming_removes_unicode_spaces_but_not_tabs_or_line_breaks(spark):
    expected = {
        f"{SPACES}A  B{SPACES}": "A  B",
        " \tA\n ": "\tA\n",
        "\u200bA": "\u200bA",
        "  ": "",
        "": None,
        None: None,
    }
    assert apply_column_function(spark, clean_text, expected) == expected


def test_role_base_day_count_and_suffix_are_parsed_independently(spark):
    expected = {
        "CLERK 260": ("CLERK", 260, None),
        "CLERK  007": ("CLERK", 7, None),
        "CLERK-0": ("CLERK", None, "-0"),
        "CLERK 260-0": ("CLERK 260", None, "-0"),
        "CLERK-0 260": ("CLERK", 260, None),
        "CLERK-0  260": ("CLERK-0", 260, None),
        "CLERK-0-0": ("CLERK-0", None, "-0"),
        "CLERK 2600": ("CLERK 2600", None, None),
        "CLERK 260\n": ("CLERK 260\n", None, None),
        "CLERK\xa0260": ("CLERK\xa0260", None, None),
        "260": ("260", None, None),
        "-0": ("", None, "-0"),
    }
    parsed = apply_column_function(
        spark,
        lambda r: F.struct(
            roles.role_base(r), roles.day_count(r), roles.role_suffix(r)
        ),
        expected,
    )
    assert {role: tuple(parts) for role, parts in parsed.items()} == expected


def test_regexes_on_delimited_field_match_split_role_results(spark):
    tokens = [";", ";", " ", " ", "\xa0", "-0", " 204", " 999", "1", "A", "\n"]
    rng = random.Random(5)
    inputs = ["".join(rng.choices(tokens, k=rng.randrange(8))) for _ in range(20_000)]

    def results_match(positions):
        role_array = roles.split_roles(positions)
        days = F.coalesce(roles.day_counts(positions), F.array())
        return (
            (days == F.array_compact(F.transform(role_array, roles.day_count)))
            & (
                roles.suffixed_role_count(positions)
                == F.size(F.array_compact(F.transform(role_array, roles.role_suffix)))
            )
            & (
                roles.blank_base_count(positions)
                == F.size(
                    F.filter(role_array, lambda role: roles.role_base(role) == "")
                )
            )
            & (roles.first_role(positions) == role_array[0])
        )

    assert [
        text
        for text, is_match in apply_column_function(
            spark, results_match, inputs
        ).items()
        if not is_match
    ] == []


def test_split_fields_enforces_strict_csv_quoting(spark):
    long_field = 'x""' * 50_000
    expected = {
        'a,"b,""c""", d ': ["a", 'b,"c"', " d "],
        ',""': [None, None],
        '""""': ['"'],
        f'"{long_field}"': [long_field.replace('""', '"')],
        "," * 20_000: [None] * 20_001,
        **dict.fromkeys(['a"b', '"a', '"a"b', ' "a"', '"a" ']),
    }
    assert (
        apply_column_function(
            spark,
            lambda line: F.transform(csv_text.split_fields(line), csv_text.unquote),
            expected,
        )
        == expected
    )


def test_single_bom_and_empty_lines_are_skipped(spark):
    expected = {
        "\ufeff\r\n\nh\r\n \na\rb\r": ["h", " ", "a\rb\r"],
        "\ufeff\ufeffh": ["\ufeffh"],
        "\r\r\nh": ["\r", "h"],
    }
    assert apply_column_function(spark, csv_text.split_lines, expected) == expected
    assert apply_column_function(spark, csv_text.header_line, expected) == {
        text: lines[0] for text, lines in expected.items()
    }


def test_name_labels_require_full_match_ignoring_case_and_quoting(spark):
    expected = {
        '" First_Name ",NAME,name': ["first_name", "name"],
        'unit_name,"site,name"': [],
        'name,"x': [],
        None: [],
    }
    assert (
        apply_column_function(
            spark,
            lambda line: csv_text.find_name_labels(csv_text.parse_header_labels(line)),
            expected,
        )
        == expected
    )
