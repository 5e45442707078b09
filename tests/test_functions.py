"""Tests for column expressions, using hand-picked cases and Python's exact arithmetic and csv module as references."""

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest
from pyspark.sql import functions as F

from partledger.functions.codes import is_allowed, map_codes, parse_flag
from partledger.functions.csv_line import split_fields
from partledger.functions.dates import aging_bucket, local_timestamp, parse_date
from partledger.functions.names import match_key, normalize_name, tax_key
from partledger.functions.numbers import (
    extended_cost,
    parse_number,
    percent,
    scale_quantity,
)
from partledger.functions.text import (
    fill_template,
    has_visible_text,
    is_blank,
    record_hash,
    word_set,
)
from tests.support.tables import create_dataframe


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column function and maps each input (scalar or tuple) to its result."""

    def run(column_fn, inputs, *data_types):
        schema = {
            f"argument_{index}": data_type
            for index, data_type in enumerate(data_types or ["string"])
        }
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        return dict(
            zip(
                inputs,
                [
                    row[0]
                    for row in create_dataframe(spark, schema, rows)
                    .select(column_fn(*schema))
                    .collect()
                ],
            )
        )

    return run


def round_half_up(value: Fraction, scale: int) -> Fraction:
    return (1 if value >= 0 else -1) * Fraction(
        floor(abs(value) * 10**scale + Fraction(1, 2)), 10**scale
    )


def test_parse_number_accepts_only_plain_decimal_notation(evaluate):
    valid = {
        " 7 ": "7",
        "+12": "12",
        "2.345": "2.35",
        "-0.005": "-0.01",
        "99999999999.994": "99999999999.99",
    }
    valid |= {"0" * 50 + "1": "1", "0." + "3" * 60: "0.33"}
    invalid = [
        None,
        "",
        "12,5",
        "NaN",
        "1e3",
        ".5",
        "5.",
        "5\n",
        "\t5",
        "٥",
        "99999999999.995",
        "9" * 60,
    ]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert evaluate(parse_number, expected) == expected


def test_parse_date_accepts_only_valid_complete_iso_dates(evaluate):
    invalid = [
        None,
        "2025-02-29",
        "2024",
        "2024-1-5",
        "2024-01-05 10:00",
        " 2024-01-05",
        "0000-01-01",
    ]
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "9999-12-31": date(9999, 12, 31),
    } | dict.fromkeys(invalid)
    assert evaluate(parse_date, expected) == expected


def test_percent_rounds_half_up(evaluate):
    expected = {
        (2, 3): 66.7,
        (1, 16): 6.3,
        (23, 80): 28.8,
        (0, 5): 0.0,
        (0, 0): None,
        (10**14, 3 * 10**14): 33.3,
    }
    assert evaluate(percent, expected, "bigint", "bigint") == expected


def test_extended_cost_is_rounded_only_once(evaluate):
    inputs = [
        ("0.499999", "0.01"),
        ("1.005", "1"),
        ("-1.005", "1"),
        ("48.294", "2402.50"),
    ]
    inputs.append(("9" * 20 + ".000001", "7.77"))
    results = evaluate(extended_cost, inputs, "decimal(38,6)", "decimal(13,2)")
    assert results == {
        (quantity, cost): round_half_up(Fraction(quantity) * Fraction(cost), 2)
        for quantity, cost in inputs
    }


def test_scaled_quantity_is_rounded_only_once(evaluate):
    rng = random.Random(0)
    inputs = [
        ("0.001", "0.5", "1"),
        ("0.001", "4999.999", "10000"),
        ("9" * 18, "1234.567", "0.007"),
    ]
    inputs += [
        tuple(str(Decimal(rng.randrange(1, 10**7)) / 1000) for _ in range(3))
        for _ in range(200)
    ]
    results = evaluate(
        scale_quantity, inputs, "decimal(38,3)", "decimal(13,3)", "decimal(13,3)"
    )
    assert results == {
        (a, b, c): round_half_up(Fraction(a) * Fraction(b) / Fraction(c), 3)
        for a, b, c in inputs
    }


def test_aging_bucket_upper_bounds_are_inclusive(evaluate):
    buckets = {
        "0-30 days": (-1, 30),
        "31-90 days": (31, 90),
        "91-180 days": (91, 180),
        "181-365 days": (181, 365),
        "365+ days (excess/obsolete risk)": (366, None),
    }
    expected = {days: label for label, ages in buckets.items() for days in ages}
    assert evaluate(aging_bucket, expected, "int") == expected


def test_code_functions_match_exactly_and_never_return_null(evaluate):
    inputs = ["Y", "y", "Y ", None]
    assert list(evaluate(parse_flag, inputs).values()) == [True, False, False, False]
    assert list(
        evaluate(lambda code: is_allowed(code, ["Y", "N"]), inputs).values()
    ) == [True, False, False, False]
    assert list(
        evaluate(lambda code: map_codes(code, {"Y": "Yes"}), inputs).values()
    ) == ["Yes", *["Unknown"] * 3]


def test_is_blank_trims_only_spaces_and_has_visible_text_ignores_all_whitespace(
    evaluate,
):
    inputs = [None, "", "  ", "\t", "\N{NO-BREAK SPACE}", " x "]
    assert list(evaluate(is_blank, inputs).values()) == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]
    assert list(evaluate(has_visible_text, inputs).values()) == [
        False,
        False,
        False,
        False,
        False,
        True,
    ]


def test_normalize_name_replaces_only_whole_words(evaluate):
    # The company names are fictional.
    expected = {
        " acme\N{NO-BREAK SPACE}\tcorporation ": "ACME CORP",
        "Weiß Supplies, Corporation.": "WEISS SUPPLY, CORP.",
        "Incorporation éSupplies Corporations": "INCORPORATION ÉSUPPLIES CORPORATIONS",
        " \t": "",
        None: None,
    }
    assert evaluate(normalize_name, expected) == expected


def test_match_keys(evaluate):
    expected_match_keys = {
        ("ACME", "US"): "ACME|US",
        ("ACME", None): "ACME|",
        (None, "US"): None,
    }
    assert (
        evaluate(match_key, expected_match_keys, "string", "string")
        == expected_match_keys
    )
    # The tax IDs are fictional.
    expected_tax_keys = {"de-12 3ß": "DE123", " - ": None, None: None}
    assert evaluate(tax_key, expected_tax_keys) == expected_tax_keys


def test_record_hash_distinguishes_nulls_empty_strings_and_field_boundaries(evaluate):
    inputs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "-"),
        ("ab", "c"),
        ("a", "bc"),
        ("1:a", ""),
    ]
    assert len(set(evaluate(record_hash, inputs, "string", "string").values())) == len(
        inputs
    )


def test_fill_template_renders_null_as_empty_string(evaluate):
    rendered = evaluate(
        lambda column: fill_template(f"<{{{column}}}> {{n}}%", n=F.lit(5)), ["x", None]
    )
    assert rendered == {"x": "<x> 5%", None: "<> 5%"}


def test_word_set_tokenizes_entire_text(evaluate):
    expected = {
        "Bolt, M6_bolt Ø5": ["bolt", "m6", "ø5"],
        "--": [],
        "a " * 5000 + "End": ["a", "end"],
    }
    assert evaluate(word_set, expected) == expected


def test_timestamp_literal_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Europe/Berlin")
    dst_gap_ts = datetime(2024, 3, 31, 2, 30)
    text = spark.range(1).select(local_timestamp(dst_gap_ts).cast("string")).first()[0]
    assert text == "2024-03-31 02:30:00"


def test_split_fields_round_trips_csv_writer_output(evaluate):
    rng = random.Random(0)
    rows = [
        ["".join(rng.choices('ab ,"\\\n', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(300)
    ]
    expected = {}
    for fields in [*rows, ['",' * 50_000, "x"], ['"'] * 20_000]:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        expected[buffer.getvalue()] = fields
    assert evaluate(split_fields, expected) == expected


def test_split_fields_returns_null_for_malformed_lines(evaluate):
    # These lines are intentionally malformed.
    malformed = [None, "", '"open,b', 'a"b,c', '"a"b,c', ' "a",b', 'a,"b"\n', '"a""']
    assert evaluate(split_fields, malformed) == dict.fromkeys(malformed)
