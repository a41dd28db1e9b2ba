"""Edge-case tests for column expressions. All values are synthetic."""

import base64
from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import col, date_from_unix_date

from tests.support import make_df
from tieout.functions import amounts, dates, display, messages, text
from tieout.functions.amounts import MONEY_TYPE, QUANTITY_TYPE
from tieout.rules import Rules


def assert_column_mapping(spark, function, cases, data_type="string"):
    df = make_df(spark, [(value,) for value in cases], value=data_type)
    assert dict(df.select("value", function(col("value"))).collect()) == cases


def test_trim_strips_only_spaces_tabs_and_line_endings(spark):
    cases = {" \ta b\r\n": "a b", "\t": None, "": None, None: None, " a\f": " a\f"}
    assert_column_mapping(spark, text.trimmed, cases)


def test_normalize_tax_id_strips_punctuation_and_keeps_leading_zeros(spark):
    cases = {
        "01.234.567/0001-89": "01234567000189",
        "- 1,2 .": "12",
        "..-": None,
        "1 2": "1 2",
    }
    assert_column_mapping(spark, text.normalize_tax_id, cases)


def test_clean_code_removes_hash_only_when_enabled(spark):
    assert_column_mapping(spark, text.clean_code, {" #a1 ": "#a1"})
    assert_column_mapping(
        spark, partial(text.clean_code, drop_hash=True), {"# a#1": "a1", "#": None}
    )


def test_short_description_truncates_at_last_hyphen(spark):
    cases = {
        "CDB - Banco X - 2026": "CDB - Banco X",
        " abc ": " abc ",
        "-abc": "-abc",
        "--": "-",
        " - x": "",
        "a\nb - c\nd": "a\nb",
        "😀" * 5000 + "-x": "😀" * 5000,
        "": "",
        None: None,
    }
    assert_column_mapping(spark, text.short_description, cases)


def test_folding_normalizes_only_ascii_case_and_portuguese_accents(spark):
    cases = {
        " João  d'Ávila-Peçanha ": "JOAO D AVILA PECANHA",
        "Straße Nuñez": "STRA E NU EZ",
    }
    assert_column_mapping(spark, text.fold_name, {**cases, "?!": None})
    assert_column_mapping(spark, text.fold_code, {"#cdb-1 é": "CDB1", "ß": None})


def test_trigrams_are_distinct_and_unpadded(spark):
    assert_column_mapping(
        spark, text.trigrams, {"AB": [], "AAAA": ["AAA"], "A BC": ["A B", " BC"]}
    )


def test_quantities_parse_without_precision_loss(spark):
    cases = {
        "12,5": Decimal("12.5"),
        " -12 ": -12,
        "0.00000001": Decimal("1e-8"),
        " ": None,
    }
    assert_column_mapping(spark, amounts.parse_decimal_comma, cases)
    assert_column_mapping(
        spark, amounts.is_readable_quantity, dict.fromkeys(cases, True)
    )


def test_unsupported_number_formats_are_rejected(spark):
    cases = [
        "1.234,5",
        "+1",
        "1e3",
        "1,",
        ",1",
        "١٢",
        "1" * 16,
        "0,123456789",
        "1 ",
        "-",
    ]
    assert_column_mapping(
        spark, amounts.is_readable_quantity, dict.fromkeys(cases, False)
    )


def test_notional_rounds_half_away_from_zero(spark):
    pairs = [
        ("0.0000005", "1"),
        ("0.0000005", "-1"),
        ("0.00000049", "1.00000001"),
        (None, "1"),
    ]
    df = make_df(spark, pairs, price=QUANTITY_TYPE, units=QUANTITY_TYPE)
    values = [
        value for (value,) in df.select(amounts.notional("price", "units")).collect()
    ]
    assert values == [Decimal("0.000001"), Decimal("-0.000001"), 0, None]


def test_parse_compact_date_accepts_only_valid_eight_digit_dates(spark):
    invalid_cases = dict.fromkeys(
        ["20230230", "2023324", "202303240", "2023-3-4", "00000101", ""]
    )
    assert_column_mapping(
        spark,
        dates.parse_compact_date,
        {" 20240229": date(2024, 2, 29), **invalid_cases},
    )


def test_business_date_is_friday_for_monday_runs_and_previous_day_otherwise(spark):
    cases = {
        date(2023, 3, run_day): date(2023, 3, day)
        for run_day, day in [(27, 24), (28, 27), (26, 25)]
    }
    assert_column_mapping(spark, dates.previous_business_day, cases, "date")
    assert {run_date: Rules(run_date).business_date for run_date in cases} == cases


def test_business_day_index_is_contiguous(spark):
    days_df = spark.range(-30, 30).select(
        date_from_unix_date(col("id").cast("int")).alias("day")
    )
    step = dates.business_day_index(
        dates.next_business_day("day")
    ) - dates.business_day_index("day")
    assert days_df.filter(dates.is_weekday("day")).select(
        step
    ).distinct().collect() == [(1,)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_delimited_line_formats_values_and_escapes_quotes(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    df = make_df(
        spark,
        [
            ('a;"b"', True, "0", "-0.5", "2023-03-24", 1),
            (None, None, "1e-8", None, None, None),
        ],
        name="string",
        flag="boolean",
        quantity=QUANTITY_TYPE,
        money=MONEY_TYPE,
        day="date",
        id="bigint",
    )
    assert [
        line
        for (line,) in df.select(
            display.format_delimited_line(df.schema.fields)
        ).collect()
    ] == [
        '"a;""b""";Sim;0.00000000;-0.500000;2023-03-24;1',
        "NA;NA;0.00000001;NA;NA;NA",
    ]


def test_messages_are_base64_encoded_without_line_wrapping(spark):
    bodies = [None, "", "a", "ab", "ação 😀\r\n" * 500]
    cases = {body: base64.b64encode((body or "").encode()).decode() for body in bodies}
    assert_column_mapping(spark, messages.encode_message, cases)
    assert_column_mapping(
        spark, messages.message_length, {body: len(cases[body]) for body in bodies}
    )
