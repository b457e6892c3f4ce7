"""Test column expressions on boundary values and edge cases."""

import math

import pytest
from pyspark.sql import functions as F

from gatelag.functions import clock, dates, delays, geo, numbers, text
from gatelag.operators.columns import literal_table

NAN, INF = math.nan, math.inf


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression on (input, expected) pairs. A tuple input supplies multiple arguments."""

    def assert_expression_results(
        expression, data_types: str, cases: list[tuple]
    ) -> None:
        schema = ", ".join(
            f"c{index} {data_type}"
            for index, data_type in enumerate(data_types.split())
        )
        df = literal_table(
            spark,
            [args if isinstance(args, tuple) else (args,) for args, _ in cases],
            schema,
        )
        results = df.select(expression(*map(F.col, df.columns))).collect()
        assert [row[0] for row in results] == [expected for _, expected in cases]

    return assert_expression_results


def test_clean_code_trims_whitespace_and_uppercases(check):
    padded_cases = [(f"{space}aa{space}", "AA") for space in text.WHITESPACE] + [
        ("aa\u2003", "AA"),
        ("\taa", "AA"),
    ]
    other_cases = [
        ("a a", "A A"),
        ("ñu", "ÑU"),
        ("~x", "~X"),
        ("\u200baa", "\u200bAA"),
        ("  ", ""),
        ("", ""),
        (None, None),
    ]
    check(text.clean_code, "string", padded_cases + other_cases)


def test_collapses_inner_whitespace(check):
    check(
        text.squeeze_white_space,
        "string",
        [(" Clima  -\t\xa0Seguridad ", "Clima - Seguridad"), (None, None)],
    )


def test_formats_menu_labels_and_extracts_codes(check):
    check(
        text.menu_label,
        "string string",
        [(("A", " x"), "A —  x"), (("A", "\xa0"), "A"), (("A", None), "A")],
    )
    check(
        text.code_of_label,
        "string",
        [("A — b — c", "A"), ("a ", "a "), ("A—b", "A—b"), (None, None)],
    )


def test_formats_counts_and_percentages(check):
    check(
        text.format_count_with_percent,
        "bigint bigint",
        [((1234567, 10**7), "1,234,567\n(12.3%)")],
    )
    rounding_ties = [
        ((1, 2000), "0.0%"),
        ((1999, 2000), "100.0%"),
        ((3, 2000), "0.2%"),
        ((1997, 2000), "99.8%"),
    ]
    check(
        text.format_percent,
        "bigint bigint",
        [*rounding_ties, ((0, 7), "0.0%"), ((1, 3), "33.3%"), ((2, 3), "66.7%")],
    )


def test_parse_number_accepts_only_finite_decimal_literals(check):
    valid_cases = [("0930", 930.0), (" -1.5 ", -1.5), ("+.5e1", 5.0), ("7.", 7.0)]
    invalid_cases = [
        (value, None)
        for value in (
            "NaN",
            "Infinity",
            "1d",
            "0x10",
            "1,204",
            "12 min",
            "",
            "1e999",
            "5\n",
            None,
        )
    ]
    check(numbers.parse_number, "string", valid_cases + invalid_cases)


def test_integer_parsing_returns_null_for_fractions_and_overflow(check):
    cases = [
        ("930.0", 930),
        ("1e3", 1000),
        ("1.5", None),
        ("2147483647", 2**31 - 1),
        ("2147483648", None),
    ]
    check(lambda value: numbers.parse_number(value, "int"), "string", cases)
    check(
        lambda value: numbers.parse_number(value, "bigint"),
        "string",
        [(str(2**62 + 1), 2**62 + 1)],
    )


def test_minute_of_day_clamps_instead_of_wrapping(check):
    cases = [
        (0, 0),
        (59, 59),
        (100, 60),
        (1199, 719),
        (1275, 779),
        (2359, 1439),
        (2400, 1380),
        (-5, 59),
        (None, None),
    ]
    check(clock.minute_of_day, "int", cases)


def test_periods_start_every_six_hours(check):
    cases = [
        (599, "Madrugada"),
        (600, "Mañana"),
        (1200, "Tarde"),
        (1800, "Noche"),
        (2400, "Noche"),
        (None, None),
    ]
    check(clock.period_of, "int", cases)


def test_arrival_times_round_half_to_even_and_wrap_at_midnight(check):
    cases = [((0, 60.5), 100), ((0, 61.5), 102), ((1, 60.5), 101), ((1439, 1.0), 0)]
    cases += [((0, None), None), ((0, INF), None)]
    check(clock.arrival_hhmm, "int double", cases)


def test_formats_clock_times(check):
    cases = [
        (5, "00:05:00"),
        (1275, "12:75:00"),
        (12345, "123:45:00"),
        (-1, "N/A"),
        (None, "N/A"),
    ]
    check(clock.format_hhmm, "int", cases)
    check(clock.format_minute, "int", [(870, "14:30"), (None, "00:00")])


def test_month_name_lookup_and_month_extraction(check):
    check(
        dates.month_name,
        "int",
        [
            (1, "Enero"),
            (12, "Diciembre"),
            (0, "Desconocido"),
            (-(2**31), "Desconocido"),
        ],
    )
    check(
        dates.month_of_date,
        "string",
        [("2024-02-29", 2), ("2023-02-29", None), ("2023-2-1", None), ("2023", None)],
    )


def test_great_circle_distance(check):
    half_circumference = pytest.approx(math.pi * geo.EARTH_RADIUS_KM)
    invalid_cases = [((latitude, 0.0, 1.0, 1.0), None) for latitude in (None, NAN, INF)]
    valid_cases = [
        ((5.0, 5.0, 5.0, 5.0), 0),
        ((40.0, -100.0, -40.0, 80.0), half_circumference),
    ]
    check(geo.great_circle_km, "double " * 4, valid_cases + invalid_cases)


def test_delay_flag_requires_more_than_15_minutes(check):
    check(delays.delay_flag, "double", [(None, 0), (-3.0, 0), (15.0, 0), (15.5, 1)])


def test_delay_reasons_and_cause_counts(check):
    no_causes = (None, 0.0, -1.0, None, None)
    two_causes = (None, None, 3.0, 0.0, 1.0)
    flights = [
        (None, *two_causes),
        (0.0, *two_causes),
        (1.0, *no_causes),
        (1.0, *two_causes),
    ]
    reasons = [
        "Desconocido",
        "Sin retraso",
        "Retraso sin causa reportada",
        "Clima - Sistema aéreo (NAS)",
    ]
    check(delays.delay_reason, "double " * 6, list(zip(flights, reasons, strict=True)))
    check(
        delays.cause_count, "double " * 6, list(zip(flights, [2, 0, 0, 2], strict=True))
    )


def test_amber_band_bounds_are_inclusive(check):
    check(
        delays.rate_band,
        "double",
        [(14.99, "green"), (15.0, "amber"), (25.0, "amber"), (25.01, "red")],
    )
