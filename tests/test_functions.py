import math
import re
from contextlib import suppress
from datetime import date, datetime
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldreach.cycle import format_day_label, days_between, format_month_label
from fieldreach.functions import dates, numbers, text
from tests.messy import BAD_DATES, BAD_NUMBERS, BAD_TIMES, INF, NAN
from tests.support import make_df_from_columns, settings, utc


def evaluate(spark, function, *column_values):
    df = make_df_from_columns(
        spark, **{f"c{i}": list(values) for i, values in enumerate(column_values)}
    )
    return [row[0] for row in df.select(function(*map(F.col, df.columns))).collect()]


def assert_cases(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


@pytest.fixture(params=["true", "false"], ids=["ansi", "not_ansi"])
def either_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_parses_supported_date_formats_and_returns_null_otherwise(either_mode):
    date_strings = [
        "2025-01-23",
        " 2025-01-23 ",
        "2025-01-23 23:59:59",
        "23-Jan-2025",
        "23-jAN-2025",
        "01/23/2025",
    ]
    cases = dict.fromkeys(
        [*date_strings, "23/01/2025"], date(2025, 1, 23)
    ) | dict.fromkeys(BAD_DATES)
    cases |= {
        "02/03/2025": date(2025, 2, 3),
        "13/03/2025": date(2025, 3, 13),
        "02/30/2025": None,
    }
    cases |= {
        "29-Feb-2024": date(2024, 2, 29),
        "29-Feb-2025": None,
        "1970-01-01": date(1970, 1, 1),
    }
    assert_cases(either_mode, dates.parse_day, cases)


def generate_typos(*texts):
    """Generate synthetic typos by deleting, replacing or inserting one character at each position of each text."""
    replacements = ["", *"01239 -/:.+Tax\n\t\0é٣"]
    splits = (
        (text[:i], text[i + num_deleted :])
        for text in texts
        for i in range(len(text) + 1)
        for num_deleted in (0, 1)
    )
    return sorted(
        {
            prefix + replacement + suffix
            for prefix, suffix in splits
            for replacement in replacements
        }
    )


def parse_strictly(value, *formats):
    """Parse with ``strptime``, using the first format that matches exactly with a year >= 1900, or return None."""
    value = value.strip(" ")
    for fmt in formats:
        pattern = (
            re.sub("%[dmHMS]", "[0-9]{2}", fmt)
            .replace("%Y", "[0-9]{4}")
            .replace("%b", "[A-Za-z]{3}")
        )
        with suppress(ValueError):
            if (
                re.fullmatch(pattern, value)
                and (parsed := datetime.strptime(value, fmt)).year >= 1900
            ):
                return parsed
    return None


def test_date_parsing_matches_python_on_typos(spark):
    formats = ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%d-%b-%Y", "%m/%d/%Y", "%d/%m/%Y")
    typos = generate_typos(
        "2024-02-29", "1900-10-31 23:59:10", "30-Jun-2025", "12/11/2025", "13/02/1999"
    )
    datetimes = {typo: parse_strictly(typo, *formats) for typo in typos}
    assert_cases(
        spark,
        dates.parse_day,
        {typo: parsed and parsed.date() for typo, parsed in datetimes.items()},
    )


def test_time_parsing_matches_python_on_typos(spark):
    datetimes = {
        typo: parse_strictly(typo, "%H:%M:%S", "%H:%M")
        for typo in generate_typos("23:59:10", "09:30")
    }
    seconds = {
        typo: parsed and (parsed - datetime(1900, 1, 1)).seconds
        for typo, parsed in datetimes.items()
    }
    assert_cases(spark, dates.parse_second_of_day, seconds)


def test_day_label_round_trips_for_every_day_of_leap_year(spark):
    days = days_between(date(2024, 1, 1), date(2024, 12, 31))
    assert_cases(
        spark,
        dates.parse_day_label,
        {format_day_label(day): day for day in days} | {"2024-01-01": None},
    )


def test_formats_date_labels_and_rejects_reversed_range():
    assert (
        format_day_label(date(2025, 2, 5)),
        format_month_label(date(2025, 2, 5)),
    ) == ("05-Feb-2025", "Feb-2025")
    with pytest.raises(ValueError, match="before it starts"):
        days_between(date(2025, 2, 5), date(2025, 2, 4))


def test_parses_times_as_seconds_since_midnight(either_mode):
    cases = {
        "00:00": 0,
        "13:48": 49680,
        " 13:48:21 ": 49701,
        "23:59:59": 86399,
    } | dict.fromkeys(BAD_TIMES)
    assert_cases(either_mode, dates.parse_second_of_day, cases)


def test_utc_timestamps_do_not_depend_on_session_time_zone(spark):
    def round_trip(day, second_of_day):
        timestamp = dates.utc_timestamp(day, second_of_day)
        return F.struct(F.unix_seconds(timestamp), dates.utc_day(timestamp))

    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        results = evaluate(
            spark, round_trip, [date(2025, 2, 4), date(1969, 12, 31)], [86399, 1]
        )
    assert results == [
        (utc(2025, 2, 4, 23, 59, 59).timestamp(), date(2025, 2, 4)),
        (-86399, date(1969, 12, 31)),
    ]


def test_title_case_starts_a_word_after_any_non_letter(spark):
    cases = {
        "o'vel ÉNA-ria 2nd": "O'Vel Éna-Ria 2Nd",
        " de  KVI\nx": " De  Kvi\nX",
        "कA": "कa",
        "ⓐb": "ⓐB",
    }
    assert_cases(spark, text.title_case, cases | {"": "", None: None})


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    assert_cases(
        spark,
        text.is_blank,
        {None: True, "": True, "  ": True, "\t": False, " a": False},
    )


def test_percentage_rounding_matches_numpy(spark):
    numerators, denominators = zip(
        *((n, d) for d in (*range(1, 120), 400, 2000) for n in range(d + 1))
    )

    def round_at_each_precision(numerator, denominator):
        return F.array(
            *(
                numbers.half_even(numbers.percent(numerator, denominator), decimals)
                for decimals in range(3)
            )
        )

    percentages = np.array(numerators) / np.array(denominators) * 100
    expected = np.column_stack(
        [np.round(percentages, decimals) for decimals in range(3)]
    )
    assert (
        evaluate(spark, round_at_each_precision, numerators, denominators)
        == expected.tolist()
    )


def test_percent_is_null_for_zero_denominator(spark):
    assert evaluate(spark, numbers.percent, [0], [0]) == [None]


def test_integer_division_rounds_half_to_even(spark):
    pairs = [(n, d) for d in range(1, 13) for n in range(40)] + [
        (2**60 + 1, 2),
        (2**60 + 3, 2),
    ]
    assert evaluate(spark, numbers.divide_half_even, *zip(*pairs)) == [
        round(Fraction(*pair)) for pair in pairs
    ]


def test_finite_sum_ignores_null_nan_and_infinity(spark):
    df = make_df_from_columns(spark, value=[1.5, -4.0, None, NAN, INF, -INF])
    value = F.col("value")
    assert df.agg(
        numbers.finite_sum(value), numbers.finite_sum(value, where=value > 2)
    ).first() == (-2.5, 0.0)


def test_parses_counts_and_amounts(either_mode):
    invalid_cases = dict.fromkeys([*BAD_NUMBERS, "", None])
    assert_cases(
        either_mode,
        numbers.parse_count,
        invalid_cases | {" 30.0 ": 30, "007": 7, "999999999": 999999999, "-1": None},
    )
    assert_cases(
        either_mode,
        numbers.parse_amount,
        invalid_cases | {"12,345.60": 12345.6, " -5 ": -5.0, ".5": None},
    )


def test_decimal_text_round_trips_and_avoids_scientific_notation_for_amounts(spark):
    assert_cases(
        spark,
        numbers.decimal_text,
        {12.5: "12.5", 25000000.5: "25000000.5", 1e7: "10000000.0", 1e-4: "0.0001"},
    )
    edge_cases = [1e300, -1e-300, 5e-324, 0.1 + 0.2, math.pi * 1e-9, INF]
    assert [
        float(formatted)
        for formatted in evaluate(spark, numbers.decimal_text, edge_cases)
    ] == edge_cases
