"""Lenient parsers for manually entered dates and times.

Unparseable input returns null instead of raising. Nothing here depends on the session time zone or ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldreach.cycle import MONTHS
from fieldreach.functions.text import ascii_lower, matches_fully

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
DAY_LABEL_LENGTH = len("23-Jan-2025")

_YEAR_FROM_1900 = r"(?:19|[2-9]\d)\d\d"
_HOUR_AND_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_SECOND = r":[0-5]\d"


def parse_day(text: Column) -> Column:
    """Parse ``2025-01-23``, ``2025-01-23 00:00:00``, ``23-Jan-2025``, ``01/23/2025`` or ``23/01/2025`` as a date.

    Input is trimmed. Slash-separated dates are month-first unless the first number exceeds 12. Cheap checks
    detect the format, so each value is matched against only one regex.
    """
    text = F.trim(text)
    return F.try_to_date(
        F.when(F.octet_length(text) == DAY_LABEL_LENGTH, _day_label_to_iso(text))
        .when(text.contains("/"), _slash_date_to_iso(text))
        .when(
            matches_fully(
                text, rf"{_YEAR_FROM_1900}-\d\d-\d\d(?: {_HOUR_AND_MINUTE}{_SECOND})?"
            ),
            text,
        )
    )


def parse_day_label(text: Column) -> Column:
    """Parse a date strictly in the ``23-Jan-2025`` format. The month name is case-insensitive."""
    return F.try_to_date(_day_label_to_iso(text))


def _day_label_to_iso(text: Column) -> Column:
    day = text.substr(1, 2)
    month_name = text.substr(4, 3)
    year = text.substr(8, 4)
    month = F.find_in_set(ascii_lower(month_name), F.lit(",".join(MONTHS).lower()))
    iso = F.concat_ws("-", year, month.cast("string"), day)
    return F.when(matches_fully(text, rf"\d\d-[A-Za-z]{{3}}-{_YEAR_FROM_1900}"), iso)


def _slash_date_to_iso(text: Column) -> Column:
    first = text.substr(1, 2)
    second = text.substr(4, 2)
    year = text.substr(7, 4)
    day_first = F.concat_ws("-", year, second, first)
    month_first = F.concat_ws("-", year, first, second)
    iso = F.when(first > "12", day_first).otherwise(month_first)
    return F.when(matches_fully(text, rf"\d\d/\d\d/{_YEAR_FROM_1900}"), iso)


def parse_second_of_day(text: Column) -> Column:
    """Parse ``13:48:21`` or ``13:48`` as seconds since midnight. Input is trimmed."""
    text = F.trim(text)
    hours, minutes, seconds = (text.substr(start, 2).cast("int") for start in (1, 4, 7))
    return F.when(
        matches_fully(text, rf"{_HOUR_AND_MINUTE}(?:{_SECOND})?"),
        hours * SECONDS_PER_HOUR
        + minutes * 60
        + F.when(F.length(text) > 5, seconds).otherwise(0),
    )


def normalize_date_string(text: Column) -> Column:
    """Normalize a spreadsheet date to a format that ``parse_day`` accepts. Other values are only trimmed.

    Handles ``2/4/2025``, ``4-Feb-2025``, ``04-Feb-25`` and ``2025-02-04T10:00:00``. Two-digit years map to 1969-2068.
    """
    text = F.trim(text)
    zero_padded = F.regexp_replace(text, r"\b(\d)\b", "0$1")
    short_year = F.right(text, F.lit(2))
    century = F.when(short_year >= "69", "19").otherwise("20")
    return (
        F.when(matches_fully(text, r"\d\d?(?:/\d\d?/|-[A-Za-z]{3}-)\d{4}"), zero_padded)
        .when(
            matches_fully(text, r"\d\d?-[A-Za-z]{3}-\d\d"),
            F.concat(zero_padded.substr(1, 7), century, short_year),
        )
        .otherwise(F.regexp_replace(text, r"\A(\d{4}-\d\d-\d\d)T(?=\d)", "$1 "))
    )


def normalize_time_string(text: Column) -> Column:
    """Normalize ``H:mm:ss`` or any ``parse_second_of_day`` format to ``HH:mm:ss``; return null for anything else."""
    text = F.trim(text)
    with_seconds = matches_fully(text, rf"(?:{_HOUR_AND_MINUTE}|\d:[0-5]\d){_SECOND}")
    without_seconds = matches_fully(text, _HOUR_AND_MINUTE)
    return F.when(with_seconds, F.lpad(text, 8, "0")).when(
        without_seconds, F.concat(text, F.lit(":00"))
    )


def utc_timestamp(day: Column, second_of_day: Column) -> Column:
    """Build a timestamp from a UTC date and seconds since midnight; return null if either is null."""
    return F.timestamp_seconds(
        F.unix_date(day).cast("long") * SECONDS_PER_DAY + second_of_day
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
