"""Default collection cycle dates, and date formatting for export and workbook names."""

from datetime import date, timedelta

# Defaults only: every job takes its dates as parameters and none reads the system clock.
CYCLE_START = date(2025, 1, 6)
FIRST_REPORT_DATE = CYCLE_START + timedelta(days=1)
REPORT_DATE = date(2025, 2, 5)

# Hardcoded so that names do not depend on the system locale.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def format_month_label(day: date) -> str:
    """Format the month suffix of a workbook name, e.g. ``Feb-2025``."""
    return f"{MONTHS[day.month - 1]}-{day.year}"


def format_day_label(day: date) -> str:
    """Format the date suffix of an export name, e.g. ``05-Feb-2025``."""
    return f"{day.day:02d}-{format_month_label(day)}"


def days_between(start_date: date, end_date: date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the range of days ends on {end_date}, before it starts on {start_date}"
        )
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
