"""Date parsing and calendar attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format, month, quarter, trim, when, year

from tillhouse.session import reusable

# Year-month-day, with a year from 1000 to 9999. This limits any table to 3.3 million distinct
# days or 108,000 months, which bounds the size of every window over a calendar.
DATE_PATTERN = r"\A[1-9][0-9]{3}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_date(text: Column | str) -> Column:
    """Parse year-month-day, zero-padded or not; return null for other formats or invalid dates."""
    trimmed = trim(text)
    return when(trimmed.rlike(DATE_PATTERN), trimmed.try_cast("date"))


@reusable
def date_key(day: str) -> Column:
    """Return the date as a yyyymmdd integer key."""
    return (year(day) * 10000 + month(day) * 100 + F.day(day)).cast("bigint")


def format_year_month(day: Column | str) -> Column:
    """Format the date as yyyy-MM, which sorts chronologically."""
    return date_format(day, "yyyy-MM")


def get_calendar_fields(day: Column | str) -> dict[str, Column]:
    """Return the date's calendar attributes by name, with full English month and weekday names."""
    return {
        "year": year(day),
        "quarter": quarter(day),
        "month": month(day),
        "month_name": date_format(day, "MMMM"),
        "day": F.day(day),
        "day_of_week_name": date_format(day, "EEEE"),
    }
