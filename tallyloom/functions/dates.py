"""Calendar expressions for dates and for timestamps without a time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date_strict(col_name: str) -> Column:
    """Parse a string column as dates. Return NULL unless the value is a valid date in exact ``yyyy-MM-dd`` format."""
    text = F.col(col_name)
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def year_month(moment: Column | str) -> Column:
    """Format the month as ``yyyy-MM``. Unlike ``date_format``, this never converts through the session time zone."""
    return F.substring(F.to_date(moment).cast("string"), 1, 7)


def week_end(date: Column | str) -> Column:
    """Return the Sunday that ends the date's Monday-to-Sunday week."""
    return F.date_add(date, 6 - F.weekday(date))


# Weekdays are numbered from Monday = 0.
CALENDAR_PARTS = {
    "year": F.year,
    "month": F.month,
    "day": F.dayofmonth,
    "weekday": F.weekday,
    "period": year_month,
}
