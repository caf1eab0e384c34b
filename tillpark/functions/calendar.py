"""Sale date, hour and calendar fields taken from the till's opened-at text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first day-first date and the first hour:minute anywhere in the text.
DATE_PATTERN = "[0-9]{2}/[0-9]{2}/[0-9]{4}"
TIME_PATTERN = "[0-9]{2}:[0-9]{2}"
FIRST_DATE = "(?s)^.*?([0-9]{2})/([0-9]{2})/([0-9]{4}).*$"

# Full English calendar names, January first and Monday first.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def sale_date(opened_at: Column, *, required: bool) -> Column:
    """Date of the first ``dd/MM/yyyy`` in the text.

    An impossible date (31/02/2024) stops the job.  With ``required`` a text with
    no date at all stops it too; otherwise it gives NULL.
    """
    found = opened_at.rlike(DATE_PATTERN)
    # The date is read as ISO text, which costs far less than a parse by format.
    parsed = F.when(found, F.regexp_replace(opened_at, FIRST_DATE, "$3-$2-$1").try_cast("date"))
    impossible = F.raise_error(F.concat(F.lit("impossible sale date in opened-at text: "), opened_at))
    missing = (
        F.raise_error(F.concat(F.lit("no dd/MM/yyyy date in opened-at text: "), F.coalesce(opened_at, F.lit("NULL"))))
        if required
        else F.lit(None)
    )
    return F.coalesce(parsed, F.when(found, impossible).otherwise(missing).cast("date"))


def sale_hour(opened_at: Column) -> Column:
    """Hour (0 to 23) of the first ``HH:mm`` in the text; NULL when there is none.

    ``9:05:33`` matches as ``05:33``, so its hour is 5.  An hour above 23 or a
    minute above 59 stops the job.
    """
    text = F.regexp_extract(opened_at, TIME_PATTERN, 0)
    return F.when(
        (text >= "24") | (F.substring(text, 4, 1) >= "6"),
        F.raise_error(F.concat(F.lit("impossible sale time in opened-at text: "), opened_at)),
    ).otherwise(F.substring(text, 1, 2).try_cast("int"))


# element_at on a literal array does not return NULL for a NULL index at run
# time, so a missing date is handled before the lookup.
def month_name(d: Column) -> Column:
    return F.when(d.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(d)))


def weekday_name(d: Column) -> Column:
    return F.when(d.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.weekday(d) + 1))


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday; false when the date is missing."""
    return F.coalesce(F.weekday(d) >= 5, F.lit(False))


def iso_week(d: Column) -> Column:
    """ISO-8601 week number (30/12/2024 is week 1)."""
    return F.weekofyear(d)
