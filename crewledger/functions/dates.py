"""Date parsing and period helpers. Periods include both their start and end dates."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewledger.domain import OPEN_END_DATE

_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"

# Period length for each grain. Periods are numbered from an epoch that is both a Monday and the first day of a year.
_DAYS_PER_GRAIN = {"day": 1, "week": 7}
_MONTHS_PER_GRAIN = {"month": 1, "quarter": 3, "year": 12}
_PERIOD_EPOCH = date(2001, 1, 1)
GRAINS = (*_DAYS_PER_GRAIN, *_MONTHS_PER_GRAIN)


def valid_date(text: Column | str) -> Column:
    """Trim and parse a strict yyyy-MM-dd string, returning null if the format or date is invalid."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_ISO_DATE_PATTERN), trimmed.try_cast("date"))


def valid_date_sql(column: str) -> str:
    """Return the SQL equivalent of ``valid_date``, for use in views."""
    return f"if(trim(`{column}`) RLIKE r'{_ISO_DATE_PATTERN}', try_cast(trim(`{column}`) AS date), NULL)"


def compact_date(text: Column | str) -> Column:
    """Parse a strict yyyyMMdd string, returning null if the format or date is invalid."""
    return F.when(
        F.length(text) == 8,
        valid_date(F.regexp_replace(text, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3")),
    )


def coalesce_end_date(end_date: Column | str) -> Column:
    """Replace a null end date with the ``OPEN_END_DATE`` sentinel."""
    return F.coalesce(end_date, F.lit(OPEN_END_DATE))


def period_contains(start_col: str, end_col: str, day: date) -> Column:
    """Check whether the period contains ``day``. A null start never matches; a null end means open-ended."""
    return F.isnotnull(start_col) & F.lit(day).between(
        F.col(start_col), coalesce_end_date(end_col)
    )


def count_days_inclusive(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the days from ``start_date`` to ``end_date``, inclusive."""
    return F.datediff(end_date, start_date) + 1


def month_sequence(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the first day of each month the range spans. The end month must not precede the start month."""
    return F.sequence(
        F.trunc(start_date, "month"),
        F.trunc(end_date, "month"),
        F.expr("INTERVAL 1 MONTH"),
    )


def period_number(day: Column | str, grain: str) -> Column:
    """Return the index of the day, week, month, quarter or year containing ``day``, relative to ``_PERIOD_EPOCH``."""
    if grain in _DAYS_PER_GRAIN:
        return F.floor(
            F.datediff(day, F.lit(_PERIOD_EPOCH)) / _DAYS_PER_GRAIN[grain]
        ).cast("int")
    return F.floor(
        ((F.year(day) - _PERIOD_EPOCH.year) * 12 + F.month(day) - 1)
        / _MONTHS_PER_GRAIN[grain]
    ).cast("int")


def period_start(period_index: Column, grain: str) -> Column:
    """Return the start date of a period, given its index from ``period_number``."""
    if grain in _DAYS_PER_GRAIN:
        return F.date_add(F.lit(_PERIOD_EPOCH), period_index * _DAYS_PER_GRAIN[grain])
    return F.add_months(F.lit(_PERIOD_EPOCH), period_index * _MONTHS_PER_GRAIN[grain])


def sunday_week(day: Column | str) -> Column:
    """Return the week of the year (0 to 53), where week 1 begins on the year's first Sunday."""
    return F.floor((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7).cast("int")


def fiscal_period(day: Column | str, start_month: int) -> dict[str, Column]:
    """Return ``fiscal_quarter`` and ``fiscal_year`` for a date. A fiscal year is named for the year it ends in."""
    shifted_date = F.add_months(day, (13 - start_month) % 12)
    return {
        "fiscal_quarter": F.quarter(shifted_date),
        "fiscal_year": F.year(shifted_date),
    }


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months from ``day``. The offset may be negative."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)
