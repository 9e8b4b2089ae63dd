"""Dates as the bank stores them: day-first month text, Spanish month names."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Spanish month names in calendar order, January first, as used in rate-page slugs and long dates.
SPANISH_MONTHS = ["enero", "febrero", "marzo", "abril", "mayo", "junio",
                  "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre"]

DAY_FIRST = "d/M/yyyy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c, strict: bool = True) -> Column:
    """Parse ``d/M/yyyy`` text (leading zeros optional) into a date.

    With ``strict`` a non-null text that does not parse stops the job with an error;
    otherwise it becomes null.
    """
    c = _col(c)
    parsed = F.call_function("try_to_date", c, F.lit(DAY_FIRST))
    if not strict:
        return parsed
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unparseable day-first date: "), c))
                  ).otherwise(parsed).cast("date")


def month_index(c) -> Column:
    """Months since year 0, so month differences are exact integer arithmetic."""
    c = _col(c)
    return F.year(c) * 12 + F.month(c) - 1


def roll_to_month_start(c) -> Column:
    """The 1st stays; any other day rolls forward to the next month's 1st."""
    c = _col(c)
    return F.date_add(F.last_day(F.date_sub(c, 1)), 1)


def month_name_es(c) -> Column:
    """Lower-case Spanish name of the date's month."""
    return F.element_at(F.array(*[F.lit(m) for m in SPANISH_MONTHS]), F.month(_col(c)))


def month_slug(c) -> Column:
    """``<mes>-<yyyy>``, e.g. ``enero-2020``."""
    c = _col(c)
    return F.concat(month_name_es(c), F.lit("-"), F.lpad(F.year(c).cast("string"), 4, "0"))


def month_number_es(name: Column) -> Column:
    """1..12 for a Spanish month name in any case, null otherwise."""
    pos = F.array_position(F.array(*[F.lit(m) for m in SPANISH_MONTHS]), F.lower(name))
    return F.when(pos > 0, pos.cast("int"))


def month_starts_between(start: Column, end_inclusive: Column) -> Column:
    """Array of month starts from ``start``'s month to ``end_inclusive``'s month; empty if reversed."""
    s, e = F.trunc(start, "month"), F.trunc(end_inclusive, "month")
    return F.when(s <= e, F.sequence(s, e, F.expr("interval 1 month"))).otherwise(F.array().cast("array<date>"))


def utc_date(ts, session_tz: str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone is."""
    return F.to_date(F.to_utc_timestamp(_col(ts), session_tz))


def utc_month_start(ts, session_tz: str) -> Column:
    return F.trunc(utc_date(ts, session_tz), "month")
