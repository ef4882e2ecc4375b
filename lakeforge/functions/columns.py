"""Column expressions shared by the jobs. All are built-in Spark functions (JVM side,
inside whole-stage code generation); none is a Python UDF."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(*parts: str | Column) -> Column:
    """Name parts joined by one space; NULL parts are skipped, empty strings are not,
    and all-NULL input gives ''."""
    return F.concat_ws(" ", *[col_of(p) for p in parts])


def _clock_text(now: datetime) -> str:
    return now.strftime("%Y-%m-%d %H:%M:%S.%f")


def audit_timestamp(now: datetime | None = None, offset_hours: int = 3) -> Column:
    """``insert_date``: the run time minus a fixed offset, cut to whole seconds.

    The offset is a plain shift, not a time-zone rule. ``now`` is the run time in
    the session time zone; ``None`` uses the query's current timestamp.
    """
    if now is None:
        base = F.current_timestamp()
    else:
        base = F.lit(_clock_text(now)).cast("timestamp")
    return F.date_trunc("second", base - F.make_dt_interval(hours=F.lit(offset_hours))).alias("insert_date")


def ingestion_timestamp(now: datetime | None = None) -> Column:
    """``dt_ingestion``: the run time, neither shifted nor cut."""
    if now is None:
        return F.current_timestamp()
    return F.lit(_clock_text(now)).cast("timestamp")


def iso_date(c: str | Column) -> Column:
    """The date written by text that is exactly ``YYYY-MM-DD`` naming a real day, else NULL.

    Never raises: day-first text, time suffixes, empty text and impossible
    days all give NULL.
    """
    c = col_of(c)
    return F.when(c.rlike(ISO_DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def year_month_parts(c: str | Column) -> tuple[Column, Column]:
    """Integer year and month of an ISO date text; both NULL when the text is not one."""
    d = iso_date(c)
    return F.year(d).cast("int"), F.month(d).cast("int")


def month_text(c: str | Column) -> Column:
    """``YYYY-MM`` of a date or timestamp."""
    return F.date_format(col_of(c), "yyyy-MM")


def date_to_iso_text(c: str | Column) -> Column:
    return F.date_format(col_of(c), "yyyy-MM-dd")


# ---------------------------------------------------------------- rolling window


def window_bounds(as_of: str | Column) -> tuple[Column, Column, Column]:
    """For a run date: (m, window_start, window_end).

    ``m`` is the first day of the month of the day before ``as_of``; the window
    covers the month before ``m`` and ``m`` itself, ``window_end`` exclusive. A run
    on the 1st therefore covers the two previous months.
    """
    d = col_of(as_of).cast("date")
    m = F.trunc(F.date_sub(d, 1), "MM")
    return m, F.add_months(m, -1), F.add_months(m, 1)


def rolling_months(as_of: date | str) -> list[tuple[int, int]]:
    """The two (year, month) pairs of the rolling window, earlier month first."""
    d = as_of if isinstance(as_of, date) else date.fromisoformat(as_of)
    prev = d - timedelta(days=1)
    y1, m1 = prev.year, prev.month
    y0, m0 = (y1 - 1, 12) if m1 == 1 else (y1, m1 - 1)
    return [(y0, m0), (y1, m1)]


def in_months(year_col: str, month_col: str, months: list[tuple[int, int]]) -> Column:
    """``(ano = Y0 AND mes = M0) OR (ano = Y1 AND mes = M1)`` with integer literals, so
    that Spark prunes partitions on it."""
    cond = F.lit(False)
    for y, m in months:
        cond = cond | ((F.col(year_col) == F.lit(y)) & (F.col(month_col) == F.lit(m)))
    return cond
