"""Dates of bars: ISO text and epoch offsets, always in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwell.functions.numbers import INTEGER_PATTERN

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A request date: four-digit year, one- or two-digit month and day.
REQUEST_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
SECONDS_PER_DAY = 86400
MS_PER_DAY = 86400000
# Day numbers of 0001-01-01 and 9999-12-31 since 1970-01-01.
FIRST_DAY, LAST_DAY = -719162, 2932896


def iso_date(text: Column) -> Column:
    """A real calendar date written exactly ``yyyy-MM-dd``, else null."""
    return F.when(
        text.rlike(ISO_DATE_PATTERN) & (F.substring(text, 1, 4) != "0000"),
        F.try_to_date(text, "yyyy-MM-dd"),
    )


def request_date(text: Column) -> Column:
    """A real calendar date written ``yyyy-M-d`` (one or two digits), else null."""
    return F.when(
        text.rlike(REQUEST_DATE_PATTERN) & (F.substring(text, 1, 4) != "0000"),
        F.try_to_date(text, "yyyy-M-d"),
    )


def _epoch_date(text: Column, unit: int) -> Column:
    ticks = F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    days = F.floor(ticks / F.lit(unit))
    return F.when(
        days.between(FIRST_DAY, LAST_DAY), F.date_from_unix_date(days.cast("int"))
    )


def epoch_seconds_date(text: Column) -> Column:
    """UTC calendar date of whole epoch seconds written as text; null otherwise."""
    return _epoch_date(text, SECONDS_PER_DAY)


def epoch_ms_date(text: Column) -> Column:
    """UTC calendar date of whole epoch milliseconds written as text; null otherwise."""
    return _epoch_date(text, MS_PER_DAY)


def epoch_seconds(day: Column) -> Column:
    """Epoch seconds of UTC midnight at the start of ``day``, whatever the session zone."""
    return F.unix_date(day).cast("bigint") * F.lit(SECONDS_PER_DAY)


def epoch_ms(day: Column) -> Column:
    """Epoch milliseconds of UTC midnight at the start of ``day``."""
    return F.unix_date(day).cast("bigint") * F.lit(MS_PER_DAY)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session zone."""
    micros_per_day = SECONDS_PER_DAY * 1000000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(micros_per_day)).cast("int"))
