"""Dates, times of day and instants as the booking service stores them.

Times of day are ``H:MM`` / ``HH:MM`` text and become integer minutes after midnight; dates are
``YYYY-MM-DD`` text; creation instants are ISO text in UTC. Every parser returns NULL for text it
cannot read, so callers decide whether to reject, skip or default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dutch weekday names, Monday first, as the service stores them in opening windows.
DUTCH_WEEKDAYS = ["Maandag", "Dinsdag", "Woensdag", "Donderdag", "Vrijdag", "Zaterdag", "Zondag"]

MINUTES_PER_DAY = 1440


# H:MM or HH:MM with hour 0-23 and minute 00-59, nothing else (no spaces, no seconds).
HHMM_PATTERN = "^([01]?[0-9]|2[0-3]):[0-5][0-9]\\z"


def parse_hhmm(text: Column) -> Column:
    """Minutes after midnight for ``H:MM`` or ``HH:MM`` with hour 0-23 and minute 00-59, else NULL.

    No trimming: ' 9:00' is unreadable. The pattern checks the ranges, so the parts are plain
    integer casts.
    """
    minutes = F.substring_index(text, ":", 1).cast("int") * 60 + F.substring_index(text, ":", -1).cast("int")
    return F.when(text.rlike(HHMM_PATTERN), minutes).cast("int")


def parse_hhmm_lenient(text: Column, default_minutes: int = 540) -> Column:
    """Read a reminder time leniently: two ':'-separated integers forming a valid clock time.

    '9:5' is 09:05; anything else, including '25:00' and '', gives the default (09:00).
    """
    parts = F.split(text, ":")
    hour = F.try_element_at(parts, F.lit(1)).try_cast("int")
    minute = F.try_element_at(parts, F.lit(2)).try_cast("int")
    valid = (
        (F.size(parts) == 2)
        & hour.between(0, 23)
        & minute.between(0, 59)
    )
    return F.when(valid, hour * 60 + minute).otherwise(F.lit(default_minutes)).cast("int")


# "00:00" .. "23:59": the text of every minute of a day, indexed by minute + 1.
_DAY_CLOCK = [f"{h:02d}:{m:02d}" for h in range(24) for m in range(60)]


def format_hhmm(minutes: Column) -> Column:
    """Zero-padded ``HH:MM`` text for minutes after midnight; NULL stays NULL.

    Minutes of one day are looked up in a constant array (cheaper than building the string
    per row); other values are formatted arithmetically.
    """
    hours = F.lpad((minutes / 60).cast("int").cast("string"), 2, "0")
    mins = F.lpad(F.pmod(minutes, F.lit(60)).cast("string"), 2, "0")
    built = F.concat(hours, F.lit(":"), mins)
    table = F.array(*[F.lit(t) for t in _DAY_CLOCK])
    in_day = minutes.between(0, MINUTES_PER_DAY - 1)
    return F.when(in_day, F.element_at(table, minutes + 1)).otherwise(built)


def parse_iso_date(text: Column) -> Column:
    """The date for real calendar dates written exactly ``YYYY-MM-DD`` (years 0001-9999), else NULL."""
    shaped = text.rlike("^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\\z")
    return F.when(shaped, text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """UTC instant for ISO text such as ``2024-05-01T10:03:06.899711``; NULL when unreadable."""
    return F.try_to_timestamp(text)


def format_instant(ts: Column) -> Column:
    """ISO text with microseconds, as the service writes creation instants."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def dutch_weekday(date: Column) -> Column:
    """The Dutch weekday name of a date, as stored in opening windows."""
    names = F.array(*[F.lit(n) for n in DUTCH_WEEKDAYS])
    return F.when(date.isNotNull(), F.element_at(names, F.weekday(date) + 1))


def dutch_day_rank(day: Column) -> Column:
    """1 for exactly 'Maandag' through 7 for 'Zondag'; 8 for any other text."""
    names = F.array(*[F.lit(n) for n in DUTCH_WEEKDAYS])
    pos = F.array_position(names, day)
    return F.when(pos > 0, pos).otherwise(F.lit(8)).cast("int")


def day_index_of_name(day: Column) -> Column:
    """0-6 for an exact Dutch weekday name, NULL otherwise."""
    names = F.array(*[F.lit(n) for n in DUTCH_WEEKDAYS])
    pos = F.array_position(names, day)
    return F.when(pos > 0, pos - 1).cast("int")


def at_minute(date: Column, minutes: Column) -> Column:
    """Wall-clock timestamp (without zone) of a date plus minutes after midnight."""
    return F.make_timestamp_ntz(
        F.year(date), F.month(date), F.dayofmonth(date), F.lit(0), F.lit(0), F.lit(0)
    ) + F.make_dt_interval(F.lit(0), F.lit(0), minutes.cast("long"), F.lit(0))
