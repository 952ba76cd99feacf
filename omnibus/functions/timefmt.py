"""Time columns: epoch parsing, UTC dates and the text labels of result files.

Result files label days without a year (``Jan  5``, ``Jan-05``), name the
weekday (``Sun``) and write a day's first report time the way C's ``ctime``
does (``Sun Jan  5 06:18:07 2025``).  All labels are built from UTC wall-clock
time whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_wall_clock(ts: Column | str) -> Column:
    """The timestamp shifted so that formatting it in the session zone shows UTC."""
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def parse_epoch_micros(text: Column | str) -> Column:
    """Epoch microseconds written as text, plain or in scientific notation.

    ``1.73848E+15`` and ``1738482817000000`` both parse; the value is rounded
    to the nearest microsecond.  Text that is not a number, or a number out of
    range, gives NULL rather than an error.
    """
    number = _col(text).try_cast("decimal(38,6)")
    micros = F.round(number, 0).try_cast("bigint")
    return F.when(micros.isNotNull(), F.timestamp_micros(micros))


def date_label(d: Column | str) -> Column:
    """``Jan  5`` / ``Jan 15``: month abbreviation, space, day padded to two."""
    d = _col(d)
    return F.concat(F.date_format(d, "MMM"), F.lit(" "), F.lpad(F.dayofmonth(d).cast("string"), 2, " "))


def dash_label(d: Column | str) -> Column:
    """``Jan-05``: month abbreviation, hyphen, two-digit day."""
    return F.date_format(_col(d), "MMM-dd")


def weekday_label(d: Column | str) -> Column:
    """``Wed``: English three-letter weekday."""
    return F.date_format(_col(d), "EEE")


def format_ctime(ts: Column | str) -> Column:
    """``Sun Jan  5 06:18:07 2025`` in UTC, the day padded with a space."""
    wall = utc_wall_clock(ts)
    return F.concat(
        F.date_format(wall, "EEE MMM "),
        F.lpad(F.dayofmonth(wall).cast("string"), 2, " "),
        F.date_format(wall, " HH:mm:ss yyyy"),
    )


def parse_ctime(text: Column | str) -> Column:
    """Parse ``Sun Dec  1 00:01:33 2024`` back into a UTC timestamp.

    The weekday word is dropped unchecked and runs of spaces are squeezed, so
    padded and unpadded days both parse.  Unparseable text gives NULL.
    """
    squeezed = F.regexp_replace(F.trim(_col(text)), r"\s+", " ")
    without_weekday = F.regexp_replace(squeezed, r"^[A-Za-z]+ ", "")
    local = F.try_to_timestamp(without_weekday, F.lit("MMM d HH:mm:ss yyyy"))
    return _from_utc_wall(local)


def _from_utc_wall(wall: Column) -> Column:
    """Inverse of :func:`utc_wall_clock`: read a wall-clock timestamp as UTC."""
    return F.from_utc_timestamp(wall, F.current_timezone())


def parse_month_day(label: Column | str, year: Column | int) -> Column:
    """A year-less label like ``Dec  1``, ``Dec 15`` or ``Dec-01`` as a date."""
    squeezed = F.regexp_replace(F.trim(_col(label)), r"[\s-]+", " ")
    year_col = year if isinstance(year, Column) else F.lit(int(year))
    with_year = F.concat(squeezed, F.lit(" "), year_col.cast("string"))
    return F.to_date(F.try_to_timestamp(with_year, F.lit("MMM d yyyy")))


def file_date(file_name: Column | str) -> Column:
    """The ``YYYYMMDD`` after the first dot of a feed file name, as a date."""
    digits = F.regexp_extract(_col(file_name), r"^[^.]*\.(\d{8})", 1)
    return F.to_date(F.try_to_timestamp(F.nullif(digits, F.lit("")), F.lit("yyyyMMdd")))
