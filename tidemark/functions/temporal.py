"""Date and time expressions.

All parsing uses the ``try_*`` forms, so text that does not fit a pattern
gives NULL instead of failing the job under ANSI mode.  Wall-clock parsing
and formatting follow the session time zone, as Spark does; the jobs in
``tidemark.plans`` expect it to be UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Patterns used by the raw inputs.
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"
DOTTED_DATE = "dd.MM.yyyy"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_utc_instant(value: str | _dt.datetime) -> _dt.datetime:
    """Parse a run time such as ``'2026-03-01 12:00'`` as a UTC instant."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def stamp_run_time(df: DataFrame, as_of: str | _dt.datetime | None = None,
                   date_col: str = "run_date", ts_col: str = "run_time") -> DataFrame:
    """Add the run date and run timestamp; ``as_of`` pins them for repeatable runs."""
    if as_of is None:
        return df.withColumns({date_col: F.current_date(), ts_col: F.current_timestamp()})
    t = as_utc_instant(as_of)
    return df.withColumns({
        date_col: F.lit(t.date()),
        ts_col: F.timestamp_seconds(F.lit(int(t.timestamp()))),
    })


def stamp_run_epoch(df: DataFrame, as_of: str | _dt.datetime | None = None,
                    col: str = "run_epoch") -> DataFrame:
    """Add the run time in whole epoch seconds."""
    if as_of is None:
        return df.withColumn(col, F.unix_seconds(F.current_timestamp()))
    return df.withColumn(col, F.lit(int(as_utc_instant(as_of).timestamp())).cast("long"))


def parse_timestamp(c: ColumnOrName, fmt: str) -> Column:
    """Text to timestamp with any pattern, keeping fractions; NULL on mismatch."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


# Pattern of raw invoice dates such as 12/1/2026 8:26.
INVOICE_DATE_FORMAT = "M/d/yyyy H:mm"


def parse_invoice_time(c: ColumnOrName) -> Column:
    """``M/d/yyyy H:mm`` text to timestamp; NULL otherwise."""
    # The format alone would also take more digits than a month, day or hour has.
    return F.when(_col(c).rlike(r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$"), parse_timestamp(c, INVOICE_DATE_FORMAT))


def parse_epoch_seconds(c: ColumnOrName, fmt: str) -> Column:
    """Text to whole epoch seconds; NULL on mismatch."""
    return F.unix_seconds(parse_timestamp(c, fmt))


def parse_iso_timestamp(c: ColumnOrName) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text to a whole-second timestamp; NULL otherwise."""
    return parse_timestamp(c, ISO_SECONDS)


def normalize_event_time(c: ColumnOrName) -> Column:
    """Cut a timestamp down to the whole second (NULL stays NULL)."""
    return F.date_trunc("second", _col(c))


def parse_bare_year(c: ColumnOrName) -> Column:
    """A text of exactly four ASCII digits to 1 January of that year, else NULL."""
    c = _col(c)
    return F.when(
        c.rlike(r"\A[0-9]{4}\z"),
        F.make_date(c.cast("int"), F.lit(1), F.lit(1)),
    )


def parse_date(c: ColumnOrName, *formats: str, bare_year: bool = True) -> Column:
    """First pattern that fits wins; a bare four-digit year means 1 January."""
    c = _col(c)
    formats = formats or (DOTTED_DATE,)
    parts = [F.try_to_date(c, f) for f in formats]
    if bare_year:
        parts.append(parse_bare_year(c))
    return F.coalesce(*parts) if len(parts) > 1 else parts[0]


def months_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Whole months plus (day(end) - day(start)) / 31; no fraction for two month ends."""
    return F.months_between(_col(end), _col(start), roundOff=False)


def age_in_years(birth: ColumnOrName, death: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Age at death (floored) or at ``as_of`` (rounded half away from zero).

    NULL without a birth date.  This keeps the established rule in
    which the living are rounded and the dead are floored.
    """
    birth, death, as_of = _col(birth), _col(death), _col(as_of)
    return (
        F.when(birth.isNull(), F.lit(None))
        .when(death.isNotNull(), F.floor(months_between(death, birth) / 12))
        .otherwise(F.round(months_between(as_of, birth) / 12))
        .cast("int")
    )


def completed_years(birth: ColumnOrName, until: ColumnOrName) -> Column:
    """Completed years of life between two dates (the usual notion of age)."""
    return F.floor(months_between(until, birth) / 12).cast("int")


def years_since(c: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Rounded years from ``c`` to ``as_of``."""
    return F.round(months_between(as_of, c) / 12).cast("int")


def format_datetime(c: ColumnOrName, fmt: str) -> Column:
    """Timestamp to text in the session time zone."""
    return F.date_format(_col(c), fmt)


def to_epoch(c: ColumnOrName) -> Column:
    """Date or timestamp to whole epoch seconds."""
    return F.unix_seconds(_col(c).cast("timestamp"))


def from_epoch(c: ColumnOrName, unit: str = "seconds") -> Column:
    """Epoch number to timestamp; ``unit`` is seconds, millis or micros."""
    c = _col(c)
    if unit == "seconds":
        return F.timestamp_seconds(c)
    if unit == "millis":
        return F.timestamp_millis(c)
    if unit == "micros":
        return F.timestamp_micros(c)
    raise ValueError(f"unknown epoch unit {unit!r}")


def utc_to_local(c: ColumnOrName, zone: str, session_zone: str = "UTC") -> Column:
    """Instant to the wall-clock reading in ``zone`` (a timestamp without zone)."""
    return F.convert_timezone(F.lit(session_zone), F.lit(zone), _col(c).cast("timestamp_ntz"))


def local_to_utc(c: ColumnOrName, zone: str, session_zone: str = "UTC") -> Column:
    """Wall-clock reading in ``zone`` back to an instant."""
    return F.convert_timezone(F.lit(zone), F.lit(session_zone), _col(c)).cast("timestamp")


def calendar_parts(df: DataFrame, col: str, prefix: str = "") -> DataFrame:
    """Add year, month and day of year of a date or timestamp column."""
    c = F.col(col)
    return df.withColumns({
        f"{prefix}year": F.year(c),
        f"{prefix}month": F.month(c),
        f"{prefix}day_of_year": F.dayofyear(c),
    })
