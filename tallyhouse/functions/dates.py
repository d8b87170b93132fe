"""Calendar helpers that never depend on the session time zone.

Store timestamps are instants; every daily figure is bucketed by the UTC
calendar date.  Filters are expressed as half-open timestamp ranges on the
stored column so that Parquet row-group statistics can prune them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def as_date(value) -> _dt.date:
    """Accept a ``date``, ``datetime`` or ``yyyy-MM-dd`` text and return a date."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def utc_midnight(day) -> _dt.datetime:
    """Timezone-aware midnight UTC of ``day``."""
    d = as_date(day)
    return _dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp column."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / SECONDS_PER_DAY).cast("int"))


def on_utc_days(ts: Column | str, first_day, last_day=None) -> Column:
    """Predicate: the UTC date of ``ts`` lies in ``[first_day, last_day]``.

    Written as a range over the raw column so the scan can push it down.
    ``last_day=None`` leaves the range open at the top.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    cond = c >= F.lit(utc_midnight(first_day))
    if last_day is not None:
        upper = utc_midnight(as_date(last_day) + _dt.timedelta(days=1))
        cond = cond & (c < F.lit(upper))
    return cond


def utc_text(ts: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session zone.

    Counted from the epoch without a zone, since some UTC times do not exist
    on the clocks of a zone with daylight saving.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    since = F.make_dt_interval(secs=F.unix_seconds(c).cast("decimal(18,6)"))
    return (F.expr("timestamp_ntz'1970-01-01 00:00:00'") + since).cast("string")


def strict_iso_date(text: Column) -> Column:
    """A ``yyyy-MM-dd`` text that names a real calendar date, else null."""
    shaped = text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))
    day = F.to_date(parsed)
    # the parser is lenient about some overflows; insist on a round trip
    return F.when(shaped & (F.date_format(day, "yyyy-MM-dd") == text), day)
