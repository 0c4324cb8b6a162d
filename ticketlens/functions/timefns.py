"""Local-time expressions.

Stored timestamps are UTC wall times (``timestamp_ntz``). Business days are
calendar days in the organiser's zone, so both ends of a day count are moved to
local time first and then compared as dates: 23:00 to 01:00 the next day is
one day. The zone is looked up by name, so clock changes are honoured.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_TZ = "America/Mexico_City"

# Spanish weekday names, Monday first, as shown on the dashboard (no accents).
WEEKDAY_NAMES = ["Lunes", "Martes", "Miercoles", "Jueves", "Viernes", "Sabado", "Domingo"]


def _session_is_utc() -> bool:
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.session.timeZone") in ("UTC", "Etc/UTC", "GMT", "Z")


def to_local(ts: Column, tz: str = LOCAL_TZ) -> Column:
    """UTC wall time to local wall time in ``tz`` (as ``timestamp_ntz``)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ts)


def local_date(ts: Column, tz: str = LOCAL_TZ) -> Column:
    """Local calendar date in ``tz`` of a UTC wall time.

    With a UTC session zone the shift is done by ``from_utc_timestamp``,
    which Spark evaluates several times faster than ``convert_timezone``;
    both honour the zone's clock changes.
    """
    if _session_is_utc():
        return F.to_date(F.from_utc_timestamp(ts.cast("timestamp"), tz))
    return F.to_date(to_local(ts, tz))


def local_days_between(start: Column, end: Column, tz: str = LOCAL_TZ) -> Column:
    """Calendar-date boundaries crossed from ``start`` to ``end`` in local time."""
    return F.datediff(local_date(end, tz), local_date(start, tz)).cast("long")


def weekday_no(ts: Column, tz: str = LOCAL_TZ) -> Column:
    """Local weekday number, 1 = Monday to 7 = Sunday."""
    return (F.weekday(local_date(ts, tz)) + F.lit(1)).cast("int")


def weekday_name(weekday_number: Column) -> Column:
    """Spanish weekday label for a 1..7 weekday number."""
    expr = None
    for i, name in enumerate(WEEKDAY_NAMES, start=1):
        expr = (F.when(weekday_number == i, F.lit(name)) if expr is None
                else expr.when(weekday_number == i, F.lit(name)))
    return expr


def local_hour_start(ts: Column, tz: str = LOCAL_TZ) -> Column:
    """Start of the local wall-clock hour holding ``ts``."""
    return F.date_trunc("hour", to_local(ts, tz)).cast("timestamp_ntz")
