"""UTC calendar helpers that do not depend on the session time zone.

``TIMESTAMP`` values are instants; Spark's ``hour``, ``date_format`` and friends
render them in the session zone. These helpers first turn an instant into its
UTC wall-clock ``TIMESTAMP_NTZ`` so the result is the same in any session.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _session_zone() -> str:
    spark = SparkSession.getActiveSession()
    if spark is None:
        return "UTC"
    return spark.conf.get("spark.sql.session.timeZone", "UTC")


def utc_wallclock(ts: Column) -> Column:
    """UTC wall-clock time of an instant, as ``TIMESTAMP_NTZ``."""
    zone = _session_zone()
    ntz = ts.cast("timestamp_ntz")
    if zone in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT"):
        return ntz
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), ntz)


def utc_date(ts: Column) -> Column:
    return F.to_date(utc_wallclock(ts))


def utc_hour(ts: Column) -> Column:
    return F.hour(utc_wallclock(ts))


def utc_format(ts: Column, pattern: str) -> Column:
    return F.date_format(utc_wallclock(ts), pattern)


def epoch_seconds_utc_text(seconds: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch seconds rendered as UTC text (what ``from_unixtime`` gives in a UTC session)."""
    return utc_format(F.timestamp_seconds(seconds), pattern)


def iso_utc(ts: Column) -> Column:
    """ISO 8601 UTC text ``yyyy-MM-ddTHH:mm:ss[.ffffff]+00:00``; the fraction only when non-zero."""
    wall = utc_wallclock(ts)
    whole = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(wall, "SSSSSS")
    return F.concat(whole, F.when(frac != "000000", F.concat(F.lit("."), frac)).otherwise(F.lit("")), F.lit("+00:00"))
