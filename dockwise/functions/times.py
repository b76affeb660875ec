"""Time handling for trip and snapshot records.

Trip exports carry ``unplug_hourTime`` in two encodings: JSON text
``{"$date": "2019-01-01T08:00:00.000+0100"}`` or a bare string such as
``2019-06-01T06:00:00Z`` / ``...+02:00`` / ``...+0200``.  Two readings are
offered, and they deliberately differ:

* the *written wall clock* (``trip_date`` / ``trip_hour``): plain slices of
  the text, offset ignored;
* the *instant* (``unplug_ts``): a strict parse that applies the offset and
  rejects text without one.

The network's local time is the instant seen in the network's zone
(Europe/Madrid: UTC+01 in winter, UTC+02 from the last Sunday of March).
All expressions here are built-in Spark functions, so they stay inside
whole-stage code generation and never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NETWORK_ZONE = "Europe/Madrid"

# Accepted instant text: date, 'T', time, optional 1-6 digit fraction, then
# Z, +HH:MM, +HHMM, -HH:MM or -HHMM.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})$"
_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_text(c="unplug_hourTime") -> Column:
    """The time text: the value itself, or the string under ``$date`` of a JSON object.

    Text that starts like an object but is not valid JSON is taken as it
    is; the validity parse runs only when no ``$date`` string was found.
    """
    c = _col(c)
    inner = F.get_json_object(c, "$['$date']")
    fallback = F.when(F.get_json_object(c, "$").isNull(), c)
    return F.when(c.rlike(r"^\s*\{"), F.coalesce(inner, fallback)).otherwise(c)


def written_date(text: Column) -> Column:
    """Characters 1-10 of the time text (the date as written)."""
    return F.substring(text, 1, 10)


def written_hour(text: Column) -> Column:
    """Characters 12-19 of the time text (the time of day as written)."""
    return F.substring(text, 12, 8)


def parse_instant(text: Column) -> Column:
    """Strictly parse time text to a TIMESTAMP instant; null when it does not qualify."""
    normal = F.regexp_replace(F.regexp_replace(text, "Z$", "+00:00"), r"([+-]\d{2})(\d{2})$", "$1:$2")
    return F.when(text.rlike(INSTANT_PATTERN), F.try_to_timestamp(normal, F.lit(_PARSE_FORMAT)))


def unplug_instant(c="unplug_hourTime") -> Column:
    """The unplug instant of a trip record, from either encoding."""
    return parse_instant(time_text(c))


def utc_wall_clock(instant: Column) -> Column:
    """The UTC wall clock of an instant as TIMESTAMP_NTZ, whatever the session zone.

    Built from epoch microseconds: a cast through the session zone would be
    ambiguous for wall clocks that the session zone repeats in autumn.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def local_wall_clock(instant: Column, zone: str = NETWORK_ZONE) -> Column:
    """The network's local wall clock of an instant, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(instant))


def snapshot_time(c="_id") -> Column:
    """A snapshot id (local wall clock ``yyyy-MM-ddTHH:mm:ss.SSSSSS``) as TIMESTAMP_NTZ.

    Read directly as a zone-less value, so no wall clock is shifted by the
    session zone's daylight-saving gaps.
    """
    return _col(c).try_cast("timestamp_ntz")


def interval_seconds(gap: Column) -> Column:
    """Length in seconds of a difference between two timestamps."""
    return (F.extract(F.lit("DAY"), gap) * 86400 + F.extract(F.lit("HOUR"), gap) * 3600
            + F.extract(F.lit("MINUTE"), gap) * 60 + F.extract(F.lit("SECOND"), gap)).cast("double")


def clock_hour(ts) -> Column:
    """The full hour of a wall-clock timestamp, in any session time zone."""
    ts = _col(ts)
    return ts - F.make_dt_interval(mins=F.minute(ts), secs=F.extract(F.lit("SECOND"), ts))
