"""Parsing reading times into local wall-clock timestamps.

Every timestamp produced here is ``TIMESTAMP_NTZ`` holding the station
network's local wall clock (UTC+8 by default), so results never depend on
the Spark session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hours the local wall clock runs ahead of UTC.
LOCAL_UTC_OFFSET_HOURS = 8

# The three accepted text forms of a reading time:
#   'YYYY-MM-DD HH:MM:SS'         local wall clock (legacy files)
#   'YYYY-MM-DDTHH:MM:SS+08:00'   local wall clock with its offset
#   'YYYY-MM-DDTHH:MM:SSZ'        UTC
_HMS = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_READING_TIME = r"^\d{4}-\d{2}-\d{2}(?: " + _HMS + "|T" + _HMS + r"(?:\+08:00|Z))$"


def epoch_ntz() -> Column:
    """1970-01-01 00:00 as ``TIMESTAMP_NTZ``."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _clock_reading(text: Column) -> Column:
    """Date and clock of the first 19 characters as they stand, null for an impossible date."""
    return F.substring(text, 1, 19).try_cast("timestamp_ntz")


def parse_local_time(c: Column | str, utc_offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Parse a reading time to local wall clock; null when the text is not one of the three forms.

    Local and ``+08:00`` texts keep their clock reading; ``Z`` (UTC) texts are shifted by
    ``utc_offset_hours``. Invalid calendar dates (for example February 30) give null.
    One regular expression validates the text, which is then read as a timestamp.
    """
    text = _col(c)
    clock = _clock_reading(text)
    shifted = F.when(text.endswith("Z"), clock + F.make_dt_interval(F.lit(0), F.lit(utc_offset_hours))).otherwise(clock)
    return F.when(text.rlike(_READING_TIME), shifted)


def with_local_times(df: DataFrame, **texts: str) -> DataFrame:
    """Add a parsed local time for each ``name="text column"``, parsed once per row however often it is used.

    Filters on a plain column are moved below it and repeat its expression for every mention. They
    cannot move below the one-row ``inline``.
    """
    return df.select("*", F.inline(F.array(F.struct(*[parse_local_time(c).alias(name) for name, c in texts.items()]))))


def utc_to_zone(c: Column | str, zone: str) -> Column:
    """A UTC ``TIMESTAMP_NTZ`` as the wall clock of a named time zone, by the rules in force at that time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(c))


def zone_to_utc(c: Column | str, zone: str) -> Column:
    """The UTC time of a wall clock in a named time zone.

    Where clocks are set back, a repeated time means its first occurrence. Where they are set
    forward, a skipped time moves on by the length of the gap.
    """
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(c))


def parse_zoned_time(c: Column | str, zone: str) -> Column:
    """Parse a time to the wall clock of ``zone``; null when the text has another form.

    ``YYYY-MM-DD HH:MM:SS`` is wall clock already. ``YYYY-MM-DDTHH:MM:SS`` needs an offset of
    hours and minutes or a ``Z``, and is moved to the zone.
    """
    text = _col(c)
    clock = _clock_reading(text)
    minutes = F.substring(text, 21, 2).try_cast("int") * 60 + F.substring(text, 24, 2).try_cast("int")
    ahead = F.when(text.endswith("Z"), 0).when(F.substring(text, 20, 1) == "-", -minutes).otherwise(minutes)
    utc = clock - F.make_dt_interval(F.lit(0), F.lit(0), ahead)
    zoned = text.rlike(r"^\d{4}-\d{2}-\d{2}T" + _HMS + r"(?:[+-](?:0\d|1[0-4]):[0-5]\d|Z)$")
    return F.when(zoned, utc_to_zone(utc, zone)).when(text.rlike(r"^\d{4}-\d{2}-\d{2} " + _HMS + "$"), clock)


def rejection_reason(c: Column | str) -> Column:
    """'missing' for null or empty text, 'unparseable' for other text that does not parse, else null."""
    text = _col(c)
    return (
        F.when(text.isNull() | (text == ""), F.lit("missing"))
        .when(parse_local_time(text).isNull(), F.lit("unparseable"))
    )


def _epoch_date() -> Column:
    return F.lit("1970-01-01").cast("date")


def ntz_from_micros(c: Column | str) -> Column:
    """``TIMESTAMP_NTZ`` from microseconds since 1970-01-01 00:00, using date arithmetic only."""
    micros = _col(c)
    days = F.floor(micros / F.lit(86_400_000_000))
    rest = micros - days * F.lit(86_400_000_000)
    midnight = F.date_add(_epoch_date(), days.cast("int")).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (rest / F.lit(1_000_000)).cast("decimal(18,6)"))


def utc_to_local(c: Column | str, utc_offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """An absolute ``TIMESTAMP`` as local wall-clock ``TIMESTAMP_NTZ``, independent of the session zone."""
    return ntz_from_micros(F.unix_micros(_col(c)) + F.lit(utc_offset_hours * 3_600_000_000))


def ntz_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``TIMESTAMP_NTZ``, from its date and clock parts."""
    ts = _col(c)
    days = F.datediff(F.to_date(ts), _epoch_date()).cast("long")
    clock = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long") * 1_000_000
    seconds = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return days * 86_400_000_000 + clock + seconds


def hour_index(c: Column | str) -> Column:
    """Whole hours since 1970-01-01 00:00 of a ``TIMESTAMP_NTZ`` (floored)."""
    ts = _col(c)
    return F.datediff(F.to_date(ts), _epoch_date()).cast("long") * 24 + F.hour(ts).cast("long")


def whole_seconds(c: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 of a ``TIMESTAMP_NTZ`` (floored); cheaper than :func:`ntz_micros`."""
    ts = _col(c)
    return hour_index(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def from_hour_index(c: Column | str) -> Column:
    """Inverse of :func:`hour_index`: the start of the hour as ``TIMESTAMP_NTZ``."""
    h = _col(c).cast("long")
    days = F.floor(h / 24)
    midnight = F.date_add(_epoch_date(), days.cast("int")).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), (h - days * 24).cast("int"))


def truncate_to_hour(c: Column | str) -> Column:
    """Start of the clock hour of a ``TIMESTAMP_NTZ``."""
    return from_hour_index(hour_index(c))
