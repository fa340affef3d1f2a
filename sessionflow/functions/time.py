"""ISO-8601 instants to epoch milliseconds or microseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full instant: date, 'T', time, optional fraction of up to 9 digits, and a zone.
ISO_INSTANT_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):([0-5]\d)(\.(\d{1,9}))?(Z|([+-])(\d{2}):(\d{2}))$"
)


def _parse_instant(text: Column, digits: int, unit: int) -> Column:
    # The shape check fixes every field's position, so plain substrings read them;
    # only the fraction has a variable length, and the zone is the last 6 characters.
    def num(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    shaped = text.rlike(ISO_INSTANT_PATTERN)
    base = F.try_make_timestamp(num(1, 4), num(6, 2), num(9, 2), num(12, 2), num(15, 2),
                                F.substring(text, 18, 2).try_cast("decimal(8,6)"), F.lit("UTC"))
    frac_digits = F.regexp_extract(text, r"^.{19}\.(\d{1,9})", 1)
    frac = F.coalesce(F.substring(F.rpad(frac_digits, digits, "0"), 1, digits).try_cast("long"), F.lit(0))
    zoned = ~text.endswith("Z")
    zone = F.substring(text, -6, 6)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h = F.when(zoned, F.substring(zone, 2, 2).try_cast("int")).otherwise(F.lit(0))
    off_m = F.when(zoned, F.substring(zone, 5, 2).try_cast("int")).otherwise(F.lit(0))
    offset = sign * (off_h * 60 + off_m).cast("long") * F.lit(60 * unit)
    offset_ok = (off_h <= 18) & (off_m <= 59)
    value = F.unix_seconds(base) * F.lit(unit) + frac - offset
    return F.when(shaped & offset_ok & base.isNotNull(), value)


def parse_instant_ms(text: Column) -> Column:
    """Epoch milliseconds of an ISO-8601 instant; digits below the millisecond are truncated.

    Anything that is not a full instant (a bare date, bare digits, an impossible
    date or time, a missing zone) gives null.
    """
    return _parse_instant(text, 3, 1000)


def parse_instant_us(text: Column) -> Column:
    """Epoch microseconds of an ISO-8601 instant; finer digits are truncated."""
    return _parse_instant(text, 6, 1_000_000)


def parse_instant_timestamp(text: Column) -> Column:
    """The instant as a timestamp, to the microsecond."""
    return F.timestamp_micros(parse_instant_us(text))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_date_of_ms(ms: Column) -> Column:
    """The UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))
