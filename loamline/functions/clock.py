"""Time arithmetic in UTC.

All functions use epoch time, so results are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000

# Group 1 is the local time. Stricter than Spark's cast, which also accepts a bare date or no zone.
RFC3339_PATTERN = (
    r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"
)


def floor_time(time: Column | str, seconds: int) -> Column:
    """Round ``time`` down to a multiple of ``seconds``."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, seconds * MICROS_PER_SECOND))


def ceil_time(time: Column | str, seconds: int) -> Column:
    """Round ``time`` up to a multiple of ``seconds``."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros + F.pmod(-micros, seconds * MICROS_PER_SECOND))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / SECONDS_PER_DAY).cast("int")
    )


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 string into a timestamp, returning null for invalid input."""
    local_as_utc = F.concat(F.regexp_extract(text, RFC3339_PATTERN, 1), F.lit("Z"))
    # Apply the offset manually because Spark rejects offsets beyond 18 hours.
    hours = F.substring(text, -5, 2).try_cast("long")
    minutes = F.substring(text, -2, 2).try_cast("long")
    sign = F.when(F.substring(text, -6, 1) == "-", -1).otherwise(1)
    offset = F.when(text.endswith("Z"), 0).otherwise(
        sign * (hours * SECONDS_PER_HOUR + minutes * SECONDS_PER_MINUTE)
    )
    return F.timestamp_micros(
        F.unix_micros(local_as_utc.try_cast("timestamp")) - offset * MICROS_PER_SECOND
    )


def format_rfc3339(time: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SSZ``, truncating fractional seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_time = F.timestamp_add("SECOND", F.unix_seconds(time), epoch)
    return F.concat(
        F.replace(utc_time.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )
