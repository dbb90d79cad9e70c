"""Column functions: payload decoding, JSON splitting, the UTC clock and string widths.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it stays
inside the JVM and whole-stage code generation.  Time functions do their arithmetic on
epoch numbers, so their answers do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
EARTH_RADIUS_M = 6371008.8  # mean Earth radius (IUGG) used for great-circle distances


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_decode(value) -> Column:
    """Message bytes as UTF-8 text; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def is_valid_utf8(value) -> Column:
    """Whether the raw bytes are valid UTF-8."""
    return F.is_valid_utf8(_col(value).cast("string"))


# Something other than the end of a value, or a further value, after a closing bracket.
_MORE_AFTER_ARRAY = r"\]\s*(,\s*)?[^\s,\]}]"


def whole_json_array(text) -> Column:
    """``text`` unless something follows the array's closing bracket, else null.

    The JSON parser stops at that bracket and ignores the rest.  Only texts in which an
    inner bracket may be the closing one are parsed once more, as the one element of an array.
    """
    t = _col(text)
    # Most texts have one such bracket, at their end, and finding it takes a third of the patterns' time.
    only = F.octet_length(F.substring_index(t, "]", 1)) + 1 == F.octet_length(F.rtrim(t))
    alone = F.size(F.from_json(F.concat(F.lit("["), t, F.lit("]")), "array<string>")) == 1
    return F.when(only | (t.rlike(r"\]\s*$") & (~t.rlike(_MORE_AFTER_ARRAY) | alone)), t)


def json_array_split(text) -> Column:
    """The JSON text of each element of a JSON array; null when the text is not an array."""
    return F.from_json(_col(text), "array<string>")


def json_record_parse(element, schema: StructType) -> Column:
    """Parse one element by field name; a missing or mistyped field is null on its own."""
    return F.from_json(_col(element), schema, {"allowNonNumericNumbers": "false"})


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of an instant (sub-second digits dropped)."""
    return F.unix_seconds(_col(ts))


def hour_key(ts) -> Column:
    """Epoch second of the start of the UTC clock hour holding ``ts``."""
    secs = epoch_seconds(ts)
    return (secs - F.pmod(secs, F.lit(SECONDS_PER_HOUR))).cast("bigint")


def hour_start(ts) -> Column:
    """The UTC clock hour holding ``ts`` as an instant."""
    return F.timestamp_seconds(hour_key(ts))


def utc_day(ts) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return day_of_key(epoch_seconds(ts))


def day_of_key(date_id) -> Column:
    """The UTC date of an epoch-seconds key."""
    k = _col(date_id)
    return F.date_from_unix_date(((k - F.pmod(k, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).cast("int"))


def calendar_parts(date_id) -> dict[str, Column]:
    """Year_, Month_, Day_, DayName (1 = Sunday .. 7 = Saturday) and Hour_ of a UTC key."""
    day = day_of_key(date_id)
    return {
        "Year_": F.year(day),
        "Month_": F.month(day),
        "Day_": F.dayofmonth(day),
        "DayName": F.dayofweek(day),
        "Hour_": (F.pmod(_col(date_id), F.lit(SECONDS_PER_DAY)) / F.lit(SECONDS_PER_HOUR)).cast("int"),
    }


def epoch_millis_to_timestamp(millis) -> Column:
    """Station time in epoch milliseconds as an instant, milliseconds kept."""
    return F.timestamp_millis(_col(millis))


def day_start_key(day) -> Column:
    """Epoch second of 00:00 UTC of a date."""
    return (F.unix_date(_col(day)).cast("bigint") * F.lit(SECONDS_PER_DAY)).cast("bigint")


def trimmed_length(s) -> Column:
    """Character length after removing trailing spaces, as a VARCHAR width check counts it."""
    return F.length(F.rtrim(_col(s)))


def too_wide(s, width: int) -> Column:
    """True when a non-null string exceeds ``width`` characters; null strings pass."""
    return F.coalesce(trimmed_length(s) > F.lit(width), F.lit(False))


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def haversine_m(lat1, lng1, lat2, lng2) -> Column:
    """Great-circle distance in metres on a sphere of mean Earth radius."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lng2)) - F.radians(_col(lng1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
