"""UTC calendar and ISO-8601 functions that ignore the session time zone.

Spark formats and truncates TIMESTAMP values in the session zone. A library
must not change its caller's session, so these functions work from the
instant's microseconds since the epoch, or pin ``timeZone=UTC`` on the one
call that formats text. All of them give NULL for NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# ISO-8601 instant with exactly three fraction digits and a literal Z.
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

# ISO-8601 text that producers put in messages: date, time, 1-9 fraction
# digits, an optional Z or +hh:mm/-hh:mm offset and an optional [Region/City].
SENT_AT_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?"
    r"(Z|[+-]\d{2}:[0-5]\d)?(?:\[([^\[\]]+)\])?\z"
)


# A ``dt=yyyy-MM-dd`` segment of a landing path.
PATH_DATE = r"(?:^|/)dt=(\d{4}-\d{2}-\d{2})(?:/|$)"


def path_date(path: Column) -> Column:
    """The date named in a ``dt=yyyy-MM-dd`` segment of a path; NULL when there is none."""
    return F.try_to_date(F.nullif(F.regexp_extract(path, PATH_DATE, 1), F.lit("")), "yyyy-MM-dd")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def week_start(ts: Column) -> Column:
    """The Monday on or before the UTC date of an instant."""
    return F.trunc(utc_date(ts), "week")


def iso_date(d: Column) -> Column:
    """A DATE as ``yyyy-MM-dd``."""
    return F.date_format(d, "yyyy-MM-dd")


def iso_instant(ts: Column) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC, fraction truncated toward the past."""
    js = F.to_json(F.struct(ts.alias("t")), {"timeZone": "UTC", "timestampFormat": ISO_INSTANT_FORMAT})
    return F.get_json_object(js, "$.t")


def utc_midnight_after(d: Column) -> Column:
    """The instant of midnight UTC at the end of a DATE."""
    return F.timestamp_micros((F.unix_date(d).cast("long") + 1) * F.lit(_MICROS_PER_DAY))


def parse_iso_instant(text: Column) -> Column:
    """``struct<zone, instant>`` for ISO-8601 text as producers write it.

    Fractions beyond microseconds are dropped, not rounded; text without an
    offset is read as UTC wall time; a trailing ``[Region/City]`` is returned
    as ``zone`` and does not move the instant. Anything else gives a NULL
    instant.

    One regular expression validates the shape; the parts then sit at fixed
    positions or are cut out with plain string functions.
    """
    matched = F.coalesce(text.rlike(SENT_AT_PATTERN), F.lit(False))
    t = F.when(matched, text)

    def num(pos, n):
        return F.substring(t, pos, n).cast("int")

    # After the 19 characters of date and time: [.fraction][Z|+hh:mm|-hh:mm][[zone]]
    rest = F.substring(t, 20, 1 << 20)
    core = F.substring_index(rest, "[", 1)
    frac_digits = F.regexp_extract(core, r"^\.(\d+)", 1)
    frac = F.substring(F.concat(frac_digits, F.lit("000000")), 1, 6)
    seconds = F.concat(F.substring(t, 18, 2), F.lit("."), frac).cast("decimal(8,6)")
    wall = F.try_make_timestamp(num(1, 4), num(6, 2), num(9, 2), num(12, 2), num(15, 2), seconds, F.lit("UTC"))
    off = F.substring(core, F.length(frac_digits) + F.when(F.length(frac_digits) > 0, F.lit(2)).otherwise(F.lit(1)), 6)
    off_sign = F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_minutes = F.when(
        (off == "") | (off == "Z"), F.lit(0)
    ).otherwise(
        off_sign * (F.substring(off, 2, 2).cast("int") * 60 + F.substring(off, 5, 2).cast("int"))
    )
    instant = F.timestamp_micros(F.unix_micros(wall) - off_minutes.cast("long") * 60_000_000)
    zone = F.when(F.endswith(t, F.lit("]")), F.substring_index(F.substring_index(t, "[", -1), "]", 1))
    return F.struct(zone.alias("zone"), instant.alias("instant"))
