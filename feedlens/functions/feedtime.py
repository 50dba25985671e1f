"""Reading the publish-time text of feed entries.

Two notations are readable, after trimming white space:

* RFC 822: an optional weekday (not checked) and comma, day, English month abbreviation,
  four-digit year, ``HH:mm:ss`` and a zone (``+hhmm``/``-hhmm`` or a zone name below);
* ISO 8601: ``yyyy-MM-ddTHH:mm:ss``, an optional fraction, then ``Z`` or ``+hh:mm``/``-hh:mm``.

Everything else, and impossible dates such as 31 February, is unreadable (NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# RFC 822 zone names and their UTC offsets.
ZONE_OFFSETS = {
    "GMT": "+00:00",
    "UT": "+00:00",
    "Z": "+00:00",
    "EST": "-05:00",
    "EDT": "-04:00",
    "CST": "-06:00",
    "CDT": "-05:00",
    "MST": "-07:00",
    "MDT": "-06:00",
    "PST": "-08:00",
    "PDT": "-07:00",
}

_ZONE_NAMES = "|".join(ZONE_OFFSETS)

RFC822_PATTERN = (
    r"^(?:[A-Za-z]{3},[ \t]*)?(\d{1,2})[ \t]+([A-Za-z]{3})[ \t]+(\d{4})[ \t]+"
    r"(\d{2}):(\d{2}):(\d{2})[ \t]+([+-]\d{4}|" + _ZONE_NAMES + r")$"
)
ISO8601_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6})\d*)?(Z|[+-]\d{2}:\d{2})$"
)

# Both notations are rewritten to "year|month|day|hour|minute|second|fraction|zone".
_RFC822_FIELDS = "$3|$2|$1|$4|$5|$6||$7"
_ISO8601_FIELDS = "$1|$2|$3|$4|$5|$6|$7|$8"
_CANONICAL = r"^\d{4}\|[^|]*\|\d{1,2}\|\d{2}\|\d{2}\|\d{2}\|\d*\|[^|]+$"

_EDGE_SPACE = r"^\s+|\s+$"


def time_fields(text: Column) -> Column:
    """The eight canonical fields of readable publish-time text as an array, else NULL.

    The text is rewritten by one anchored replacement per notation into a canonical field
    list and split once, so each row costs two regular-expression matches. Project this as its
    own column before reading several fields from it, so it is computed once per row.
    """
    t = F.regexp_replace(text, _EDGE_SPACE, "")
    canon = F.regexp_replace(
        F.regexp_replace(t, RFC822_PATTERN, _RFC822_FIELDS), ISO8601_PATTERN, _ISO8601_FIELDS
    )
    return F.when(canon.rlike(_CANONICAL), F.split(canon, r"\|", -1))


class TimeParts:
    """Calendar fields of publish-time text (or of its ``time_fields`` array); NULL when unreadable."""

    def __init__(self, text: Column | None = None, fields: Column | None = None):
        parts = time_fields(text) if fields is None else fields
        month_name = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), parts[1])
        zone_map = F.create_map(*[x for k, v in ZONE_OFFSETS.items() for x in (F.lit(k), F.lit(v))])
        zone = parts[7]
        self.year = parts[0].try_cast("int")
        self.month = F.when(month_name > 0, month_name.cast("int")).otherwise(parts[1].try_cast("int"))
        self.day = parts[2].try_cast("int")
        self.hour = parts[3].try_cast("int")
        self.minute = parts[4].try_cast("int")
        whole = parts[5].try_cast("int")
        micros = F.rpad(parts[6], 6, "0").try_cast("int")
        exact = (whole.cast("bigint") * 1000000 + micros).cast("decimal(14,0)") / F.lit(1000000)
        # Second 60 is not a valid clock reading here.
        self.second = F.when(whole < 60, exact.cast("decimal(8,6)"))
        self.zone = F.coalesce(
            F.element_at(zone_map, zone),
            F.when(
                F.length(zone) == 5,
                F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)),
            ).otherwise(zone),
        )

    def instant(self) -> Column:
        """The instant written in the text, as a timestamp."""
        return F.try_make_timestamp(
            self.year, self.month, self.day, self.hour, self.minute, self.second, self.zone
        )

    def wall_clock(self) -> Column:
        """The wall-clock time written in the text, ignoring its zone."""
        local = F.try_make_timestamp_ntz(
            self.year, self.month, self.day, self.hour, self.minute, self.second
        )
        return F.when(self.instant().isNotNull(), local)


def parse_feed_time(text: Column) -> Column:
    """The instant written in publish-time text, NULL when unreadable."""
    return TimeParts(text).instant()


def instant_of(fields: Column) -> Column:
    """The instant of a ``time_fields`` array."""
    return TimeParts(fields=fields).instant()


def wall_clock_of(fields: Column) -> Column:
    """The wall clock of a ``time_fields`` array, ignoring its zone."""
    return TimeParts(fields=fields).wall_clock()


def feed_wall_clock(text: Column) -> Column:
    """The publisher's wall-clock time written in the text, NULL when unreadable."""
    return TimeParts(text).wall_clock()
