"""Date and time parsing that never depends on the session time zone.

Event times arrive as ISO-8601 text with a UTC offset. The models keep the
local wall clock and drop the offset (a visit that starts at 01:30-05:00 and
ends at 03:30-04:00 lasted two wall-clock hours), so times are parsed into
TIMESTAMP_NTZ, which Spark never shifts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z, unlike $, does not accept a line break before the end of the text.
# 'YYYY-MM-DDTHH:MM:SS', optional fraction, optional 'Z' or +/-HH:MM offset.
ISO_WALL_CLOCK = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?\z"

# 'YYYY', 'YYYY-MM' or 'YYYY-MM-DD'.
PARTIAL_DATE = r"^\d{4}(-\d{2}(-\d{2})?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock(text: Column | str) -> Column:
    """ISO text to TIMESTAMP_NTZ keeping the wall clock; anything else gives NULL."""
    t = _col(text)
    local = F.concat_ws(" ", F.regexp_extract(t, ISO_WALL_CLOCK, 1),
                        F.regexp_extract(t, ISO_WALL_CLOCK, 2))
    return F.when(t.rlike(ISO_WALL_CLOCK), local.try_cast("timestamp_ntz"))


def parse_birth_date(text: Column | str) -> Column:
    """'YYYY-MM-DD' naming a real day, or 'YYYY' / 'YYYY-MM' as the first day; else NULL."""
    t = _col(text)
    return F.when(t.rlike(PARTIAL_DATE), t.try_cast("date"))


def age_years(birth: Column | str, as_of: Column) -> Column:
    """Calendar-year difference (born 2006-12-31, as of 2024-01-01 gives 18)."""
    return (F.year(as_of) - F.year(_col(birth))).cast("long")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Minute-boundary count between two wall-clock times; seconds ignored, may be negative.

    Field arithmetic instead of timestampdiff: 10:00:59 to 10:01:01 is one minute.
    """
    s, e = _col(start), _col(end)
    return (F.datediff(F.to_date(e), F.to_date(s)).cast("long") * 1440
            + (F.hour(e) - F.hour(s)).cast("long") * 60
            + (F.minute(e) - F.minute(s)).cast("long"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
