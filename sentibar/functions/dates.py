"""Date and timestamp parsing for article publish times.

Article times are ISO-8601 text in the source's local time with an offset,
e.g. ``2021-03-05T18:40:02-05:00``, sometimes ``Z``-suffixed UTC, rarely in
another format.  Two readings are needed: the calendar date as written
(after-close news stays on its own trading day) and the absolute instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date at the start of the text: YYYY-MM-DD.
_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
# An ISO-8601 instant with seconds, optional fraction and a Z or +-HH:MM offset.
_ISO_INSTANT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
                r"(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$")


def written_date(text: Column | str) -> Column:
    """The date in the first ten characters when they form a valid YYYY-MM-DD
    date, else NULL.  The offset is not applied."""
    t = F.col(text) if isinstance(text, str) else text
    head = F.substring(t, 1, 10)
    return F.when(head.rlike(_DATE_PREFIX), F.try_to_date(head, "yyyy-MM-dd"))


def iso_instant(text: Column | str) -> Column:
    """The absolute instant of an ISO-8601 timestamp with its own offset or Z,
    as TIMESTAMP; NULL for NULL or any other format."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(_ISO_INSTANT), t.try_cast("timestamp"))


def closing_day(instant: Column, zone: str = "America/New_York", close: int = 16) -> Column:
    """The first calendar day whose ``close`` o'clock in ``zone``, daylight saving
    included, is at or after ``instant``."""
    local = F.convert_timezone(None, F.lit(zone), instant)
    rest_of_day = F.expr(f"INTERVAL '{24 - close}' HOUR - INTERVAL '0.000001' SECOND")
    return F.to_date(local + rest_of_day)
