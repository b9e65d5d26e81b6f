"""Time columns: parsing event-time text, epoch milliseconds, aligned buckets.

Every helper here is independent of the session time zone: text is parsed as
UTC, formatting renders UTC, and buckets are computed on epoch milliseconds,
so windows are epoch-aligned everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event-time text as the feeds write it, e.g. 2026-03-02 00:00:01.250
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
EVENT_TIME_REGEX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Timestamp from text in exactly ``yyyy-MM-dd HH:mm:ss.SSS`` (UTC); null otherwise.

    Other shapes (ISO ``T...Z``, no milliseconds, junk) and impossible dates give null.
    """
    t = _col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit(EVENT_TIME_FORMAT + " Z"))
    return F.when(t.rlike(EVENT_TIME_REGEX), parsed)


def format_event_time(ts: Column | str) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC."""
    shifted = F.to_utc_timestamp(_col(ts), F.current_timezone())
    return F.date_format(shifted, EVENT_TIME_FORMAT)


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp (floored)."""
    return F.unix_millis(_col(ts))


def from_epoch_ms(ms: Column | str) -> Column:
    return F.timestamp_millis(_col(ms))


def floor_ms(ms: Column | str, size_ms: int) -> Column:
    """Start (epoch ms) of the epoch-aligned bucket of ``size_ms`` holding ``ms``."""
    m = _col(ms).cast("bigint")
    return m - F.pmod(m, F.lit(size_ms).cast("bigint"))


def bucket_start(ts: Column | str, size_ms: int) -> Column:
    """Start timestamp of the epoch-aligned tumbling bucket holding ``ts``."""
    return F.timestamp_millis(floor_ms(epoch_ms(ts), size_ms))
