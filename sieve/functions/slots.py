"""Capture slots read from landing file names.

Files are named ``landing/<collector>/<sensor>/<YYYY-MM-DD>/<HH00>.csv``; the
date and hour give the start of a six-hour capture slot in UTC. Timestamps
are handled as UTC wall-clock values (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_HOURS = 6
_PATTERN = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})00\.[A-Za-z0-9]+$"


def slot_start(file_name: Column) -> Column:
    day = F.regexp_extract(file_name, _PATTERN, 1)
    hour = F.regexp_extract(file_name, _PATTERN, 2)
    text = F.concat(day, F.lit(" "), hour, F.lit(":00:00"))
    return F.when(day != F.lit(""), F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def slot_end(file_name: Column) -> Column:
    return slot_start(file_name) + F.expr(f"INTERVAL {SLOT_HOURS} HOURS")


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in fractional hours, for UTC wall-clock timestamps.

    Computed on the wall-clock values themselves, so the session time zone
    (and its daylight-saving shifts) never enters.
    """
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(3.6e9)
