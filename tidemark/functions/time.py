"""Epoch times from records to timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The years 1 to 9999 in epoch milliseconds: what timestamps, and windows around them, can hold everywhere.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def fits_timestamp(ms: Column) -> Column:
    return ms.between(FIRST_MS, LAST_MS)


def event_time(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp, NULL outside the years 1 to 9999."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_millis(F.when(fits_timestamp(ms), ms))
