"""Record identity and arrival order of topic records.

Delivery is at least once, so a record can appear more than once as an exact
copy; (partition, offset) identifies it.  Arrival order is the broker clock,
with partition and offset breaking ties, and is total once copies are gone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_ID = ("kafka_partition", "kafka_offset")
ARRIVAL_ORDER = ("kafka_ts", "kafka_partition", "kafka_offset")


def distinct_records(df: DataFrame, keys: Sequence[str] = RECORD_ID) -> DataFrame:
    """Keep one copy of each record.

    Copies are exact, so any copy may stay.  On a stream with a watermark the
    caller should use ``dropDuplicatesWithinWatermark`` instead to bound state.
    """
    return df.dropDuplicates(list(keys))


def with_made_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add columns that are made once per row.

    A filter on any other column is moved before the step that makes it, which then runs again at every use.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))
