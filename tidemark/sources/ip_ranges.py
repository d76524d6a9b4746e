"""The address-location file: pipe-separated ranges of IPv4 numbers with their place.

Zero-based fields 2 and 3 are the inclusive numeric bounds, 6 the province
and 7 the city.  Header lines start with '#'; short or non-numeric lines are
skipped.  Ranges are sorted and disjoint, with gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_INTEGER = r"^[0-9]+$"
_LAST_ADDRESS = (1 << 32) - 1


def parse_ranges(df: DataFrame, line: str = "line") -> DataFrame:
    """Lines to ``start_num, end_num, province, city``; bad and repeated lines, and bounds beyond IPv4, are dropped."""
    parts = F.split(F.col(line), r"\|", -1)
    start, end = (F.when(F.get(parts, i).rlike(_INTEGER), F.get(parts, i).try_cast("long")) for i in (2, 3))
    return df.where(
        F.col(line).isNotNull()
        & ~F.col(line).startswith("#")
        & (F.size(parts) >= 8)
        & start.between(0, _LAST_ADDRESS)
        & end.between(start, _LAST_ADDRESS)
    ).select(
        start.alias("start_num"),
        end.alias("end_num"),
        F.get(parts, 6).alias("province"),
        F.get(parts, 7).alias("city"),
    ).distinct()
