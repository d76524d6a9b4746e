"""Address expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_IPV4 = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$"


def ipv4_to_number(col: Column) -> Column:
    """Dotted IPv4 text to a number a*2^24 + b*2^16 + c*2^8 + d; NULL unless four parts 0 to 255."""
    parts = [F.regexp_extract(col, _IPV4, i).cast("long") for i in range(1, 5)]
    ok = col.rlike(_IPV4)
    for p in parts:
        ok = ok & (p <= 255)
    value = parts[0] * (1 << 24) + parts[1] * (1 << 16) + parts[2] * (1 << 8) + parts[3]
    return F.when(ok, value)
