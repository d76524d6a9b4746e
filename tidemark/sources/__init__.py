"""Readers and decoders for the platform's raw inputs."""

from tidemark.sources.tables import read_table, TABLE_SCHEMAS
from tidemark.sources.records import distinct_records, ARRIVAL_ORDER

__all__ = ["read_table", "TABLE_SCHEMAS", "distinct_records", "ARRIVAL_ORDER"]
