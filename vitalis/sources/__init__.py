"""Readers: landed entity tables, raw CSV drops, other file formats, landing events."""

from vitalis.sources.tables import read_entity, read_table
from vitalis.sources.landing import landing_verdicts, file_arrivals, with_arrival, drop_entity
from vitalis.sources.formats import scan_format

__all__ = [
    "read_entity",
    "read_table",
    "landing_verdicts",
    "file_arrivals",
    "with_arrival",
    "drop_entity",
    "scan_format",
]
