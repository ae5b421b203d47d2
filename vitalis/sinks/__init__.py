"""Writers for the bronze, silver, gold and quarantine layers."""

from vitalis.sinks.writers import (
    write_partitioned,
    write_compacted,
    write_quarantine,
    compact_to_size,
    bronze_ingest,
    read_back,
)

__all__ = [
    "write_partitioned",
    "write_compacted",
    "compact_to_size",
    "bronze_ingest",
    "read_back",
]
