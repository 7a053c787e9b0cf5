"""Readers and writers: the only part of the library that touches storage."""

from tessera.sources.text import read_lines, read_records, read_tree, read_months, month_range
from tessera.sources.files import (
    read_csv,
    read_parquet,
    write_partitioned,
    replace_partitions,
    empty_partitions,
    write_csv,
)
from tessera.sources.tables import materialize, register, write_jdbc, read_jdbc

__all__ = [
    "read_lines", "read_records", "read_tree", "read_months", "month_range",
    "read_csv", "read_parquet", "write_partitioned", "replace_partitions", "empty_partitions", "write_csv",
    "materialize", "register", "write_jdbc", "read_jdbc",
]
