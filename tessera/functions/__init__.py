"""Column-expression helpers. Each returns a ``Column`` built from Spark built-ins only,
so it runs inside whole-stage code generation and never leaves the JVM."""

from tessera.functions.text import tag_value, tag_arrays, tag_lookup, collapse_ws
from tessera.functions.parse import (
    strict_date,
    strict_timestamp,
    strict_int,
    strict_decimal,
    is_flat,
    json_object,
)
from tessera.functions.math import bucket, percent, ratio

__all__ = [
    "tag_value", "tag_arrays", "tag_lookup", "collapse_ws",
    "strict_date", "strict_timestamp", "strict_int", "strict_decimal", "is_flat", "json_object",
    "bucket", "percent", "ratio",
]
