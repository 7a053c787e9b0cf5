"""Relational building blocks that Spark has no single built-in for.

Each is a composition of DataFrame operators (windows, aggregates, joins), so Catalyst
still prunes columns, pushes filters and picks the join strategy.
"""

from tessera.operators.dedup import keep_first, keep_one
from tessera.operators.asof import asof_join
from tessera.operators.components import connected_components
from tessera.operators.rangejoin import range_join
from tessera.operators.timekeys import epoch_micros, time_bucket
from tessera.operators.windows import trailing_mean
from tessera.operators.relational import fill_from_group, divide, not_in, key_violations, union_aligned
from tessera.operators.medians import group_median
from tessera.operators.profile import column_profile
from tessera.operators.reshape import computed_once, flag_group_max, pivot_tags, segment

__all__ = [
    "keep_first", "keep_one", "asof_join", "range_join", "connected_components", "epoch_micros", "trailing_mean", "time_bucket",
    "fill_from_group", "divide", "not_in", "key_violations", "union_aligned", "column_profile", "group_median",
    "pivot_tags", "segment", "flag_group_max", "computed_once",
]
