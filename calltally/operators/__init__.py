"""Reusable, domain-agnostic DataFrame transformations."""

from calltally.operators.as_of import as_of_join
from calltally.operators.components import connected_components
from calltally.operators.hot_keys import HotKeys
from calltally.operators.joins import null_safe_join, salted_join, with_group_totals
from calltally.operators.percentiles import exact_percentiles
from calltally.operators.periods import fill_periods
from calltally.operators.ranking import latest_per_key, rank_in_groups, top_n_per_group
from calltally.operators.rows import extract_pattern, filter_in_list
from calltally.operators.running import (
    running_in_groups,
    running_per_key,
    with_previous,
)
from calltally.operators.sorting import sort_numbered, sort_rows, top_k

__all__ = [
    "HotKeys",
    "as_of_join",
    "connected_components",
    "exact_percentiles",
    "extract_pattern",
    "fill_periods",
    "filter_in_list",
    "latest_per_key",
    "null_safe_join",
    "rank_in_groups",
    "running_in_groups",
    "running_per_key",
    "salted_join",
    "sort_numbered",
    "sort_rows",
    "top_k",
    "top_n_per_group",
    "with_group_totals",
    "with_previous",
]
