"""Relational building blocks composed by the plans.

Every operator takes and returns DataFrames, so plans stay declarative and
Catalyst sees one plan per job.
"""

from loanmart.operators.latest import latest_per_key, earliest_per_key, frequent_values
from loanmart.operators.merge import (
    high_water_mark,
    high_water_filter,
    replace_by_key,
    insert_new_keys,
    merge_upsert,
    reject_bad_keys,
)
from loanmart.operators.lookups import lookup_join, distinct_lookup

__all__ = [
    "latest_per_key",
    "earliest_per_key",
    "frequent_values",
    "high_water_mark",
    "high_water_filter",
    "replace_by_key",
    "insert_new_keys",
    "merge_upsert",
    "reject_bad_keys",
    "lookup_join",
    "distinct_lookup",
]
