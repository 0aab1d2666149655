"""Schema-independent DataFrame operators shared by the reports."""

from ledgerlens.operators.ids import assign_consecutive_ids
from ledgerlens.operators.quality import column_rule_violations, duplicate_keys, duplicate_rows, orphan_keys
from ledgerlens.operators.ranking import group_extremes, top_n, top_n_per_group
from ledgerlens.operators.relational import covers_all, exclude_entities
from ledgerlens.operators.shares import conditional_share, share_of_total
from ledgerlens.operators.temporal import first_crossing, period_growth, rolling_ratio, time_to_nth

__all__ = [
    "assign_consecutive_ids",
    "column_rule_violations",
    "conditional_share",
    "covers_all",
    "duplicate_keys",
    "duplicate_rows",
    "exclude_entities",
    "first_crossing",
    "group_extremes",
    "orphan_keys",
    "period_growth",
    "rolling_ratio",
    "share_of_total",
    "time_to_nth",
    "top_n",
    "top_n_per_group",
]
