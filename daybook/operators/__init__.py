"""Reusable DataFrame operators behind the report and the analytics jobs."""

from daybook.operators.joins import chain_left_join, skew_aware_lookup
from daybook.operators.ranking import (
    competition_rank,
    first_k_per_group,
    label_extremes,
)
from daybook.operators.series import calendar, previous_present
from daybook.operators.versions import distinct_by, latest_version

__all__ = [
    "calendar",
    "chain_left_join",
    "competition_rank",
    "distinct_by",
    "first_k_per_group",
    "label_extremes",
    "latest_version",
    "previous_present",
    "skew_aware_lookup",
]
