"""DataFrame-level building blocks shared by the pipeline stages and reports."""

from orderlake.operators.dedupe import dedupe_most_complete, keep_first_per_key
from orderlake.operators.quality import (
    duplicate_key_count,
    foreign_key_orphans,
    key_check_report,
    orphan_count,
    primary_key_violations,
    row_count_report,
)
from orderlake.operators.ranking import rank_within, top_per_group

__all__ = [
    "dedupe_most_complete",
    "duplicate_key_count",
    "foreign_key_orphans",
    "keep_first_per_key",
    "key_check_report",
    "orphan_count",
    "primary_key_violations",
    "rank_within",
    "row_count_report",
    "top_per_group",
]
