"""DataFrame -> DataFrame building blocks."""

from innflow.operators.audit import approx_duplicate_share, audit_database, audit_table, audit_tables
from innflow.operators.loads import insert_if_absent
from innflow.operators.offers import cast_failures, flatten_offers, normalize_types, typed_offers
from innflow.operators.quality import (
    Cleaning,
    check_not_empty,
    clean_within_groups,
    deduplicate,
    drop_columns,
    drop_null_rows,
    duplicate_stats,
    null_profile,
    null_row_stats,
    null_status,
    plan_cleaning,
    row_multiplicity,
)
from innflow.operators.ranking import with_positions
from innflow.operators.reports import (
    hotel_revenue,
    monthly_demand,
    revenue_ranking,
    rooms_overview,
)

__all__ = [
    "Cleaning",
    "approx_duplicate_share",
    "audit_database",
    "audit_table",
    "audit_tables",
    "cast_failures",
    "check_not_empty",
    "clean_within_groups",
    "deduplicate",
    "drop_columns",
    "drop_null_rows",
    "duplicate_stats",
    "flatten_offers",
    "hotel_revenue",
    "insert_if_absent",
    "monthly_demand",
    "normalize_types",
    "null_profile",
    "null_row_stats",
    "null_status",
    "plan_cleaning",
    "revenue_ranking",
    "rooms_overview",
    "row_multiplicity",
    "typed_offers",
    "with_positions",
]
