"""Checks across data sets: landed files, keys, freshness and the catalog."""

from recordmill.plans.audits.landing import (
    landed_bad_line_audit,
    landed_header_drift,
    landed_name_collisions,
)
from recordmill.plans.audits.tables import (
    dataset_freshness,
    declared_keys_check,
    table_catalog,
)

__all__ = [
    "dataset_freshness",
    "declared_keys_check",
    "landed_bad_line_audit",
    "landed_header_drift",
    "landed_name_collisions",
    "table_catalog",
]
