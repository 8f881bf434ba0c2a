"""Restaurant inspection jobs: deletion rules, normalized tables and rankings."""

from recordmill.plans.inspections.rules import (
    inspection_assertions,
    inspection_rule_report,
)
from recordmill.plans.inspections.tables import (
    cuisine_average_scores,
    inspection_top_violations,
    inspections_publish,
    restaurant_latest_inspection,
)

__all__ = [
    "cuisine_average_scores",
    "inspection_assertions",
    "inspection_rule_report",
    "inspection_top_violations",
    "inspections_publish",
    "restaurant_latest_inspection",
]
