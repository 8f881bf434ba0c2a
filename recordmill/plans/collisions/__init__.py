"""Road crash reports: cleaning, geocoding, quality analysis and publishing."""

from recordmill.plans.collisions.crashes import (
    collision_cause_type_crosstab,
    collision_deadliest_days,
    collision_vehicle_counts,
    collision_vehicles_publish,
    collisions_publish,
)
from recordmill.plans.collisions.geocoding import (
    collision_borough_crosstab,
    collision_geocode_quality,
    collision_unmatched_clusters,
)
from recordmill.plans.collisions.issues import (
    collision_casualty_summary,
    collision_issue_overlap,
    collision_issue_weekly_trend,
)

__all__ = [
    "collision_borough_crosstab",
    "collision_casualty_summary",
    "collision_cause_type_crosstab",
    "collision_deadliest_days",
    "collision_geocode_quality",
    "collision_issue_overlap",
    "collision_issue_weekly_trend",
    "collision_unmatched_clusters",
    "collision_vehicle_counts",
    "collision_vehicles_publish",
    "collisions_publish",
]
