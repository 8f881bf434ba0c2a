"""Crowdwork marketplace: task batches and their crawled availability."""

from recordmill.plans.crowdwork.batches import (
    task_raw_fields,
    task_requester_directory,
    task_reward_buckets,
    task_reward_median_approx,
    task_sample_per_requester,
    task_top_keywords,
)
from recordmill.plans.crowdwork.flows import (
    task_batch_timeline,
    task_busiest_batches,
    task_hourly_grid,
    task_intraday_flow,
    task_market_arrivals,
    task_market_daily_availability,
    task_panel_view,
    task_top_requesters,
)
from recordmill.plans.crowdwork.market import (
    task_market_backlog,
    task_requester_snapshots,
)
from recordmill.plans.crowdwork.task_types import task_type_classifier

__all__ = [
    "task_batch_timeline",
    "task_busiest_batches",
    "task_hourly_grid",
    "task_intraday_flow",
    "task_market_arrivals",
    "task_market_backlog",
    "task_market_daily_availability",
    "task_panel_view",
    "task_raw_fields",
    "task_requester_directory",
    "task_requester_snapshots",
    "task_reward_buckets",
    "task_reward_median_approx",
    "task_sample_per_requester",
    "task_top_keywords",
    "task_top_requesters",
    "task_type_classifier",
]
