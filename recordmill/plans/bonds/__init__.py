"""Municipal bond trades: loading, activity, price history, similarity and pricing."""

from recordmill.plans.bonds.activity import (
    bond_active_universe,
    bond_activity_histogram,
    bond_activity_quantiles,
    bond_statistics_view,
    bond_trading_day_histogram,
)
from recordmill.plans.bonds.history import (
    bond_daily_history,
    bond_recent_trades,
    bond_security_details,
    bond_yield_curve,
)
from recordmill.plans.bonds.ingest import (
    bond_load_report,
    bond_trades_load_typed,
    bond_trades_merge_versions,
    bond_trades_split_by_year,
)
from recordmill.plans.bonds.pricing import (
    bond_baseline_pricing,
    bond_baseline_summary,
    bond_price_model,
)
from recordmill.plans.bonds.refresh import bond_market_refresh
from recordmill.plans.bonds.similarity import (
    bond_price_correlations,
    bond_similar_peers,
)

__all__ = [
    "bond_active_universe",
    "bond_activity_histogram",
    "bond_activity_quantiles",
    "bond_baseline_pricing",
    "bond_baseline_summary",
    "bond_daily_history",
    "bond_load_report",
    "bond_market_refresh",
    "bond_price_correlations",
    "bond_price_model",
    "bond_recent_trades",
    "bond_security_details",
    "bond_similar_peers",
    "bond_statistics_view",
    "bond_trades_load_typed",
    "bond_trades_merge_versions",
    "bond_trades_split_by_year",
    "bond_trading_day_histogram",
    "bond_yield_curve",
]
