"""Jobs for the smaller landed feeds: foot traffic, home listings, street traffic, music charts and economic series."""

from recordmill.plans.feeds.charts import city_charts_flatten
from recordmill.plans.feeds.economy import (
    card_complaints_monthly,
    month_grids_unpivot,
    price_series_compare,
)
from recordmill.plans.feeds.foot_traffic import (
    foot_traffic_convert,
    foot_traffic_top_places,
    foot_traffic_weekly,
)
from recordmill.plans.feeds.listings import listings_publish
from recordmill.plans.feeds.traffic import (
    traffic_counts_reproject,
    traffic_yearly_volume,
)

__all__ = [
    "card_complaints_monthly",
    "city_charts_flatten",
    "foot_traffic_convert",
    "foot_traffic_top_places",
    "foot_traffic_weekly",
    "listings_publish",
    "month_grids_unpivot",
    "price_series_compare",
    "traffic_counts_reproject",
    "traffic_yearly_volume",
]
