"""Definitions and schemas of the raw source tables that the jobs read."""

from __future__ import annotations

from recordmill.sources.deliveries import (
    JsonTable,
    LandingTable,
    RawTable,
    LineageTable,
)
from recordmill.sources.map_layers import MapLayers


def _parse_columns(spec: str) -> dict[str, str]:
    """Parse whitespace-separated `name` or `name:type` tokens into column types. The default type is string."""
    return {
        name: dtype or "string"
        for name, _, dtype in (token.partition(":") for token in spec.split())
    }


BOND_TRADES = LineageTable(
    "bond_trades",
    _parse_columns("""
        rtrs_control_number trade_type_indicator cusip security_description dated_date coupon:double maturity_date
        when_issued_indicator assumed_settlement_date trade_date time_of_trade settlement_date par_traded:double
        dollar_price:double yield_pct:double brokers_broker_indicator weighted_price_indicator
        offer_price_takedown_indicator rtrs_publish_date rtrs_publish_time version_number uv_dollar_price_indicator
        ats_indicator ntbc_indicator source_file line_no:bigint
    """),
    aliases={"yield_pct": "YIELD"},
    jagged=True,
)

COLLISIONS = RawTable(
    "collisions",
    _parse_columns("""
        collision_id crash_date crash_time borough zip_code latitude longitude location_text
        on_street_name cross_street_name off_street_name
        number_of_persons_injured number_of_persons_killed number_of_pedestrians_injured number_of_pedestrians_killed
        number_of_cyclist_injured number_of_cyclist_killed number_of_motorist_injured number_of_motorist_killed
        contributing_factor_vehicle_1 contributing_factor_vehicle_2 contributing_factor_vehicle_3
        contributing_factor_vehicle_4 contributing_factor_vehicle_5
        vehicle_type_code_1 vehicle_type_code_2 vehicle_type_code_3 vehicle_type_code_4 vehicle_type_code_5
    """),
    aliases={"location_text": "LOCATION"},
)

COMPLAINTS = RawTable(
    "complaints",
    _parse_columns("""
        cmplnt_num cmplnt_fr_dt cmplnt_fr_tm cmplnt_to_dt cmplnt_to_tm addr_pct_cd rpt_dt ky_cd ofns_desc pd_cd pd_desc
        crm_atpt_cptd_cd law_cat_cd boro_nm loc_of_occur_desc prem_typ_desc juris_desc jurisdiction_code parks_nm
        hadevelopt housing_psa x_coord_cd y_coord_cd susp_age_group susp_race susp_sex transit_district latitude
        longitude lat_lon patrol_boro station_name vic_age_group vic_race vic_sex
    """),
)

INSPECTIONS = RawTable(
    "inspections",
    _parse_columns("""
        camis dba boro building street zipcode phone cuisine_description inspection_date action_taken violation_code
        violation_description critical_flag score grade grade_date record_date inspection_type latitude longitude
        community_board council_district census_tract nta
    """),
    aliases={"action_taken": "ACTION"},
)

MAP_SHAPES = MapLayers(
    "map_shapes",
    _parse_columns(
        "shape_id:bigint layer geo_code shape_name boro_name statefp countyfp wkt"
    ),
)

GAME_PLAYS = RawTable(
    "game_plays",
    _parse_columns("""
        game_id action_number:int league_id season game_date matchup wl period_no:int clock score_home score_away
    """),
    aliases={"period_no": "period"},
)

BIKE_TRIPS = LineageTable(
    "bike_trips",
    _parse_columns("""
        source_file start_station_id start_station_name end_station_id end_station_name
        tripduration starttime stoptime start_station_latitude start_station_longitude end_station_latitude
        end_station_longitude bikeid usertype birth_year gender
        ride_id rideable_type started_at ended_at start_lat start_lng end_lat end_lng member_casual
    """),
    jagged=True,
)

_WEATHER_READINGS = _parse_columns("""
    dry_bulb_temperature dew_point_temperature wet_bulb_temperature relative_humidity precipitation sea_level_pressure
    station_pressure altimeter_setting wind_speed wind_gust_speed wind_direction visibility sky_conditions
    present_weather_type
""")

WEATHER_REPORTS = LineageTable(
    "weather_reports",
    _parse_columns("station obs_date report_type")
    | _WEATHER_READINGS
    | _parse_columns("source_file line_no:bigint"),
    aliases={"obs_date": "DATE"}
    | {name: f"hourly_{name}" for name in _WEATHER_READINGS},
    jagged=True,
)


def _fare_column_type(name: str) -> str:
    if name.endswith(("_id", "_wac", "_geo_type", "_distance_group")):
        return "bigint"
    return (
        "double" if name.endswith(("_change", "_miles", "_miles_flown")) else "string"
    )


FARE_MARKETS = LineageTable(
    "fare_markets",
    _parse_columns("""
        mkt_id:bigint itin_id:bigint mkt_coupons:int survey_year:int survey_quarter:int origin origin_state
        origin_state_name dest dest_state dest_state_name airport_group tk_carrier op_carrier bulk_fare:double
        passengers:double mkt_fare:double mkt_distance:double source_file
    """),
    aliases={"survey_year": "Year", "survey_quarter": "Quarter"},
    type_of_extra=_fare_column_type,
)

TASK_BATCHES = JsonTable(
    "task_batches",
    _parse_columns("""
        group_id requester_id requester_name title task_description keywords:array<string> reward_cents:bigint
        time_alloted_seconds:bigint first_seen:timestamp_ntz last_seen:timestamp_ntz expiration_date:timestamp_ntz
        is_active:boolean content_html raw_json
    """),
)

TASK_OBSERVATIONS = RawTable(
    "task_observations",
    _parse_columns(
        "group_id observation_time:timestamp_ntz hits_available:bigint rewards_available:bigint"
    ),
)

LANDED_FILES = LandingTable(
    "landed_files",
    _parse_columns("file_path feed landed_at:timestamp_ntz file_text"),
)
