"""Parsers and filters for raw trade records. The parsers are SQL strings so that catalog views can reuse them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr

from recordmill.functions.expressions import sql_text
from recordmill.functions.parsing import layout_pattern, full_match_pattern
from recordmill.operators.frames import with_columns_once
from recordmill.operators.ranking import top_rows

INTERDEALER_TRADE_TYPE = "D"

_DATE_PATTERN = sql_text(
    full_match_pattern(r"(?!0000)[0-9]{4}([/-])[0-9]{2}\1[0-9]{2}")
)
_TIME_PATTERN = sql_text(layout_pattern("HH:mm:ss[.f]"))


def date_sql(name: str) -> str:
    """Return SQL that parses a yyyy/MM/dd (older deliveries) or yyyy-MM-dd date; invalid values become null."""
    return f"CASE WHEN {name} RLIKE {_DATE_PATTERN} THEN try_cast(replace({name}, '/', '-') AS date) END"


def time_sql(name: str) -> str:
    """Return SQL that normalizes a time to a sortable HH:mm:ss.ffffff string; invalid values become null."""
    with_decimal_point = f"concat(trim({name}), if(contains({name}, '.'), '', '.'))"
    return f"CASE WHEN {name} RLIKE {_TIME_PATTERN} THEN rpad({with_decimal_point}, 15, '0') END"


def parse_trade_date(name: str) -> Column:
    return expr(date_sql(name))


def parse_trade_time(name: str) -> Column:
    return expr(time_sql(name))


def is_dealer_trade() -> Column:
    return col("trade_type_indicator") == INTERDEALER_TRADE_TYPE


def filter_dated_trades(trades: DataFrame) -> DataFrame:
    """Parse `trade_date` and keep the trades with a non-null CUSIP and a valid date."""
    parsed_trades = with_columns_once(
        trades.filter(col("cusip").isNotNull()),
        trade_date=parse_trade_date("trade_date"),
    )
    return parsed_trades.filter(col("trade_date").isNotNull())


def filter_priced_dealer_trades(trades: DataFrame) -> DataFrame:
    """Keep interdealer trades with a CUSIP, a valid date and a price. These prices carry no customer markup."""
    return filter_dated_trades(
        trades.filter(is_dealer_trade() & col("dollar_price").isNotNull())
    )


def get_most_traded(counts: DataFrame, limit: int) -> list[str]:
    """Return the `limit` CUSIPs with the highest `count`, breaking ties by ascending CUSIP."""
    top_bonds = top_rows(
        counts.filter(col("cusip").isNotNull()), [desc("count"), "cusip"], limit
    )
    return [row.cusip for row in top_bonds.collect()]
