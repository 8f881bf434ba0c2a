"""DuckDB SQL queries that compute the expected results of the bond jobs."""

from recordmill.plans.sql_fragments import date, format_each, select_finite, time

_DATE = date("@", "%Y/%m/%d", "%Y-%m-%d")
_TIME = f"strftime(DATE '2000-01-01' + {time('@', '%H:%M:%S', '%H:%M:%S.%f')}, '%H:%M:%S.%f')"
_DATE_COLUMNS = "dated_date maturity_date assumed_settlement_date trade_date settlement_date rtrs_publish_date".split()
_TRADE_YEAR = (
    r"try_cast(regexp_extract(trade_date, '^ *(199\d|20\d\d|2100)', 1) AS INT)"
)
_RAW_TRADES = f"(SELECT {select_finite('coupon', 'par_traded', 'dollar_price', 'yield_pct')} FROM bond_trades)"

BOND_TRADES_SPLIT_BY_YEAR = f"""
    SELECT source_file, {_TRADE_YEAR} AS trade_year, count(*) AS num_rows,
        min(line_no) AS first_line, max(line_no) AS last_line
    FROM bond_trades GROUP BY ALL
"""

BOND_TRADES_MERGE_VERSIONS = f"""
    SELECT * FROM (
        SELECT {_TRADE_YEAR} AS trade_year, {format_each("coalesce(@, '') AS @", ["rtrs_control_number", "version_number"])},
            cusip, trade_date, par_traded, dollar_price, yield_pct, source_file, line_no
        FROM {_RAW_TRADES}
    ) WHERE trade_year IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trade_year, rtrs_control_number, version_number ORDER BY source_file, line_no) = 1
"""

BOND_TRADES_LOAD_TYPED = f"""
    SELECT * REPLACE ({format_each(f"{_DATE} AS @", _DATE_COLUMNS)}, {format_each(f"{_TIME} AS @", ["time_of_trade", "rtrs_publish_time"])})
    FROM {_RAW_TRADES}
"""

_DATED_TRADES = f"(SELECT * FROM ({BOND_TRADES_LOAD_TYPED}) WHERE cusip IS NOT NULL AND trade_date IS NOT NULL)"
_PRICED_DEALER_TRADES = f"(SELECT * FROM {_DATED_TRADES} WHERE trade_type_indicator = 'D' AND dollar_price IS NOT NULL)"

BOND_LOAD_REPORT = f"""
    SELECT if(grouping(prefix) = 1, 'total', prefix) AS year_label, count(*) AS num_rows,
        count(DISTINCT cusip) AS num_cusips, min(day) AS min_date, max(day) AS max_date,
        count(*) - count(yield_pct) AS null_yields, count(*) - count(dollar_price) AS null_prices,
        count(*) - count(cusip) AS null_cusips
    FROM (SELECT *, trade_date[:4] AS prefix, {format_each(_DATE, ["trade_date"])} AS day FROM {_RAW_TRADES})
    GROUP BY ROLLUP (prefix) HAVING year_label != ''
"""

BOND_STATISTICS_VIEW = f"""
    SELECT cusip, {format_each("min(@) AS @", ["security_description", "maturity_date", "dated_date", "coupon"])},
        count(*) AS num_trades, {format_each("count(*) FILTER (trade_type_indicator = upper('@')) AS @_trades", "dps")},
        count(DISTINCT trade_date) AS num_dates_traded, min(trade_date) AS first_trade, max(trade_date) AS last_trade,
        (last_trade - first_trade + 1)::INT AS days_available,
        num_dates_traded / days_available AS fraction_days_traded,
        avg(dollar_price) AS avg_price, stddev_samp(dollar_price) AS stddev_price,
        avg(yield_pct) AS avg_yield, stddev_samp(yield_pct) AS stddev_yield,
        avg((dollar_price IS NULL)::INT) AS null_price_share, avg((yield_pct IS NULL)::INT) AS null_yield_share
    FROM {_DATED_TRADES} GROUP BY cusip
"""

BOND_ACTIVE_UNIVERSE = f"""
    SELECT cusip, num_trades, d_trades, num_dates_traded, fraction_days_traded,
        row_number() OVER (ORDER BY num_trades DESC, cusip) AS activity_rank
    FROM ({BOND_STATISTICS_VIEW}) WHERE d_trades > 100 AND num_dates_traded > 10 AND fraction_days_traded > 0.1
"""

_MEASURES = [
    "num_trades",
    "d_trades",
    "num_dates_traded",
    "days_available",
    "fraction_days_traded",
]

BOND_ACTIVITY_QUANTILES = f"""
    SELECT measure, count(*) AS num_bonds, avg(value) AS mean_value, stddev_samp(value) AS stddev_value,
        min(value) AS min_value, max(value) AS max_value,
        {format_each("quantile_cont(value, 0.@) AS q@", "25 50 75 80 90 95 98 99 999".split())}
    FROM (SELECT unnest({_MEASURES}) AS measure, unnest([{format_each("@::DOUBLE", _MEASURES)}]) AS value
        FROM ({BOND_STATISTICS_VIEW}))
    GROUP BY measure
"""

_HISTOGRAM = f"""
    WITH bonds AS (SELECT @ AS size FROM {_DATED_TRADES} GROUP BY cusip),
    extent AS (SELECT min(size) AS low, max(size) - low AS width FROM bonds HAVING low IS NOT NULL)
    SELECT bin_no::INT AS bin_no, low + bin_no * width / 100 AS lower_edge, count(size) AS num_bonds,
        sum(count(size)) OVER (ORDER BY bin_no) / sum(count(size)) OVER () AS cumulative_share
    FROM extent CROSS JOIN range(100) bins(bin_no)
    LEFT JOIN bonds ON bin_no = least(100 * (size - low) // greatest(width, 1), 99)
    GROUP BY bin_no, low, width
"""

BOND_ACTIVITY_HISTOGRAM = format_each(_HISTOGRAM, ["count(*)"])

BOND_TRADING_DAY_HISTOGRAM = format_each(_HISTOGRAM, ["count(DISTINCT trade_date)"])

BOND_DAILY_HISTORY = f"""
    SELECT cusip, trade_date, avg(dollar_price) AS avg_price, stddev_samp(dollar_price) AS stddev_price,
        avg(yield_pct) AS avg_yield, stddev_samp(yield_pct) AS stddev_yield, count(*) AS num_trades
    FROM {_DATED_TRADES} WHERE trade_type_indicator = 'D' GROUP BY ALL
"""

_ERROR_COLUMNS = [
    f"{measure}_mae_{predictor}"
    for measure in ("price", "yield")
    for predictor in ("first", "best", "last")
]
_ABSOLUTE_ERRORS = """
    abs(@ - first_value(@) OVER in_day) AS @_mae_first,
    abs(@ - avg(@) OVER (PARTITION BY cusip, trade_date)) AS @_mae_best,
    if(row_number() OVER in_day = 1, abs(@ - lag(@) OVER in_bond), NULL) AS @_mae_last
"""

BOND_BASELINE_PRICING = f"""
    WITH priced AS (SELECT *, dollar_price AS price, yield_pct AS yield FROM {_PRICED_DEALER_TRADES}),
    universe AS (
        SELECT cusip FROM priced GROUP BY cusip HAVING count(*) > 1000 AND count(DISTINCT trade_date) > 100
        ORDER BY count(*) DESC, cusip LIMIT 500
    ),
    differences AS (
        SELECT cusip, trade_date, {format_each(_ABSOLUTE_ERRORS, ["price", "yield"])} FROM priced JOIN universe USING (cusip)
        WINDOW in_day AS (PARTITION BY cusip, trade_date ORDER BY time_of_trade NULLS FIRST, source_file, line_no),
            in_bond AS (PARTITION BY cusip ORDER BY trade_date, time_of_trade NULLS FIRST, source_file, line_no)
    )
    SELECT cusip, trade_date, count(*) AS num_trades, {format_each("avg(@) AS @", _ERROR_COLUMNS)}
    FROM differences GROUP BY ALL HAVING num_trades >= 20
"""

BOND_BASELINE_SUMMARY = f"""
    SELECT cusip, count(*) AS num_days, avg(num_trades) AS avg_daily_trades, {format_each("avg(@) AS @", _ERROR_COLUMNS)}
    FROM ({BOND_BASELINE_PRICING}) GROUP BY ROLLUP (cusip)
"""

_SERIES_CTES = f"""
    series AS (
        SELECT cusip, trade_date, round(avg(dollar_price), 11) AS price, count(*) AS trades FROM {_PRICED_DEALER_TRADES} GROUP BY ALL
    ),
    busiest AS (
        SELECT cusip, count(*) AS days, row_number() OVER (ORDER BY sum(trades) DESC, cusip) AS place
        FROM series GROUP BY cusip
    )
"""
_CORRELATION = "if(min(a.price) < max(a.price) AND min(b.price) < max(b.price), corr(a.price, b.price), NULL)"

BOND_PRICE_CORRELATIONS = f"""
    WITH {_SERIES_CTES}, listed AS (SELECT * FROM series JOIN busiest USING (cusip) WHERE place <= 500)
    SELECT a.cusip AS cusip_a, b.cusip AS cusip_b, count(*) AS common_days, {_CORRELATION} AS correlation
    FROM listed a JOIN listed b ON a.trade_date = b.trade_date AND a.cusip < b.cusip
    GROUP BY ALL HAVING common_days >= 50
"""

BOND_SIMILAR_PEERS = f"""
    WITH {_SERIES_CTES},
    candidates AS (
        SELECT a.cusip, b.cusip AS peer_cusip, {_CORRELATION} AS similarity, count(*) AS common_days
        FROM series a JOIN busiest USING (cusip) JOIN series b ON a.trade_date = b.trade_date AND a.cusip != b.cusip
        WHERE place <= 10 GROUP BY a.cusip, b.cusip, days
        HAVING common_days >= greatest(days // 4, 100) AND similarity IS NOT NULL
    ),
    peers AS (
        SELECT cusip, row_number() OVER by_similarity::INT AS peer_rank, peer_cusip, similarity, common_days
        FROM candidates WINDOW by_similarity AS (PARTITION BY cusip ORDER BY round(similarity, 12) DESC, peer_cusip)
        UNION ALL SELECT cusip, 0, cusip, 1, days FROM busiest WHERE place <= 10
    ),
    details AS (
        SELECT cusip AS peer_cusip, {format_each("min(@) AS @", ["security_description", "coupon", "maturity_date"])}
        FROM ({BOND_TRADES_LOAD_TYPED}) GROUP BY cusip
    )
    SELECT * FROM peers JOIN details USING (peer_cusip) WHERE peer_rank <= 10
"""

BOND_YIELD_CURVE = f"""
    SELECT trade_date, (year(maturity_date) - year(trade_date))::INT AS years_to_maturity,
        avg(yield_pct) AS avg_yield, count(*) AS num_trades
    FROM ({BOND_TRADES_LOAD_TYPED}) WHERE yield_pct IS NOT NULL AND years_to_maturity BETWEEN 0 AND 30 GROUP BY ALL
"""

_MOST_TRADED_CUSIPS = "(SELECT cusip FROM bond_trades WHERE cusip NOTNULL GROUP BY cusip ORDER BY count(*) DESC, cusip LIMIT 10)"

BOND_SECURITY_DETAILS = f"""
    SELECT DISTINCT cusip, security_description, coupon, dated_date, maturity_date
    FROM ({BOND_TRADES_LOAD_TYPED}) WHERE cusip IS NOT NULL
"""

BOND_RECENT_TRADES = f"""
    SELECT cusip, row_number() OVER newest::INT AS recency,
        trade_date, yield_pct, dollar_price, par_traded, source_file, line_no
    FROM {_DATED_TRADES} WHERE trade_date >= DATE '2020-01-01' AND cusip IN {_MOST_TRADED_CUSIPS}
    WINDOW newest AS (PARTITION BY cusip ORDER BY trade_date DESC, source_file DESC, line_no DESC)
    QUALIFY recency <= 100
"""

BOND_MARKET_REFRESH = f"""
    WITH loaded AS (
        SELECT unnest([trade_year, NULL]) AS trade_year, nullif(typed.cusip, '') AS cusip, typed.trade_date,
            trade_type_indicator, typed.dollar_price, typed.yield_pct
        FROM ({BOND_TRADES_MERGE_VERSIONS}) JOIN ({BOND_TRADES_LOAD_TYPED}) typed USING (source_file, line_no)
    ),
    bonds AS (
        SELECT trade_year AS bond_year, min(trade_date) AS first_trade, max(trade_date) AS last_trade,
            count(*) FILTER (trade_type_indicator = 'D') > 100 AND count(DISTINCT trade_date) > 10
                AND count(DISTINCT trade_date) / (last_trade - first_trade + 1) > 0.1 AS active
        FROM loaded WHERE cusip IS NOT NULL AND trade_date IS NOT NULL GROUP BY trade_year, cusip
    )
    SELECT trade_year, num_trades, null_prices, null_yields, count(active) AS num_bonds,
        count(*) FILTER (active) AS active_bonds, min(first_trade) AS earliest_trade, max(last_trade) AS latest_trade
    FROM (
        SELECT trade_year, count(*) AS num_trades, count(*) - count(dollar_price) AS null_prices,
            count(*) - count(yield_pct) AS null_yields
        FROM loaded GROUP BY trade_year
    ) LEFT JOIN bonds ON trade_year IS NOT DISTINCT FROM bond_year GROUP BY ALL
"""
