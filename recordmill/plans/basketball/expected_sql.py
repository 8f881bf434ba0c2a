"""Expected results of the basketball jobs in DuckDB SQL. Windows are evaluated pointwise from the running margin."""

from recordmill.plans.sql_fragments import date, format_each, parse_integer

_SIDES = ["home", "away"]
_REPORTED_SCORE = "if(stated_home = 0 AND stated_away = 0, NULL, stated_@)"

GAME_CTES = rf"""
    plays AS (
        SELECT DISTINCT game_id, action_number, {format_each(parse_integer("score_@", "INT") + " AS stated_@", _SIDES)},
            regexp_extract(clock, '^ *PT(\d+)M(\d+(?:\.\d+)?)S *$', ['m', 's']) AS time_left,
            CASE WHEN period_no > 4 THEN 2880 + 300 * (period_no - 4) WHEN period_no >= 1 THEN 720 * period_no END
                - 60 * try_cast(time_left['m'] AS INT) - try_cast(time_left['s'] AS DECIMAL(18, 6)) AS elapsed
        FROM game_plays
    ),
    scores AS (
        SELECT game_id, action_number, elapsed, max(elapsed) OVER (PARTITION BY game_id) AS length,
            {format_each(f"coalesce(last_value({_REPORTED_SCORE} IGNORE NULLS) OVER recorded, 0) AS @", _SIDES)}
        FROM plays WINDOW recorded AS (PARTITION BY game_id ORDER BY action_number)
    ),
    events AS (
        SELECT *, {format_each("greatest(@ - lag(@, 1, 0) OVER recorded, 0) AS @_points", _SIDES)}
        FROM scores WINDOW recorded AS (PARTITION BY game_id ORDER BY action_number)
        QUALIFY elapsed IS NOT NULL AND greatest(home_points, away_points) > 0
    ),
    margins AS (
        SELECT DISTINCT game_id, elapsed,
            sum(home_points - away_points) OVER (PARTITION BY game_id ORDER BY elapsed) AS margin
        FROM events
    ),
    scored_games AS (SELECT DISTINCT game_id, length FROM events),
    games AS (
        SELECT game_id, league_id, season, {date("game_date")} AS day, string_split(matchup, ' ') AS words,
            if(regexp_full_match(matchup, '[A-Z]+ (vs\.|@) [A-Z]+') AND words[1] != words[3], words, NULL) AS teams,
            teams[if(words[2] = 'vs.', 1, 3)] AS home_team, teams[if(words[2] = 'vs.', 3, 1)] AS away_team,
            teams[CASE wl WHEN 'W' THEN 1 WHEN 'L' THEN 3 END] AS winner,
            teams[CASE wl WHEN 'W' THEN 3 WHEN 'L' THEN 1 END] AS loser,
            CASE game_id[6:8] WHEN '001' THEN 'R1' WHEN '002' THEN 'ConfSemis' WHEN '003' THEN 'ConfFinals'
                WHEN '004' THEN 'Finals' ELSE game_id[6:8] END AS round_name
        FROM game_plays QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY action_number) = 1
    )
"""


def _net_margin_sql(windows_table: str) -> str:
    """Build a subquery that adds `net`, the margin change from start to end, to each (game_id, opens, closes) window."""
    return f"""(
        SELECT w.*, coalesce(late.margin, 0) - coalesce(early.margin, 0) AS net FROM {windows_table} w
        ASOF LEFT JOIN margins early ON w.game_id = early.game_id AND w.opens >= early.elapsed
        ASOF LEFT JOIN margins late ON w.game_id = late.game_id AND w.closes >= late.elapsed
    )"""


GAME_LEAD_TIME = f"""
    WITH {GAME_CTES},
    spans AS (
        SELECT *, lead(elapsed) OVER (PARTITION BY game_id ORDER BY elapsed, action_number) - elapsed AS span
        FROM scores WHERE elapsed IS NOT NULL
    )
    SELECT game_id, max(elapsed)::DOUBLE AS length_seconds,
        coalesce(sum(span) FILTER (home > away), 0)::DOUBLE AS home_lead_seconds,
        coalesce(sum(span) FILTER (home < away), 0)::DOUBLE AS away_lead_seconds,
        coalesce(sum(span) FILTER (home = away), 0)::DOUBLE AS tie_seconds,
        {format_each("max(@) FILTER (span IS NULL) AS @_points", _SIDES)}, length_seconds > 2880 AS overtime
    FROM spans GROUP BY game_id
"""

FINALS_GAME_TABLE = f"""
    WITH {GAME_CTES},
    decided AS (
        SELECT *, first(winner) OVER backwards AS champion, first(loser) OVER backwards AS opponent
        FROM games WHERE day IS NOT NULL AND winner IS NOT NULL
        WINDOW backwards AS (PARTITION BY league_id, season ORDER BY day DESC, game_id DESC)
    )
    SELECT game_id, league_id, season,
        row_number() OVER (PARTITION BY league_id, season ORDER BY game_id)::INT AS game_no,
        champion, opponent, home_team = champion AS champion_home, winner = champion AS champion_won,
        if(champion_home, home_points, away_points) AS champion_points,
        if(champion_home, away_points, home_points) AS opponent_points, overtime, length_seconds,
        if(champion_home, home_lead_seconds, away_lead_seconds) AS led_seconds,
        if(champion_home, away_lead_seconds, home_lead_seconds) AS trailed_seconds, tie_seconds AS tied_seconds
    FROM decided JOIN ({GAME_LEAD_TIME}) USING (game_id)
    WHERE list_sort([winner, loser]) = list_sort([champion, opponent])
"""

FINALS_SERIES_LEAD_SHARE = f"""
    SELECT league_id, season, {parse_integer("season[:4]", "INT")} + 1 AS finals_year,
        champion || ' d. ' || opponent AS matchup,
        count_if(champion_won) || '-' || count_if(NOT champion_won) AS series_score, count(*) AS num_games,
        {format_each("100 * sum(@_seconds) / nullif(sum(length_seconds), 0) AS @_pct", ["led", "tied", "trailed"])}
    FROM ({FINALS_GAME_TABLE}) GROUP BY ALL
"""

GAME_SCORING_EVENTS = f"""
    WITH {GAME_CTES}
    SELECT game_id, action_number, round_name, home_team, away_team, elapsed::DOUBLE AS elapsed_seconds,
        home_points, away_points, length::DOUBLE AS game_length
    FROM events JOIN games USING (game_id)
"""

ROLLING_WINDOW_GAME_SHARES = f"""
    WITH {GAME_CTES},
    cuts AS (
        SELECT DISTINCT game_id, window_min, length - 60 * window_min AS axis,
            unnest([0, axis, elapsed, elapsed - 60 * window_min]) AS opens
        FROM events, unnest([1, 2, 3, 4, 6, 8, 12]) lengths(window_min) WHERE axis > 0
    ),
    pieces AS (
        SELECT *, opens + 60 * window_min AS closes,
            lead(opens) OVER (PARTITION BY game_id, window_min ORDER BY opens) - opens AS width
        FROM cuts WHERE opens BETWEEN 0 AND axis
    )
    SELECT game_id, window_min, round(axis, 2)::DOUBLE AS axis_seconds,
        round(coalesce(sum(width) FILTER (net > 0), 0), 2)::DOUBLE AS home_seconds,
        round(coalesce(sum(width) FILTER (net = 0), 0), 2)::DOUBLE AS tie_seconds,
        round(coalesce(sum(width) FILTER (net < 0), 0), 2)::DOUBLE AS away_seconds,
        100 * home_seconds / axis_seconds AS home_pct
    FROM {_net_margin_sql("pieces")} GROUP BY game_id, window_min, axis
"""

ROLLING_WINDOW_ROUND_SWEEP = f"""
    WITH {GAME_CTES},
    sides AS (
        SELECT *, unnest([home_team, away_team]) AS team, unnest([home_seconds, away_seconds]) AS win_seconds,
            unnest([away_seconds, home_seconds]) AS loss_seconds
        FROM ({ROLLING_WINDOW_GAME_SHARES}) JOIN games USING (game_id) WHERE home_team IS NOT NULL
    )
    SELECT league_id, season, team, coalesce(sides.round_name, 'All rounds') AS round_name, window_min,
        count(*) AS num_games, {format_each("100 * sum(@_seconds) / sum(axis_seconds) AS @_pct", ["win", "tie", "loss"])}
    FROM sides GROUP BY league_id, season, team, window_min, ROLLUP (sides.round_name)
"""

ROLLING_WINDOW_GRID_CHECK = f"""
    WITH {GAME_CTES},
    starts AS (
        SELECT game_id, opens, opens + 120 AS closes
        FROM (SELECT game_id, unnest(generate_series(0, floor(length - 120)::BIGINT)) AS opens FROM scored_games)
    )
    SELECT step_seconds, count(opens) AS num_positions, count(*) FILTER (net > 0) AS home_positions,
        100 * home_positions / nullif(num_positions, 0) AS grid_pct,
        (SELECT 100 * sum(home_seconds) / sum(axis_seconds) FROM ({ROLLING_WINDOW_GAME_SHARES}) WHERE window_min = 2)
            AS exact_pct
    FROM unnest([30, 10, 5, 1]) steps(step_seconds) LEFT JOIN {_net_margin_sql("starts")} ON opens % step_seconds = 0
    GROUP BY step_seconds
"""

CENTERED_WINDOW_PROFILE = f"""
    WITH {GAME_CTES},
    centers AS (SELECT center::INT AS center_seconds FROM generate_series(60, 2820, 10) grid(center)),
    covered AS (
        SELECT game_id, round_name, center_seconds - 60 AS opens, center_seconds + 60 AS closes
        FROM scored_games JOIN games USING (game_id) JOIN centers ON center_seconds + 60 <= length
    )
    SELECT scope, center_seconds, count(net) AS num_games, coalesce(avg(net), 0) AS avg_net
    FROM unnest(['all', 'finals']) scopes(scope) CROSS JOIN centers
    LEFT JOIN {_net_margin_sql("covered")} ON opens + 60 = center_seconds AND (scope = 'all' OR round_name = 'Finals')
    GROUP BY ALL
"""

GAME_MARGIN_BY_MINUTE = f"""
    WITH {GAME_CTES},
    minutes AS (
        SELECT game_id, unnest(generate_series(1, floor(max(elapsed) / 60)::BIGINT)) AS minute
        FROM scores GROUP BY game_id
    )
    SELECT minutes.*, coalesce(arg_max(home::BIGINT - away, (elapsed, action_number)), 0) AS home_margin
    FROM minutes LEFT JOIN scores ON minutes.game_id = scores.game_id AND elapsed <= 60 * minute GROUP BY ALL
"""

TEAM_PLAYOFF_RUNS = f"""
    WITH {GAME_CTES},
    sides AS (
        SELECT *, row_number() OVER (PARTITION BY league_id, season, team ORDER BY day, game_id)::INT AS game_no
        FROM (SELECT *, unnest([home_team, away_team]) AS team FROM games WHERE teams NOTNULL AND day NOTNULL)
    ),
    points AS (
        SELECT game_id, length, {format_each("sum(@_points)::BIGINT AS @", _SIDES)} FROM events GROUP BY ALL
    )
    SELECT league_id, season, team, game_no, game_id, day AS game_date, round_name,
        if(team = home_team, away_team, home_team) AS opponent, team = home_team AS is_home,
        CASE team WHEN winner THEN 'W' WHEN loser THEN 'L' END AS result,
        if(is_home, home, away) AS team_points, if(is_home, away, home) AS opponent_points,
        length::DOUBLE AS length_seconds, (count(*) FILTER (team = winner) OVER run)::INT AS wins,
        (count(*) FILTER (team = loser) OVER run)::INT AS losses
    FROM sides JOIN points USING (game_id) WINDOW run AS (PARTITION BY league_id, season, team ORDER BY game_no)
"""
