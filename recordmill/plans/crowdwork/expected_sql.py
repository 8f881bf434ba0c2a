"""Expected results of the crowd-work jobs, expressed in DuckDB SQL."""

from recordmill.plans.sql_fragments import format_each, parse_integer, json_text

CHANGES = """(
    SELECT *, hits_available - lag(hits_available, 1, 0) OVER in_batch AS hits_diff,
        date_sub('second', lag(observation_time) OVER in_batch, observation_time) AS seconds_since_previous,
        greatest(hits_diff, 0) AS hits_arrived, greatest(-hits_diff, 0) AS hits_completed
    FROM (
        SELECT group_id, observation_time, max(hits_available) AS hits_available
        FROM task_observations WHERE hits_available IS NOT NULL GROUP BY ALL
    )
    WINDOW in_batch AS (PARTITION BY group_id ORDER BY observation_time)
)"""

TASK_PANEL_VIEW = f"""
    SELECT group_id, observation_time, requester_id, requester_name, reward_cents / 100 AS reward_usd,
        time_alloted_seconds, hits_available, hits_diff, hits_arrived, hits_completed
    FROM {CHANGES} JOIN task_batches USING (group_id)
"""

TASK_MARKET_DAILY_AVAILABILITY = f"""
    SELECT observation_time::DATE AS crawl_date, count(DISTINCT observation_time) AS num_crawls,
        sum(hits_available) / num_crawls AS avg_hits_available, count(*) / num_crawls AS avg_groups_available
    FROM {CHANGES} GROUP BY crawl_date
"""

TASK_INTRADAY_FLOW = f"""
    SELECT hour(observation_time)::INT AS hour_utc, count(DISTINCT observation_time::DATE) AS num_hours,
        sum(hits_arrived) / num_hours AS avg_hits_arrived, sum(hits_completed) / num_hours AS avg_hits_completed
    FROM {CHANGES} GROUP BY hour_utc
"""

TASK_HOURLY_GRID = f"""
    WITH changes AS {CHANGES},
    grid AS (
        SELECT group_id, min(observation_time) AS first_seen,
            unnest(generate_series(date_trunc('hour', first_seen), max(observation_time), INTERVAL 1 HOUR)) AS grid_time
        FROM changes GROUP BY group_id
    )
    SELECT grid.group_id, grid_time, observation_time AS observed_at, hits_available
    FROM grid ASOF JOIN changes ON grid.group_id = changes.group_id AND grid_time >= observation_time
"""

TASK_BUSIEST_BATCHES = """
    SELECT group_id, count(*) AS observations, max(hits_available) AS peak_available
    FROM task_observations GROUP BY group_id HAVING observations > 300
    ORDER BY peak_available DESC NULLS LAST, group_id LIMIT 5
"""

TASK_TOP_REQUESTERS = f"""
    SELECT requester_name, sum(hits_arrived)::BIGINT AS hits_posted, count(DISTINCT group_id) AS num_batches,
        sum(hits_arrived * greatest(reward_cents, 0))::BIGINT AS reward_cents_posted
    FROM {CHANGES} JOIN task_batches USING (group_id) WHERE requester_name IS NOT NULL
    GROUP BY requester_name ORDER BY hits_posted DESC, requester_name LIMIT 15
"""

TASK_TOP_KEYWORDS = """
    SELECT keyword, count(*) AS num_uses FROM (SELECT unnest(keywords) AS keyword FROM task_batches)
    WHERE keyword != '' GROUP BY keyword ORDER BY num_uses DESC, keyword LIMIT 25
"""

TASK_REWARD_BUCKETS = """
    SELECT CASE WHEN reward_cents = 0 THEN '0 (free)' WHEN reward_cents <= 5 THEN '(0, 0.05]'
            WHEN reward_cents <= 25 THEN '(0.05, 0.25]' WHEN reward_cents <= 100 THEN '(0.25, 1.00]'
            ELSE '> 1.00' END AS reward_bucket,
        row_number() OVER (ORDER BY min(reward_cents))::INT AS bucket_order, count(*) AS num_batches
    FROM task_batches WHERE reward_cents >= 0 GROUP BY reward_bucket
"""

TASK_RAW_FIELDS = f"""
    SELECT group_id, {json_text("doc", "properties.locale.stringValue")} AS locale,
        {parse_integer(json_text("doc", "properties.maxAssignments.integerValue"))} AS max_assignments,
        content_html IS NOT NULL AS has_content,
        if(keywords IS NULL, NULL, coalesce(list_aggregate(keywords, 'string_agg', ', '), '')) AS keyword_text
    FROM (SELECT *, if(json_valid(raw_json), raw_json, NULL) AS doc FROM task_batches)
"""

TASK_BATCH_TIMELINE = """
    SELECT *, hits_available - lag(hits_available, 1, 0) OVER in_batch AS hits_diff,
        rewards_available - lag(rewards_available, 1, 0 IGNORE NULLS) OVER in_batch AS reward_diff
    FROM (
        SELECT group_id, observation_time, max(hits_available) AS hits_available,
            max(rewards_available) AS rewards_available
        FROM task_observations WHERE hits_available IS NOT NULL GROUP BY ALL
    )
    WINDOW in_batch AS (PARTITION BY group_id ORDER BY observation_time)
"""

TASK_MARKET_ARRIVALS = f"""
    SELECT date_trunc('hour', observation_time) AS hour_start,
        count(*) - count(seconds_since_previous) AS groups_arrived,
        {format_each("sum(hits_@)::BIGINT AS hits_@", ["arrived", "completed"])},
        {format_each("sum(hits_@ * greatest(reward_cents, 0))::BIGINT AS reward_cents_@", ["arrived", "completed"])}
    FROM {CHANGES} LEFT JOIN task_batches USING (group_id) GROUP BY hour_start
"""

TASK_REQUESTER_DIRECTORY = """
    SELECT requester_id, any_value(requester_name ORDER BY first_seen DESC, group_id DESC) AS requester_name,
        count(*) AS num_batches, min(first_seen) AS first_activity,
        greatest(max(first_seen), max(last_seen)) AS last_activity
    FROM task_batches WHERE requester_id IS NOT NULL GROUP BY requester_id
"""

# Each observation is valid until the batch's next observation; the last one is valid until the next crawl.
TASK_MARKET_BACKLOG = f"""
    WITH crawls AS (
        SELECT observation_time, lead(observation_time) OVER (ORDER BY observation_time) AS next_crawl
        FROM {CHANGES} GROUP BY observation_time
    ),
    spans AS (
        SELECT hits_available, observation_time AS since, lead(observation_time) OVER in_batch AS next_own,
            coalesce(next_own, next_crawl, observation_time) AS until,
            next_own ISNULL AND next_crawl NOTNULL AS completes
        FROM {CHANGES} JOIN crawls USING (observation_time)
        WINDOW in_batch AS (PARTITION BY group_id ORDER BY observation_time)
    ),
    hours AS (
        SELECT *, greatest(since, hour_start) AS opens, least(until, hour_start + INTERVAL 1 HOUR) AS closes
        FROM (
            SELECT *, unnest(generate_series(date_trunc('hour', since), until, INTERVAL 1 HOUR)) AS hour_start
            FROM spans)
    )
    SELECT hour_start, epoch(max(closes) - min(opens)) AS covered_seconds,
        count(*) FILTER (completes AND date_trunc('hour', until) = hour_start) AS groups_completed,
        sum(hits_available * epoch(closes - opens)) / nullif(covered_seconds, 0) AS avg_hits_available,
        sum(epoch(closes - opens)) / nullif(covered_seconds, 0) AS avg_groups_available
    FROM hours GROUP BY hour_start
"""

TASK_REQUESTER_SNAPSHOTS = f"""
    WITH counted AS (
        SELECT *, unnest(generate_series(day, last_day, INTERVAL 1 DAY))::DATE AS snapshot_date FROM (
            SELECT group_id, observation_time::DATE AS day, sum(hits_arrived) AS posted, max(day) OVER () AS last_day
            FROM {CHANGES} GROUP BY group_id, day)
    ),
    totals AS (
        SELECT snapshot_date, requester_id, sum(posted)::BIGINT AS hits_posted,
            sum(if(reward_cents >= 0, posted * reward_cents, 0))::BIGINT AS reward_cents_posted,
            count(DISTINCT group_id) AS num_batches
        FROM counted JOIN task_batches USING (group_id) GROUP BY ALL
    )
    SELECT snapshot_date, requester_id, requester_name,
        row_number() OVER (PARTITION BY snapshot_date ORDER BY hits_posted DESC, requester_id) AS requester_rank,
        hits_posted, reward_cents_posted, num_batches
    FROM totals
    JOIN (SELECT requester_id, min(requester_name) AS requester_name FROM task_batches GROUP BY ALL)
        USING (requester_id)
"""
