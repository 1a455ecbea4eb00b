"""Reference SQL (DuckDB dialect) for the marketing-event jobs, used to test them."""

MARKETING_CTE = """
WITH ev AS (
  SELECT *, epoch_ms(event_time) AS event_ms FROM marketing_events
), act AS (
  SELECT * FROM ev WHERE channel IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL'
)
"""


def _text(ms: str) -> str:
    return f"strftime(make_timestamp(({ms}) * 1000), '%Y-%m-%d %H:%M:%S') || '.0'"


# Each event is in the 720 windows ending at the next 720 multiples of 5 seconds after it.
CHANNEL_COUNTS_SQL = MARKETING_CTE + f"""
, c AS (
  SELECT (floor(event_ms / 5000)::BIGINT + i) * 5000 AS window_end_ms, channel, count(*) AS cnt
  FROM act, range(1, 721) r(i) GROUP BY ALL
)
SELECT {_text('window_end_ms - 3600000')} AS window_start, {_text('window_end_ms')} AS window_end,
       channel, '' AS behavior, cnt FROM c
"""

CHANNEL_BEHAVIOR_COUNTS_SQL = MARKETING_CTE + f"""
, c AS (
  SELECT (floor(event_ms / 5000)::BIGINT + i) * 5000 AS window_end_ms, channel, behavior, count(*) AS cnt
  FROM act, range(1, 721) r(i) GROUP BY ALL
)
SELECT {_text('window_end_ms - 3600000')} AS window_start, {_text('window_end_ms')} AS window_end,
       channel, behavior, cnt FROM c
"""

CHANNEL_RANKING_SQL = MARKETING_CTE + """
, c AS (
  SELECT (floor(event_ms / 5000)::BIGINT + i) * 5000 AS window_end_ms, channel, count(*) AS cnt
  FROM act, range(1, 721) r(i) GROUP BY ALL
)
SELECT window_end_ms, rnk, channel, cnt FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, channel) AS INTEGER) AS rnk FROM c
) WHERE rnk <= 3
"""

CHANNEL_DAILY_COUNTS_SQL = MARKETING_CTE + """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, channel, behavior, count(*) AS cnt
FROM ev WHERE channel IS NOT NULL GROUP BY ALL
"""

DEDUPE_MARKETING_EVENTS_SQL = """
SELECT DISTINCT user_id, behavior, channel, event_time FROM marketing_events
"""

CHANNEL_UNIQUE_USERS_SQL = MARKETING_CTE + """
SELECT (floor(event_ms / 3600000)::BIGINT + 1) * 3600000 AS window_end_ms, channel,
       count(DISTINCT lower(user_id)) AS users, count(*) AS events
FROM act WHERE user_id IS NOT NULL GROUP BY ALL
"""

MARKETING_EVENT_QUALITY_SQL = """
WITH d AS (
  SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS event_date FROM marketing_events
), distinct_rows AS (
  SELECT event_date, count(*) AS n FROM (SELECT DISTINCT event_date, user_id, behavior, channel, event_time FROM d)
  GROUP BY event_date
)
SELECT event_date, count(*) AS rows,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user,
       count(*) FILTER (WHERE channel IS NULL) AS null_channel,
       count(*) FILTER (WHERE behavior NOT IN ('INSTALL', 'DOWNLOAD', 'PURCHASE', 'UNINSTALL')) AS other_behavior,
       count(*) - any_value(n) AS repeats
FROM d JOIN distinct_rows USING (event_date) GROUP BY event_date
"""
