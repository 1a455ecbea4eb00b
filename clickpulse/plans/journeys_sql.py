"""Reference SQL (DuckDB dialect) for the user-journey jobs, used to test them."""

from clickpulse.plans.behavior_sql import BEHAVIOR_PARSE_CTE

USER_SESSIONS_SQL = BEHAVIOR_PARSE_CTE + """
SELECT user_id, min(event_s) AS session_start, max(event_s) AS session_end, count(*) AS events,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS purchases,
       count(DISTINCT item_id) AS items
FROM (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800 THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY event_s RANGE UNBOUNDED PRECEDING) AS session
  FROM (
    SELECT *, event_s::HUGEINT - lag(event_s) OVER (PARTITION BY user_id ORDER BY event_s) AS gap FROM good
  )
)
GROUP BY user_id, session
"""

ITEM_PURCHASE_FUNNEL_SQL = BEHAVIOR_PARSE_CTE + """
, first_views AS (
  SELECT item_id, user_id, min(event_s) AS viewed FROM good WHERE behavior = 'pv' GROUP BY ALL
)
SELECT v.item_id, count(DISTINCT v.user_id) AS viewers,
       count(DISTINCT v.user_id) FILTER (g.behavior = 'cart') AS carted,
       count(DISTINCT v.user_id) FILTER (g.behavior = 'buy') AS bought
FROM first_views v JOIN good g ON g.item_id = v.item_id AND g.user_id = v.user_id AND g.event_s >= v.viewed
GROUP BY v.item_id
"""

ABANDONED_CARTS_SQL = BEHAVIOR_PARSE_CTE + """
SELECT user_id, item_id, max(event_s) AS carted_at FROM good c
WHERE behavior = 'cart' AND NOT EXISTS (
  FROM good b WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id
  AND b.event_s >= (SELECT max(event_s) FROM good l WHERE l.behavior = 'cart' AND l.user_id = c.user_id AND l.item_id = c.item_id)
)
GROUP BY user_id, item_id
"""

VISITOR_RETENTION_SQL = BEHAVIOR_PARSE_CTE + """
, days AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS view_date FROM views_raw)
SELECT first_date, view_date, count(*) AS users
FROM days JOIN (SELECT user_id, min(view_date) AS first_date FROM days GROUP BY user_id) USING (user_id)
GROUP BY ALL
"""

CHANNEL_INSTALL_OUTCOMES_SQL = """
WITH named AS (
  SELECT lower(user_id) AS device, behavior, channel, event_time FROM marketing_events
  WHERE lower(user_id) <> '00000000-0000-0000-0000-000000000000'
), won AS (
  SELECT device, event_time AS installed, channel FROM named
  WHERE behavior = 'INSTALL' AND channel IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY device ORDER BY event_time, channel) = 1
)
SELECT CAST(installed AS DATE) AS install_date, channel, count(*) AS devices,
       count(*) FILTER (EXISTS (FROM named n WHERE n.device = won.device AND n.behavior = 'PURCHASE' AND n.event_time >= installed)) AS buyers,
       count(*) FILTER (EXISTS (FROM named n WHERE n.device = won.device AND n.behavior = 'UNINSTALL' AND n.event_time >= installed)) AS leavers
FROM won GROUP BY ALL
"""
