"""Reference SQL (DuckDB dialect) for the site jobs, used to test them."""

from clickpulse.plans.access_sql import ACCESS_PARSE_CTE
from clickpulse.plans.behavior_sql import BEHAVIOR_PARSE_CTE

PAGE_FLOW_SQL = ACCESS_PARSE_CTE + """
, firsts AS (
  SELECT * FROM pages WHERE record_id IN (SELECT min(record_id) FROM access_log_records GROUP BY line)
), followed AS (
  SELECT url, event_time, lag(url) OVER visitor AS url_before, lag(event_time) OVER visitor AS time_before,
         lead(event_time) OVER visitor AS time_after
  FROM firsts WINDOW visitor AS (PARTITION BY ip ORDER BY event_time, record_id)
), moves AS (
  SELECT CASE WHEN event_time - time_before <= INTERVAL 1800 SECOND THEN url_before END AS from_url, url AS to_url FROM followed
  UNION ALL
  SELECT url, NULL FROM followed WHERE time_after IS NULL OR time_after - event_time > INTERVAL 1800 SECOND
)
SELECT from_url, to_url, count(*) AS moves FROM moves GROUP BY ALL
"""

ITEM_TRACKING_AUDIT_SQL = f"""
SELECT coalesce(v.item_id, r.item_id) AS item_id, coalesce(v.view_date, r.view_date) AS view_date,
       coalesce(views, 0) AS views, coalesce(requests, 0) AS requests
FROM ({BEHAVIOR_PARSE_CTE}
  SELECT item_id, CAST(event_time AS DATE) AS view_date, count(*) AS views FROM views_trimmed GROUP BY ALL
) v FULL JOIN ({ACCESS_PARSE_CTE}
  SELECT item_id, view_date, count(*) AS requests FROM (
    SELECT TRY_CAST(regexp_extract(url, '^/item/([0-9]+)[.]html', 1) AS BIGINT) AS item_id, CAST(event_time AS DATE) AS view_date
    FROM good WHERE regexp_full_match(split_part(url, '?', 1), '/item/[0-9]+[.]html')
  ) WHERE item_id IS NOT NULL GROUP BY ALL
) r ON v.item_id = r.item_id AND v.view_date = r.view_date
"""
