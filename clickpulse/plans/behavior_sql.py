"""Reference SQL (DuckDB dialect) for the behaviour-file jobs, used to test them.

Each constant states, over the raw ``behavior_lines`` table, what one job returns. They
share the parsing CTE below, which restates the line rules independently of the Spark code.
"""

# Typed behaviour lines: comma split, fields trimmed of U+0000..U+0020, strict integers.
BEHAVIOR_PARSE_CTE = r"""
WITH raw AS (
  SELECT line, file_name, string_split(line, ',') AS p FROM behavior_lines
), trimmed AS (
  SELECT line, file_name, p, p[4] AS behavior_raw,
         regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
         regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
         regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3,
         regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f4,
         regexp_replace(p[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f5
  FROM raw
), typed AS (
  SELECT line, file_name, behavior_raw, f4 AS behavior,
         CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS category_id,
         CASE WHEN regexp_full_match(f5, '[+-]?[0-9]+') THEN TRY_CAST(f5 AS BIGINT) END AS secs,
         len(p) AS n_fields
  FROM trimmed
), parsed AS (
  SELECT *, COALESCE(n_fields >= 5 AND user_id IS NOT NULL AND item_id IS NOT NULL
                     AND category_id IS NOT NULL AND secs IS NOT NULL, false) AS valid,
         -- Seconds that a timestamp can hold; other valid lines have no event time.
         CASE WHEN secs BETWEEN -9223372036854 AND 9223372036854 THEN secs END AS dated_secs
  FROM typed
), good AS (
  SELECT line, file_name, user_id, item_id, category_id, behavior, behavior_raw,
         secs AS event_s, dated_secs * 1000 AS event_ms, make_timestamp(dated_secs * 1000000) AS event_time
  FROM parsed WHERE valid
), views_trimmed AS (
  SELECT * FROM good WHERE behavior = 'pv' AND event_ms IS NOT NULL
), views_raw AS (
  SELECT * FROM good WHERE behavior_raw = 'pv' AND event_ms IS NOT NULL
)
"""

PARSE_BEHAVIOR_LINES_SQL = BEHAVIOR_PARSE_CTE + """
SELECT user_id, item_id, category_id, behavior, event_time, file_name FROM good
"""

BEHAVIOR_BAD_LINES_SQL = BEHAVIOR_PARSE_CTE + """
SELECT line, file_name FROM parsed WHERE NOT valid
"""

# Each view is in the 12 windows ending at the next 12 multiples of 5 minutes after it.
ITEM_WINDOW_COUNTS_SQL = BEHAVIOR_PARSE_CTE + """
SELECT (floor(event_ms / 300000)::BIGINT + i) * 300000 AS window_end_ms, item_id, count(*) AS cnt
FROM views_trimmed, range(1, 13) r(i)
GROUP BY ALL
"""

HOT_ITEMS_SQL = """
SELECT window_end_ms, rnk, item_id, cnt FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS INTEGER) AS rnk
  FROM (""" + ITEM_WINDOW_COUNTS_SQL + """)
) WHERE rnk <= 3
"""

HOT_ITEMS_REPORT_SQL = """
SELECT window_end_ms,
       repeat('=', 41) || chr(10) || '窗口关闭时间：' ||
       strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10) ||
       string_agg('NO' || rnk || ':  商品ID=' || item_id || ' 浏览量=' || cnt || chr(10), '' ORDER BY rnk) ||
       repeat('=', 41) || chr(10) AS report
FROM (""" + HOT_ITEMS_SQL + """)
GROUP BY window_end_ms
"""

HOT_ITEMS_WITH_TIES_SQL = """
SELECT window_end_ms, item_id, rnk, cnt FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC) AS INTEGER) AS rnk
  FROM (""" + ITEM_WINDOW_COUNTS_SQL + """)
) WHERE rnk <= 3
"""

HOT_CATEGORIES_SQL = BEHAVIOR_PARSE_CTE + """
, c AS (
  SELECT (floor(event_ms / 300000)::BIGINT + i) * 300000 AS window_end_ms, category_id, count(*) AS cnt
  FROM views_trimmed, range(1, 13) r(i) GROUP BY ALL
)
SELECT window_end_ms, rnk, category_id, cnt FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, category_id) AS INTEGER) AS rnk FROM c
) WHERE rnk <= 3
"""

DAILY_HOT_ITEMS_SQL = BEHAVIOR_PARSE_CTE + """
, c AS (
  SELECT CAST(make_timestamp(floor(event_ms / 86400000)::BIGINT * 86400000000) AS DATE) AS view_date, item_id, count(*) AS cnt
  FROM views_trimmed GROUP BY ALL
)
SELECT view_date, rnk, item_id, cnt FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY view_date ORDER BY cnt DESC, item_id) AS INTEGER) AS rnk FROM c
) WHERE rnk <= 10
"""

PAGE_VIEWS_SQL = BEHAVIOR_PARSE_CTE + """
SELECT (floor(event_ms / 3600000)::BIGINT + 1) * 3600000 AS window_end_ms, 'pv' AS metric, count(*) AS cnt
FROM views_raw GROUP BY 1
"""

UNIQUE_VISITORS_SQL = BEHAVIOR_PARSE_CTE + """
SELECT (floor(event_ms / 3600000)::BIGINT + 1) * 3600000 AS window_end_ms, count(DISTINCT user_id) AS uv
FROM views_raw GROUP BY 1
"""

DAILY_UNIQUE_VISITORS_SQL = BEHAVIOR_PARSE_CTE + """
SELECT CAST(make_timestamp(floor(event_ms / 86400000)::BIGINT * 86400000000) AS DATE) AS view_date,
       count(DISTINCT user_id) AS uv, count(*) AS views
FROM views_raw GROUP BY 1
"""

BEHAVIOR_MIX_HOURLY_SQL = BEHAVIOR_PARSE_CTE + """
SELECT (floor(event_ms / 3600000)::BIGINT + 1) * 3600000 AS window_end_ms, behavior, count(*) AS cnt
FROM good GROUP BY ALL
"""

HOT_VISITORS_SQL = BEHAVIOR_PARSE_CTE + """
, c AS (
  SELECT (floor(event_ms / 3600000)::BIGINT + 1) * 3600000 AS window_end_ms, user_id, count(*) AS cnt
  FROM views_raw GROUP BY ALL
)
SELECT window_end_ms, rnk, user_id, cnt FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, user_id) AS INTEGER) AS rnk FROM c
) WHERE rnk <= 10
"""

BEHAVIOR_FILE_SUMMARY_SQL = BEHAVIOR_PARSE_CTE + """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE valid) AS valid,
       count(*) FILTER (WHERE NOT valid) AS invalid,
       count(*) FILTER (WHERE valid AND behavior = 'pv') AS views,
       min(make_timestamp(secs * 1000000)) FILTER (WHERE valid) AS min_event_time,
       max(make_timestamp(secs * 1000000)) FILTER (WHERE valid) AS max_event_time
FROM parsed GROUP BY file_name
"""

ITEM_CATEGORY_CONFLICTS_SQL = BEHAVIOR_PARSE_CTE + """
SELECT item_id, CAST(count(DISTINCT category_id) AS INTEGER) AS categories, count(*) AS lines
FROM good GROUP BY item_id HAVING count(DISTINCT category_id) >= 2
"""

PUBLISH_BEHAVIOR_LINES_SQL = """
SELECT 'hotitems' AS topic, CAST(NULL AS VARCHAR) AS msg_key, line AS value FROM behavior_lines
"""

PAGE_VIEWS_DAILY_LOAD_SQL = BEHAVIOR_PARSE_CTE + """
, by_folder AS (
  SELECT (floor(event_ms / 3600000)::BIGINT + 1) * 3600000 AS window_end_ms,
         regexp_extract(file_name, '(?s)^(.*)/', 1) AS folder, count(*) AS cnt
  FROM views_raw GROUP BY ALL
)
SELECT window_end_ms, sum(cnt)::BIGINT AS cnt, arg_min(cnt, folder) AS first_cnt, count(*) AS runs FROM by_folder GROUP BY ALL
"""
