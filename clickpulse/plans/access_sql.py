"""Reference SQL (DuckDB dialect) for the access-log jobs, used to test them."""

# Typed access-log records: single-space split, strict dd/MM/yyyy:HH:mm:ss time read as UTC.
ACCESS_PARSE_CTE = r"""
WITH raw AS (
  SELECT record_id, topic_partition, broker_time, line, string_split(line, ' ') AS t FROM access_log_records
), timed AS (
  SELECT *, t[4] AS ts_text, len(t) AS n_tokens,
         CASE WHEN regexp_full_match(t[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(t[4], '%d/%m/%Y:%H:%M:%S') END AS ts
  FROM raw
), parsed AS (
  SELECT *, COALESCE(n_tokens >= 7 AND ts IS NOT NULL
                     AND strftime(ts, '%d/%m/%Y:%H:%M:%S') = ts_text, false) AS valid
  FROM timed
), good AS (
  SELECT record_id, topic_partition, broker_time, line,
         regexp_replace(t[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ip,
         regexp_replace(t[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id,
         ts AS event_time,
         epoch_ms(ts) AS event_ms,
         t[5] AS zone,
         regexp_replace(t[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS method,
         regexp_replace(t[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS url
  FROM parsed WHERE valid
), kept AS (
  SELECT * FROM good WHERE NOT regexp_matches(url, '(?s)\\.(css|js)$')
), pages AS (
  SELECT * FROM good WHERE NOT (suffix(url, '.css') OR suffix(url, '.js'))
)
"""

PARSE_ACCESS_LOG_SQL = ACCESS_PARSE_CTE + """
SELECT record_id, ip, user_id, event_time, method, url FROM good
"""

ACCESS_LOG_BAD_LINES_SQL = ACCESS_PARSE_CTE + """
SELECT record_id, broker_time, line FROM parsed WHERE NOT valid
"""

DEDUPE_ACCESS_LOG_SQL = """
SELECT record_id, topic_partition, broker_time, line FROM (
  SELECT *, row_number() OVER (PARTITION BY line ORDER BY record_id) AS k FROM access_log_records
) WHERE k = 1
"""

# Each request is in the 120 windows ending at the next 120 multiples of 5 seconds after it.
URL_WINDOW_COUNTS_SQL = ACCESS_PARSE_CTE + """
SELECT (floor(event_ms / 5000)::BIGINT + i) * 5000 AS window_end_ms, url, count(*) AS cnt
FROM kept, range(1, 121) r(i) GROUP BY ALL
"""

HOT_URLS_SQL = """
SELECT window_end_ms, rnk, url, cnt FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, url) AS INTEGER) AS rnk
  FROM (""" + URL_WINDOW_COUNTS_SQL + """)
) WHERE rnk <= 5
"""

HOT_URLS_NO_ASSETS_SQL = ACCESS_PARSE_CTE + """
, c AS (
  SELECT (floor(event_ms / 5000)::BIGINT + i) * 5000 AS window_end_ms, url, count(*) AS cnt
  FROM pages, range(1, 121) r(i) GROUP BY ALL
)
SELECT window_end_ms, rnk, url, cnt FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, url) AS INTEGER) AS rnk FROM c
) WHERE rnk <= 5
"""

HOT_URLS_REPORT_SQL = """
SELECT window_end_ms,
       repeat('=', 39) || chr(10) || '时间：' ||
       strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10) ||
       string_agg('No' || rnk || ':  URL=' || url || '  流量' || cnt || chr(10), '' ORDER BY rnk) ||
       repeat('=', 38) || chr(10) AS report
FROM (""" + HOT_URLS_SQL + """)
GROUP BY window_end_ms
"""

FILTER_URLS_SQL = ACCESS_PARSE_CTE + r"""
SELECT url, count(*) AS requests,
       NOT regexp_matches(url, '(?s)\\.(css|js)$') AS kept_default,
       NOT (suffix(url, '.css') OR suffix(url, '.js')) AS kept_intended
FROM good GROUP BY url
"""

HOT_IPS_SQL = ACCESS_PARSE_CTE + """
, c AS (
  SELECT (floor(event_ms / 3600000)::BIGINT + 1) * 3600000 AS window_end_ms, ip, count(*) AS cnt FROM good GROUP BY ALL
)
SELECT window_end_ms, rnk, ip, cnt FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, ip) AS INTEGER) AS rnk FROM c
) WHERE rnk <= 10
"""

REQUEST_MIX_HOURLY_SQL = ACCESS_PARSE_CTE + """
SELECT (floor(event_ms / 3600000)::BIGINT + 1) * 3600000 AS window_end_ms, method, count(*) AS cnt
FROM good GROUP BY ALL
"""

HOURLY_UNIQUE_IPS_SQL = ACCESS_PARSE_CTE + """
SELECT (floor(event_ms / 3600000)::BIGINT + 1) * 3600000 AS window_end_ms, count(*) AS requests, count(DISTINCT ip) AS ips
FROM good GROUP BY 1
"""

URL_DAILY_REACH_SQL = ACCESS_PARSE_CTE + """
SELECT CAST(event_time AS DATE) AS event_date, url, count(*) AS requests, count(DISTINCT ip) AS clients
FROM kept GROUP BY ALL
"""

ZONE_OFFSET_AUDIT_SQL = ACCESS_PARSE_CTE + """
SELECT CAST(timezone('UTC', broker_time) AS DATE) AS broker_date, zone, count(*) AS cnt,
       max(abs(event_ms - epoch_ms(broker_time))) // 1000 AS max_skew_s
FROM good GROUP BY ALL
"""

ACCESS_PARTITION_SUMMARY_SQL = ACCESS_PARSE_CTE + """
, firsts AS (
  SELECT record_id, row_number() OVER (PARTITION BY line ORDER BY record_id) = 1 AS is_first FROM access_log_records
)
SELECT topic_partition, count(*) AS records, count(*) FILTER (WHERE NOT valid) AS invalid,
       count(*) FILTER (WHERE NOT is_first) AS redelivered,
       min(broker_time) AS first_broker_time, max(broker_time) AS last_broker_time
FROM parsed JOIN firsts USING (record_id) GROUP BY topic_partition
"""

PUBLISH_ACCESS_LOG_SQL = """
SELECT 'urlTopN' AS topic, CAST(NULL AS VARCHAR) AS msg_key, line AS value FROM access_log_records
"""

# The latest valid event time before each record, in record_id order.
LATE_REQUESTS_SQL = ACCESS_PARSE_CTE + """
, scanned AS (
  SELECT p.record_id, p.line, p.valid, p.ts AS event_time, epoch_ms(p.ts) AS event_ms,
         max(CASE WHEN p.valid THEN epoch_ms(p.ts) END) OVER (ORDER BY p.record_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_ms
  FROM parsed p
)
SELECT record_id, line, event_time, make_timestamp(seen_ms * 1000) AS seen, seen_ms - event_ms AS lateness_ms
FROM scanned WHERE valid AND event_ms < seen_ms
"""

URL_LATENESS_HOURLY_SQL = ACCESS_PARSE_CTE + """
, scanned AS (
  SELECT p.valid, epoch_ms(p.ts) AS event_ms,
         max(CASE WHEN p.valid THEN epoch_ms(p.ts) END) OVER (ORDER BY p.record_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_ms
  FROM parsed p
)
SELECT (floor(event_ms / 3600000)::BIGINT + 1) * 3600000 AS window_end_ms, count(*) AS requests,
       count(*) FILTER (event_ms < seen_ms) AS late_requests,
       coalesce(max(seen_ms - event_ms) FILTER (event_ms < seen_ms), 0) AS max_lateness_ms
FROM scanned WHERE valid GROUP BY 1
"""
