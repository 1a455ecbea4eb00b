"""Reference SQL (DuckDB dialect) for the hourly visitor jobs, used to test them."""

from clickpulse.plans.behavior_sql import BEHAVIOR_PARSE_CTE


def _offset(bits: int) -> str:
    # h = h * 61 + code(c) over the decimal text of the id, reduced modulo bits.
    return (
        "list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: ascii(c)::BIGINT), "
        f"lambda h, c: (h * 61 + c) % {bits})"
    )


def _bitmap_views(bits: int) -> str:
    return BEHAVIOR_PARSE_CTE + f"""
, bv AS (
  SELECT (floor(event_ms / 3600000)::BIGINT + 1) * 3600000 AS window_end_ms, user_id, event_ms,
         {_offset(bits)} AS bit_offset
  FROM views_raw
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms, bit_offset ORDER BY event_ms, user_id) AS k FROM bv
)
"""


VISITOR_BIT_OFFSETS_SQL = BEHAVIOR_PARSE_CTE + f"""
SELECT user_id, {_offset(1 << 29)} AS bit_offset FROM (SELECT DISTINCT user_id FROM views_raw)
"""

BITMAP_VISITORS_SQL = _bitmap_views(1 << 29) + """
SELECT window_end_ms, count(DISTINCT bit_offset) AS uv FROM bv GROUP BY 1
"""

BITMAP_VISITORS_SMALL_SQL = _bitmap_views(64) + """
SELECT window_end_ms, count(DISTINCT bit_offset) AS uv FROM bv GROUP BY 1
"""

RUNNING_VISITORS_SQL = _bitmap_views(1 << 29) + """
SELECT window_end_ms, row_number() OVER (PARTITION BY window_end_ms ORDER BY event_ms, user_id) AS uv,
       user_id, make_timestamp(event_ms * 1000) AS event_time
FROM ordered WHERE k = 1
"""

REPEAT_VISITS_SQL = _bitmap_views(1 << 29) + """
SELECT window_end_ms, user_id, 'duplicated' AS tag FROM ordered WHERE k > 1
"""

BITMAP_LOST_VISITORS_SQL = _bitmap_views(1 << 29) + """
SELECT DISTINCT window_end_ms, user_id, bit_offset FROM bv
WHERE (window_end_ms, user_id) NOT IN (SELECT (window_end_ms, user_id) FROM ordered WHERE k = 1)
"""

VISITOR_METRICS_HOURLY_SQL = _bitmap_views(1 << 29) + """
SELECT window_end_ms, count(*) AS views, count(DISTINCT user_id) AS exact_uv,
       count(DISTINCT bit_offset) AS bitmap_uv, count(*) - count(DISTINCT bit_offset) AS repeats
FROM bv GROUP BY 1
"""

RUNNING_VISITORS_WITH_REPEATS_SQL = f"""
SELECT window_end_ms, event_time, user_id, uv, NULL AS tag FROM ({RUNNING_VISITORS_SQL})
UNION ALL
SELECT window_end_ms, event_time, user_id, NULL, 'duplicated' FROM (
""" + _bitmap_views(1 << 29) + """
SELECT window_end_ms, make_timestamp(event_ms * 1000) AS event_time, user_id FROM ordered WHERE k > 1)
"""

BITMAP_VISITOR_ROLLUP_SQL = _bitmap_views(1 << 29) + """
, days AS (
  SELECT CASE WHEN year(make_timestamp(event_ms * 1000)) > 9999 THEN '+' ELSE '' END
         || year(make_timestamp(event_ms * 1000)) || strftime(make_timestamp(event_ms * 1000), '-%m-%d') AS period, bit_offset
  FROM bv
)
SELECT period, count(DISTINCT bit_offset) AS uv FROM days GROUP BY 1
UNION ALL SELECT 'all', count(DISTINCT bit_offset) FROM days HAVING count(*) > 0
"""
