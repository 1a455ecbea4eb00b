"""Jobs over the consumed access-log messages: ingestion, hot URLs, traffic audits.

Every job takes the data folder holding ``access_log_records.parquet``. Records whose line
cannot be parsed go to the quarantine and count nowhere else; redelivered messages count
each time unless a job removes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.time import MS_PER_HOUR, floor_div, tumbling_end_ms, utc_date
from clickpulse.operators.parse import parse_access_log
from clickpulse.operators.sequence import running_max_before
from clickpulse.operators.ranking import URL_REPORT_BOTTOM, URL_REPORT_HEADING, URL_REPORT_LINE, URL_REPORT_TOP, ranking_report, top_n
from clickpulse.operators.windows import sliding_counts, tumbling_counts
from clickpulse.sources.tables import access_log_records
from clickpulse.sources.topic import ACCESS_LOG_TOPIC, topic_messages

HOT_URLS_SIZE_MS = 600_000
HOT_URLS_SLIDE_MS = 5_000
HOT_URLS_N = 5

# The job's URL exclusion as it behaves: a backslash, any one character, then css or js at
# the very end. Plain "/a.css" and "/a.js" pass.
DEFAULT_URL_EXCLUDE = r"(?s)\\.(?:css|js)\z"
# The exclusion it intends: style sheets and scripts, case-sensitive, query string kept.
ASSET_SUFFIXES = (".css", ".js")


def parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_access_log(access_log_records(spark, data_dir))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests: ``record_id, ip, user_id, event_time, method, url, zone, event_ms, ...``."""
    return parsed_records(spark, data_dir).where(F.col("valid"))


def kept_by_default(url: Column, exclude: str = DEFAULT_URL_EXCLUDE) -> Column:
    return ~url.rlike(exclude)


def kept_without_assets(url: Column) -> Column:
    dropped = F.lit(False)
    for suffix in ASSET_SUFFIXES:
        dropped = dropped | url.endswith(suffix)
    return ~dropped


def parse_access_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed requests, one per valid record: ``record_id, ip, user_id, event_time, method, url``."""
    return requests(spark, data_dir).select("record_id", "ip", "user_id", "event_time", "method", "url")


def access_log_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: records whose line cannot be parsed, as stored."""
    return parsed_records(spark, data_dir).where(~F.col("valid")).select("record_id", "broker_time", "line")


def dedupe_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivery (smallest record_id) of each distinct line, columns unchanged."""
    firsts = access_log_records(spark, data_dir).groupBy("line").agg(
        F.min_by("topic_partition", "record_id").alias("topic_partition"),
        F.min_by("broker_time", "record_id").alias("broker_time"),
        F.min("record_id").alias("record_id"),
    )
    return firsts.select("record_id", "topic_partition", "broker_time", "line")


def url_window_counts(
    spark: SparkSession,
    data_dir: str,
    size_ms: int = HOT_URLS_SIZE_MS,
    slide_ms: int = HOT_URLS_SLIDE_MS,
    exclude: str = DEFAULT_URL_EXCLUDE,
) -> DataFrame:
    """Requests per URL and sliding window after the URL filter: ``window_end_ms, url, cnt``."""
    kept = requests(spark, data_dir).where(kept_by_default(F.col("url"), exclude))
    return sliding_counts(kept, ["url"], "event_ms", size_ms, slide_ms).select("window_end_ms", "url", "cnt")


def rank_urls(counts: DataFrame, n: int = HOT_URLS_N) -> DataFrame:
    return top_n(counts, "window_end_ms", "url", n).select("window_end_ms", "rnk", "url", "cnt")


def hot_urls(
    spark: SparkSession,
    data_dir: str,
    size_ms: int = HOT_URLS_SIZE_MS,
    slide_ms: int = HOT_URLS_SLIDE_MS,
    n: int = HOT_URLS_N,
    exclude: str = DEFAULT_URL_EXCLUDE,
) -> DataFrame:
    """The ``n`` most requested URLs per sliding window: ``window_end_ms, rnk, url, cnt``."""
    return rank_urls(url_window_counts(spark, data_dir, size_ms, slide_ms, exclude), n)


def hot_urls_no_assets(spark: SparkSession, data_dir: str, n: int = HOT_URLS_N) -> DataFrame:
    """The ``n`` most requested pages per sliding window, style sheets and scripts removed."""
    kept = requests(spark, data_dir).where(kept_without_assets(F.col("url")))
    counts = sliding_counts(kept, ["url"], "event_ms", HOT_URLS_SIZE_MS, HOT_URLS_SLIDE_MS)
    return rank_urls(counts, n)


def hot_urls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window's top-five URLs as the fixed-layout text report."""
    return ranking_report(
        hot_urls(spark, data_dir), "url", URL_REPORT_TOP, URL_REPORT_HEADING, URL_REPORT_LINE, URL_REPORT_BOTTOM
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct URL: its valid requests and whether each URL filter keeps it."""
    per_url = requests(spark, data_dir).groupBy("url").agg(F.count(F.lit(1)).alias("requests"))
    return per_url.select(
        "url",
        "requests",
        kept_by_default(F.col("url")).alias("kept_default"),
        kept_without_assets(F.col("url")).alias("kept_intended"),
    )


def hot_ips(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` addresses with most requests per UTC hour: ``window_end_ms, rnk, ip, cnt``."""
    counts = tumbling_counts(requests(spark, data_dir), ["ip"], "event_ms", MS_PER_HOUR)
    return top_n(counts, "window_end_ms", "ip", n).select("window_end_ms", "rnk", "ip", "cnt")


def request_mix_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per UTC hour and method text: ``window_end_ms, method, cnt``."""
    return tumbling_counts(requests(spark, data_dir), ["method"], "event_ms", MS_PER_HOUR).select(
        "window_end_ms", "method", "cnt"
    )


def hourly_unique_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct client addresses per UTC hour: ``window_end_ms, requests, ips``."""
    per_ip = (
        requests(spark, data_dir)
        .select(tumbling_end_ms(F.col("event_ms"), MS_PER_HOUR).alias("window_end_ms"), "ip")
        .groupBy("window_end_ms", "ip")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_ip.groupBy("window_end_ms").agg(
        F.sum("n").cast("bigint").alias("requests"), F.count(F.lit(1)).alias("ips")
    )


def url_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and URL (default filter): requests and distinct client addresses."""
    kept = requests(spark, data_dir).where(kept_by_default(F.col("url")))
    per_ip = kept.groupBy(utc_date(F.col("event_ms")).alias("event_date"), "url", "ip").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_ip.groupBy("event_date", "url").agg(
        F.sum("n").cast("bigint").alias("requests"), F.count(F.lit(1)).alias("clients")
    )


def zone_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records per broker UTC day and zone token, with the largest clock skew in seconds."""
    valid = requests(spark, data_dir)
    broker_ms = F.unix_millis(F.col("broker_time"))
    return valid.groupBy(utc_date(broker_ms).alias("broker_date"), "zone").agg(
        F.count(F.lit(1)).alias("cnt"),
        floor_div(F.max(F.abs(F.col("event_ms") - broker_ms)), 1000).alias("max_skew_s"),
    )


def access_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, parse failures, redeliveries and the broker time range.

    A redelivery is a record whose line an earlier record (smaller record_id, any partition)
    already carried. Each line's first delivery is found with one aggregate on the line, so
    the records are not joined back: redeliveries are records minus first deliveries.
    """
    parsed = parsed_records(spark, data_dir)
    per_partition = parsed.groupBy("topic_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.min("broker_time").alias("first_broker_time"),
        F.max("broker_time").alias("last_broker_time"),
    )
    first_of_line = access_log_records(spark, data_dir).groupBy("line").agg(
        F.min_by("topic_partition", "record_id").alias("topic_partition")
    )
    firsts = first_of_line.groupBy("topic_partition").agg(F.count(F.lit(1)).alias("firsts"))
    joined = per_partition.join(firsts, "topic_partition", "left")
    return joined.select(
        "topic_partition",
        "records",
        "invalid",
        (F.col("records") - F.coalesce(F.col("firsts"), F.lit(0))).alias("redelivered"),
        "first_broker_time",
        "last_broker_time",
    )


def publish_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages the access-log loader writes: one keyless message per record."""
    return topic_messages(access_log_records(spark, data_dir), ACCESS_LOG_TOPIC)



def requests_with_seen(spark: SparkSession, data_dir: str, block_ids: int = 1 << 20) -> DataFrame:
    """All records with ``seen_ms``: the latest valid event time among smaller record ids.

    The running maximum is scanned in parallel over blocks of ids.
    """
    parsed = parsed_records(spark, data_dir).select("record_id", "line", "valid", "event_ms", "event_time")
    return running_max_before(parsed, ["record_id"], "event_ms", "seen_ms", "record_id", block_ids)


def url_lateness_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: requests, late ones and the largest lateness, to size the watermark delay.

    Returns ``window_end_ms, requests, late_requests, max_lateness_ms``. A request is late
    when an earlier record (smaller record_id) has a later event time.
    """
    late_by = F.greatest(F.coalesce(F.col("seen_ms") - F.col("event_ms"), F.lit(0)), F.lit(0))
    valid = requests_with_seen(spark, data_dir).where(F.col("valid"))
    return (
        valid.select(tumbling_end_ms(F.col("event_ms"), MS_PER_HOUR).alias("window_end_ms"), late_by.alias("late_by"))
        .groupBy("window_end_ms")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("late_by") > 0).alias("late_requests"),
            F.max("late_by").cast("bigint").alias("max_lateness_ms"),
        )
    )


def late_requests(spark: SparkSession, data_dir: str, block_ids: int = 1 << 20) -> DataFrame:
    """Valid requests whose event time is behind the latest valid event time of earlier records.

    Records are taken in ``record_id`` order (the order of consumption); ``seen`` is the
    largest event time among valid records with a smaller id. These are the requests the
    windowed URL jobs drop or count late. Returns ``record_id, line, event_time, seen,
    lateness_ms``.
    """
    scanned = requests_with_seen(spark, data_dir, block_ids)
    late = scanned.where(F.col("valid") & (F.col("event_ms") < F.col("seen_ms")))
    return late.select(
        "record_id",
        "line",
        "event_time",
        F.timestamp_millis(F.col("seen_ms")).alias("seen"),
        (F.col("seen_ms") - F.col("event_ms")).alias("lateness_ms"),
    )
