"""Ingestion: typed rows from raw behaviour CSV lines and access-log lines.

Both parsers are a single projection over the raw text (no UDF), so they fuse with the
scan and with whatever filter or aggregate follows. They never fail on bad input: each
returns every input row with a boolean ``valid`` and typed columns that are null when the
line is not valid, and :func:`split_valid` separates the typed rows from the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.text import field, java_trim, strict_int, strict_long

# Largest epoch-second magnitude that a Spark TIMESTAMP (microseconds in 64 bits) holds.
MAX_EPOCH_SECONDS = 9_223_372_036_854

# Exact shape of an access-log time token: dd/MM/yyyy:HH:mm:ss, ASCII digits only.
LOG_TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"

BEHAVIOR_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "event_time"]
ACCESS_COLUMNS = ["ip", "user_id", "event_time", "method", "url"]


def parse_behavior(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Type the comma-separated ``user_id,item_id,category_id,behavior,timestamp`` lines.

    A line is split at every comma (no quoting). It is valid when it has at least five
    fields and the trimmed fields 1, 2 and 5 are 64-bit integers and field 3 a 32-bit
    integer; later fields are ignored. Trimming removes characters up to U+0020.

    Adds: ``user_id``, ``item_id``, ``category_id``, ``behavior`` (trimmed field 4),
    ``behavior_raw`` (field 4 as written), ``event_s`` (field 5, epoch seconds), ``event_ms``
    and ``event_time`` (the same instant, null beyond what a timestamp holds) and ``valid``.
    Input columns are kept.
    """
    # At most six parts: five fields and the unsplit rest, so long trailing fields cost
    # one substring instead of many.
    split = lines.select("*", F.split(F.col(line_col), ",", 6).alias("_parts"))
    parts = F.col("_parts")
    fields = _parse_once(
        split,
        {
            "_n": F.size(parts),
            "_user": strict_long(java_trim(field(parts, 0))),
            "_item": strict_long(java_trim(field(parts, 1))),
            "_category": strict_int(java_trim(field(parts, 2))),
            "_behavior": field(parts, 3),
            "_seconds": strict_long(java_trim(field(parts, 4))),
        },
    )
    valid = F.coalesce(
        (F.col("_n") >= 5)
        & F.col("_user").isNotNull()
        & F.col("_item").isNotNull()
        & F.col("_category").isNotNull()
        & F.col("_seconds").isNotNull(),
        F.lit(False),
    )
    checked = fields.withColumn("valid", valid)
    ok = F.col("valid")
    # A valid line can carry any 64-bit number; beyond a timestamp's range it has no instant.
    dated = ok & F.col("_seconds").between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    event_ms = F.when(dated, F.col("_seconds") * F.lit(1000))
    return checked.select(
        *lines.columns,
        F.when(ok, F.col("_user")).alias("user_id"),
        F.when(ok, F.col("_item")).alias("item_id"),
        F.when(ok, F.col("_category")).alias("category_id"),
        F.when(ok, java_trim(F.col("_behavior"))).alias("behavior"),
        F.when(ok, F.col("_behavior")).alias("behavior_raw"),
        F.when(ok, F.col("_seconds")).alias("event_s"),
        event_ms.alias("event_ms"),
        F.timestamp_millis(event_ms).alias("event_time"),
        ok,
    )


def _parse_once(df: DataFrame, parsed: dict[str, Column]) -> DataFrame:
    """Add the ``parsed`` columns, evaluated exactly once per row.

    The columns come out of a one-row ``stack`` generator. A later filter on them (such as
    ``valid``) cannot be pushed below a generator, so it reads the parsed values instead of
    being rewritten into a copy of the parsing expressions, which would run every parse
    twice and split the line once per field.
    """
    return df.select("*", F.stack(F.lit(1), *parsed.values()).alias(*parsed.keys())).drop("_parts")


def _log_event_time(token: Column) -> Column:
    """UTC instant of a ``dd/MM/yyyy:HH:mm:ss`` token, or null unless it is a real time."""

    def part(pos: int, length: int) -> Column:
        return F.substring(token, pos, length).cast("int")

    shaped = token.rlike(LOG_TIME_SHAPE)
    return F.when(
        shaped & (part(18, 2) <= 59),
        F.try_make_timestamp(
            part(7, 4), part(4, 2), part(1, 2), part(12, 2), part(15, 2), part(18, 2), F.lit("UTC")
        ),
    )


def parse_access_log(records: DataFrame, line_col: str = "line") -> DataFrame:
    """Type ``ip - user dd/MM/yyyy:HH:mm:ss zone METHOD url`` access-log lines.

    A line is split at every single space, so a doubled space yields an empty token. It is
    valid when it has at least seven tokens and token 4 is a real date and time written
    exactly ``dd/MM/yyyy:HH:mm:ss``. The zone token is not applied: the time is read as UTC
    wall-clock time. ``ip``, ``user_id``, ``method`` and ``url`` are trimmed tokens 1, 3, 6
    and 7; ``zone`` is token 5 as written. Adds those columns, ``event_ms``, ``event_time``
    and ``valid``; input columns are kept.
    """
    split = records.select("*", F.split(F.col(line_col), " ", -1).alias("_parts"))
    tokens = F.col("_parts")
    fields = _parse_once(
        split,
        {
            "_n": F.size(tokens),
            "_time": _log_event_time(field(tokens, 3)),
            "_ip": field(tokens, 0),
            "_user": field(tokens, 2),
            "_zone": field(tokens, 4),
            "_method": field(tokens, 5),
            "_url": field(tokens, 6),
        },
    )
    checked = fields.withColumn("valid", F.coalesce((F.col("_n") >= 7) & F.col("_time").isNotNull(), F.lit(False)))
    ok = F.col("valid")
    return checked.select(
        *records.columns,
        F.when(ok, java_trim(F.col("_ip"))).alias("ip"),
        F.when(ok, java_trim(F.col("_user"))).alias("user_id"),
        F.when(ok, F.col("_time")).alias("event_time"),
        F.when(ok, java_trim(F.col("_method"))).alias("method"),
        F.when(ok, java_trim(F.col("_url"))).alias("url"),
        F.when(ok, F.col("_zone")).alias("zone"),
        F.when(ok, F.unix_millis(F.col("_time"))).alias("event_ms"),
        ok,
    )


def split_valid(parsed: DataFrame, typed_columns: list[str], raw_columns: list[str]):
    """Split a parsed frame into (typed rows, quarantined raw rows)."""
    good = parsed.where(F.col("valid")).select(*typed_columns)
    bad = parsed.where(~F.col("valid")).select(*raw_columns)
    return good, bad
