"""Visitor counts per window: exact, hashed-bitmap, running first sightings and repeats.

The bitmap method gives each user a bit offset (:func:`clickpulse.functions.bit_offset`)
and counts a window's distinct offsets, so two users on one bit count once. The running
form processes a window's views in order (event time, then user id): a view whose offset
is not yet set is *new* and raises the running count, any other view is a *repeat*.

All plans aggregate before they shuffle, and none gathers a window or a user in one task:

* distinct counts are two-level aggregates (per window and value, then per window);
* offsets are computed once per (window, user), after the first aggregate;
* the first view per (window, offset) is a ``min`` aggregate;
* repeats and lost users come from one row per (window, user), ranked within its bit;
* the running count numbers first sightings in blocks of event time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.time import floor_div
from clickpulse.operators.sequence import number_within_groups

REPEAT_TAG = "duplicated"
# Event time numbered by one task when first sightings are counted.
NUMBERING_BLOCK_MS = 10_000
# Equal repeat rows written out at once.
COPIES_AT_ONCE = 10_000


def distinct_per_window(df: DataFrame, window_col: str, value_col: str, out_col: str = "uv") -> DataFrame:
    """Exact number of distinct non-null ``value_col`` per window: ``window_col, out_col``."""
    return (
        df.select(window_col, value_col)
        .where(F.col(value_col).isNotNull())
        .distinct()
        .groupBy(window_col)
        .agg(F.count(F.lit(1)).alias(out_col))
    )


OffsetFn = Callable[[Column], Column]


def first_sightings(views: DataFrame, offset: OffsetFn, window_col: str = "window_end_ms") -> DataFrame:
    """The first view of each (window, bit) in (event_ms, user_id) order.

    ``views`` has ``window_col, user_id, event_ms``; ``offset`` maps a user id to its bit.
    Each user's earliest view per window is found first, so the offset is computed once
    per (window, user) rather than per view. Returns ``window_col, bit_offset, event_ms,
    user_id``: one row per set bit.
    """
    per_user = views.groupBy(window_col, "user_id").agg(F.min("event_ms").alias("event_ms"))
    return (
        per_user.withColumn("bit_offset", offset(F.col("user_id")))
        .groupBy(window_col, "bit_offset")
        .agg(F.min(F.struct("event_ms", "user_id")).alias("first"))
        .select(window_col, "bit_offset", F.col("first.event_ms").alias("event_ms"), F.col("first.user_id").alias("user_id"))
    )


def bitmap_distinct(views: DataFrame, offset: OffsetFn, window_col: str = "window_end_ms", out_col: str = "uv") -> DataFrame:
    """Distinct bits set per window: ``window_col, out_col``."""
    # No null filter on the offset: a filter on grouping columns would be pushed below the
    # first aggregate and hash every view instead of every (window, user).
    users = views.select(window_col, "user_id").distinct()
    bits = users.select(window_col, offset(F.col("user_id")).alias("bit_offset")).distinct()
    return bits.groupBy(window_col).agg(F.count(F.lit(1)).alias(out_col))


def offset_bucket(offset: Column) -> Column:
    """Which 64-bit word of a window's bitmap holds ``offset``."""
    return F.shiftright(offset.cast("bigint"), 6)


def _bit_place(offset: Column) -> Column:
    return F.pmod(offset, F.lit(64)).cast("int")


def window_bitmaps(bits: DataFrame, window_col: str = "window_end_ms") -> DataFrame:
    """The bitmaps of ``bits`` (``window_col, bit_offset``): ``window_col, bucket, bits``.

    A bitmap is kept as its 64-bit words that have a set bit, so it takes no more rows than
    the window has visitors, and words are combined in hash aggregates of small fixed rows.
    Words of one bucket merge with ``bit_or``.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), _bit_place(F.col("bit_offset")))
    return bits.groupBy(window_col, offset_bucket(F.col("bit_offset")).alias("bucket")).agg(F.bit_or(bit).alias("bits"))


def merged_bitmaps(bitmaps: DataFrame, *groups: str) -> DataFrame:
    """Bitmaps of a coarser grouping, bucket by bucket: ``groups..., bucket, bits``."""
    return bitmaps.groupBy(*groups, "bucket").agg(F.bit_or("bits").alias("bits"))


def bit_is_set(bits: Column, offset: Column) -> Column:
    """Whether ``offset`` is set in its bucket's word of a bitmap; false without a word."""
    return F.coalesce(F.call_function("shiftright", bits, _bit_place(offset)).bitwiseAND(F.lit(1)) == 1, F.lit(False))


def running_counts(views: DataFrame, offset: OffsetFn, window_col: str = "window_end_ms") -> DataFrame:
    """One row per new view: ``window_col, uv, user_id, event_ms``; uv runs 1..k per window."""
    firsts = first_sightings(views, offset, window_col)
    return number_within_groups(firsts, window_col, ["event_ms", "user_id"], "uv", NUMBERING_BLOCK_MS).select(
        window_col, "uv", "user_id", "event_ms"
    )


def users_by_bit(
    views: DataFrame, offset: OffsetFn, window_col: str = "window_end_ms", number: Column | None = None
) -> DataFrame:
    """Each (window, user) with its ``views`` and ``place`` among the users of its bit.

    The user at place 1 set the bit; all others of the bit came later. ``number`` adds up the
    views where a row of ``views`` stands for several.
    """
    number = F.count(F.lit(1)) if number is None else number
    users = views.groupBy(window_col, "user_id").agg(F.min("event_ms").alias("event_ms"), number.alias("views"))
    order = Window.partitionBy(window_col, "bit_offset").orderBy("event_ms", "user_id")
    return users.withColumn("bit_offset", offset(F.col("user_id"))).withColumn("place", F.row_number().over(order))


def _copies(count: Column) -> Column:
    """Array of the sizes of the pieces in which ``count`` equal rows are written out."""
    pieces = F.sequence(F.lit(0).cast("bigint"), floor_div(count - 1, COPIES_AT_ONCE))
    return F.transform(pieces, lambda i: F.least(count - i * COPIES_AT_ONCE, F.lit(COPIES_AT_ONCE).cast("bigint")))


def repeated_rows(df: DataFrame, count: Column) -> DataFrame:
    """Each row of ``df`` as often as ``count`` (at least 1) says, written out in bounded pieces."""
    pieces = df.withColumn("_piece", F.explode(_copies(count)))
    return pieces.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_piece").cast("int")))).drop("_piece", "_copy")


def repeat_views(views: DataFrame, offset: OffsetFn, window_col: str = "window_end_ms") -> DataFrame:
    """One row per repeat view: ``window_col, user_id, tag`` with tag ``duplicated``.

    A repeat is every view of a (window, bit) except the first one, including the first
    view of a user whose bit another user set earlier: all views of a user, less one if the
    user set the bit.
    """
    users = users_by_bit(views, offset, window_col)
    repeats = users.withColumn("n", F.col("views") - (F.col("place") == 1).cast("int")).where(F.col("n") > 0)
    return repeated_rows(repeats, F.col("n")).select(window_col, "user_id", F.lit(REPEAT_TAG).alias("tag"))


def numbered_views(views: DataFrame, offset: OffsetFn, window_col: str = "window_end_ms") -> DataFrame:
    """One row per view: ``window_col, event_ms, user_id, uv, tag``.

    A new view has its running count ``uv`` and no tag, a repeat the tag and no count.
    """
    counted = views.groupBy(window_col, "user_id", "event_ms").agg(F.count(F.lit(1)).alias("n"))
    joined = counted.join(running_counts(views, offset, window_col), [window_col, "user_id", "event_ms"], "left")
    repeats = joined.withColumn("n", F.col("n") - F.col("uv").isNotNull().cast("int")).where(F.col("n") > 0)
    columns = [window_col, "event_ms", "user_id"]
    new = joined.where(F.col("uv").isNotNull()).select(*columns, "uv", F.lit(None).cast("string").alias("tag"))
    return new.unionByName(
        repeated_rows(repeats, F.col("n")).select(*columns, F.lit(None).cast("bigint").alias("uv"), F.lit(REPEAT_TAG).alias("tag"))
    )


def lost_visitors(views: DataFrame, offset: OffsetFn, window_col: str = "window_end_ms") -> DataFrame:
    """Users who viewed in a window but never set a bit there: ``window_col, user_id, bit_offset``."""
    return users_by_bit(views, offset, window_col).where(F.col("place") > 1).select(window_col, "user_id", "bit_offset")
