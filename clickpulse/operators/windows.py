"""Event-time window counts on epoch-millisecond columns.

A window is half-open, ``[end - size, end)``, and its end is a multiple of ``slide`` since
the epoch. Results name a window by ``window_end_ms``. Windows without rows give no row.

Sliding windows where every event lies in many windows (120 or 720 for the URL and channel
jobs) are where a literal plan is slow: Spark's ``window()`` expands each input row once
per window before aggregating. Both plans here first count per key and *pane* (a
slide-sized tumbling window), which the partial aggregate shrinks before the shuffle.

* ``explode``: each pane count is copied to its ``size / slide`` windows and re-summed.
  Cheap only when a pane is in very few windows.
* ``sweep``: a pane count ``c`` at pane ``p`` is a step of ``+c`` at window ``p + 1`` and
  ``-c`` at window ``p + k + 1``; a running sum over the steps gives every window's count,
  emitted once per window. Work follows the number of output rows, not ``rows * k``.
  The running sum is partitioned by key and by a chunk of ``chunk_panes`` windows, so a
  hot key or a long time range is split over many tasks; a pane near a chunk boundary is
  sent to both chunks it feeds (at most two when ``chunk_panes >= k``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.time import floor_div, tumbling_end_ms

DEFAULT_CHUNK_PANES = 4096
# Panes per window up to which copying pane counts beats the sweep (measured: already at
# 12 panes the sweep is faster, as it shuffles two steps per pane instead of 12 copies).
EXPLODE_MAX_PANES = 2
# Input rows that one task counts by pane, and whose window counts one task of a sweep computes.
# Shuffled panes compress so well that adaptive execution would otherwise leave millions to a task.
ROWS_PER_TASK = 1 << 17


def tumbling_counts(
    df: DataFrame, keys: list[str], time_ms: str, size_ms: int, count_col: str = "cnt"
) -> DataFrame:
    """Rows per key and tumbling window: ``keys..., window_end_ms, cnt``."""
    return (
        df.select(*keys, tumbling_end_ms(F.col(time_ms), size_ms).alias("window_end_ms"))
        .groupBy(*keys, "window_end_ms")
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def _check_sizes(size_ms: int, slide_ms: int) -> int:
    if size_ms <= 0 or slide_ms <= 0 or size_ms % slide_ms:
        raise ValueError("size must be a positive multiple of slide")
    return size_ms // slide_ms


def pane_counts(df: DataFrame, keys: list[str], time_ms: str, slide_ms: int, tasks: int | None = None) -> DataFrame:
    """Rows per key and slide-sized pane: ``keys..., pane, c``; pane ``p`` is ``[p*slide, (p+1)*slide)``.

    With ``tasks``, so many tasks count rows that were dealt by key and pane. Counts that start
    before the shuffle hold every pane of a file split in memory, and rarely shrink many keys.
    """
    rows = df.select(*keys, floor_div(F.col(time_ms), slide_ms).alias("pane"))
    if tasks:
        rows = rows.repartition(tasks, *keys, "pane")
    return rows.groupBy(*keys, "pane").agg(F.count(F.lit(1)).alias("c"))


def _explode_plan(panes: DataFrame, keys: list[str], k: int, slide_ms: int, count_col: str) -> DataFrame:
    ends = panes.select(
        *keys, F.explode(F.sequence(F.col("pane") + 1, F.col("pane") + k)).alias("w"), "c"
    )
    return ends.groupBy(*keys, "w").agg(F.sum("c").alias(count_col)).select(
        *keys, (F.col("w") * F.lit(slide_ms)).alias("window_end_ms"), count_col
    )


def _sweep_plan(
    panes: DataFrame, keys: list[str], k: int, slide_ms: int, count_col: str, chunk_panes: int, tasks: int | None
) -> DataFrame:
    size = F.lit(chunk_panes).cast("bigint")
    first_chunk = floor_div(F.col("pane") + 1, chunk_panes)
    last_chunk = floor_div(F.col("pane") + k, chunk_panes)
    chunked = panes.select(
        *keys, "pane", "c", F.explode(F.sequence(first_chunk, last_chunk)).alias("chunk")
    )
    lo = F.col("chunk") * size
    hi = lo + size
    # Steps inside the chunk: +c where the pane's windows start (clipped to the chunk) and
    # -c just after its last window, when that falls inside the chunk.
    steps = chunked.select(
        *keys,
        "chunk",
        F.explode(
            F.array(
                F.struct(F.greatest(F.col("pane") + 1, lo).alias("pos"), F.col("c").alias("delta")),
                F.struct((F.col("pane") + k + 1).alias("pos"), (-F.col("c")).alias("delta")),
            )
        ).alias("s"),
        hi.alias("hi"),
    ).select(*keys, "chunk", "hi", F.col("s.pos").alias("pos"), F.col("s.delta").alias("delta"))
    steps = steps.where(F.col("pos") < F.col("hi"))
    if tasks:
        steps = steps.repartition(tasks, *keys, "chunk")
    # Range frame: rows at the same position are peers and share the running total.
    by_chunk = Window.partitionBy(*keys, "chunk").orderBy("pos")
    runs = steps.select(
        *keys,
        "pos",
        F.sum("delta").over(by_chunk.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("running"),
        F.lead("pos", 1).over(by_chunk).alias("next_pos"),
        "hi",
    )
    runs = runs.select(
        *keys, "pos", "running", F.coalesce(F.col("next_pos"), F.col("hi")).alias("stop")
    ).where((F.col("running") > 0) & (F.col("stop") > F.col("pos")))
    return runs.select(
        *keys,
        F.explode(F.sequence(F.col("pos"), F.col("stop") - 1)).alias("w"),
        F.col("running").alias(count_col),
    ).select(*keys, (F.col("w") * F.lit(slide_ms)).alias("window_end_ms"), count_col)


def windows_from_panes(
    panes: DataFrame,
    keys: list[str],
    size_ms: int,
    slide_ms: int,
    count_col: str = "cnt",
    method: str = "auto",
    chunk_panes: int = DEFAULT_CHUNK_PANES,
    tasks: int | None = None,
) -> DataFrame:
    """Sliding-window counts from pane counts (``keys..., pane, c``): ``keys..., window_end_ms, cnt``.

    ``tasks`` fixes how many tasks share a sweep; by default Spark decides.
    """
    k = _check_sizes(size_ms, slide_ms)
    if method == "auto":
        method = "explode" if k <= EXPLODE_MAX_PANES else "sweep"
    if method == "explode":
        return _explode_plan(panes, keys, k, slide_ms, count_col)
    if method == "sweep":
        if chunk_panes <= 0:
            raise ValueError("chunk_panes must be positive")
        return _sweep_plan(panes, keys, k, slide_ms, count_col, chunk_panes, tasks)
    raise ValueError(f"unknown method {method!r}")


def sliding_counts(
    df: DataFrame,
    keys: list[str],
    time_ms: str,
    size_ms: int,
    slide_ms: int,
    count_col: str = "cnt",
    method: str = "auto",
    chunk_panes: int = DEFAULT_CHUNK_PANES,
    rows: int | None = None,
) -> DataFrame:
    """Rows per key and sliding window: ``keys..., window_end_ms, cnt``.

    Every row at time ``t`` is in each window ``[e - size, e)`` with ``e`` a multiple of
    ``slide`` and ``t < e <= t + size``: ``size / slide`` windows. ``method`` is
    ``explode``, ``sweep`` or ``auto`` (explode up to 2 panes per window). Both give the
    same rows; the sum of counts is ``size / slide`` times the number of rows.

    With the number of input ``rows``, or a bound on it, a large input is counted and swept by
    so many tasks that the memory of one does not grow with the input.
    """
    _check_sizes(size_ms, slide_ms)
    tasks = -(-rows // ROWS_PER_TASK) if rows and rows > ROWS_PER_TASK else None
    panes = pane_counts(df, keys, time_ms, slide_ms, tasks)
    return windows_from_panes(panes, keys, size_ms, slide_ms, count_col, method, chunk_panes, tasks)


def window_start_ms(end_ms: Column, size_ms: int) -> Column:
    """Start of the window ending at ``end_ms``."""
    return end_ms - F.lit(size_ms)
