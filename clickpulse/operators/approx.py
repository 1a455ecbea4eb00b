"""Bounded-memory summaries: heavy hitters per group, mergeable distinct-count sketches.

Both use Spark's sketch aggregates, which combine in every task before the shuffle and keep
a fixed number of entries per group, whatever the data size. Distinct-count sketches merge
without rereading rows, so hourly sketches roll up to days and to the whole period.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size: 2^14 registers, about 0.8 % standard error.
DEFAULT_LG_K = 14
# A frequent-items sketch that tracks m items is off by at most this share of the rows, over m.
ITEM_SKETCH_ERROR = 3.5


def heavy_hitters(
    df: DataFrame,
    group_col: str,
    key_col: str,
    support: float = 0.01,
    error: float = 0.0025,
    out_col: str = "est_cnt",
) -> DataFrame:
    """Keys holding at least ``support`` of their group's rows, with counts within ``error``.

    Every key with ``count >= support * N`` is reported, no key with
    ``count < (support - error) * N``, and ``count <= est <= count + error * N`` (``N`` the
    group's rows). Returns ``group_col, key_col, out_col``.
    """
    if not 0 < error < support <= 1:
        raise ValueError("need 0 < error < support <= 1")
    # No more keys than this can reach the reported share.
    reported = math.ceil(1 / (support - error))
    tracked = max(math.ceil(ITEM_SKETCH_ERROR / error), reported)
    top = F.call_function("approx_top_k", F.col(key_col), F.lit(reported), F.lit(tracked))
    summed = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("_rows"), top.alias("_top"))
    items = summed.select(group_col, "_rows", F.explode("_top").alias("_item"))
    return items.where(F.col("_item.count") >= F.lit(support) * F.col("_rows")).select(
        group_col, F.col("_item.item").alias(key_col), F.col("_item.count").alias(out_col)
    )


def distinct_sketch(df: DataFrame, group_cols: list[str], value_col: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """An HLL sketch of the distinct ``value_col`` per group: ``group_cols..., sketch``."""
    return df.groupBy(*group_cols).agg(F.hll_sketch_agg(value_col, lg_k).alias("sketch"))


def merge_sketches(sketches: DataFrame, group_cols: list[str]) -> DataFrame:
    """Union sketches per coarser group: ``group_cols..., sketch``."""
    return sketches.groupBy(*group_cols).agg(F.hll_union_agg("sketch").alias("sketch"))


def sketch_estimate(col: str = "sketch"):
    return F.hll_sketch_estimate(F.col(col))
