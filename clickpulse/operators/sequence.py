"""Order-dependent numbering and running maxima without gathering a group in one task.

A ``row_number`` or running aggregate partitioned by a coarse key (an hour, a whole table)
runs in a single task. These helpers split the order into contiguous ranges processed in
parallel and then add the per-range offsets, the classic two-pass parallel prefix scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.time import floor_div


def number_within_groups(df: DataFrame, group_col: str, order_cols: list[str], out_col: str, block_size: int) -> DataFrame:
    """Add ``out_col`` = 1, 2, ... within each group in ``order_cols`` order.

    The first order column is an integer (a time, say) and is cut into blocks of
    ``block_size``. Rows are numbered within their block, and a row's number adds the rows of
    the group's earlier blocks. Blocks depend on a row's own values alone, so the numbers are
    right however Spark partitions, reads or repeats either side. No task sees more than one
    block of one group; ``(group_col, *order_cols)`` should be unique.
    """
    blocked = df.withColumn("_block", floor_div(F.col(order_cols[0]), block_size))
    earlier = Window.partitionBy(group_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        blocked.groupBy(group_col, "_block")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(group_col, "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    )
    inside = Window.partitionBy(group_col, "_block").orderBy(*order_cols)
    numbered = blocked.withColumn("_place", F.row_number().over(inside)).join(before, [group_col, "_block"])
    return numbered.select(*df.columns, (F.col("_before") + F.col("_place")).alias(out_col))


def running_max_before(
    df: DataFrame,
    order_cols: list[str],
    value_col: str,
    out_col: str,
    position_col: str,
    block_rows: int = 1 << 20,
) -> DataFrame:
    """Add ``out_col``: the largest non-null ``value_col`` of all rows strictly before each row.

    The order is ``order_cols`` (for example source file and row index), of which
    ``position_col`` is an integer position (the row index within a file). Blocks of ``block_rows`` consecutive rows are scanned in parallel:
    a per-block maximum, a prefix maximum over the small block table, then a windowed
    running maximum inside each block.
    """
    outer = [c for c in order_cols if c != position_col]
    blocked = df.withColumn("_block", floor_div(F.col(position_col), block_rows))
    block_key = [*outer, "_block"]
    per_block = blocked.groupBy(*block_key).agg(F.max(value_col).alias("_block_max"))
    prior_blocks = Window.orderBy(*block_key).rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.withColumn("_carry", F.max("_block_max").over(prior_blocks)).drop("_block_max")
    inside = Window.partitionBy(*block_key).orderBy(position_col).rowsBetween(Window.unboundedPreceding, -1)
    scanned = blocked.withColumn("_inside", F.max(value_col).over(inside))
    return scanned.join(per_block, block_key, "left").withColumn(
        out_col, F.greatest(F.col("_carry"), F.col("_inside"))
    ).drop("_block", "_carry", "_inside")
