"""Ranks and running sums within groups, without gathering a group into one task.

A plain window (``Window.partitionBy(group).orderBy(x)``) sends every row of
a group to one task. When one group holds a large share of all rows, that
task holds them all. Both operators here split each group into *blocks* of
consecutive order values (``block = order // block_size``):

1. per ``(group, block)``, an aggregate (count or sum) that combines
   partially before the shuffle;
2. per group, a running total over its blocks only: a window whose rows
   are blocks, so a group of ``n`` rows has about ``n / block_size`` of them;
3. per ``(group, block)``, the window over the rows of that block, which
   the many blocks of a large group spread over many tasks.

The result is the block's starting total plus the position inside the block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order values per block: large enough that the block-level window is small,
# small enough that one block is cheap to sort in one task.
DEFAULT_BLOCK = 4096


def _block(order: Column, block_size: int) -> Column:
    return F.floor(order / F.lit(block_size)).cast("bigint")


def blocked_rank(df: DataFrame, group: list[str], order: str, out: str = "rank",
                 block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """``df`` with ``out`` = 1 + the rows of the same group with a smaller ``order``.

    ``order`` must be an integer column; ties share a rank, as with ``rank()``.
    """
    blk = "_blk"
    rows = df.withColumn(blk, _block(F.col(order), block_size))
    counts = rows.groupBy(*group, blk).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *group, blk, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    inside = Window.partitionBy(*group, blk).orderBy(order)
    ranked = rows.withColumn("_r", F.rank().over(inside))
    return ranked.join(starts, [*group, blk]).withColumn(
        out, (F.col("_start") + F.col("_r")).cast("int")
    ).drop(blk, "_n", "_start", "_r")


def blocked_offsets(df: DataFrame, group: list[str], order: str, size: str,
                    out: str = "offset", block_size: int = DEFAULT_BLOCK,
                    block_of: Column | None = None) -> DataFrame:
    """``df`` with ``out`` = the sum of ``size`` over earlier rows of the group.

    Rows are ordered by ``order`` (any orderable column, unique within a
    group). ``block_of`` gives each row's block and must not decrease along
    ``order``; by default it is ``order // block_size`` for integer orders.
    """
    blk = "_blk"
    rows = df.withColumn(blk, block_of if block_of is not None else _block(F.col(order), block_size))
    sums = rows.groupBy(*group, blk).agg(F.sum(size).alias("_s"))
    before_blk = Window.partitionBy(*group).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        *group, blk, F.coalesce(F.sum("_s").over(before_blk), F.lit(0)).cast("bigint").alias("_start")
    )
    before = Window.partitionBy(*group, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = rows.withColumn("_in", F.coalesce(F.sum(size).over(before), F.lit(0)).cast("bigint"))
    return inner.join(starts, [*group, blk]).withColumn(
        out, (F.col("_start") + F.col("_in")).cast("bigint")
    ).drop(blk, "_s", "_start", "_in")
