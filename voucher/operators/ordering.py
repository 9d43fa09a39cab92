"""Ordering helpers: catalogue-id order, bounded pages and global ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def guid_order() -> list[Column]:
    """guid ascending by UTF-8 bytes with null guids last, ties by specimen_id."""
    return [F.col("guid").asc_nulls_last(), F.col("specimen_id").asc_nulls_last()]


def top_ranked(df: DataFrame, order: Sequence[Column], limit: int, offset: int = 0, rank_col: str = "rank") -> DataFrame:
    """Rows at positions offset+1 .. offset+limit of ``order``, with their rank.

    ``orderBy().limit()`` plans a distributed top-k (TakeOrderedAndProject);
    only the offset+limit survivors are numbered, in one small task.
    """
    head = df.orderBy(*order).limit(offset + limit)
    ranked = head.select("*", F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col))
    return ranked.where(F.col(rank_col) > offset)


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1..N in ``order`` without moving all rows to one task.

    The frame is range-partitioned and sorted; each row gets a
    monotonically increasing id, rows per partition are counted (one small
    row per partition) and turned into running offsets, which are broadcast
    back.  The sorted frame is checkpointed so the ids stay stable.
    """
    ordered = df.orderBy(*order).select("*", F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__mid"))
    ordered = ordered.checkpoint(eager=True)
    starts = ordered.groupBy("__pid").agg(F.min("__mid").alias("__first"), F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = starts.select("__pid", "__first", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__before"))
    ranked = ordered.join(F.broadcast(offsets), "__pid").select(
        "*", (F.col("__before") + F.col("__mid") - F.col("__first") + 1).cast("int").alias(rank_col)
    )
    return ranked.drop("__pid", "__mid", "__first", "__before")


def ranked_counts(
    counts: DataFrame, count_col: str, key_cols: Sequence[str], limit: int | None = None, rank_col: str = "rank"
) -> DataFrame:
    """Rank buckets by count descending, then keys ascending (UTF-8 bytes), from 1."""
    order = [F.col(count_col).desc()] + [F.col(k).asc_nulls_last() for k in key_cols]
    if limit is not None:
        return top_ranked(counts, order, limit, rank_col=rank_col)
    return global_rank(counts, order, rank_col=rank_col)


def ranked_within(
    counts: DataFrame, group_cols: Sequence[str], order: Sequence[Column], limit: int, rank_col: str = "rank"
) -> DataFrame:
    """Top ``limit`` rows of each group by ``order``, with their rank.

    A row_number filter lets Spark insert a per-partition group limit before
    the shuffle, so a hot group sends at most ``limit`` rows per map task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return counts.select("*", F.row_number().over(w).cast("int").alias(rank_col)).where(F.col(rank_col) <= limit)


def with_running_total(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], amount: Column, running: str = "running", total: str = "total"
) -> DataFrame:
    """Add the sum of ``amount`` up to and with each row of its group, and the group's whole sum.

    Rows are range-partitioned by group and order, so a very large group
    spreads over many tasks; the partitions' own sums (one row per group and
    partition) carry the totals from one to the next.  Rows that tie in
    ``order`` are taken in any order; keys must not be null.
    """
    parted = rows.withColumn("__n", amount).repartitionByRange(*keys, *order).withColumn("__part", F.spark_partition_id()).checkpoint()
    group = Window.partitionBy(*keys)
    sums = parted.groupBy("__part", *keys).agg(F.sum("__n").alias("__sum")).select(
        "__part", *keys, F.sum("__sum").over(group).alias(total),
        F.coalesce(F.sum("__sum").over(group.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"),
    )
    here = Window.partitionBy("__part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = parted.select("*", F.sum("__n").over(here).alias("__here")).join(sums, ["__part", *keys])
    return summed.withColumn(running, F.col("__before") + F.col("__here")).select(*rows.columns, running, total)


def discrete_percentiles(values: DataFrame, keys: Sequence[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Per group and named percentage, the smallest value with at least that share of values at or below it."""
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    ranked = with_running_total(counts, keys, [value], F.col("n"))
    return ranked.groupBy(*keys).agg(
        *[F.min(F.when(F.col("running") * 100 >= F.col("total") * p, F.col(value))).alias(name) for name, p in percents.items()]
    )
