"""Row positions over a total order without funnelling rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.session import cut_lineage


def with_positions(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add 1-based consecutive positions in ``order``, computed in parallel.

    A window without PARTITION BY would move every row into one task. Instead the
    rows are range-partitioned by the sort; within a partition,
    ``monotonically_increasing_id`` (partition id in the upper bits, row index in the
    lower 33) gives each row's index in sorted order, and a table with one row per
    partition (its row count) gives each partition its offset. Only that table, one
    row per partition, is broadcast. The numbered rows are checkpointed first, as a second
    sort could split the ranges differently. ``order`` must be a total order (end it with
    unique columns) for positions to repeat run to run.
    """
    part, local = "__part", "__local"
    numbered = cut_lineage(df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias(part),
        (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + F.lit(1)).alias(local),
    ))
    sizes = numbered.groupBy(part).agg(F.max(local).alias("__n"))
    offsets = sizes.select(
        part,
        (F.sum("__n").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"),
    )
    out = numbered.join(F.broadcast(offsets), part)
    return out.select(
        (F.coalesce(F.col("__offset"), F.lit(0)) + F.col(local)).alias(name),
        *[F.col(c) for c in df.columns],
    )


def top_rows(df: DataFrame, order: list[Column], n: int, name: str = "pos") -> DataFrame:
    """The first ``n`` rows in ``order`` with positions 1..n.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge of at
    most n rows per partition, so only those rows meet in one task.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias(name), *[F.col(c) for c in df.columns]
    )
