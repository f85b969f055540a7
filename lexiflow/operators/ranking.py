"""Distributed dense ranks without a single-partition window.

A window with no partition (or partitioned only by a class) puts the whole
table in one task.  Instead the table is range-partitioned on the sort key and
sorted within partitions; ``monotonically_increasing_id`` then carries the
partition number in its high bits and the position inside the partition in its
low 33 bits.  Per-partition row counts (one row per partition and group) give
the offsets, which join back by broadcast.  The sorted table is checkpointed
first, so the counts and the rows come from the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from lexiflow.session import materialize

_LOW_BITS = 33


def row_number_by(df: DataFrame, by: list[str], order: list[Column | str], out: str) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its ``by`` group in ``order``.

    ``order`` must be a total order inside each group (ties broken by the caller).
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    keyed = df.repartitionByRange(*[F.col(c) for c in by], *order_cols).sortWithinPartitions(
        *[F.col(c) for c in by], *order_cols
    )
    keyed = materialize(keyed.withColumn("_mid", F.monotonically_increasing_id()))
    keyed = keyed.withColumn("_pid", F.shiftright("_mid", _LOW_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    )
    group_cols = [F.col(c) for c in by]
    counts = keyed.groupBy(*by, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    running = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0))).drop("_n")
    ranked = keyed.join(F.broadcast(offsets), on=[*by, "_pid"], how="inner")
    return ranked.withColumn(out, F.col("_offset") + F.col("_local") - F.col("_first")).drop(
        "_mid", "_pid", "_local", "_offset", "_first"
    )


def running_totals(df: DataFrame, by: list[str], order: list[Column | str], values: list[str]) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows up to and including this one in ``order``.

    Same layout as :func:`row_number_by`: a range-partitioned, checkpointed
    sort; running sums inside each partition (a window keyed by the partition
    number, whose groups are single partitions) plus per-partition totals of
    earlier partitions, joined by broadcast.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    keyed = df.repartitionByRange(*[F.col(c) for c in by], *order_cols).sortWithinPartitions(
        *[F.col(c) for c in by], *order_cols
    )
    keyed = materialize(keyed.withColumn("_mid", F.monotonically_increasing_id()))
    keyed = keyed.withColumn("_pid", F.shiftright("_mid", _LOW_BITS))
    totals = keyed.groupBy(*by, "_pid").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    earlier = Window.partitionBy(*[F.col(c) for c in by]).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_pid", *[F.coalesce(F.sum(f"_t_{v}").over(earlier), F.lit(0)).alias(f"_o_{v}") for v in values]
    )
    local = Window.partitionBy("_pid", *by).orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    with_local = keyed.select("*", *[F.sum(v).over(local).alias(f"_l_{v}") for v in values])
    joined = with_local.join(F.broadcast(offsets), on=[*by, "_pid"])
    out = joined.select(
        *[c for c in df.columns], *[(F.col(f"_o_{v}") + F.col(f"_l_{v}")).alias(f"cum_{v}") for v in values]
    )
    return out
