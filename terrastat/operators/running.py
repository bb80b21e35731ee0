"""Running totals over an order, without one task for the whole order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrastat.operators.columns import q


def running_total(
    df: DataFrame, value: Column, order_by: Sequence[str], block: Column, out: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over this row and all before it.

    ``block`` cuts each partition's order into stretches (a decade of years,
    a split of a file): equal for neighbours, and never falling along the
    order.  Rows are summed inside their block, one task per block; only the
    blocks' own totals, one row each, meet in one ordered window.  Null values
    add nothing; rows need a non-null block.
    """
    keys = [q(c) for c in partition_by]
    rows = df.withColumn("_block", block).withColumn("_value", F.coalesce(value, F.lit(0)))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys, "_block").agg(F.sum("_value").alias("_sum"))
    starts = totals.select(
        F.struct(*keys, "_block").alias("_key"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")
    )
    inside = Window.partitionBy(*keys, "_block").orderBy(*[q(c) for c in order_by])
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = rows.withColumn("_inside", F.sum("_value").over(upto)).withColumn("_at", F.struct(*keys, "_block"))
    joined = summed.join(starts, F.col("_at") == F.col("_key"))
    kept = [q(c) for c in df.columns if c != out]
    return joined.select(*kept, (F.col("_inside") + F.col("_start")).alias(out))
