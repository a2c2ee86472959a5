"""Running totals over tables of any size, without a single-task window."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, value: Column, order: Column, ties: list[str], into: str,
                  group: Column | None = None) -> DataFrame:
    """Add ``into``: the sum of ``value`` over the rows before this one, per ``group``.

    Rows are ordered by ``order``, a uniform 64-bit hash, then by ``ties``. The
    hash range is cut into about ``sqrt(n)`` blocks; each block is summed, the
    block sums are accumulated, and a window runs inside every block only. A
    group that holds most rows is therefore spread over many tasks. ``df`` is
    read twice, so it must give the same rows each time.
    """
    bits = max(1, math.ceil(math.log2(max(df.count(), 1) + 1) / 2))
    keyed = df.withColumns({
        "_group": F.lit(0) if group is None else group,
        "_order": order,
        "_value": value.cast("long"),
    }).withColumn("_block", F.shiftrightunsigned("_order", 64 - bits))
    earlier = Window.partitionBy("_group").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keyed.groupBy("_group", "_block").agg(F.sum("_value").alias("_sum"))
        .select("_group", "_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    )
    inside = (Window.partitionBy("_group", "_block").orderBy("_order", *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (
        keyed.join(offsets, ["_group", "_block"])
        .withColumn(into, F.col("_offset") + F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .drop("_group", "_block", "_order", "_value", "_offset")
    )
