"""Ranking scored rows: top N per group and total orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isospark.operators.indexing import dense_index

# Each group is cut into this many parts whose own top N are taken first.
TOP_PARTS = 64


def top_n(df: DataFrame, keys: list[str], score: str, tie: str, n: int, rank: str = "rank") -> DataFrame:
    """The min(n, group size) highest ``score`` rows per group, ranked from 1.

    Ties are broken by ``tie`` ascending, so the chosen set is unique. The top N
    of every part of a group are found first, so that no task sorts a whole hot
    group; the top N of those are the group's.
    """
    if n < 1:
        raise ValueError("N must be at least 1")
    order = [F.col(score).desc(), F.col(tie).asc()]
    parts = Window.partitionBy(*keys, F.pmod(F.xxhash64(tie), F.lit(TOP_PARTS))).orderBy(*order)
    first = df.withColumn(rank, F.row_number().over(parts)).where(F.col(rank) <= n).drop(rank)
    return first.withColumn(rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col(rank) <= n)


def rank_by_score(df: DataFrame, keys: list[str], score: str, tie: str, rank: str = "rank") -> DataFrame:
    """Add ``rank``: 1-based place by ``score`` descending, then ``tie`` ascending.

    A range-partitioned sort spreads groups of any size over many tasks.
    """
    out = dense_index(df, keys, [F.col(score).desc(), F.col(tie).asc()], "_pos")
    return out.withColumn(rank, F.col("_pos") + 1).drop("_pos")
