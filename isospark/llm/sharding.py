"""Reproducible shuffled shards: a keyed permutation of row numbers gives shard and slot by arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isospark.llm.numbering import running_total

ROUNDS = 4
# Factor pairs tried for the smallest domain that covers all row numbers.
DOMAIN_TRIES = 1000


def permutation_domain(n: int) -> tuple[int, int]:
    """Factors ``(a, b)`` with ``a * b >= n`` and as little excess as found near the square root."""
    root = max(1, math.isqrt(n))
    return min(((a, -(-n // a)) for a in range(root, root + DOMAIN_TRIES)), key=lambda f: f[0] * f[1])


def permute(x: Column, a: int, b: int, seed: int) -> Column:
    """One pass of a Feistel network over ``[0, a * b)``: halves modulo ``a`` and ``b`` take turns."""
    left, right = F.pmod(x, F.lit(a)), F.call_function("div", x, F.lit(a))
    for i in range(ROUNDS):
        key = F.lit(seed * ROUNDS + i)
        if i % 2 == 0:
            left = F.pmod(left + F.pmod(F.xxhash64(right, key), F.lit(a)), F.lit(a))
        else:
            right = F.pmod(right + F.pmod(F.xxhash64(left, key), F.lit(b)), F.lit(b))
    return left + right * F.lit(a)


def shuffled_position(row_number: Column, n: int, seed: int) -> Column:
    """The place of a row number in a keyed permutation of ``[0, n)``.

    Numbers that the network sends past ``n`` walk on along their cycle until
    they fall inside. A walk meets each of the ``a * b - n`` outside numbers at
    most once, which bounds its length.
    """
    a, b = permutation_domain(n)
    first = permute(row_number, a, b, seed)
    excess = a * b - n
    if not excess:
        return first
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(excess)), first,
                       lambda p, _: F.when(p < n, p).otherwise(permute(p, a, b, seed)))
    return F.when(first < n, first).otherwise(walk)


def shard_rows(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal all rows into ``shards`` shards in shuffled order; adds ``shard`` (int) and ``slot`` (long).

    Shard sizes differ by one row at most and slots have no gaps. The result
    depends on the rows, ``shards`` and ``seed`` only, never on partitioning.
    Rows get global numbers in the order of a hash of all their columns; equal
    rows are counted first and numbered together, then expanded again, so any
    number of copies stays cheap. Nulls and empty strings are ordinary values.
    An empty table stays empty. Existing columns named ``shard`` or ``slot``
    are replaced.
    """
    df = df.drop("shard", "slot")
    columns = df.columns
    rows = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = running_total(rows, F.col("_copies"), F.xxhash64(*columns), columns, "_first")
    n = df.count()
    if not n:
        return df.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    each = numbered.select(*columns, F.explode(F.sequence("_first", F.col("_first") + F.col("_copies") - 1)).alias("_row"))
    placed = each.withColumn("_place", shuffled_position(F.col("_row"), n, seed))
    return placed.select(
        *columns,
        F.pmod("_place", F.lit(shards)).cast("int").alias("shard"),
        F.call_function("div", F.col("_place"), F.lit(shards)).alias("slot"),
    )
