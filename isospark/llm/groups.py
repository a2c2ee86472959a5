"""Grouped work on Arrow batches, and connected components of link tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isospark.runtime import broadcast_small, stored

# Made from the data of some items; tells which of the items ``rest`` are like item ``i``.
Likeness = Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]


def by_group(df: DataFrame, key: str, work: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """Run ``work`` on the rows of each ``key``, for tables with very many small groups.

    Rows are partitioned and sorted by the key and streamed; a task holds one
    group and one batch at a time.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def done() -> Iterator[pa.RecordBatch]:
            out = work(pa.Table.from_batches(held))
            if out is not None and out.num_rows:
                yield from out.to_batches()

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).dictionary_encode().indices.to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1), batch.num_rows]
            if held and held[-1].column(key)[-1] != batch.column(key)[0]:
                yield from done()
                held.clear()
            for start, end in zip(cuts, cuts[1:]):
                if start:
                    yield from done()
                    held.clear()
                held.append(batch.slice(start, end - start))
        if held:
            yield from done()

    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, key).sortWithinPartitions(key).mapInArrow(stream, schema)


def spread(n: int, linked: Callable[[int, np.ndarray], np.ndarray], most: int | None = None) -> list[tuple[int, int]] | None:
    """Spanning links of ``n`` items: every item is asked once which of the items not reached yet it links to.

    Dense groups are reached within a few steps, so their cost is near linear.
    The result is None if it would take more than ``most`` comparisons.
    """
    links, rest, asked = [], np.arange(n), 0
    while len(rest):
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            asked += len(rest)
            if most is not None and asked > most:
                return None
            hit = linked(at, rest)
            found, rest = rest[hit], rest[~hit]
            links += [(at, int(j)) for j in found]
            queue += found.tolist()
    return links


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` (the smallest reachable id) of every id in ``links`` (columns a and b of any ordered type).

    Each round hangs neighbours under the smallest id nearby, first those above
    an id, then those below; rounds grow with the logarithm of the largest
    component. Minima are combined before they are shuffled, so an id with very
    many links costs no single task.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % F.lit(1 << 40))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.union(lowest.select("a", F.col("m").alias("b"))).distinct(), "links")


def _links(group: pa.Table, pairs: list[tuple[int, int]]) -> pa.Table | None:
    if not pairs:
        return None
    a, b = np.array(pairs).T
    return pa.table({"a": group["item"].take(pa.array(a)), "b": group["item"].take(pa.array(b))})


def _within(group: pa.Table, likeness: Likeness) -> pa.Table | None:
    """Links that span the like items of one block."""
    return _links(group, spread(group.num_rows, likeness(group["data"].to_pylist())))


def _across(cell: pa.Table, likeness: Likeness) -> pa.Table | None:
    """Links from the asking items of a cell to items of other clusters, one for each cluster reached."""
    like, pairs = likeness(cell["data"].to_pylist()), []
    asks = cell["asks"].to_numpy()
    cluster = np.unique(np.array(cell["cluster"].to_pylist(), object), return_inverse=True)[1]
    for i in np.flatnonzero(asks):
        rest = np.flatnonzero(~asks & (cluster != cluster[i]))
        if not len(rest):
            continue
        found = rest[like(i, rest)]
        reached, first = np.unique(cluster[found], return_index=True)
        pairs += [(i, j) for j in found[first]]
        cluster[np.isin(cluster, reached)] = cluster[i]
    return _links(cell, pairs)


def connect(members: DataFrame, with_data: Callable[[DataFrame], DataFrame], likeness: Likeness) -> DataFrame:
    """Links (a, b) that connect all like items of each group, for groups of any size.

    ``members`` has ``group``, ``item`` (binary) and ``blocks``, the number of
    tasks that a group needs; ``with_data`` adds the items' ``data``. A group of one
    block is compared by one task. A larger one is cut into random blocks, twice,
    which joins nearly all items that have many like ones. Then every item outside
    the group's largest cluster meets all items of other clusters, block by block,
    so no link between two clusters is missed and no task holds more than two blocks.
    """

    def block(cut: int) -> Column:
        return F.pmod(F.xxhash64("item", F.lit(cut)), "blocks")

    def blockwise(rows: DataFrame, cut: int) -> DataFrame:
        cells = rows.select(F.xxhash64("group", block(cut)).alias("cell"), "item", "data")
        return by_group(cells, "cell", partial(_within, likeness=likeness), "a binary, b binary")

    links = stored(blockwise(with_data(members), 1), "links")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    rows = stored(with_data(large), "large-groups")
    links = links.union(stored(blockwise(rows, 2), "links"))
    clusters = components(links).select(F.col("id").alias("item"), F.col("root").alias("cluster"))
    rows = rows.join(clusters, "item", "left").withColumn("cluster", F.coalesce("cluster", "item"))
    largest = rows.groupBy("group", "cluster").count().groupBy("group").agg(
        F.max_by("cluster", F.struct("count", "cluster")).alias("largest"))
    rows = stored(rows.join(broadcast_small(stored(largest, "largest-clusters")), "group")
                  .withColumn("asks", F.col("cluster") != F.col("largest")).drop("largest"), "clustered")
    size = F.octet_length("data")
    asking = rows.groupBy("group").agg(
        F.ceil(F.first("blocks") * F.sum(F.when(F.col("asks"), size)) / F.sum(size)).alias("asking")).where("asking > 0")
    rows = rows.join(broadcast_small(stored(asking, "asking-blocks")), "group")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    answers = rows.withColumn("asks", F.lit(False)).withColumn("row", block(3)).withColumn("column", every("asking"))
    questions = rows.where("asks").withColumn("row", every("blocks")).withColumn(
        "column", F.pmod(F.xxhash64("item", F.lit(4)), "asking"))
    cells = answers.unionByName(questions).select(F.xxhash64("group", "row", "column").alias("cell"), "item", "data", "cluster", "asks")
    return links.union(by_group(cells, "cell", partial(_across, likeness=likeness), "a binary, b binary"))
