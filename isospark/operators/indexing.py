"""Dense 0-based numbering of rows within groups, without a global window.

Lines that know their place in a file are numbered by blocks of line numbers
(``number_lines``): counts per block give the offsets, and nothing is sorted
beyond a block. Where the rows of a block already lie together, they are
numbered without a shuffle (``number_pieces``). Rows in any other order go
through ``dense_index``.

There, a window over a whole group would pull every row of a hot group into one
task. Instead rows are range-partitioned on (group, order), sorted inside each
partition, and tagged with their partition and a per-partition counter. The
tagged rows are written once to the shared checkpoint folder so the counters
are fixed; per (partition, group) counts then give each group's offset in every
partition. Only that small table of counts is windowed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isospark.runtime import broadcast_small, stored

# A block of line numbers is ranked by one task.
BLOCK_LINES = 50_000


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """``df`` written to this application's work folder and read back, which cuts its lineage."""
    return stored(df, label)


def dense_index(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    name: str,
    num_partitions: int | None = None,
    keep_input: bool = True,
    kept: list[str] | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its ``keys`` group.

    ``order`` must be a total order inside each group (add a unique column to
    break ties), so the positions are the same for any input partitioning.
    ``keep_input=False`` skips keeping the input in executor storage, for
    inputs that are already cheap to read twice (a persisted or written table).
    ``kept`` names the columns to return besides ``keys``; by default all.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [*[F.col(k) for k in keys], *[F.col(o) if isinstance(o, str) else o for o in order]]
    # The range partitioner samples its input before shuffling it; keeping the
    # input in executor storage lets both passes share one computation. Lost
    # blocks are simply recomputed, and the written table below cuts lineage.
    source = df.persist(StorageLevel.MEMORY_AND_DISK) if keep_input else df
    ranged = source.repartitionByRange(parts, *sort_cols).sortWithinPartitions(*sort_cols)
    tagged = ranged.withColumn("_part", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    if kept is not None:
        tagged = tagged.select(*dict.fromkeys([*keys, *kept]), "_part", "_mono")
    tagged = materialize(tagged, "index")
    if keep_input:
        source.unpersist()
    counts = tagged.groupBy("_part", *keys).agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    # Broadcast, so that the numbered rows are not shuffled again by every reader.
    return (
        tagged.join(broadcast_small(stored(offsets, "offsets")), ["_part", *keys])
        .withColumn(name, F.col("_offset") + F.col("_mono") - F.col("_first"))
        .drop("_part", "_mono", "_first", "_offset")
    )


def number_pieces(
    rows: DataFrame, key: str, piece: list[str], order: list[str], name: str, counted: Column
) -> DataFrame:
    """Add ``name``: the 0-based position of each ``counted`` row within its ``key``, by ``piece``, then ``order``.

    Every piece of a key must lie in one partition, or in several that follow
    each other, as in a file that is read by many tasks. Then each task orders
    its own rows, the result is written once, and nothing is shuffled but
    counts. Rows that are not counted stay, with a null in ``name``.
    """
    ordered = rows.withColumn("_counted", counted).sortWithinPartitions(key, "_counted", *piece, *order)
    tagged = stored(ordered.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    # The upper bits of such an id are the number of the partition.
    task = F.shiftright("_row", 33).alias("_task")
    sizes = tagged.where("_counted").groupBy(key, *piece, task).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_size"), F.min(F.struct(*order)).alias("_start"))
    before = Window.partitionBy(key).orderBy(*piece, "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, *piece, "_task", (F.coalesce(F.sum("_size").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    placed = tagged.withColumn("_task", task).join(
        broadcast_small(stored(offsets, "offsets")), [key, *piece, "_task"], "left")
    return placed.withColumn(name, F.when(F.col("_counted"), F.col("_row") + F.col("_shift"))).select(*rows.columns, name)


def line_block(line: str = "line_no", block_lines: int = BLOCK_LINES) -> Column:
    """The block of line numbers that a line belongs to; lines without a number come before all others."""
    return F.coalesce(F.floor(F.col(line) / F.lit(block_lines)), F.lit(-1 << 62))


def number_lines(
    lines: DataFrame,
    key: str,
    name: str,
    line: str = "line_no",
    tie: str = "row_id",
    wanted: DataFrame | None = None,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its ``key`` by ``line``, then ``tie``.

    ``lines`` is read twice, once for its counts per block of line numbers, so
    it should be a written table. Rows without a line number come first. With
    ``wanted`` (a small table with ``key`` and ``line``) only rows of blocks
    that hold a wanted line are ranked and returned; their positions still
    count all rows.
    """
    block = line_block(line, block_lines).alias("_block")
    before = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lines.select(key, block).groupBy(key, "_block").count().select(
        key, "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    if wanted is not None:
        offsets = offsets.join(F.broadcast(wanted.select(key, block).distinct()), [key, "_block"], "left_semi")
    rows = lines.select("*", block).join(broadcast_small(stored(offsets, "blocks")), [key, "_block"])
    rank = F.row_number().over(Window.partitionBy(key, "_block").orderBy(line, tie))
    return rows.withColumn(name, F.col("_offset") + rank - 1).drop("_block", "_offset")
