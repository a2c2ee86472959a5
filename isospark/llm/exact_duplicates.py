"""Exact duplicates: texts grouped by a 128-bit hash, compared byte by byte inside each group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isospark.runtime import stored

DIGEST_BITS = 128

# A group is spread over all tasks if it holds more than this share of the rows; there are fewer than 1000 such groups.
HOT_SHARE = 0.001


def one_space(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", digest_bits: int = DIGEST_BITS) -> DataFrame:
    """Which texts are identical up to the amount of white space, and which row of each group stays.

    One row per row of ``docs``: its id, ``keep_id`` (the smallest id with that
    text), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.
    Null texts count as empty, and empty texts equal each other. A null id stays
    only in a group without other ids. Of several rows with the smallest id one
    stays. Other columns are ignored; an empty table gives an empty result.

    Texts are combined inside each task before they move, so a text that fills
    a third of the table moves once per task. ``digest_bits`` is the length of
    the hash; texts that share a hash and differ are told apart at any length.
    """
    whole = one_space(F.col(text))
    hashed = docs.select(F.col(id).alias("_id"), whole.alias("_text")).withColumn("_sha", F.sha2("_text", 256))
    hashed = hashed.withColumn("_hash", F.substring("_sha", 1, digest_bits // 4))
    groups = _groups(hashed)
    clashing = groups.where("_texts > 1").select("_hash", F.lit(True).alias("_clash"))
    if not clashing.isEmpty():
        # At 128 bits hardly any hash clashes, whatever the size of the table, so these fit every task.
        hashed = hashed.join(F.broadcast(clashing), "_hash", "left").withColumn(
            "_hash", F.when(F.col("_clash"), F.concat("_hash", "_text")).otherwise(F.col("_hash")))
        groups = _groups(hashed)

    total = groups.agg(F.sum("_size")).first()[0] or 0
    groups = groups.where("_size > 1").drop("_texts")
    is_hot = F.col("_size") > F.lit(max(1, int(total * HOT_SHARE)))
    hot = groups.where(is_hot).select("_hash", F.col("_keep").alias("_hot_keep"), F.col("_size").alias("_hot_size"))
    # Rows of hot groups know their result now and go anywhere; a key of their own keeps them apart.
    rows = hashed.select("_id", "_sha", "_hash").join(F.broadcast(hot), "_hash", "left").withColumn(
        "_hash", F.when(F.col("_hot_size").isNull(), F.col("_hash")).otherwise(F.concat(F.lit("#"), F.xxhash64("_id"))))
    first = F.row_number().over(Window.partitionBy("_hash", "_id", "_sha").orderBy("_sha")) == 1
    keep = (F.when(F.col("_hot_size").isNotNull(), F.col("_hot_keep"))
            .when(F.col("_size").isNotNull(), F.col("_keep")).otherwise(F.col("_id")))
    return rows.join(groups.where(~is_hot), "_hash", "left").select(
        F.col("_id").alias(id),
        keep.alias("keep_id"),
        F.coalesce("_hot_size", "_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("_id").eqNullSafe(keep) & first).alias("kept"),
        F.col("_sha").alias("text_sha256"),
    )


def _groups(hashed: DataFrame) -> DataFrame:
    """Rows, smallest id and number of different texts of each hash; grouping by the text compares its bytes."""
    texts = hashed.groupBy("_hash", "_text").agg(F.min("_id").alias("_keep"), F.count(F.lit(1)).alias("_size"))
    return stored(texts.groupBy("_hash").agg(
        F.min("_keep").alias("_keep"), F.sum("_size").alias("_size"), F.count(F.lit(1)).alias("_texts")), "equal-texts")
