"""URL rules at scale: a blocked Bloom filter passes possible hits to an exact join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter is one array of 64-bit blocks. Past this size it only lets more
# false positives through to the exact join, so it can always be broadcast.
MAX_BLOCKS = 1 << 20
KEYS_PER_BLOCK = 4


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(key_hash: Column) -> Column:
    """Four of a block's 64 bits, from the upper parts of the key's hash."""
    bits = None
    for shift in (24, 34, 44, 54):
        place = F.shiftrightunsigned(key_hash, shift).bitwiseAND(F.lit(63)).cast("int")
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), place)
        bits = bit if bits is None else bits.bitwiseOR(bit)
    return bits


def bloom_filter(keys: DataFrame, key: str) -> tuple[DataFrame, int]:
    """A one-row table with the filter's blocks as ``array<long>``, and the number of blocks."""
    blocks = 1
    while blocks * KEYS_PER_BLOCK < keys.count() and blocks < MAX_BLOCKS:
        blocks *= 2
    hashed = keys.select(F.xxhash64(key).alias("h"))
    filled = hashed.groupBy(F.pmod("h", F.lit(blocks)).alias("block")).agg(F.bit_or(_bits(F.col("h"))).alias("bits"))
    every = keys.sparkSession.range(blocks).withColumnRenamed("id", "block").join(filled, "block", "left")
    listed = F.array_sort(F.collect_list(F.struct("block", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
    return every.agg(F.transform(listed, lambda b: b["bits"]).alias("blocks")), blocks


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` strings. A rule fits its
    host and all subdomains when the URL's path starts with the rule's path;
    the longest fitting rule (host and path together) decides, and ``default``
    holds where none fits. A rule listed twice counts once, with its
    alphabetically last verdict. Null URLs and strings without ``://`` have an
    empty host and path and get the default. Columns of those four names that
    ``pages`` already has are replaced.

    Each distinct URL yields one key per shape (number of host labels, path
    length) that occurs in the rules. Keys that the filter cannot rule out are
    joined with the rules exactly, so false positives never decide. The joins
    have one row per key on the rules' side and one per URL on the pages'.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    listed = (
        rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
        .withColumns({"key": F.concat("host", F.lit("\n"), "path"), "rule": F.concat("host", "path")})
    )
    blocks, n_blocks = bloom_filter(listed, "key")
    # Few label counts and path lengths occur in a list, so the shapes stay few.
    shapes = listed.agg(F.collect_set(F.struct(
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length"))))
    parts = pages.select(F.col(url).alias("_url")).where(F.col("_url").isNotNull()).distinct().withColumns(
        {"host": host_of(F.col("_url")), "path": path_of(F.col("_url"))})
    labels = F.length("host") - F.length(F.replace("host", F.lit("."), F.lit(""))) + 1
    keys = (
        parts.withColumn("_shapes", shapes.scalar())
        .select("_url", "host", "path", F.inline("_shapes"))
        .where((labels >= F.col("labels")) & (F.length("path") >= F.col("length")))
        .select("_url", F.expr("concat(substring_index(host, '.', -labels), '\n', left(path, length))").alias("key"))
    )
    h = F.xxhash64("key")
    block = F.get(blocks.scalar(), F.pmod(h, F.lit(n_blocks)).cast("int"))
    possible = keys.where(block.bitwiseAND(_bits(h)) == _bits(h))
    decided = (
        possible.join(listed.select("key", "rule", "verdict"), "key")
        .groupBy("_url").agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("_best"))
    )
    return pages.join(decided, F.col(url) == F.col("_url"), "left").select(
        *pages.columns, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"),
        F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(default)).alias("verdict"),
    )
