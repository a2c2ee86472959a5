"""Shards by permuted row numbers: a true permutation, balanced sizes, same result for any partitioning."""

from collections import Counter

from pyspark.sql import functions as F

from isospark.llm.sharding import shard_rows, shuffled_position


def test_positions_are_a_permutation_for_any_row_count(spark):
    for n in (1, 2, 3, 7, 50, 1009, 20_011):
        got = [r[0] for r in spark.range(n).select(shuffled_position(F.col("id"), n, 5)).collect()]
        assert sorted(got) == list(range(n))
        if n > 10_000:
            assert abs(sum(abs(i - p) for i, p in enumerate(got)) / n**2 - 1 / 3) < 0.06


def test_counts_differ_by_one_and_slots_have_no_gaps(spark):
    # Made-up rows with nulls, empty texts, copies and a column whose name clashes.
    rows = [(i % 90 if i % 7 else None, "" if i % 5 == 0 else "x" * (i % 3), 9) for i in range(200)] + [(None, None, 9)] * 100
    df = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    out = shard_rows(df, 7, seed=1).collect()
    assert Counter((r["doc_id"], r["text"]) for r in out) == Counter((r[0], r[1]) for r in rows)
    slots = {}
    for r in out:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_partitioning_does_not_matter_and_empty_tables_stay_empty(spark):
    df = spark.range(500).withColumn("text", F.col("id").cast("string"))
    a = {tuple(r) for r in shard_rows(df.repartition(3), 4).collect()}
    assert a == {tuple(r) for r in shard_rows(df.repartition(11, "text"), 4).collect()}
    assert shard_rows(df.limit(0), 4).collect() == []
