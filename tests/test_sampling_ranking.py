"""Exact sampling, dense numbering and top-N, checked against brute force."""

from __future__ import annotations

from pyspark.sql import functions as F

import isospark.operators.sampling as sampling
from isospark.functions.draws import permuted
from isospark.operators.indexing import dense_index, number_lines
from isospark.operators.ranking import rank_by_score, top_n
from isospark.operators.sampling import sample_exact, shuffle_positions


def _points(spark, sizes: dict[int, int]):
    rows = [(g, i, [float(i), float(g)]) for g, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "g long, point_id long, features array<double>")


def _params(spark, rows):
    return spark.createDataFrame(rows, "g long, seed long, k long")


def test_sample_exact_sizes_and_distinctness(spark):
    pts = _points(spark, {1: 100, 2: 5, 3: 1})
    got = sample_exact(pts, _params(spark, [(1, 42, 10), (2, 42, 10), (3, 42, 10)]), "g", "point_id", ["features"])
    rows = got.collect()
    by = {}
    for r in rows:
        by.setdefault(r["g"], []).append(r["point_id"])
    assert len(by[1]) == 10 and len(set(by[1])) == 10
    assert sorted(by[2]) == [0, 1, 2, 3, 4]
    assert by[3] == [0]


def test_sample_does_not_depend_on_partitioning(spark):
    pts = _points(spark, {1: 300})
    prm = _params(spark, [(1, 9, 25)])
    a = {r[1] for r in sample_exact(pts, prm, "g", "point_id", []).collect()}
    b = {r[1] for r in sample_exact(pts.repartition(11), prm, "g", "point_id", []).collect()}
    assert a == b and len(a) == 25


def test_shortfall_branch_keeps_samples_exact(spark, monkeypatch):
    pts = _points(spark, {1: 400, 2: 60})
    prm = _params(spark, [(1, 5, 100), (2, 5, 50)]).withColumn("n", F.when(F.col("g") == 1, 400).otherwise(60)).withColumn("draws", F.lit(3))

    def draw():
        got = sampling.sample_draws(pts, prm, "g", "point_id", "test", "draws", lambda _: F.col("k"), []).collect()
        assert len(got) == 450
        return {(r["g"], r["draw_id"], r["point_id"]) for r in got}

    plain = draw()
    assert len(plain) == 450
    # A negative margin makes the first pass come up short, exercising the redraw.
    monkeypatch.setattr(sampling, "MARGIN_SIGMAS", -30.0)
    monkeypatch.setattr(sampling, "MARGIN_FLOOR", -50.0)
    assert draw() == plain


def test_sampling_is_uniform_over_seeds(spark):
    runs = 240
    pts = spark.range(runs).select(F.col("id").alias("g"), F.explode(F.expr("sequence(0L, 39L)")).alias("point_id"))
    got = sample_exact(pts, _params(spark, [(g, g + 7, 10) for g in range(runs)]), "g", "point_id", [])
    hits = {r["point_id"]: r["count"] for r in got.groupBy("point_id").count().collect()}
    sd = (runs * 0.25 * 0.75) ** 0.5
    assert sum(hits.values()) == runs * 10
    assert all(abs(hits.get(i, 0) - runs / 4) <= 4 * sd for i in range(40))


def test_dense_index_matches_row_number(spark):
    rows = [(g, i * 7 % 101, i) for g in (1, 2, 3) for i in range(200 if g == 1 else 13)]
    df = spark.createDataFrame(rows, "g long, v long, u long").repartition(5)
    got = dense_index(df, ["g"], ["v", "u"], "pos", num_partitions=9).collect()
    expected = {}
    for g in (1, 2, 3):
        mine = sorted([(v, u) for gg, v, u in rows if gg == g])
        for pos, (v, u) in enumerate(mine):
            expected[(g, v, u)] = pos
    assert len(got) == len(rows)
    assert all(expected[(r["g"], r["v"], r["u"])] == r["pos"] for r in got)


def test_shuffle_is_a_permutation(spark):
    pts = _points(spark, {1: 50, 2: 7})
    seeds = spark.createDataFrame([(1, 3), (2, 3)], "g long, seed long")
    out = shuffle_positions(pts, seeds, "g", "point_id").collect()
    for g, n in ((1, 50), (2, 7)):
        pos = sorted(r["new_position"] for r in out if r["g"] == g)
        assert pos == list(range(n))


def test_top_n_fixture_and_short_groups(spark):
    df = spark.createDataFrame([(0, i, s) for i, s in enumerate([0.3, 0.9, 0.5, 0.8, 0.2])] + [(1, 0, 0.1), (1, 1, 0.1)],
                               "m long, point_id long, anomaly_score double")
    got = top_n(df, ["m"], "anomaly_score", "point_id", 3).orderBy("m", "rank").collect()
    assert [r["point_id"] for r in got if r["m"] == 0] == [1, 3, 2]
    assert [r["point_id"] for r in got if r["m"] == 1] == [0, 1]
    big = top_n(df, ["m"], "anomaly_score", "point_id", 5).where("m = 1").count()
    assert big == 2
    ranked = rank_by_score(df, ["m"], "anomaly_score", "point_id").where("m = 0").orderBy("rank").collect()
    assert [r["point_id"] for r in ranked] == [1, 3, 2, 0, 4]
    assert df.select(F.lit(1)).count() == 7


def test_lines_are_numbered_by_blocks(spark):
    rows = [(g, None if i % 50 == 0 else i * 13 % 997 - 5, i) for g in (1, 2) for i in range(400 if g == 1 else 9)]
    df = spark.createDataFrame(rows, "g long, line_no long, row_id long").repartition(5)
    expected = {}
    for g in (1, 2):
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        expected |= {(g, r[2]): i for i, r in enumerate(mine)}
    for size in (1, 7, 1_000_000):
        got = number_lines(df, "g", "pos", block_lines=size).collect()
        assert {(r["g"], r["row_id"]): r["pos"] for r in got} == expected and len(got) == len(rows)
    wanted = df.where("row_id in (3, 8, 100)")
    some = {(r["g"], r["row_id"]): r["pos"] for r in number_lines(df, "g", "pos", wanted=wanted, block_lines=7).collect()}
    assert {(1, 3), (1, 8), (1, 100), (2, 3), (2, 8)} <= set(some) and len(some) < 50
    assert some.items() <= expected.items()


def test_large_samples_take_the_smallest_draws_whatever_the_bins(spark, monkeypatch):
    pts, prm = _points(spark, {1: 3000, 2: 40}), _params(spark, [(1, 5, 1700), (2, 5, 50)])
    found = []
    for size in (1, 7, 1000, 100_000):
        monkeypatch.setattr(sampling, "BIN_POINTS", size)
        rows = sample_exact(pts, prm, "g", "point_id", ["features"]).collect()
        assert all(r["features"] == [r["point_id"], r["g"]] for r in rows)
        found.append({(r["g"], r["point_id"]) for r in rows})
        assert len(rows) == len(found[-1]) == 1740
    assert all(f == found[0] for f in found)


def test_permutations_are_exact_and_uniform(spark):
    sizes = spark.range(1, 60).select(F.col("id").alias("n"), F.explode(F.sequence(F.lit(0), F.col("id") - 1)).alias("x"))
    for seed in (0, -7):
        out = sizes.withColumn("y", permuted(F.col("x"), F.col("n"), F.lit(seed))).groupBy("n").agg(
            F.countDistinct("y").alias("places"), F.min("y").alias("low"), F.max("y").alias("high")).collect()
        assert all((r["places"], r["low"], r["high"]) == (r["n"], 0, r["n"] - 1) for r in out)
    seeds = spark.range(24_000).withColumnRenamed("id", "seed")
    orders = seeds.groupBy(*[permuted(F.lit(x), F.lit(4), F.col("seed")).alias(f"p{x}") for x in range(4)]).count().collect()
    # Each of the 24 orders of four rows is expected 1,000 times.
    assert len(orders) == 24 and all(abs(r["count"] - 1000) < 4.5 * 1000**0.5 for r in orders)
