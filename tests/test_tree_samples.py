"""Per-tree samples: exact sizes, exact against a keep-everything pass, uniform and independent."""

from __future__ import annotations

from pyspark.sql import functions as F

import isospark.operators.sampling as sampling
from isospark.operators.sampling import sample_draws


def _points(spark, n: int, group: int = 1):
    return spark.range(n).select(
        F.lit(group).cast("long").alias("g"), F.col("id").alias("point_id"),
        F.array(F.col("id").cast("double")).alias("features"),
    )


def _params(spark, trees: int, k: int, n: int, seed: int = 7):
    return spark.createDataFrame([(1, seed, trees, k, n)], "g long, seed long, trees int, k long, n long")


def _k(_t):
    return F.col("k")


def _samples(pts, prm):
    rows = sample_draws(pts, prm, "g", "point_id", "tree", "trees", _k, []).collect()
    out: dict[int, set[int]] = {}
    for r in rows:
        assert r["point_id"] not in out.setdefault(r["draw_id"], set())
        out[r["draw_id"]].add(r["point_id"])
    return out


def test_every_tree_gets_exactly_k_distinct_points(spark):
    got = _samples(_points(spark, 500), _params(spark, 40, 32, 500))
    assert sorted(got) == list(range(40))
    assert all(len(s) == 32 for s in got.values())


def test_first_pass_equals_keeping_every_draw(spark, monkeypatch):
    pts = _points(spark, 300)
    prm = _params(spark, 25, 20, 300)
    plain = _samples(pts, prm)
    # A negative margin leaves every tree short after the first pass, so each is
    # redone from all points with the same draws: the brute-force top k.
    monkeypatch.setattr(sampling, "MARGIN_SIGMAS", -30.0)
    monkeypatch.setattr(sampling, "MARGIN_FLOOR", -50.0)
    assert _samples(pts, prm) == plain


def test_inclusion_is_uniform_and_trees_are_independent(spark):
    n, k, trees = 400, 40, 300
    got = _samples(_points(spark, n), _params(spark, trees, k, n, seed=11))
    hits = [0] * n
    for s in got.values():
        for i in s:
            hits[i] += 1
    p = k / n
    mean, sd = trees * p, (trees * p * (1 - p)) ** 0.5
    assert all(abs(h - mean) <= 5 * sd for h in hits)
    # Independent samples overlap by k^2 / n points on average.
    overlaps = [len(got[t] & got[t + 1]) for t in range(trees - 1)]
    expected = k * k / n
    assert abs(sum(overlaps) / len(overlaps) - expected) < 0.6


def test_samples_do_not_depend_on_partitioning(spark):
    pts = _points(spark, 250)
    prm = _params(spark, 12, 16, 250)
    assert _samples(pts, prm) == _samples(pts.repartition(9), prm)
