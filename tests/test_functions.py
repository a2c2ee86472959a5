"""Column functions: c(m), depth limits, labels, bands, strict numbers, draws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from isospark.functions.bands import score_band
from isospark.functions.draws import py_uniform, uniform
from isospark.functions.numbers import cell_value
from isospark.functions.pathlen import c_array, c_value, depth_limit, expected_path_length, py_depth_limit

C_CASES = [(0, 0.0), (1, 0.0), (2, 1.0), (3, 1.2073923576), (4, 1.8516559071), (10, 3.7488804845),
           (50, 6.9780719260), (64, 7.4719507826), (256, 10.2447709201), (1000, 12.9699408871)]


def test_c_values_python_and_numpy():
    for m, want in C_CASES:
        assert c_value(m) == pytest.approx(want, abs=1e-9)
    arr = c_array([m for m, _ in C_CASES])
    assert arr.tolist() == pytest.approx([w for _, w in C_CASES], abs=1e-9)


def test_c_column_matches_and_increases(spark):
    df = spark.createDataFrame([(m,) for m, _ in C_CASES] + [(100,)], "m long")
    got = dict(df.select("m", expected_path_length(F.col("m")).alias("c")).collect())
    for m, want in C_CASES:
        assert got[m] == pytest.approx(want, abs=1e-9)
    assert got[10] < got[100] < got[1000]


def test_depth_limit_exact_at_powers_of_two(spark):
    sizes = [1, 2, 3, 4, 5, 255, 256, 257, 2**29, 2**29 + 1]
    df = spark.createDataFrame([(s,) for s in sizes], "s long")
    got = dict(df.select("s", depth_limit(F.col("s")).alias("d")).collect())
    for s in sizes:
        assert got[s] == py_depth_limit(s) == (0 if s <= 1 else math.ceil(math.log2(s)))
    assert py_depth_limit(256) == 8


def test_score_band_boundaries(spark):
    df = spark.createDataFrame([(0.61,), (0.6,), (0.55,), (0.5,), (0.49,)], "s double")
    got = dict(df.select("s", score_band(F.col("s"))).collect())
    assert got == {0.61: "anomaly", 0.6: "borderline", 0.55: "borderline", 0.5: "borderline", 0.49: "normal"}


def test_strict_numbers(spark):
    good = {"1": 1.0, "-2.5": -2.5, "+.5": 0.5, "5.": 5.0, ".5e3": 500.0, "1E2": 100.0}
    bad = ["", " 12.5", "7.25 ", "\t1", "abc", "n/a", "NULL", "-", "1,234.5", "1.5d", "0x1p3", "１２",
           "NaN", "Inf", "-inf", "1e999", None]
    df = spark.createDataFrame([(k,) for k in list(good) + bad], "c string")
    got = {r[0]: r[1] for r in df.select("c", cell_value(F.col("c"))).collect()}
    for k, v in good.items():
        assert got[k] == v
    for k in bad:
        assert got[k] is None, k


def test_draws_are_uniform_and_keyed(spark):
    df = spark.range(20000).select(uniform(7, "t", F.col("id")).alias("u"))
    stats = df.agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert 0.0 <= stats[0] and stats[1] < 1.0 and abs(stats[2] - 0.5) < 0.01
    again = spark.range(20000).repartition(7).select("id", uniform(7, "t", F.col("id")).alias("u"))
    first = dict(spark.range(20000).select("id", uniform(7, "t", F.col("id"))).collect())
    assert all(first[r[0]] == r[1] for r in again.collect())
    xs = [py_uniform(3, "x", i) for i in range(5000)]
    assert min(xs) >= 0 and max(xs) < 1 and abs(sum(xs) / len(xs) - 0.5) < 0.02
