"""CSV points in and out, and the synthetic generators."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from isospark.sources.csv_points import read_csv_points, write_points_csv
from isospark.sources.synthetic import generate, spec_frame


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "data.csv")
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_csv_with_header_and_label(spark):
    path = _write("feature1,feature2,label\n1,2,normal\n3,4,anomaly\n5,6,normal\n")
    rows = read_csv_points(spark, path, [0, 1], 2).orderBy("point_id").collect()
    assert len(rows) == 3
    assert rows[0]["features"] == [1.0, 2.0] and rows[0]["label"] == "normal"


def test_csv_without_header_or_label(spark):
    rows = read_csv_points(spark, _write("1,2\n3,4\n"), [0, 1], None, header=False).collect()
    assert len(rows) == 2 and all(r["label"] == "" for r in rows)


def test_csv_missing_path_fails(spark):
    with pytest.raises(Exception):
        read_csv_points(spark, "/nonexistent/nowhere.csv", [0], None)


def test_csv_without_numbers_fails(spark):
    with pytest.raises(Exception):
        read_csv_points(spark, _write("a,b\nx,y\nz,w\n"), [0, 1], None)


def test_dirty_rows_are_dropped_and_ids_stay_dense(spark):
    path = _write("v,label\n1,normal\nabc,normal\n,anomaly\n4,anomaly\n")
    rows = read_csv_points(spark, path, [0], 1).orderBy("point_id").collect()
    assert [(r["point_id"], r["features"][0]) for r in rows] == [(0, 1.0), (1, 4.0)]


def test_repeated_and_reordered_feature_columns(spark):
    rows = read_csv_points(spark, _write("a,b\n1,2\n"), [1, 0, 1], None).collect()
    assert rows[0]["features"] == [2.0, 1.0, 2.0]


def test_write_then_read_round_trip(spark):
    pts = spark.createDataFrame(
        [(0, i, [i * 1.25, -i / 3.0], "normal" if i % 2 else "anomaly") for i in range(40)],
        "s long, position long, features array<double>, label string",
    )
    root = tempfile.mkdtemp(prefix="run-")
    write_points_csv(pts, "s", "position", root)
    back = read_csv_points(spark, f"{root}/s=0", [0, 1], 2).orderBy("point_id").collect()
    assert len(back) == 40
    for i, r in enumerate(back):
        assert r["features"] == pytest.approx([round(i * 1.25, 6), round(-i / 3.0, 6)], abs=5e-7)
        assert r["label"] == ("normal" if i % 2 else "anomaly")
    first = open([os.path.join(root, "s=0", f) for f in sorted(os.listdir(f"{root}/s=0")) if f.startswith("part")][0])
    assert first.readline().strip() == "feature_0,feature_1,label"


def test_generators_counts_and_shapes(spark):
    specs = spec_frame(spark, [(1, "gaussian", 2000, 4, 0.05, 1), (2, "clusters", 1000, 3, 0.1, 1),
                               (3, "mixed", 1200, 6, 0.1, 1)])
    df = generate(specs).cache()
    counts = {(r[0], r[1]): r[2] for r in df.groupBy("dataset", "label").count().collect()}
    assert counts[(1, "anomaly")] == 100 and counts[(1, "normal")] == 1900
    assert counts[(2, "anomaly")] == 100 and counts[(3, "anomaly")] == 120
    ids = df.groupBy("dataset").agg(F.min("row_id"), F.max("row_id"), F.countDistinct("row_id")).collect()
    assert all(r[1] == 0 and r[2] + 1 == r[3] for r in ids)
    mags = df.where("dataset = 1 and label = 'anomaly'").select(F.explode("features").alias("v"))
    lo, hi = mags.agg(F.min(F.abs("v")), F.max(F.abs("v"))).first()
    assert lo >= 3.0 and hi < 10.0
    dist = F.expr(
        "array_min(transform(centres, c -> sqrt(aggregate(zip_with(features, c, (x, y) -> (x - y) * (x - y)), 0D,"
        " (s, v) -> s + v))))"
    )
    far = df.where("dataset = 2 and label = 'anomaly'").select(dist.alias("d")).agg(F.min("d")).first()[0]
    assert far > 5.0
    kinds = dict(df.where("dataset = 3 and label = 'anomaly'").groupBy("kind").count().collect())
    assert set(kinds) == {"global", "local", "contextual"} and max(kinds.values()) - min(kinds.values()) <= 1


def test_generator_is_deterministic(spark):
    specs = spec_frame(spark, [(1, "gaussian", 500, 3, 0.1, 9)])
    a = {r["row_id"]: (tuple(r["features"]), r["label"]) for r in generate(specs).collect()}
    b = {r["row_id"]: (tuple(r["features"]), r["label"]) for r in generate(specs).collect()}
    assert a == b


def test_mixed_needs_two_features(spark):
    with pytest.raises(ValueError):
        generate(spec_frame(spark, [(1, "mixed", 10, 1, 0.1, 1)]))
