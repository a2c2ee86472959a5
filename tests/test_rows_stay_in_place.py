"""Rows are numbered where they lie, and only what later steps need is moved."""

from pyspark.sql import functions as F

from isospark.operators.indexing import dense_index, number_pieces
from isospark.operators.prepare import assess_in_order, points_from
from isospark.plans import csv_detection, detect
from isospark.sources.lines import dedupe_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_numbered_rows_are_not_shuffled_by_their_readers(spark):
    held = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(100).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"), F.lit("x").alias("long_text"))
        numbered = dense_index(rows, ["g"], ["v"], "pos", kept=["v"])
        assert numbered.columns == ["g", "v", "pos"]
        assert "Exchange hashpartitioning" not in _plan(numbered)
        assert {(r["g"], r["v"]): r["pos"] for r in numbered.collect()} == {(i % 3, i): i // 3 for i in range(100)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", held)


def test_pieces_are_numbered_over_their_counted_rows(spark):
    rows = spark.range(200).select((F.col("id") % 2).alias("k"), F.floor(F.col("id") / 30).alias("b"), "id",
                                   (F.col("id") % 5 != 0).alias("ok")).repartition(4, "b")
    got = number_pieces(rows, "k", ["b"], ["id"], "n", F.col("ok")).collect()
    for k in (0, 1):
        counted = sorted(r["id"] for r in got if r["k"] == k and r["ok"])
        assert {r["id"]: r["n"] for r in got if r["k"] == k and r["ok"]} == {v: i for i, v in enumerate(counted)}
    assert len(got) == 200 and all(r["n"] is None for r in got if not r["ok"])


def test_request_points_are_read_without_a_shuffle(spark):
    lines = spark.createDataFrame([(i, 1, 100_000 - i * 1000, [str(i), "x" if i == 3 else "1"]) for i in range(80)],
                                  "row_id long, file_id long, line_no long, cells array<string>")
    requests = spark.createDataFrame([(7, 1, [0, 1], None, 10, 8, 1, 1)], "request_id long, file_id long, feature_pos array<int>, "
                                     "label_pos int, num_trees int, sample_size int, top_n int, seed long")
    files = spark.createDataFrame([(1, 2)], "file_id long, n_columns int")
    points = points_from(assess_in_order(lines, requests, files), requests)
    assert "Exchange hashpartitioning(request_id" not in _plan(points)
    assert [r["row_id"] for r in points.orderBy("point_id").collect()] == [i for i in range(79, -1, -1) if i != 3]


def test_only_repeated_lines_are_compared(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (3, "b"), (3, "c"), (None, "d"), (None, "d"), (None, "e")]
    lines = dedupe_lines(spark.createDataFrame(rows, "row_id long, text string"), ("text",))
    assert sorted(map(repr, map(tuple, lines.collect()))) == sorted(map(repr, set(rows)))
    assert "_again" in _plan(lines)


def test_vectors_are_left_out_of_the_ranking(spark, monkeypatch, tmp_path):
    seen = []
    for module in (detect, csv_detection):
        rank = module.rank_by_score
        monkeypatch.setattr(module, "rank_by_score", lambda df, *a, rank=rank: (seen.append(df.columns), rank(df, *a))[1])
    points = spark.createDataFrame([(1, i, [float(i)], "") for i in range(20)], "request_id long, point_id long, features array<double>, label string")
    requests = spark.createDataFrame([(1, 5, 8, 1, 2)], "request_id long, num_trees int, sample_size int, seed long, top_n int")
    assert detect.score_requests(points, requests).count() == 20
    path = tmp_path / "points.csv"
    path.write_text("a\n" + "\n".join(map(str, range(20))) + "\n")
    assert csv_detection.detect_csv_files(spark, [csv_detection.CsvFile(1, str(path), ["a"])], str(tmp_path / "out"), 5, 8).count() == 20
    assert len(seen) == 2 and all("features" not in columns for columns in seen)
