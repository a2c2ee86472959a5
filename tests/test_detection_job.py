"""Jobs that keep their output: resuming, replacing and named paths. All tables are made up for the tests."""

import datetime

import pytest

from isospark.plans import csv_detection, detect, requests, saved_models, synthetic

WHEN = datetime.datetime(2026, 3, 1)


def write_tables(spark, folder, extra=0, bad_file=True):
    """Two files of numbers, the second without a valid line, and three requests."""
    rows = [(i, 1, i, [str(i % 7), str(i % 5), "normal"]) for i in range(40)]
    rows += [(40, 1, 40, ["900", "-900", "anomaly"]), (41, 1, 41, ["x", "1", "normal"]), (41, 1, 41, ["x", "1", "normal"])]
    rows += [(100 + i, 1, 100 + i, ["3", "3", 'a "b", c']) for i in range(extra)] + [(50, 2, 0, ["?", "1", ""])]
    spark.createDataFrame([(*r, WHEN, WHEN) for r in rows], (
        "row_id long, file_id long, line_no long, cells array<string>, observed_at timestamp, received_at timestamp")
    ).write.parquet(f"{folder}/file_rows.parquet")
    spark.createDataFrame([(k, f"f{k}", "export", 3, False, None, 2, None, WHEN) for k in (1, 2)], (
        "file_id long, file_name string, generator string, n_columns int, has_header boolean, header array<string>, "
        "label_pos int, anomaly_ratio double, registered_at timestamp")).write.parquet(f"{folder}/source_files.parquet")
    asked = [(7, 1, [0, 1], 2, 20, 16, 1, 5, "results/seven/"), (8, 1, [1], None, 10, 8, 2, 5, "results/eight/"),
             (9, 2, [0], 2, 10, 8, 2, 5, "results/nine/"), (10, 1, [0], 2, -1, 8, 2, 5, "results/ten/")]
    spark.createDataFrame([(*r[:8], "sequential", r[8], WHEN) for r in asked], (
        "request_id long, file_id long, feature_pos array<int>, label_pos int, num_trees int, sample_size int, top_n int, "
        "seed long, mode string, output_path string, requested_at timestamp")).write.parquet(f"{folder}/detect_requests.parquet")
    return str(folder)


def lines_of(folder):
    return [line for part in sorted(folder.glob("part-*")) for line in part.read_text().splitlines()]


def test_detection_resumes_replaces_and_returns_all_rows(spark, tmp_path, capsys, monkeypatch):
    tables, root = write_tables(spark, tmp_path / "a"), tmp_path / "out"
    score, calls = detect.score_requests, []

    def stop_at_the_second(points, wanted):
        calls.append(sorted(r[0] for r in wanted.select("request_id").collect()))
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return score(points, wanted)

    monkeypatch.setattr(detect, "score_requests", stop_at_the_second)
    with pytest.raises(RuntimeError):
        detect.detect_job(spark, tables, str(root), requests_at_once=1)
    assert calls == [[7], [8]] and lines_of(root / "results/seven")
    first = detect.detect_job(spark, tables, str(root), requests_at_once=1).collect()
    assert calls == [[7], [8], [8]]
    assert sorted({r["request_id"] for r in first}) == [7, 8] and len(first) == 41 + 42
    printed = capsys.readouterr().out
    assert "request 7 already finished" in printed and "request 9 failed: no valid line" in printed
    assert "request 10 rejected: bad_trees" in printed and "request 7: precision@1 100.00%, recall@1 100.00%" in printed
    written = lines_of(root / "results/seven")
    assert written[0] == detect.RESULT_HEADER and len(written) == 42 and written[1].startswith("40,")

    # A whole run at once, forced, gives the same rows and leaves one folder at each path.
    again = detect.detect_job(spark, tables, str(root), quiet=True, force=True).collect()
    assert calls[3:] == [[7, 8]] and sorted(again) == sorted(first)
    assert lines_of(root / "results/seven") == written
    assert sorted(p.name for p in (root / "results").iterdir() if not p.name.startswith(("_", "."))) == ["eight", "seven"]

    # New lines change both requests' points, so neither counts as finished.
    more = detect.detect_job(spark, write_tables(spark, tmp_path / "b", extra=5), str(root), quiet=True).collect()
    assert calls[4:] == [[7, 8]] and len(more) == 46 + 47
    assert len(lines_of(root / "results/seven")) == 47


def test_detection_by_position(spark, tmp_path, capsys):
    (tmp_path / "headed.csv").write_text("x,y,label\n" + "".join(f"{i % 7},{i % 5},normal\n" for i in range(40)) + "900,-900,bad,\nn/a,1,\n")
    (tmp_path / "plain.csv").write_text("?,1\n")
    asked = [(1, "headed.csv", True, [1, 0], 2, "one"), (2, "headed.csv", True, [0], -1, "two"), (3, "plain.csv", False, [0], None, "three")]
    wanted = spark.createDataFrame([(k, f"{tmp_path}/{p}", h, f, l, 20, 16, 5, 1, o) for k, p, h, f, l, o in asked], (
        "request_id long, path string, has_header boolean, feature_pos array<int>, label_pos int, num_trees int, sample_size int, "
        "seed long, top_n int, output_path string"))
    rows = csv_detection.detect_by_position(spark, wanted, str(tmp_path / "out")).collect()
    top = {r["request_id"]: (r["point_id"], r["label"]) for r in rows if r["in_top"]}
    assert top == {1: (40, "bad"), 2: (40, "")} and len(rows) == 82
    assert len(lines_of(tmp_path / "out/one")) == 42
    printed = capsys.readouterr().out
    assert "request 1: 1 of 42 lines skipped" in printed and "request 3 failed: no valid line" in printed
    with pytest.raises(Exception):
        csv_detection.detect_by_position(spark, wanted, str(tmp_path / "out"), strict=True)


def test_loading_and_sinks_replace_their_output(spark, tmp_path, capsys):
    root = tmp_path / "out"
    for extra in (3, 0):
        tables = write_tables(spark, tmp_path / f"t{extra}", extra)
        points = requests.load_points_job(spark, tables, str(root)).collect()
        assert len(points) == 41 + 42 + 2 * extra
        assert spark.read.parquet(f"{root}/points").where("request_id = 7").count() == 41 + extra
        sink = synthetic.points_csv_sink(spark, tables, str(root)).collect()
        assert len(sink) == len(points)
        written = lines_of(root / "results/seven")
        assert written[0] == "feature_0,feature_1,label" and len(written) == 42 + extra
        assert written[1:] == [r["line"] for r in sorted(sink) if r["request_id"] == 7]
    assert "request 9 failed: no valid line" in capsys.readouterr().out
    reasons = {(r["request_id"], r["row_id"]): r["reason"] for r in spark.read.parquet(f"{root}/quarantine").collect()}
    assert reasons == {(7, 41): "not_numeric", (9, 50): "not_numeric", (10, 41): "not_numeric"}


def test_saved_model_job_writes_scores_and_rejected_lines(spark, tmp_path, capsys):
    tables, root = write_tables(spark, tmp_path / "t"), tmp_path / "out"
    spark.createDataFrame([(1, 1, 1, 8, 1, [0, 1], WHEN)], (
        "model_id long, file_id long, num_trees int, sample_size int, seed long, feature_pos array<int>, trained_at timestamp")
    ).write.parquet(f"{tables}/forest_models.parquet")
    spark.createDataFrame([(1, 0, 1, 0, False, 0, 100.0, 8), (1, 0, 2, 1, True, None, None, 7), (1, 0, 3, 1, True, None, None, 1)], (
        "model_id long, tree_id int, node_id long, depth int, is_leaf boolean, split_feature int, split_value double, size long")
    ).write.parquet(f"{tables}/forest_nodes.parquet")
    for _ in range(2):
        rows = saved_models.score_saved_model_job(spark, tables, str(root)).collect()
        assert len(rows) == 41 and min(rows, key=lambda r: r["rank"])["point_id"] == 40
        assert len(lines_of(root / "model_id=1")) == 42
        assert [r["row_id"] for r in spark.read.parquet(f"{root}/quarantine").collect()] == [41]
        lines = saved_models.scores_csv_sink(spark, tables, str(root / "sink")).orderBy("position").collect()
        assert lines_of(root / "sink/model_id=1") == [saved_models.SCORES_HEADER, *[r["line"] for r in lines]]
    assert "model 1: 1 lines rejected for not_numeric" in capsys.readouterr().out
