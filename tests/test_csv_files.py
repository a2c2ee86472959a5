"""CSV files by column name, and detection on them; all rows are made up for the tests."""

import random

import pytest

from isospark.plans.csv_detection import detect_csv_files
from isospark.sources.csv_files import CsvFile, scan_csv_file
from isospark.sources.csv_records import read_records
from isospark.sources.runs import latest_run


def test_labels_keep_every_character(spark, tmp_path):
    path = tmp_path / "in.csv"
    labels = ['a,b', 'say "hi"', "two\nlines", "dos\r\nbreak", "  padded ", "back\\slash\\", "ＮＯＲＭＡＬ", ""]
    rows = [f'{i},x,{i / 2},"' + t.replace('"', '""') + '"' for i, t in enumerate(labels)]
    rows.insert(3, "7,x,n/a,dropped")
    path.write_bytes(("id,site,value,label\n" + "\n".join(rows) + "\n").encode())
    got = scan_csv_file(spark, str(path), ["value", "id"], "label").orderBy("point_id").collect()
    assert [r["label"] for r in got] == labels
    assert [r["point_id"] for r in got] == list(range(len(labels)))
    assert [r["features"] for r in got] == [[i / 2, float(i)] for i in range(len(labels))]
    assert got[0]["feature_names"] == ["value", "id"]


@pytest.mark.parametrize("text, features", [("a,b\n1,2\n3\n", ["a"]), ("a,b\nx,2\n", ["a"]), ("a,b\n1,2\n", ["c"])])
def test_bad_files_fail(spark, tmp_path, text, features):
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(Exception):
        scan_csv_file(spark, str(tmp_path / "bad.csv"), features).collect()


def test_missing_file_fails(spark, tmp_path):
    with pytest.raises(Exception):
        scan_csv_file(spark, str(tmp_path / "none.csv"), ["a"])


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_quoted_files_are_read_by_many_tasks(spark, tmp_path, end):
    """Records that span lines and blocks come back whole, whatever the block size."""
    rng = random.Random(4)
    parts = ["word ", '"', ",", "\n", "\r\n", "\r", "\n\n", "é", "漢字", "\\"]
    labels = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(800)] + ["long\n" * 3000]
    rows = [f'{i},"{label.replace(chr(34), chr(34) * 2)}",{i}' if rng.random() < 0.9 or set(label) & set(',"\r\n')
            else f"{i},{label},{i}" for i, label in enumerate(labels)]
    path = tmp_path / "in put%20.csv"
    path.write_bytes((end.join(["a,text,b", *rows]) + end).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        assert read_records(spark, [str(path)]).select("_block").distinct().count() > 10
        got = scan_csv_file(spark, str(path), ["b", 0], "text").orderBy("point_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r["label"] for r in got] == labels
    assert [r["features"] for r in got] == [[float(i)] * 2 for i in range(len(labels))]


def test_a_quote_that_is_never_closed_fails(spark, tmp_path):
    (tmp_path / "open.csv").write_text('a,b\n1,"x\n2,y\n')
    with pytest.raises(ValueError, match="never closed"):
        scan_csv_file(spark, str(tmp_path / "open.csv"), ["a"])


def test_positions_without_a_header_and_broken_lines(spark, tmp_path):
    path = str(tmp_path / "plain.csv")
    (tmp_path / "plain.csv").write_text("1,2,x\n3,4\n5\n6,7,y,more\n")
    with pytest.raises(Exception):
        scan_csv_file(spark, path, [1, 0], 2, header=False).collect()
    got = scan_csv_file(spark, path, [1, 0], 2, header=False, strict=False).orderBy("point_id").collect()
    assert [(r["features"], r["label"]) for r in got] == [([2.0, 1.0], "x"), ([4.0, 3.0], ""), ([7.0, 6.0], "y")]
    assert got[0]["feature_names"] == ["feature_0", "feature_1"]


def test_detection_ranks_the_outlier_first_and_replaces_results(spark, tmp_path, capsys):
    normal = [f"{i % 7},{i % 5},normal" for i in range(60)]
    (tmp_path / "a.csv").write_text("\n".join(["x,y,label", *normal, "900,-900,anomaly"]) + "\n")
    (tmp_path / "b.csv").write_text("x,y,label\nn/a,1,normal\n")
    files = [CsvFile(1, str(tmp_path / "a.csv"), ["x", "y"], "label"), CsvFile(2, str(tmp_path / "b.csv"), ["x", "y"], "label")]
    results = str(tmp_path / "results")
    first = detect_csv_files(spark, files, results, top_n=1).orderBy("rank").collect()
    earlier = latest_run(spark, results)
    assert first == detect_csv_files(spark, files, results, top_n=1).orderBy("rank").collect()
    assert (len(first), first[0]["point_id"], first[0]["label"]) == (61, 60, "anomaly")
    run = latest_run(spark, results)
    assert run > earlier
    lines = [r["value"] for r in spark.read.text(f"{run}/scores/file_id=1").collect()]
    assert len(lines) == 62 and "PointID,AnomalyScore,AvgPathLength,Label" in lines
    printed = capsys.readouterr().out
    assert "b.csv: failed, no valid rows" in printed and "precision 100.00%, recall 100.00% at 1" in printed
