"""Repeated passages against a plain search of every 100-byte string."""

import hashlib
import random

import pytest

from isospark.llm import repeats


def plain(rows):
    seen, out = {}, {}
    for id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if seen.setdefault(data[i: i + 100], (id, i)) != (id, i):
                gone[i: i + 100] = b"\1" * 100
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not p for p, g in zip(b"\0" + gone, gone))
        out[id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_merge_matches_sorting():
    rng = random.Random(1)
    for n in (0, 1, 2, 5, 9):
        runs = []
        for _ in range(n):
            strings = sorted(bytes(rng.choices(b"ab", k=3)) + b"x" * 98 + bytes(rng.choices(b"\0b", k=3)) for _ in range(rng.randint(0, 30)))
            common = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
            runs.append(([0] + [common(a, b) for a, b in zip(strings, strings[1:])], strings))
        order, shared = repeats.merge_runs(runs)
        heads = [iter(s) for _, s in runs]
        merged = [next(heads[r]) for r in order]
        assert merged == sorted(s for _, strings in runs for s in strings)
        assert shared == [0] * bool(merged) + [common(a, b) for a, b in zip(merged, merged[1:])]


@pytest.mark.parametrize("run_bytes, run_suffixes", [(1 << 23, 1 << 18), (2_000, 1 << 18), (1 << 23, 50)])
def test_matches_a_plain_search(spark, monkeypatch, run_bytes, run_suffixes):
    monkeypatch.setattr(repeats, "RUN_BYTES", run_bytes)
    monkeypatch.setattr(repeats, "RUN_SUFFIXES", run_suffixes)
    rng = random.Random(8)
    write = lambda n: "".join(rng.choice(["the ", "of ", "été ", "ab", "\0", "cd", "\n", "漢"]) for _ in range(n))
    shared = [write(60) for _ in range(6)]
    # Made-up texts: nulls, copies, passages that repeat and overlap, long runs of one character.
    texts = [None, "", "a" * 99, "a" * 100, "a" * 101, "a" * 350, "ab" * 200, shared[0], shared[0]]
    for _ in range(70):
        texts.append("".join(rng.choice([write(rng.randint(1, 80)), rng.choice(shared)[rng.randint(0, 30):]]) for _ in range(rng.randint(1, 6))))
    texts += texts[20:25] + ["x" + "long text %d " % 7 * 9000]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts)) + [(None, shared[1])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_spans int").repartition(5)
    out = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in repeats.cut_repeats(docs).collect()}
    assert out == plain(rows)


def test_rows_that_share_an_id_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "b" * 50 + "c" * 60)] * 2 + [(2, "b" * 50 + "c" * 60)], "doc_id long, text string")
    assert sorted((r["doc_id"], r["n_removed"]) for r in repeats.cut_repeats(docs).collect()) == [(1, 0), (1, 0), (2, 110)]
    assert repeats.cut_repeats(docs.limit(0)).collect() == []


def test_different_texts_under_one_id(spark):
    # Made-up passages; two rows lack an id.
    shared, short = " ".join(map(str, range(60))), "b"
    rows = [(1, shared + "x"), (5, short), (5, short + shared), (None, shared), (None, "c" * 400), (None, None)]
    out = repeats.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(out) == len(rows)
    kept = {r["text"]: r["kept_text"] for r in out}
    assert kept == {shared + "x": shared + "x", short: short, short + shared: short, shared: "", "c" * 400: "c", None: ""}


def test_long_runs_of_one_character_send_few_suffixes_on(spark):
    # Made-up ruler lines, as in plain-text tables.
    docs = spark.createDataFrame([(1, "-" * 600_000), (2, "x" + "-" * 600_000)], "id long, text string").coalesce(1)
    runs = repeats.sorted_runs(docs, b"\xff" * (repeats.FILTER_BITS // 8), 4).collect()
    assert sum(len(r["known"]) for r in runs) < 100
    out = {r["id"]: (r["n_removed"], r["n_spans"]) for r in repeats.cut_repeats(docs, "id").collect()}
    assert out == {1: (599_999, 1), 2: (600_000, 1)}
