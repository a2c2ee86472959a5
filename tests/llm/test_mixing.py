"""Temperature mixing: the exponent meets its target and the rows realise the weights."""

from collections import Counter, defaultdict

import pytest

from isospark.llm import mixing


def test_exponent_meets_the_target():
    tokens = {"a": 1000, "b": 100, "c": 10}
    a = mixing.exponent_for(tokens, max_repeats=3)
    assert (1000 / 10) ** (1 - a) == pytest.approx(3)
    b = mixing.exponent_for(tokens, target_entropy=1.2)
    assert mixing.entropy(mixing.tempered(tokens, b)) == pytest.approx(1.2)
    assert mixing.exponent_for(tokens, max_repeats=1000) == 0
    assert mixing.exponent_for({"a": 5, "b": 5}, max_repeats=2) in (0, 1)


def test_rows_realise_the_weights(spark):
    words = {"big": 900, "small": 120, None: 60}
    rows = [(i, s, "w " * (1 + i % 3), 1) for s, n in words.items() for i in range(n)] + [(0, "empty", None, 1), (0, "empty", "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, pass int")
    out = mixing.mix_sources(docs, max_repeats=2.5).collect()
    tokens, base, passes = Counter(), Counter(), defaultdict(set)
    for i, s, t, _ in rows:
        base[s] += len((t or "").split())
    for r in out:
        tokens[r["source"]] += len((r["text"] or "").split())
        assert r["pass"] not in passes[r["source"], r["doc_id"], r["text"]]
        passes[r["source"], r["doc_id"], r["text"]].add(r["pass"])
        assert 0 <= r["mix_position"] <= 1
    assert set(passes) == {(s, i, t) for i, s, t, _ in rows}
    exponent = mixing.exponent_for({s: t for s, t in base.items() if t}, max_repeats=2.5)
    for s in words:
        assert tokens[s] == pytest.approx(base[s] * (base["big"] / base[s]) ** (1 - exponent), abs=4)
    first = sum(r["source"] == "big" for r in out if r["mix_position"] < 0.5)
    assert first == pytest.approx(450, abs=60)


def test_source_of_one_long_document_gets_its_partial_pass(spark):
    rows = [(i, "big", "w " * 10) for i in range(10)] + [(10, "one", "w " * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    out = mixing.mix_sources(docs, max_repeats=1.5).collect()
    assert sum(r["source"] == "one" for r in out) == 2


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).collect() == []
