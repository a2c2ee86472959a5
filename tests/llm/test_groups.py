"""Connecting like items of groups that are shared out to many tasks."""

import numpy as np

from isospark.llm.groups import components, connect


def close(data):
    """Numbers are alike when they differ by one at most."""
    values = np.frombuffer(b"".join(data), "<i8")
    return lambda i, rest: abs(values[rest] - values[i]) <= 1


def test_large_groups_lose_no_link(spark):
    # A chain of neighbours, a crowd of equal numbers with one neighbour, and a group that fits one task.
    values = [*range(0, 60), *[100] * 200, 101, *range(200, 240, 2), 300, 301]
    rows = [(1 if v < 300 else 2, f"{i:04}".encode(), v.to_bytes(8, "little"), 9 if v < 300 else 1) for i, v in enumerate(values)]
    members = spark.createDataFrame(rows, "group long, item binary, data binary, blocks long")
    links = connect(members.drop("data"), lambda asked: asked.join(members.select("item", "data"), "item"), close)
    found = {bytes(r["id"]): bytes(r["root"]) for r in components(links).collect()}
    root = {v: f"{i:04}".encode() for i, v in reversed(list(enumerate(values)))}
    start = lambda v: 0 if v < 60 else 100 if v < 102 else 300 if v >= 300 else v
    assert all(found.get(item, item) == root[start(v)] for (_, item, _, _), v in zip(rows, values))
