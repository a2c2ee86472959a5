"""Near-duplicate vectors against all cosines."""

import numpy as np
import pytest

from isospark.llm import near_vectors as nv


def test_matches_all_cosines_with_high_recall(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((150, 64))
    rows = []
    for x in base:
        for _ in range(rng.integers(1, 7)):
            y = x + rng.standard_normal(64) * 0.14 * rng.random() * np.linalg.norm(x) / 8
            rows += [y.tolist()] * rng.integers(1, 3)
    # Made-up broken vectors.
    odd = [None, [0.0] * 64, [1.0] * 63 + [None], [1.0] * 63 + [float("nan")], [float("inf")] + [0.0] * 63, [], [1.0], [2.0], [1e300] * 64, [1e-300] * 64]
    table = [(i, v, int(i) % 97 == 0, i % 2) for i, v in enumerate(rows)] + [(len(rows) + i, v, None, 0) for i, v in enumerate(odd)]
    table = [(i, v, label if i % 50 else None) for i, v, _, label in table]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")
    out = {r["vec_id"]: r for r in nv.near_vectors(df).collect()}
    assert len(out) == len(table)

    def unit(v):
        x = np.array([np.nan if c is None else c for c in v or []], float)
        top = np.abs(x).max(initial=0)
        return None if not np.isfinite(top) or not top else x / top / np.linalg.norm(x / top)

    units = {i: unit(v) for i, v, label in table if label is not None}
    labels = {i: label for i, _, label in table}
    links = {i: {j for j, y in units.items() if j != i and x is not None and y is not None and labels[i] == labels[j]
                 and len(x) == len(y) and x @ y >= 0.98} for i, x in units.items()}
    found, all_links = sum(r["n_links"] for r in out.values()), sum(map(len, links.values()))
    assert all(out[i]["n_links"] <= len(links.get(i, ())) for i in out)
    assert found >= 0.97 * all_links > 500
    exact = sum(out[i]["n_links"] == len(links.get(i, ())) for i in out)
    assert exact > 0.95 * len(out)
    for i, r in out.items():
        assert r["kept"] == (r["component_id"] == i)
        if not links.get(i):
            assert r["component_id"] == i
        elif r["n_links"]:
            assert r["component_id"] <= min(i, max(links[i]))


@pytest.mark.parametrize("dimension, lopsided", [(3, False), (8, False), (16, False), (64, False), (64, True)])
@pytest.mark.parametrize("codewords", [32, 450, 1400])  # the last two belong to 10 and 100 million vectors
def test_pairs_at_the_bound_share_a_filter_at_every_table_size(dimension, lopsided, codewords):
    rng = np.random.default_rng(6)
    x, across = rng.standard_normal((2, 3000, dimension))
    if lopsided:
        x[:, dimension // 2:] = 0
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    across -= (across * x).sum(axis=1, keepdims=True) * x
    y = 0.98 * x + (1 - 0.98**2) ** 0.5 * across / np.linalg.norm(across, axis=1, keepdims=True)
    entered = [set(zip(*map(np.ndarray.tolist, nv.filters_of(side, codewords)))) for side in (x, y)]
    assert len({row for row, _ in entered[0] & entered[1]}) >= 0.997 * len(x)


def test_vectors_enter_all_filters_whose_cap_holds_them():
    x = np.random.default_rng(8).standard_normal((300, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    expected, before = set(), 0
    for first, second, cap in nv.codebooks(16, 32):
        scores = (x @ first.T)[:, :, None] + (x @ second.T)[:, None, :]
        row, i, j = np.nonzero(scores >= cap)
        expected |= set(zip(row.tolist(), (before + i * len(second) + j).tolist()))
        before += len(first) * len(second)
    assert set(zip(*map(np.ndarray.tolist, nv.filters_of(x, 32)))) == expected


def test_large_groups_of_near_copies_are_compared_in_parts(spark):
    rng = np.random.default_rng(9)
    x = rng.standard_normal(24) + rng.standard_normal((400, 24)) * 0.12
    x = np.concatenate([x, rng.standard_normal((50, 24))])
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    whole = {r["vec_id"]: tuple(r) for r in nv.near_vectors(df).collect()}
    assert {r["vec_id"]: tuple(r) for r in nv.near_vectors(df, part_vectors=40).collect()} == whole
    assert all(whole[i][1] <= n for i, n in enumerate(links)) and sum(r[1] for r in whole.values()) >= 0.99 * links.sum() > 10_000


def test_empty_table(spark):
    assert nv.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
