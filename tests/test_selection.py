"""Points by position and distances to centres, against plain Python."""

from __future__ import annotations

import math

import pytest

from isospark.operators.selection import nearest_center_distance, subset_points


@pytest.fixture(scope="module")
def points(spark):
    rows = [(g, i, [i * 1.5 - g, float(i % 3)], f"p{i}") for g, n in ((1, 12), (2, 5)) for i in range(n)]
    return rows, spark.createDataFrame(rows, "g long, point_id long, features array<double>, label string").repartition(3)


def test_positions_come_in_the_order_asked_with_repeats(spark, points):
    rows, df = points
    keys, asked = spark.createDataFrame([(1,), (2,)], "g long"), [4, 0, 4, 2]
    by_place = {r[:2]: r for r in rows}
    expected = [(g, o, *by_place[g, p][1:]) for g in (1, 2) for o, p in enumerate(asked)]
    assert [tuple(r) for r in subset_points(df, keys, "g", asked).orderBy("g", "ordinal").collect()] == expected
    assert subset_points(df, keys, "g", []).count() == 0


@pytest.mark.parametrize("position", [-1, 5])
def test_a_position_outside_a_group_is_an_error(spark, points, position):
    with pytest.raises(Exception, match=f"position out of range for g 2: {position}"):
        subset_points(points[1], spark.createDataFrame([(1 if position > 0 else 2,), (2,)], "g long"), "g", [0, position]).collect()


def test_nearest_centre_is_the_first_of_the_closest(spark, points):
    rows, df = points
    centres = [[3.0, 1.0], [0.0, 0.0], [3.0, 1.0], [-9.0, 2.0]]
    given = spark.createDataFrame([(1, centres)], "g long, centres array<array<double>>")
    got = {r["point_id"]: r for r in nearest_center_distance(df, given, "g").collect()}
    assert len(got) == 12  # the group without centres is left out
    for g, i, x, _ in rows:
        if g == 1:
            distances = [math.dist(x, c) for c in centres]
            assert got[i]["nearest"] == distances.index(min(distances))
            assert got[i]["distance"] == pytest.approx(min(distances), abs=1e-12)


def test_a_centre_of_another_width_is_an_error(spark, points):
    given = spark.createDataFrame([(1, [[1.0, 2.0], [1.0]])], "g long, centres array<array<double>>")
    with pytest.raises(Exception, match="width differs"):
        nearest_center_distance(points[1], given, "g").collect()
