"""The search for the nearest rows equals a comparison of everything with everything."""

from __future__ import annotations

import random

import pytest

from tripwise.operators import nearest
from tripwise.operators.nearest import nearest_rows


@pytest.mark.parametrize("box_rows", [nearest.BOX_ROWS, 8])
@pytest.mark.parametrize("k", [1, 4])
def test_equals_brute_force(spark, monkeypatch, k, box_rows):
    monkeypatch.setattr(nearest, "BOX_ROWS", box_rows)
    monkeypatch.setattr(nearest, "LOOK", 2)
    rng = random.Random(k)
    spread = lambda: rng.choice([rng.randrange(-9, 9), rng.randrange(-5000, 5000), rng.randrange(-(2**28), 2**28)])
    rows = [(i, rng.choice("aab"), spread(), spread()) for i in range(400)]
    # A crowded place, whose rows tie; a group with fewer rows than asked for; a row without a place.
    rows += [(i, "a", 7, -7) for i in range(400, 480)] + [(480, "few", 1, 1), (481, "a", None, 3)]
    points = [(rng.choice("aab"), spread(), spread()) for _ in range(60)]
    points += [("a", 7, -7), ("a", 7, -7), ("a", 8, -7), ("few", 2**28, 0), ("none", 0, 0), ("a", None, 0), (None, 0, 0)]
    got = nearest_rows(
        spark.createDataFrame(points, "g string, x long, y long"),
        spark.createDataFrame(rows, "id long, g string, x long, y long"),
        ["g"], ["x", "y"], "id", k,
    )
    expected = []
    for g, x, y in {p for p in points if None not in p}:
        near = sorted(((x - u) ** 2 + (y - v) ** 2, i) for i, h, u, v in rows if h == g and u is not None)
        expected += [(g, x, y, i, d) for d, i in near[:k]]
    assert sorted(tuple(r) for r in got.select("g", "x", "y", "id", "distance").collect()) == sorted(expected)


def test_empty_tables(spark):
    points = spark.createDataFrame([("a", 1)], "g string, x long")
    rows = spark.createDataFrame([(1, "a", 5)], "id long, g string, x long")
    assert nearest_rows(points, rows.limit(0), ["g"], ["x"], "id", 2).count() == 0
    assert nearest_rows(points.limit(0), rows, ["g"], ["x"], "id", 2).count() == 0


def test_rows_are_not_repeated(spark):
    """Points visit several boxes; each row stays in one, so that no more rows are shuffled than there are."""
    rows = spark.range(100).selectExpr("id", "id % 2 AS g", "id AS x", "-id AS y")
    found = nearest_rows(rows.drop("id"), rows, ["g"], ["x", "y"], "id", 3)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    repeating = [line for line in plan.splitlines() if "Generate " in line]
    assert len(repeating) == 2 and all("explode(sequence(" in line for line in repeating)
