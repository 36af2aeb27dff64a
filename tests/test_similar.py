"""Similar names against brute force, on names made up for the tests."""

import random

from courtline.operators.similar import LONG, similar_texts
from courtline.plans.name_repair import name_candidates


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def edited(pick, text):
    for _ in range(pick.randint(0, 4)):
        i = pick.randint(0, len(text))
        text = text[:i] + pick.choice(["", "é", "a", "𝒳"]) + text[i + pick.randint(0, 1):]
    return text


def test_pairs_equal_brute_force(spark):
    pick = random.Random(0)
    base = ["".join(pick.choices("abé d", k=n)) for n in (0, 1, 2, 3, 6, 9, 14, LONG - 2, LONG - 1, LONG, LONG + 1, LONG + 2, LONG + 3, 90)]
    left, right = ({edited(pick, text) for text in base for _ in range(25)} for _ in range(2))
    for most in (1, 2):
        want = sorted((a, b, d) for a in left for b in right if (d := distance(a, b)) <= most)
        frames = [spark.createDataFrame([(x,) for x in [*side, None, next(iter(side))]], "name string") for side in (left, right)]
        assert sorted(tuple(r) for r in similar_texts(*frames, most).collect()) == want


def test_candidates_are_returned_as_written(spark):
    contracts = spark.createDataFrame([("ANN  Lee",), ("Bo Ray",), ("Bo Ray",), ("Cy Dun",), (None,)], "player string")
    totals = spark.createDataFrame([("Ann Lee", 2025), ("Ann Leigh", 2025), ("Bo Ray", 2025), ("Bo Rays", 2025), ("Cy Dunn", 2024), (None, 2025)],
                                   "player string, season long")
    assert [tuple(r) for r in name_candidates(contracts, totals).collect()] == [("ANN  Lee", "Ann Lee", 0)]


def test_variants_are_never_broadcast(spark):
    # Made-up names: few bytes as texts, hundreds of times as many as variants.
    names = spark.createDataFrame([(f"player {i}",) for i in range(50)], "name string")
    found = similar_texts(names, names, 1)
    assert found.count() > 50
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
