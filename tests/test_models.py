import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courtline.plans import marts, models
from tests.sql_check import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_similarity_equals_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(models.run_player_similarity_top5(spark, d), d, models.PLAYER_SIMILARITY_TOP5_SQL)


def test_similarity_with_identical_rates(spark):
    # Made-up players: three share one rate vector, so their nearest are each other.
    rows = [("a", 1.0), ("b", 1.0), ("c", 1.0), ("d", 2.0), ("e", 5.0), ("f", 9.0), ("g", 9.5)]
    pts = spark.createDataFrame([(n, *([v] * 7)) for n, v in rows], ["player"] + models.RATE_COLUMNS)
    got = {(r.player, r.rank): r.neighbor for r in models.nearest_players(pts, 5).collect()}
    assert [got[("a", i)] for i in range(1, 6)] == ["b", "c", "d", "e", "f"]
    assert [got[("g", i)] for i in range(1, 6)] == ["f", "e", "d", "a", "b"]


def test_salary_regression_is_least_squares(spark, sf001):
    got = {r.term: (r.coefficient, r.n) for r in models.run_salary_regression(spark, sf001).collect()}
    fact = marts.player_fact(spark.read.parquet(f"{sf001}/player_totals.parquet"),
                             spark.read.parquet(f"{sf001}/player_contracts.parquet"))
    rows = fact.where("salary IS NOT NULL AND ppg IS NOT NULL AND rpg IS NOT NULL AND apg IS NOT NULL "
                      "AND mpg IS NOT NULL").select("ppg", "rpg", "apg", "mpg", "salary").collect()
    x = np.array([[1.0, r.ppg, r.rpg, r.apg, r.mpg] for r in rows])
    y = np.array([r.salary for r in rows])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    for term, b in zip(["intercept", "ppg", "rpg", "apg", "mpg"], beta):
        assert got[term][0] == pytest.approx(b, rel=1e-6, abs=1e-3)
        assert got[term][1] == len(rows)


def test_clusters_assign_every_player_once(spark, sf001):
    out = models.run_player_archetype_clusters(spark, sf001)
    n_players = marts.run_season_summary(spark, sf001).where("player IS NOT NULL AND mpg IS NOT NULL").count()
    assert out.count() == out.select("player").distinct().count() == n_players
    clusters = [r.cluster for r in out.select("cluster").distinct().collect()]
    assert len(clusters) > 1 and all(0 <= c < 6 for c in clusters)
    # Players near a centroid: the mean distance to their own centroid is finite and small.
    assert out.agg(F.avg("distance")).first()[0] < 3.0


def test_position_classifier_beats_majority_class_on_held_out_season(spark, sf001):
    out = models.run_position_classifier(spark, sf001).where("pos IS NOT NULL")
    n = out.count()
    accuracy = out.where(F.col("pos") == F.col("predicted_pos")).count() / n
    majority = out.groupBy("pos").count().agg(F.max("count")).first()[0] / n
    assert accuracy > majority


def test_similarity_in_a_dense_region(spark):
    # Made-up players on a fine grid around one point, and a few far away.
    draw = np.random.default_rng(3)
    x = np.concatenate([np.round(10 + draw.normal(size=(600, 7)) * 0.3, 2), np.round(draw.uniform(0, 40, (12, 7)), 2)])
    pts = spark.createDataFrame([(f"p{i:03d}", *map(float, v)) for i, v in enumerate(x)], ["player"] + models.RATE_COLUMNS)
    got = {(r.player, r.rank): r.distance for r in models.nearest_players(pts, 3, cell_target=4).collect()}
    want = np.sort(np.sqrt(((x[:, None] - x[None]) ** 2).sum(2)), 1)[:, 1:4]
    assert all(abs(got[(f"p{i:03d}", k + 1)] - want[i, k]) < 1e-9 for i in range(len(x)) for k in range(3))


def test_a_cell_returns_only_its_nearest_names():
    # Made-up players: equal distances go by name, and only the nearest leave the task.
    def vectors(values, names=None):
        fields = {c: pa.array(values, pa.float64()) for c in models.RATE_COLUMNS} | ({"player": pa.array(names)} if names else {})
        return pa.ListArray.from_arrays([0, len(values)], pa.StructArray.from_arrays(list(fields.values()), list(fields)))

    batch = pa.record_batch({"pending": vectors([1.0, 5.0]), "around": vectors([1.0, 2.0, 0.0, 5.0, 9.0], ["a", "z", "b", "c", "d"])})
    found = pa.Table.from_batches(models._nearest_around(2, 3.0, False)([batch])).to_pylist()
    assert [(r["v_ppg"], r["neighbor"], r["_final"]) for r in found] == [(1.0, "a", True), (1.0, "b", True), (5.0, "c", False), (5.0, "z", False)]
