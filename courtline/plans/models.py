"""Models over per-game rates: nearest players, playing-style clusters, a salary
baseline and a position classifier.

The last three use Spark MLlib, which fits models with distributed aggregations
(least squares from aggregated normal equations, k-means and logistic regression by
tree aggregation); only coefficients and centroids reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.plans import marts
from courtline.plans.history import season_summary_history
from courtline.plans.marts import player_fact, season_summary
from courtline.schemas import CURRENT_SEASON, SALARY_COLUMN
from courtline.session import job_dir, ship_by_value
from courtline.sources.versions import new_version
from courtline.sources.tables import read_table, save_and_reload

RATE_COLUMNS = list(marts.RATES)
RATIO_COLUMNS = ["fg_pct", "fg3_pct", "ft_pct"]
GRID = ["ppg", "mpg", "rpg"]  # the rates that place players on the search grid


# ---------------------------------------------------------------- nearest players

PAIRS_HELD = 1 << 20  # distances a task holds at a time


def _cells(df: DataFrame, prefix: str, width: float) -> DataFrame:
    return df.withColumns({f"{prefix}cell_{c}": F.floor(F.col(f"{prefix}{c}") / width) for c in GRID})


def _cell_width(vectors: DataFrame, whole: float, cell_target: int) -> float:
    """A width at which no cell holds far more than ``cell_target`` vectors, unless they are equal in all grid columns."""
    width = whole
    while True:
        spread = F.greatest(*[F.max(c) - F.min(c) for c in GRID])
        cells = _cells(vectors, "", width).groupBy(*[f"cell_{c}" for c in GRID])
        count, apart = cells.agg(F.count(F.lit(1)).alias("n"), spread.alias("apart")).agg(F.max(F.struct("n", "apart"))).first()[0]
        if count <= 8 * cell_target or apart == 0:
            return width
        width /= 2 if count < 64 * cell_target else 4


def _nearest_around(most: int, width: float, covers_all: bool) -> Callable:
    """For every vector of a cell (``pending``) its ``most`` nearest names among the candidates ``around`` it, and
    whether no vector farther away can be nearer."""
    def columns(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
        items = lists.flatten()
        rates = np.stack([items.field(i).to_numpy(zero_copy_only=False) for i in range(len(RATE_COLUMNS))])
        return np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())]), rates, items

    def search(batches):
        for batch in batches:
            starts, wanted, _ = columns(batch.column("pending"))
            firsts, known, items = columns(batch.column("around"))
            for i in range(len(batch)):
                held = known[:, firsts[i]:firsts[i + 1]]
                step = max(1, PAIRS_HELD // held.shape[1])
                for low in range(starts[i], starts[i + 1], step):
                    mine = wanted[:, low:min(low + step, starts[i + 1])]
                    total = np.zeros((mine.shape[1], held.shape[1]))
                    for one, other in zip(mine, held, strict=True):
                        total += (one[:, None] - other[None]) ** 2
                    distance = np.sqrt(total)
                    last = min(most, held.shape[1]) - 1
                    row, at = np.nonzero(distance <= np.partition(distance, last, 1)[:, last, None])
                    yield mine, row, distance[row, at], items.field(len(RATE_COLUMNS)).take(pa.array(at + firsts[i]))

    def ranked(batches):
        for mine, row, distance, names in search(batches):
            table = pa.table({"row": row, "distance": distance, "neighbor": names})
            table = table.take(pc.sort_indices(table, [(c, "ascending") for c in table.column_names]))
            row = table["row"].to_numpy()
            first = np.searchsorted(row, np.arange(mine.shape[1] + 1))
            kept = np.flatnonzero(np.arange(len(row)) - first[row] < most)  # ties at the last place go by name
            table, row = table.take(pa.array(kept)), row[kept]
            first = np.searchsorted(row, np.arange(mine.shape[1] + 1))
            far = table["distance"].to_numpy()[first[1:] - 1]
            final = covers_all | ((np.diff(first) == most) & (far <= width))
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(rate[row]) for rate in mine], *[table[c].combine_chunks() for c in ("neighbor", "distance")], pa.array(final[row])],
                [*[f"v_{c}" for c in RATE_COLUMNS], "neighbor", "distance", "_final"])

    return ranked


def nearest_players(points: DataFrame, k: int = 5, cell_target: int = 16, work_dir: str | None = None) -> DataFrame:
    """Exact ``k`` nearest players by Euclidean distance over the rate columns.

    Players with identical rates are one vector carrying its first ``k + 1`` names.
    Vectors are placed on a grid over three of the rates; each looks for candidates in its
    own cell and the 26 around it. Any other vector is farther than the cell width, so a
    vector whose ``k + 1``-th candidate lies within that width is final. The rest search
    again with cells twice as wide, until the cells around a vector hold everything. So a
    vector is copied to 27 cells at most in every round, and the pairs compared there never leave their task. The name table and each round's result are
    written once under ``work_dir`` (a new folder under the shared folder by default),
    which also keeps the lineage short.
    """
    spark = points.sparkSession
    work = new_version(work_dir) if work_dir else job_dir(spark, "nearest_players")
    by_vector = Window.partitionBy(*RATE_COLUMNS).orderBy("player")
    names = (points.withColumn("_rn", F.row_number().over(by_vector)).where(F.col("_rn") <= k + 1)
                   .drop("_rn"))
    names.write.parquet(f"{work}/names")
    names = spark.read.schema(names.schema).parquet(f"{work}/names")
    vectors = names.select(*RATE_COLUMNS).distinct()

    whole = vectors.agg(F.greatest(*[F.max(c) - F.min(c) for c in GRID])).first()[0]
    if whole is None:
        return spark.createDataFrame([], "player string, rank bigint, neighbor string, distance double")
    width = _cell_width(vectors, max(float(whole), 1e-9), cell_target)

    vkey = [f"v_{c}" for c in RATE_COLUMNS]
    cell = [f"cell_{c}" for c in GRID]
    pending = vectors.select(*[F.col(c).alias(f"v_{c}") for c in RATE_COLUMNS])
    rounds = []
    while True:
        covers_all = width >= whole
        held = _cells(names, "", width).groupBy(*cell).agg(F.collect_list(F.struct(*RATE_COLUMNS, "player")).alias("held"))
        asked = _cells(pending.toDF(*RATE_COLUMNS), "", width).groupBy(*cell).agg(F.collect_list(F.struct(*RATE_COLUMNS)).alias("pending"))
        asked = asked.withColumns({f"to_{c}": F.col(c) for c in cell})
        for c in cell:
            asked = asked.withColumn(c, F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)))
        own = F.when(F.array(*cell) == F.array(*[f"to_{c}" for c in cell]), F.col("pending"))  # sent once, not with every cell around
        # The planner takes the cells around for as few as the cells, and would broadcast them.
        around = (asked.withColumn("pending", own).hint("merge").join(held, cell).groupBy(*[f"to_{c}" for c in cell])
                  .agg(F.first("pending", ignorenulls=True).alias("pending"), F.flatten(F.collect_list("held")).alias("around")))
        path = f"{work}/round={len(rounds)}"
        (around.select("pending", "around").mapInArrow(
            _nearest_around(k + 1, width, covers_all), ", ".join(f"{c} double" for c in vkey) + ", neighbor string, distance double, _final boolean")
         .write.parquet(path))
        done = spark.read.parquet(path)
        rounds.append(done.where("_final").drop("_final"))
        pending = done.where(~F.col("_final")).select(*vkey).distinct()
        if covers_all or pending.isEmpty():
            break
        width *= 2
    lists = rounds[0]
    for part in rounds[1:]:
        lists = lists.unionByName(part)
    cond = [F.col(c).eqNullSafe(F.col(f"v_{c}")) for c in RATE_COLUMNS]
    per_player = points.select("player", *RATE_COLUMNS).join(lists, cond).where(F.col("neighbor") != F.col("player"))
    ordered = Window.partitionBy("player").orderBy("distance", "neighbor")
    return (per_player.withColumn("rank", F.row_number().over(ordered).cast("bigint")).where(F.col("rank") <= k)
                      .select("player", "rank", "neighbor", "distance"))


def player_similarity_top5(totals: DataFrame, season: int = CURRENT_SEASON, k: int = 5) -> DataFrame:
    summary = season_summary(totals, season)
    complete = F.col("player").isNotNull()
    for c in RATE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return nearest_players(summary.where(complete).select("player", *RATE_COLUMNS), k)


# ---------------------------------------------------------------- MLlib models

def salary_regression(totals: DataFrame, contracts: DataFrame, season: int = CURRENT_SEASON,
                      salary_column: str = SALARY_COLUMN,
                      features: tuple[str, ...] = ("ppg", "rpg", "apg", "mpg")) -> DataFrame:
    """Ordinary least squares of salary on per-game production (normal equations)."""
    fact = player_fact(totals, contracts, season, salary_column)
    train = fact.where(F.col("salary").isNotNull())
    for c in features:
        train = train.where(F.col(c).isNotNull())
    data = VectorAssembler(inputCols=list(features), outputCol="features").transform(train)
    model = LinearRegression(labelCol="salary", solver="normal", regParam=0.0, elasticNetParam=0.0,
                             standardization=False, fitIntercept=True).fit(data)
    n = model.summary.numInstances
    rows = [("intercept", float(model.intercept), n)] + [(c, float(v), n) for c, v in zip(features, model.coefficients)]
    return totals.sparkSession.createDataFrame(rows, "term string, coefficient double, n bigint")


def _style_features(df: DataFrame) -> DataFrame:
    complete = F.lit(True)
    for c in RATE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return df.where(complete).withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in RATIO_COLUMNS})


def player_archetype_clusters(totals: DataFrame, season: int = CURRENT_SEASON, k: int = 6, seed: int = 7) -> DataFrame:
    """k-means over standardized per-game rates of the season's players."""
    players = save_and_reload(_style_features(season_summary(totals, season).where(F.col("player").isNotNull())), "player_styles")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=RATE_COLUMNS, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, maxIter=50, featuresCol="features", predictionCol="cluster")])
    model = pipeline.fit(players)
    centers = model.stages[-1].clusterCenters()
    out = model.transform(players)
    center = F.element_at(F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers]), F.col("cluster") + 1)
    feats = vector_to_array("features")
    dist = F.sqrt(F.aggregate(F.zip_with(feats, center, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
    return out.select("player", "team", "pos", F.col("cluster").cast("bigint"), dist.alias("distance"),
                      *RATE_COLUMNS)


def position_classifier(totals: DataFrame, season: int = CURRENT_SEASON) -> DataFrame:
    """Multinomial logistic regression from rates and ratios to position.

    Trained on the labeled seasons before ``season``; predicts the players of
    ``season`` (whose labels are kept for scoring).
    """
    history = save_and_reload(_style_features(season_summary_history(totals).where(F.col("player").isNotNull())), "player_styles")
    train = history.where((F.col("season") < season) & F.col("pos").isNotNull())
    test = history.where(F.col("season") == season)
    features = RATE_COLUMNS + RATIO_COLUMNS
    indexer = StringIndexer(inputCol="pos", outputCol="label", handleInvalid="keep")
    pipeline = Pipeline(stages=[
        indexer,
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(family="multinomial", maxIter=200, regParam=1e-4, featuresCol="features", labelCol="label")])
    model = pipeline.fit(train)
    labels = model.stages[0].labelsArray[0]
    scored = model.transform(test)
    scored = IndexToString(inputCol="prediction", outputCol="predicted_pos", labels=labels).transform(scored)
    return scored.select("player", "season", "pos", "predicted_pos",
                         F.array_max(vector_to_array("probability")).alias("probability"))


def _totals(spark, tables_dir):
    return read_table(spark, tables_dir, "player_totals")


def run_player_similarity_top5(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_similarity_top5(_totals(spark, tables_dir))


def run_salary_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_regression(_totals(spark, tables_dir), read_table(spark, tables_dir, "player_contracts"))


def run_player_archetype_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_archetype_clusters(_totals(spark, tables_dir))


def run_position_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return position_classifier(_totals(spark, tables_dir))


ship_by_value(__name__)

# Equivalent SQL (DuckDB) for the tests: the brute-force comparison of every pair.
_DIST = " + ".join(f"(a.{c} - b.{c}) * (a.{c} - b.{c})" for c in RATE_COLUMNS)
PLAYER_SIMILARITY_TOP5_SQL = f"""
WITH s AS ({marts.SEASON_SUMMARY_SQL}),
p AS (SELECT * FROM s WHERE player IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in RATE_COLUMNS)}),
d AS (SELECT a.player, b.player AS neighbor, sqrt({_DIST}) AS distance FROM p a JOIN p b ON a.player <> b.player),
r AS (SELECT *, row_number() OVER (PARTITION BY player ORDER BY distance, neighbor) AS rank FROM d)
SELECT player, rank, neighbor, distance FROM r WHERE rank <= 5
"""
