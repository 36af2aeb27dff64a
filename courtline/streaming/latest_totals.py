"""Newest row per player, season and team, maintained while loads stream in.

The totals table is read as a file stream. Each micro-batch is merged into the output
table by key: only the seasons the batch touches are read, merged (newest load wins,
ties broken as in the batch view) and written as a new version of those seasons
(``table/v=<version>/season=<s>``). A manifest, one row per season, then names the
version that holds each season; a version without a manifest does not count. So nothing
is deleted and a replayed batch (after a restart, from the query's checkpoint) merges to
the same rows: no load is lost or applied twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.plans import latest
from courtline.plans.latest import latest_player_totals
from courtline.session import job_dir, stream_reader_for
from courtline.sources.versions import latest_version, new_version, partition_values


def season_versions(spark: SparkSession, out_dir: str) -> dict[str, str]:
    """The version that holds each season's rows, as the newest manifest lists them."""
    newest = latest_version(spark, f"{out_dir}/manifest")
    return {r["season"]: r["version"] for r in spark.read.parquet(newest).collect()} if newest else {}


def read_seasons(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame | None:
    """Every season from its newest version; None before the first batch."""
    by_version: dict[str, list[str]] = {}
    for season, version in season_versions(spark, out_dir).items():
        by_version.setdefault(f"{out_dir}/table/{version}", []).append(f"{out_dir}/table/{version}/season={season}")
    parts = [spark.read.schema(schema).option("basePath", v).parquet(*paths) for v, paths in by_version.items()]
    return reduce(DataFrame.unionByName, parts).select(*schema.names) if parts else None


def merge_batch(spark: SparkSession, batch: DataFrame, out_dir: str) -> None:
    seasons = [r[0] for r in batch.select("season").distinct().collect()]
    if not seasons:
        return
    touched = batch
    current = read_seasons(spark, out_dir, batch.schema)
    if current is not None:
        named = [s for s in seasons if s is not None]
        in_touched = F.col("season").isin(named) if named else F.lit(False)
        if None in seasons:
            in_touched = in_touched | F.col("season").isNull()
        touched = batch.unionByName(current.where(in_touched))
    path = new_version(f"{out_dir}/table")
    latest_player_totals(touched).write.partitionBy("season").parquet(path)
    written = dict.fromkeys(partition_values(spark, path, "season"), path.rsplit("/", 1)[1])
    listed = list((season_versions(spark, out_dir) | written).items())
    spark.createDataFrame(listed, "season string, version string").coalesce(1).write.parquet(new_version(f"{out_dir}/manifest"))


def stream_latest_player_totals(spark: SparkSession, source_path: str, out_dir: str,
                                files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over what is available now, then return the output table."""
    schema = spark.read.parquet(source_path).schema
    reader, location = stream_reader_for(spark, source_path, schema, files_per_batch)
    query = (reader.parquet(location).writeStream
             .foreachBatch(lambda df, batch_id: merge_batch(df.sparkSession, df, out_dir))
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    current = read_seasons(spark, out_dir, schema)
    return current if current is not None else spark.createDataFrame([], schema)


def run_stream_latest_player_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return stream_latest_player_totals(spark, f"{tables_dir.rstrip('/')}/player_totals.parquet",
                                       out_dir or job_dir(spark, "stream_latest_player_totals"))


STREAM_LATEST_PLAYER_TOTALS_SQL = latest.LATEST_PLAYER_TOTALS_SQL
