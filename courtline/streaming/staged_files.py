"""Loading staged stats file versions continuously, each version exactly once.

The staged-file listing and the record table arrive as two file streams, in any order.
Spark keeps the state between batches: per file version, which cell feeds which table
column, and the records that came before their version. A batch therefore reads only
what arrived since the last one, however many there were before. All stats versions
load, superseded ones included.

A version with a value that does not convert is rejected whole: the table keeps its
records with their bad cells marked, and readers leave the version out, also when the
bad value comes in a later batch than the rest.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from courtline.plans import loads
from courtline.schemas import TOTALS_ALIASES, TOTALS_FIELDS
from courtline.session import job_dir, ship_by_value, stream_reader_for
from courtline.sources.staged import STATS, name_lookup, typed_records
from courtline.sources.versions import new_version

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SHARES = 16  # groups that the records of one version are dealt to, so that a huge file keeps many tasks busy
PLACED = "file_id bigint, line_no bigint, cells array<string>, positions array<int>"
TYPED = T.StructType([
    T.StructField("file_id", T.LongType()), *[T.StructField(name, dtype) for name, dtype, *_ in TOTALS_FIELDS],
    T.StructField("_bad", T.ArrayType(T.StructType([T.StructField("column", T.StringType()),
                                                    T.StructField("value", T.StringType())])))])


class PlaceRecords(StatefulProcessor):
    """Gives every record the cell positions of its version, whichever of the two comes first."""

    def init(self, handle) -> None:
        self.version = handle.getValueState("version", "positions array<int>")
        self.waiting = handle.getListState("waiting", "line_no bigint, cells array<string>")

    def handleInputRows(self, key, rows, timerValues):
        positions = self.version.get()[0] if self.version.exists() else None
        known = positions is not None
        records = []
        for batch in rows:
            is_record = batch["cells"].notna()
            records.append(batch.loc[is_record, ["line_no", "cells"]])
            versions = batch.loc[~is_record, "positions"]
            if positions is None and len(versions):
                positions = [int(p) for p in versions.iloc[0]]
        arrived = pd.concat(records)
        if positions is None:
            self.waiting.appendList([(int(n), list(cells)) for n, cells in zip(arrived["line_no"], arrived["cells"])])
            return
        if not known:
            self.version.update((positions,))
            early = pd.DataFrame([tuple(r) for r in self.waiting.get()], columns=["line_no", "cells"])
            self.waiting.clear()
            arrived = pd.concat([early, arrived]) if len(early) else arrived
        if positions and len(arrived):  # other datasets have no positions; their records end here
            yield pd.DataFrame({"file_id": key[0], "line_no": arrived["line_no"].astype("int64"), "cells": arrived["cells"],
                                "positions": [positions] * len(arrived)})

    def close(self) -> None:
        pass


def cell_positions(columns, fields, aliases: dict[str, str]):
    """For each table column the place (from 1) of the first file column that feeds it, or 0."""
    mapping = F.create_map(*[F.lit(x) for pair in name_lookup(fields, aliases).items() for x in pair])
    targets = F.transform(columns, lambda name: F.element_at(mapping, F.lower(name)))
    return F.transform(F.array(*[F.lit(name) for name, *_ in fields]),
                       lambda name: F.coalesce(F.array_position(targets, name), F.lit(0)).cast("int"))


def placed_records(versions: DataFrame, records: DataFrame, shares: int = SHARES) -> DataFrame:
    """The records of stats versions with their cell positions, from two streams."""
    stats = (F.col("dataset") == STATS) & (F.size("columns") > 0)
    known = versions.select(
        "file_id", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"),
        F.when(stats, cell_positions(F.col("columns"), TOTALS_FIELDS, TOTALS_ALIASES))
        .otherwise(F.array().cast("array<int>")).alias("positions"))
    dealt = records.select("file_id", F.pmod(F.xxhash64("line_no"), F.lit(shares)).cast("int").alias("share"),
                           "line_no", "cells")
    return (known.unionByName(dealt, allowMissingColumns=True).groupBy("file_id", "share")
            .transformWithStateInPandas(PlaceRecords(), PLACED, "Append", "None"))


def typed_table_rows(placed: DataFrame) -> DataFrame:
    """Placed records in the types of the totals table, with their bad cells."""
    cells = [F.when(F.col("positions")[i] > 0, F.get("cells", F.col("positions")[i] - 1)).alias(name)
             for i, (name, *_) in enumerate(TOTALS_FIELDS)]
    return typed_records(placed.select("file_id", "line_no", *cells), TOTALS_FIELDS).select(*TYPED.names)


def loaded_and_rejected(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Rows of the accepted versions, and the rejected versions with their bad records."""
    typed = spark.read.schema(TYPED).parquet(f"{out_dir}/records")
    rejected = typed.where(F.size("_bad") > 0).groupBy("file_id").agg(F.count(F.lit(1)).alias("bad_records"))
    return typed.join(rejected, "file_id", "left_anti").drop("_bad"), rejected


def stream_load_staged_files(spark: SparkSession, files_path: str, rows_path: str, out_dir: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Load what has arrived by now, report the rejected versions in
    ``<out_dir>/rejected``, and return the typed rows loaded so far.

    Progress and state are kept in ``<out_dir>/_progress``: a stopped load goes on there. Records whose version
    never arrives stay in the state.
    """

    def arrivals(path: str) -> DataFrame:
        reader, location = stream_reader_for(spark, path, spark.read.parquet(path).schema, files_per_batch)
        return reader.parquet(location)

    placed = placed_records(arrivals(files_path), arrivals(rows_path).where(F.col("cells").isNotNull()))
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # state on disk, saved to the progress folder by its changes
    try:
        query = (typed_table_rows(placed).writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", f"{out_dir}/_progress")
                 .trigger(availableNow=True).start(f"{out_dir}/records"))
        query.awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, before)
    loaded, rejected = loaded_and_rejected(spark, out_dir)
    rejected.write.parquet(new_version(f"{out_dir}/rejected"))
    return loaded


def run_stream_load_staged_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    base = tables_dir.rstrip("/")
    return stream_load_staged_files(spark, f"{base}/landed_files.parquet", f"{base}/landed_rows.parquet",
                                    out_dir or job_dir(spark, "stream_load_staged_files"))


STREAM_LOAD_STAGED_FILES_SQL = loads.STREAM_LOAD_STAGED_FILES_SQL

ship_by_value(__name__)
