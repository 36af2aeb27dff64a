import pytest
from pyspark.sql import functions as F

from courtline.plans import latest, loads
from courtline.streaming import latest_totals, staged_files
from tests.sql_check import assert_same, spark_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_latest_player_totals_equals_batch_view(spark, request, which, scratch):
    d = request.getfixturevalue(which)
    out = f"{scratch}/stream-latest-{which}"
    assert_same(latest_totals.run_stream_latest_player_totals(spark, d, out), d, latest.LATEST_PLAYER_TOTALS_SQL)


def test_stream_of_loads_in_time_order_and_restart(spark, odd, scratch):
    """Loads arrive one file per load in loaded_at order; a restart adds nothing."""
    src, out = f"{scratch}/loads-src", f"{scratch}/loads-out"
    totals = spark.read.parquet(f"{odd}/player_totals.parquet")
    order = [r.load_id for r in totals.groupBy("load_id").agg(F.max("loaded_at").alias("t")).orderBy("t").collect()]
    for i, load_id in enumerate(order[-6:]):
        totals.where(F.col("load_id") == load_id).coalesce(1).write.parquet(f"{src}/load={i:03d}")
    first = spark_rows(latest_totals.stream_latest_player_totals(spark, f"{src}/*", out, files_per_batch=1))
    again = spark_rows(latest_totals.stream_latest_player_totals(spark, f"{src}/*", out, files_per_batch=1))
    assert first == again
    want = latest.latest_player_totals(totals.where(F.col("load_id").isin(order[-6:])))
    assert first == spark_rows(want)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_load_staged_files(spark, request, which, scratch):
    d = request.getfixturevalue(which)
    out = f"{scratch}/stream-staged-{which}"
    df = staged_files.run_stream_load_staged_files(spark, d, out)
    assert_same(df, d, loads.STREAM_LOAD_STAGED_FILES_SQL)
    again = staged_files.run_stream_load_staged_files(spark, d, out)
    assert again.count() == df.count()


def test_staged_versions_arrive_one_by_one_and_restart_adds_nothing(spark, odd, scratch):
    src, out = f"{scratch}/versions-src", f"{scratch}/versions-out"
    files = spark.read.parquet(f"{odd}/landed_files.parquet")
    for i, r in enumerate(files.orderBy("modified_at", "file_id").select("file_id").collect()):
        files.where(F.col("file_id") == r.file_id).coalesce(1).write.parquet(f"{src}/arrival={i:03d}")
    rows = f"{odd}/landed_rows.parquet"
    first = staged_files.stream_load_staged_files(spark, f"{src}/*", rows, out, files_per_batch=1)
    n = first.count()
    again = staged_files.stream_load_staged_files(spark, f"{src}/*", rows, out, files_per_batch=1)
    assert again.count() == n
    assert_same(again, odd, loads.STREAM_LOAD_STAGED_FILES_SQL)


def test_versions_and_records_arrive_in_any_order(spark, odd, scratch):
    """Versions come first and half of the records later; then the other way round."""
    files = spark.read.parquet(f"{odd}/landed_files.parquet")
    rows = spark.read.parquet(f"{odd}/landed_rows.parquet")
    for order in ["versions first", "records first"]:
        base = f"{scratch}/any-order/{order.replace(' ', '-')}"
        late, early = (rows, files) if order == "versions first" else (files, rows)
        names = {id(files): "files", id(rows): "rows"}
        early.write.parquet(f"{base}/{names[id(early)]}/part=0")
        late.limit(0).write.parquet(f"{base}/{names[id(late)]}/part=0")
        run = lambda: staged_files.stream_load_staged_files(spark, f"{base}/files/*", f"{base}/rows/*", f"{base}/out")
        assert run().count() == 0
        for i in range(2):
            late.where(F.col("file_id") % 2 == i).write.parquet(f"{base}/{names[id(late)]}/part={i + 1}")
            run()
        assert_same(run(), odd, loads.STREAM_LOAD_STAGED_FILES_SQL)
