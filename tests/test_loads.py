import glob

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.plans import loads
from courtline.schemas import TOTALS_SCHEMA
from tests.sql_check import assert_same

CASES = [
    (loads.run_staged_file_inventory, loads.STAGED_FILE_INVENTORY_SQL),
    (loads.run_load_reconciliation, loads.LOAD_RECONCILIATION_SQL),
    (loads.run_load_stats_by_name, loads.LOAD_STATS_BY_NAME_SQL),
    (loads.run_load_contracts_by_name, loads.LOAD_CONTRACTS_BY_NAME_SQL),
    (loads.run_quarantine_bad_stat_records, loads.QUARANTINE_BAD_STAT_RECORDS_SQL),
    (loads.run_load_new_files, loads.LOAD_NEW_FILES_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("case", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, request, which, case):
    d = request.getfixturevalue(which)
    job, sql = case
    assert_same(job(spark, d), d, sql)


def test_rejection_and_quarantine_on_sf01(spark):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert_same(loads.run_load_stats_by_name(spark, d), d, loads.LOAD_STATS_BY_NAME_SQL)
    assert_same(loads.run_quarantine_bad_stat_records(spark, d), d, loads.QUARANTINE_BAD_STAT_RECORDS_SQL)
    assert_same(loads.run_load_new_files(spark, d), d, loads.LOAD_NEW_FILES_SQL)


def test_second_run_loads_nothing(spark, odd, scratch):
    tables = [spark.read.parquet(f"{odd}/{n}.parquet") for n in ["landed_files", "landed_rows", "load_history"]]
    target = f"{scratch}/twice"
    first = {r.path: r.action for r in loads.load_new_files(spark, *tables, target).collect()}
    assert "loaded" in first.values()
    rows = spark.read.parquet(f"{target}/player_totals").count()
    second = loads.load_new_files(spark, *tables, target).collect()
    for r in second:
        if first[r.path] != "rejected":
            assert (r.action, r.rows_loaded) == ("skipped", 0)
    assert spark.read.parquet(f"{target}/player_totals").count() == rows


def test_restart_after_stop_writes_no_row_twice(spark, odd, scratch):
    """A run that wrote its data but stopped before its history rows is repeated."""
    tables = [spark.read.parquet(f"{odd}/{n}.parquet") for n in ["landed_files", "landed_rows", "load_history"]]
    target = f"{scratch}/restart"
    loads.load_new_files(spark, *tables, target)
    rows = spark.read.parquet(f"{target}/player_totals").count()
    import shutil
    shutil.rmtree(f"{target}/history")  # the stop: data written, history rows lost
    again = loads.load_new_files(spark, *tables, target).collect()
    assert any(r.action == "loaded" for r in again)
    assert spark.read.parquet(f"{target}/player_totals").count() == rows


def test_half_written_run_counts_for_nothing_and_its_versions_load_once(spark, odd, scratch):
    target = f"{scratch}/half-written"
    whole = loads.run_load_stats_by_name(spark, odd)
    version = whole.first().file_id
    # The stop: some of one version's rows written, the run never completed.
    part = f"{target}/player_totals/v=20000101T000000000000-stopped"
    whole.where(F.col("file_id") == version).limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs",
                                                                   "false").parquet(part)
    assert not glob.glob(f"{part}/_SUCCESS")
    assert_same(loads.run_load_stats_by_name(spark, odd, target), odd, loads.LOAD_STATS_BY_NAME_SQL)
    assert_same(loads.run_load_stats_by_name(spark, odd, target), odd, loads.LOAD_STATS_BY_NAME_SQL)


def test_number_of_files_does_not_grow_with_versions(spark, scratch):
    rows = spark.range(400).select((F.col("id") % 200).alias("file_id"),
                                   *[F.lit(None).cast(f.dataType).alias(f.name) for f in TOTALS_SCHEMA])
    loads.write_versions(rows.coalesce(2), f"{scratch}/many-versions", TOTALS_SCHEMA)
    assert len(glob.glob(f"{scratch}/many-versions/**/*.parquet", recursive=True)) <= 2
    assert loads.read_versions(spark, f"{scratch}/many-versions", TOTALS_SCHEMA).count() == 400
