import pytest
from pyspark.sql import functions as F

from courtline.plans import history
from courtline.sources.tables import bucket_count, materialize_bucketed, materialize_table
from tests.sql_check import assert_same, spark_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_bucketed_fact_join_shuffles_nothing(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(history.run_player_fact_by_season(spark, d, buckets=4), d, history.PLAYER_FACT_BY_SEASON_SQL)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if both sides were large
    try:
        plan = history.player_fact_by_season(spark)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_replaced_tables_show_the_new_rows(spark):
    rows = lambda n: spark.range(n).select("id", (F.col("id") % 3).alias("k"))
    for n in (10, 20):  # same columns: the table moves to the new folder
        assert materialize_table(rows(n), "moved").count() == n
        assert materialize_bucketed(rows(n), "dealt", "k", 2).count() == n
    assert bucket_count(spark, "moved") == 0 and bucket_count(spark, "dealt") == 2
    assert materialize_bucketed(rows(5), "dealt", "k", 3).count() == 5
    assert bucket_count(spark, "dealt") == 3
    wider = rows(4).withColumn("more", F.lit("x"))
    assert spark_rows(materialize_table(wider, "moved")) == spark_rows(wider)
    assert spark_rows(materialize_table(wider, "dealt")) == spark_rows(wider)
    assert bucket_count(spark, "dealt") == 0
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("dealt_")]


def test_a_managed_table_is_not_replaced(spark):
    spark.range(3).write.mode("overwrite").saveAsTable("managed_rows")
    with pytest.raises(ValueError):
        materialize_table(spark.range(4), "managed_rows")
    assert spark.table("managed_rows").count() == 3
