import pytest
from pyspark.sql import functions as F

from courtline.plans import  pipeline
from courtline.schemas import CONTRACT_ALIASES, CONTRACT_FIELDS, TOTALS_ALIASES, TOTALS_FIELDS
from courtline.sources.tables import materialize_table
from tests.test_html import render_season_pages


def test_one_bad_cell_rejects_the_dataset_whatever_its_partitions(spark, sf0001, scratch):
    totals = spark.read.parquet(f"{sf0001}/player_totals.parquet")
    name = totals.where("season = 2025 AND player IS NOT NULL AND team IS NOT NULL").first().player
    # Made-up bad value: one player's games read "n/a".
    games = F.when(F.col("player") == name, "n/a").otherwise(F.col("g").cast("string"))
    bad_pages = render_season_pages(totals.withColumn("g", games), 2025)
    contract_pages = spark.read.parquet(f"{sf0001}/contract_pages.parquet")
    kept = spark.createDataFrame([("kept",)], "player string")
    materialize_table(kept, "elt_rejected")
    messages = set()
    for partitions in ["1", "8"]:
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            with pytest.raises(pipeline.DatasetRejected) as error:
                pipeline.elt_end_to_end(spark, bad_pages, contract_pages, f"{scratch}/elt-bad-{partitions}",
                                        fact_table="elt_rejected")
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        messages.add(str(error.value))
        report = spark.read.parquet(f"{scratch}/elt-bad-{partitions}/rejected").first()
        assert (report.dataset, report.first_bad_column) == ("season_totals", "g")
    assert len(messages) == 1
    assert [r.player for r in spark.table("elt_rejected").collect()] == ["kept"]
