"""CSV landing and reading, CSV to Parquet, table replacement."""

import csv
import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from courtline.sources.tables import materialize_table


def test_replacing_a_table_keeps_older_files(spark, scratch):
    first = materialize_table(spark.range(3).withColumn("v", F.lit("a")), "replaced_t", base=f"{scratch}/tables/t")
    assert first.count() == 3
    second = materialize_table(spark.range(5).withColumn("v", F.lit("b")), "replaced_t", base=f"{scratch}/tables/t")
    assert second.count() == 5 and spark.table("replaced_t").where("v = 'b'").count() == 5
    import glob
    assert len(glob.glob(f"{scratch}/tables/t/v=*")) == 2


def read_plainly(folder):
    """Every file's records as the ``csv`` module reads the whole file."""
    for name in sorted(os.listdir(folder)):
        with open(f"{folder}/{name}", encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file)
        yield from ((name, i, header, [v or None for v in record]) for i, record in enumerate(records, start=1))
