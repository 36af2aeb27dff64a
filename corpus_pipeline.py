"""Raw documents to packed training sequences, stage by stage.

Every stage takes the documents its predecessor kept and returns the same columns; the
last one returns packed sequences. A stage's result is written as Parquet in the shared
folder and read back, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import decontamination, near_duplicates, packing, quality, secrets
from courtline.sources.tables import read_table, save_and_reload


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the line model scores under one half."""
    model = quality.fit_on_labels(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    return quality.drop_bad(docs, model)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of every group of copies and near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    items = read_table(spark, sf_dir, "benchmark").select(F.col("item_id").alias("item"), "text")
    return decontamination.drop_contaminated(docs, items)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark; all documents stay."""
    return secrets.redact_documents(docs, secrets.sensitive_identifiers(docs))


def pack_related_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill training windows with related documents."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_related_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_and_reload(stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
