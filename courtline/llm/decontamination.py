"""Benchmark decontamination: test items that stand inside training documents.

A short item inside a long document has a tiny Jaccard similarity to it, so the search is
for containment. Items are partitioned by size. Each partition gets a signature length
that its size needs: the item's smallest shingle hashes under that many hash functions.
Documents holding enough of an item's signature are candidates, and the exact share of
the item's shingles that stand in the document decides.

Everything is joins and aggregations; only shingles found in a signature leave the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.text import SHINGLE_WORDS, numbered, text_key, words
from courtline.operators.joins import broadcast_if_small
from courtline.sources.tables import read_table, save_and_reload

CONTAINMENT = 0.8
# Hash functions by item size: up to so many shingles, so many functions. The chance that
# 0.8 of an item's shingles leave under a quarter of its signature is below 1 in 10 million.
SIGNATURES = ((16, 32), (64, 24), (None, 16))
CANDIDATE_SHARE = 0.25


def _shingles(texts: DataFrame, *keep: str) -> DataFrame:
    """Hash of every run of ``SHINGLE_WORDS`` words; a shorter text has one shingle of all its words."""
    place = F.col("place")
    places = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0))))
    return (texts.select(*keep, "words", F.explode(places).alias("place"))
            .select(*keep, F.xxhash64(*[F.get("words", place + k) for k in range(SHINGLE_WORDS)]).alias("shingle")))


def _signature(shingles: Column) -> Column:
    """The distinct shingles that are smallest under one of the partition's hash functions."""
    def smallest(functions: int) -> Column:
        def ranked(seed: int) -> Column:
            return F.array_min(F.transform(
                shingles, lambda s: F.struct(F.xxhash64(s, F.lit(seed)).alias("rank"), s.alias("shingle"))))["shingle"]

        return F.array_distinct(F.array(*[ranked(seed) for seed in range(functions)]))

    out = None
    for limit, functions in SIGNATURES:
        if limit is not None:
            fits = F.size(shingles) <= limit
            out = F.when(fits, smallest(functions)) if out is None else out.when(fits, smallest(functions))
        else:
            out = out.otherwise(smallest(functions)) if out is not None else smallest(functions)
    return out


def find_contained(documents: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Items of ``items`` (``item``, ``text``) that stand inside texts of ``documents`` (``text``).

    Returns ``key`` (the document's ``text_key``), ``item``, ``n_shingles`` (of the item),
    ``n_found`` and ``containment`` (their ratio, at least the one asked for). An item
    under five words is found in texts of just these words: inside longer ones it would be
    common speech. NULL texts and texts without words contain nothing and are contained in nothing.
    """
    texts = items.select("item", words(F.col("text")).alias("words"))
    sets = save_and_reload(_shingles(texts, "item").groupBy("item").agg(F.collect_set("shingle").alias("shingles"))
                           .withColumn("signature", _signature(F.col("shingles"))), "item_signatures")
    signatures = sets.select("item", F.size("signature").alias("size"), F.explode("signature").alias("shingle"))
    scanned = documents.select(text_key(F.col("text")).alias("key"), words(F.col("text")).alias("words"))
    candidates = save_and_reload(
        _shingles(scanned, "key").join(broadcast_if_small(signatures), "shingle").distinct()
        .groupBy("key", "item", "size").agg(F.count(F.lit(1)).alias("hits"))
        .where(F.col("hits") >= F.col("size") * CANDIDATE_SHARE).select("key", "item"), "containment_candidates")
    chosen = scanned.join(broadcast_if_small(candidates.select("key").distinct()), "key", "left_semi")
    full = sets.select("item", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("shingle"))
    found = (_shingles(chosen, "key").join(broadcast_if_small(full), "shingle").distinct()
             .groupBy("key", "item", "n_shingles").agg(F.count(F.lit(1)).alias("n_found"))
             .where(F.col("n_found") >= F.col("n_shingles") * containment))
    return (found.join(candidates, ["key", "item"], "left_semi")
            .withColumn("containment", F.col("n_found") / F.col("n_shingles")))


def drop_contaminated(documents: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The rows of ``documents`` whose ``text`` holds none of the items."""
    leaks = save_and_reload(find_contained(documents, items, containment).select("key").distinct(), "contaminated_texts")
    plain = numbered(documents)
    keyed = plain.withColumn("key", text_key(F.col(plain.columns[documents.columns.index("text")])))
    return keyed.join(broadcast_if_small(leaks), "key", "left_anti").select(*plain.columns).toDF(*documents.columns)


def run_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the items it holds."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    items = read_table(spark, tables_dir, "benchmark").select(F.col("item_id").alias("item"), "text")
    leaks = save_and_reload(find_contained(documents, items), "benchmark_leaks")
    keyed = documents.select("doc_id", text_key(F.col("text")).alias("key"))
    return (keyed.join(broadcast_if_small(leaks), "key")
            .select("doc_id", F.col("item").alias("item_id"), "n_shingles", "n_found", "containment"))
