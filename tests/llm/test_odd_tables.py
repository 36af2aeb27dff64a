"""Every corpus operator and pipeline stage on odd tables: no rows, NULLs everywhere, repeated
rows, a very long text, and extra columns named like the ones the operators add.

All rows are made up for the tests.
"""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtline.llm import decontamination, languages, licenses, near_duplicates, packing, preferences, quality, repeats, secrets, vectors

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = ["key", "score", "spans", "component", "first", "c0", "k0", "bad_lines", "label", "item", "words"]


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("aeioulnrst", k=pick.randint(2, 7))) for _ in range(n))


ITEM = prose(20, 30)
LONG = prose(21, 60_000)
TEXTS = {1: prose(22, 60), 2: prose(22, 60), 3: "", 4: None, 5: LONG, 6: prose(23, 50) + " " + ITEM,
         7: "password = hunter2hunter2 " + prose(24, 40), 8: "!!! $$$\n" * 20}


def documents(spark, rows=True):
    """The odd rows; the last two are one row twice."""
    held = [(i, t, "en", "web", len(t or "")) for i, t in TEXTS.items()] + [(None,) * 5] + [(9, prose(25, 50), None, None, None)] * 2
    frame = spark.createDataFrame(held if rows else [], DOCUMENTS)
    return frame.select("*", *[F.lit("extra").alias(c) for c in CLASHING])


@pytest.fixture(scope="module")
def tables(spark, scratch):
    """A folder with the tables that the stages read."""
    folder = f"{scratch}/odd_tables"
    labelled = [(100 + i, prose(i, 40) if i % 2 else "!!! $$$\n" * 20) for i in range(40)]
    spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in labelled], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, None) for i, _ in labelled] + [(None, None, None)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (1, ITEM), (2, None), (None, "")], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_columns_and_clean_rows(spark, tables):
    docs = documents(spark)
    ids = lambda frame: sorted((r["doc_id"] for r in frame.collect()), key=lambda i: (i is None, i))
    good = corpus_pipeline.keep_good_documents(spark, docs, tables)
    assert good.columns == docs.columns and {1, 2, 5, 6, 9} <= set(ids(good)) and 8 not in ids(good)
    one = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, tables)
    assert one.columns == docs.columns and ids(one) == [1, 3, 4, 5, 6, 7, 8, 9, None]
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, tables)
    assert clean.columns == docs.columns and ids(clean) == [1, 2, 3, 4, 5, 7, 8, 9, 9, None]
    safe = {r["doc_id"]: r for r in corpus_pipeline.redact_secrets(spark, docs, tables).collect()}
    assert len(safe) == 10 and safe[7]["text"].startswith("[secret] ") and safe[7]["n_chars"] == len(safe[7]["text"])
    assert all(safe[i]["text"] == t and safe[i]["spans"] == "extra" for i, t in TEXTS.items() if i != 7)
    packed = corpus_pipeline.pack_related_documents(spark, docs, tables)
    assert packed.where("start = 0").count() == docs.count()


def test_stages_on_no_documents(spark, tables):
    empty = documents(spark, rows=False)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, tables).count() == 0


def test_operators_on_odd_and_on_no_rows(spark):
    for docs in (documents(spark), documents(spark, rows=False)):
        n = docs.count()
        model = languages.fit(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
        assert languages.predict(docs, model, keep=["doc_id"]).count() == n
        fitted = quality.fit(docs.select(F.col("doc_id").alias("id"), "text"), docs.select(F.col("doc_id").alias("id"), F.lit(1).alias("label")))
        assert quality.score(docs, fitted, keep=["doc_id"]).where("score BETWEEN 0 AND 1").count() == n
        assert repeats.repeated_spans(docs, length=100).count() == (3 if n else 0)  # a repeated row, a copy, and a text that repeats itself
        assert near_duplicates.near_duplicates(docs).count() == (2 if n else 0)
        items = docs.select(F.col("doc_id").alias("item"), "text")
        found = decontamination.find_contained(docs, items)
        assert found.where("item IN (3, 4, 8)").count() == 0 and found.where("item = 5").count() == (1 if n else 0)
        assert licenses.find_licenses(docs).count() == 0
        assert secrets.scan_secrets(docs, secrets.sensitive_identifiers(docs)).count() == n
        assert packing.pack(docs).where("start = 0").count() == n


def test_other_tables_without_rows(spark):
    turns = spark.createDataFrame([], "pair long, side string, turn long, role string, text string, prompt string")
    assert preferences.format_preferences(turns).count() == 0
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, links string")).count() == 0
