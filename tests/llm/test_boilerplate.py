"""Line labelling against brute force and on held-out documents; texts are made up for the tests."""

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.llm import boilerplate
from tests.llm.test_odd_tables import documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [prose(70, 60), "a b\na b\n a b\n\n\nc | d\nc | d", None, "", "\n\n", "é ñ # <b>*</b>\r\nx", " ".join([prose(71, 9)] * 3) + prose(72, 12),
         "one\n" * 30, prose(73, 7) + "\n" + prose(73, 7), "x " * 8, "x " * 9, "tab\there\v\fthere\n tab\there\v\fthere"]


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = text.split("\n")
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_counts_equal_brute_force(spark):
    model = boilerplate.LineModel(np.append(np.zeros(len(boilerplate.MARKS) + 6), 1.0), 0.0, 0.5)
    found = sorted(boilerplate.judge(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string"), model).collect())
    assert [tuple(row)[1:6] for row in found] == [counts(text) for text in TEXTS]
    for row in found:
        failed = row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        assert row["base_failed"] == failed and row["kept"] == (not failed)
        assert row["content_lines"] == list(range((TEXTS[row["doc_id"]] or "").count("\n") + 1))


def every_labelling(odds, pull):
    for labels in product([False, True], repeat=len(odds)):
        yield labels, odds[list(labels)].sum() + pull * sum(a == b for a, b in zip(labels, labels[1:]))


def test_decoding_and_expectations_equal_brute_force():
    pick = np.random.default_rng(1)
    for _ in range(100):
        size = pick.integers(1, 9, 4)
        offsets, pull = np.concatenate([[0], np.cumsum(size)]), pick.uniform(0, 2)
        odds = pick.normal(size=offsets[-1])
        labels, (content, alike) = boilerplate.decode(odds, offsets, pull), boilerplate.expected(odds, offsets, pull)
        for low, high in zip(offsets, offsets[1:]):
            scored = list(every_labelling(odds[low:high], pull))
            assert tuple(labels[low:high]) == max(scored, key=lambda x: x[1])[0]
            weight = np.exp([score for _, score in scored])
            held = np.array([x for x, _ in scored])
            assert np.allclose(weight @ held / weight.sum(), content[low:high])
            assert np.allclose(weight @ (held[:, 1:] == held[:, :-1]) / weight.sum(), alike[low + 1:high])


def test_held_out_documents_are_told_apart(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    labels = labels.select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"))
    model = boilerplate.fit(docs.select(F.col("doc_id").alias("id"), "text"), labels.where("id % 2 = 0"))
    judged = boilerplate.judge(docs.where("doc_id % 2 = 1"), model).where("NOT base_failed")
    found = judged.join(labels, F.col("doc_id") == F.col("id")).groupBy("good", "kept").count().collect()
    number = {(r["good"], r["kept"]): r["count"] for r in found}
    assert number.get((True, True), 0) > 50 * number.get((True, False), 0)
    assert number.get((False, False), 0) > 9 * number.get((False, True), 0)


def test_boilerplate_lines_inside_a_text(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    model = boilerplate.fit(docs.select(F.col("doc_id").alias("id"), "text"), labels.select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good")))
    good = [f"{prose(seed, 40).capitalize()}." for seed in range(80, 84)]
    menu = [" | ".join(prose(seed, 30).split()) for seed in range(84, 90)]
    row = boilerplate.judge(spark.createDataFrame([(1, "\n".join(good[:2] + menu + good[2:]))], "doc_id long, text string"), model).first()
    assert row["content_lines"] == [0, 1, 8, 9]


@pytest.mark.parametrize("rows", [True, False])
def test_verdicts_on_odd_and_on_no_rows(spark, rows):
    docs = documents(spark, rows=rows)
    model = boilerplate.fit(docs.select(F.col("doc_id").alias("id"), "text"), docs.select(F.col("doc_id").alias("id"), (F.col("doc_id") != 8).alias("good")))
    assert boilerplate.judge(docs, model).where("content_share BETWEEN 0 AND 1").count() == docs.count()
