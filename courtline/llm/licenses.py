"""License scan by diagonal voting.

License phrases and notices are templates. Every pair of neighbouring words of a text
is looked up among the templates' word pairs. A match of text word i with template word
j votes for the diagonal i - j, the place where the template would start. Neighbouring
diagonals merge, since an inserted or missing word shifts the rest of a notice, and a
span is looked at when enough places of its template were seen. Its words are then compared with the
template's, in order. A phrase counts only where all its words stand in a row.

Everything is joins and aggregations; only matching word pairs leave the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.text import text_key, texts_of, words
from courtline.sources.tables import read_table, save_and_reload

# Phrases that name a license by themselves, and their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Sentences from the usual notices of public licenses, by label.
NOTICES = {
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "cc-by": ["Licensed under CC BY 4.0.", "licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.",
                 "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.",
                 "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}

SLACK = 3  # words by which neighbouring diagonals of one notice may differ
COVERAGE = 0.75  # share of a notice's word pairs that a span must hold


def template_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, list[str]]) -> DataFrame:
    """One row per neighbouring word pair of every template: its hash and its place."""
    rows = [(text, label, True) for text, label in phrases.items()]
    rows += [(text, label, False) for label, texts in notices.items() for text in texts]
    listed = F.array(*[F.struct(F.lit(i).alias("template"), F.lit(text).alias("text"), F.lit(label).alias("label"),
                                F.lit(phrase).alias("phrase")) for i, (text, label, phrase) in enumerate(rows)])
    return _pairs(spark.range(1).select(F.inline(listed)).withColumn("words", words(F.col("text")))
                  .withColumn("size", F.size("words") - 1), "template", "label", "phrase", "size", "words")


def _pairs(texts: DataFrame, *keep: str) -> DataFrame:
    """Hash and place of every pair of neighbouring words."""
    places = F.when(F.size("words") > 1, F.sequence(F.lit(0), F.size("words") - 2))
    return (texts.select(*{*keep, "words"}, F.explode(places).alias("place"))
            .select(*keep, "place", F.xxhash64(F.col("words")[F.col("place")], F.col("words")[F.col("place") + 1]).alias("pair")))


def find_licenses(documents: DataFrame, text: str = "text", phrases: dict[str, str] | None = None,
                  notices: dict[str, list[str]] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """License spans of every distinct text: ``key`` (see ``text_key``), ``label``, ``phrase``
    (a phrase or a notice), ``first`` and ``last`` (word numbers from 0) and ``score`` (share
    of the template's word pairs seen, 0 to 1). Of notices that start at the same word only
    the best matching ones stay. NULL and empty texts have none.
    """
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices
    templates = template_pairs(documents.sparkSession, phrases, notices)
    # Places seen, as bits: every template word takes a character and a blank at least.
    masks = range(max([len(x) for texts in notices.values() for x in texts] + [len(x) for x in phrases] + [0]) // 126 + 1)
    pairs = _pairs(documents.select(text_key(F.col(text)).alias("key"), words(F.col(text)).alias("words")), "key")
    known = F.broadcast(templates.drop("words").withColumnRenamed("place", "at"))  # a few hundred rows, all written above or passed in
    votes = (pairs.join(known, "pair")
             .select("key", "template", "label", "phrase", "size", "at", (F.col("place") - F.col("at")).alias("diagonal"))
             .distinct())  # equal texts vote once
    diagonals = (votes.groupBy("key", "template", "label", "phrase", "size", "diagonal")
                 .agg(*[F.bit_or(F.when(F.floor(F.col("at") / 63) == k, F.expr("shiftleft(1L, at % 63)"))).alias(f"seen{k}") for k in masks],
                      F.min("at").alias("low"), F.max("at").alias("high")))
    seen = sum((F.bit_count(F.coalesce(F.bit_or(f"seen{k}"), F.lit(0))) for k in masks), F.lit(0))
    along = Window.partitionBy("key", "template").orderBy("diagonal")
    apart = F.col("phrase") | (F.col("diagonal") - F.lag("diagonal", 1, -1 << 30).over(along) > SLACK)
    spans = (diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(along))
             .groupBy("key", "template", "label", "phrase", "size", "span")
             .agg((seen / F.first("size")).alias("score"),
                  F.min(F.col("diagonal") + F.col("low")).alias("first"),
                  F.max(F.col("diagonal") + F.col("high") + 1).alias("last")))
    likely = F.when(F.col("phrase"), F.col("score") >= 1).otherwise(
        (F.col("score") >= coverage) & (F.col("last") - F.col("first") <= F.col("size") + 2 * SLACK))
    found = save_and_reload(spans.where(likely), "license_spans")
    checked = found.where("phrase").unionByName(_in_order(found.where("NOT phrase"), documents, text, templates, coverage))
    best = F.max("score").over(Window.partitionBy("key", "phrase", "first"))
    return (checked.withColumn("best", best).where(F.col("phrase") | (F.col("score") == F.col("best")))
            .select("key", "label", "phrase", "first", "last", "score"))


def _in_order(spans: DataFrame, documents: DataFrame, text: str, templates: DataFrame, coverage: float) -> DataFrame:
    """The spans whose words, written in a row, are the template's up to an edit distance of ``1 - coverage`` of its length."""
    keyed = documents.select(text_key(F.col(text)).alias("key"), F.col(text).alias("text"))
    held = texts_of(keyed, spans).select("key", words(F.col("text")).alias("words"))
    known = F.broadcast(templates.select("template", F.array_join("words", " ").alias("wanted")).distinct())
    written = F.array_join(F.slice("words", F.col("first") + 1, F.col("last") - F.col("first") + 1), " ")
    return (spans.join(held, "key").join(known, "template")
            .where(F.levenshtein(written, "wanted") <= (1 - coverage) * F.length("wanted")).select(*spans.columns))


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word count, license phrases and license labels."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    spans = find_licenses(documents)
    phrase = F.col("phrase")

    def labels(chosen: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(chosen)), ",")

    found = spans.groupBy("key").agg(
        F.count(F.when(phrase, 1)).alias("n_base"), F.min(F.when(phrase, F.col("first"))).alias("first_word"),
        F.max(F.when(phrase, F.col("first"))).alias("last_word"), labels(F.when(phrase, F.col("label"))).alias("base_labels"),
        labels(F.col("label")).alias("labels"), F.max("score").alias("score"))
    counted = documents.select("doc_id", text_key(F.col("text")).alias("key"),
                               F.size(words(F.col("text"))).cast("bigint").alias("n_words"))
    return counted.join(found, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("bigint").alias("n_base"),
        F.col("first_word").cast("bigint").alias("first_word"), F.col("last_word").cast("bigint").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
