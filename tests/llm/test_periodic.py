"""Periodic runs against brute force, on words made up for the tests."""

import random
import re

import pyarrow as pa
import pytest

from courtline.llm import periodic
from courtline.llm.text import RollingHash, chunks, split_words
from tests.llm.test_odd_tables import documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_runs(words):
    """Every maximal stretch with a smallest period and enough words and repeats."""
    found, n = {}, len(words)
    for period in range(1, n // 3 + 1):
        start = 0
        while start < n - period:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(24, 3 * period):
                found.setdefault((start, end), period)  # the smallest period comes first
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def brute_row(text):
    words = WORD.findall(text or "")
    runs = brute_runs(words)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up(seed):
    """Words over a small alphabet with planted repetitions, also inside one another."""
    pick = random.Random(seed)
    words = []
    for _ in range(pick.randint(1, 6)):
        part = pick.choices("abcdefgh"[:pick.randint(1, 8)], k=pick.randint(1, 12))
        if pick.random() < 0.5:
            part = part * pick.randint(1, 9) + pick.choices("ab", k=pick.randint(0, 3))
        words += part * pick.choice([1, 1, 2, 3, 5])
    return words


def test_runs_equal_brute_force():
    for seed in range(1500):
        words = made_up(seed)
        assert periodic.runs_of([ord(w) for w in words]) == brute_runs(words), seed


def test_rows_equal_brute_force(spark):
    texts = [" ".join(made_up(seed)) for seed in range(300)]
    texts += [prose(60, 400) + " one word \v\f again " + " ".join(prose(61, 90).split() * 4) + " tail", "x " * 5000, None, "", " \n ",
              "é " * 24, "é " * 23, prose(62, 3000), "\n".join(["the same line of seven words again"] * 40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(periodic.find_runs(rows).collect())
    assert [([tuple(r) for r in row["runs"]], row["collapsed"]) for row in found] == [brute_row(text) for text in texts]


def test_screen_skips_plain_words_and_far_copies():
    def stretches(text):
        (chunk,) = chunks(pa.array([text]))
        return periodic.suspects(*split_words(chunk, RollingHash()))

    passage = prose(63, 40)
    assert stretches(prose(64, 500)) == [] and stretches(f"{passage} {prose(65, 300)} {passage}") == []
    assert len(stretches(f"{prose(66, 100)} {' '.join([passage] * 3)} {prose(67, 100)}")) == 1


def test_the_greatest_exponent_is_summarized(spark):
    text = "a b " * 15 + "x " + "c " * 40
    runs = periodic.summarize_runs(periodic.find_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"))).collect()
    by_id = {r["doc_id"]: r for r in runs}
    assert tuple(by_id[1])[1:6] == (2, 31, 40, 1, 40_000) and tuple(by_id[2])[1:6] == (0, None, None, None, None)
    assert by_id[2]["runs_sha256"] == by_id[2]["collapsed_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


@pytest.mark.parametrize("rows", [True, False])
def test_runs_of_odd_and_of_no_rows(spark, rows):
    docs = documents(spark, rows=rows)
    assert periodic.find_runs(docs).count() == docs.count()
