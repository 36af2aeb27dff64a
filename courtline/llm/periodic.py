"""Periodic runs of words: passages that repeat the same words over and over.

A run is a stretch of words in which words one period apart are equal, at least ``PERIODS``
periods and ``WORDS`` words long, and which can't grow on either side.

Each text is read through a suffix automaton. Its suffix links form a tree, and the states
from a prefix's state up to the root are that prefix's suffixes. Every state is coloured with the place where its
strings ended last. Appending a word recolours the path to the root, as the access operation of a link-cut tree does;
the segments found on the way tell how far back each suffix ended before. A suffix that ended
closer than it is long overlaps itself: a repetition. The whole tree is known before the first word is
coloured, so fixed heavy paths stand in for the splay trees of a changing one.

Before that, an exact screen leaves out words that can't be in a run: every run repeats its
``GRAM`` word sequences within a period, over a stretch that grows with the period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.text import RollingHash, chunks, equal_windows, spans, split_words
from courtline.operators.partitioning import spread
from courtline.session import ship_by_value

WORDS, PERIODS = 24, 3
GRAM = WORDS // PERIODS
RUN = "struct<start:bigint,length:bigint,period:bigint>"


def suspects(words: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
    """Stretches ``(start, end)`` of words, each inside one row, that hold every run.

    In a run of period q, at least ``(PERIODS - 1) * q - GRAM + 1`` word sequences in a row have stood q
    words earlier. So a stretch of repeated sequences bounds the periods of its runs, and
    sequences that stood farther back are no part of them.
    """
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order, same = equal_windows(words, offsets, GRAM)
    back = np.zeros(len(words) + 2, np.int64)  # at 1 + a sequence's last word: words since its last copy
    back[order[1:][same[1:]] + GRAM] = np.diff(order)[same[1:]]
    while True:
        live = back > 0
        edges = np.flatnonzero(live[1:] != live[:-1])
        starts, ends = edges[::2], edges[1::2]
        size = ends - starts
        reach = np.where(size >= WORDS - 2 * GRAM + 1, (size + GRAM - 1) // (PERIODS - 1), 0)
        at = spans(starts, size) + 1
        far = at[back[at] > np.repeat(reach, size)]
        if not len(far):
            break
        back[far] = 0
    first = np.maximum(starts - reach - GRAM + 1, offsets[row[starts]])
    found: list[tuple[int, int]] = []
    for low, high in zip(first.tolist(), ends.tolist(), strict=True):
        while found and low < found[-1][1]:
            low = min(low, found.pop()[0])
        found.append((low, high))
    return found


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest string of every state, and the state of every prefix."""
    go: list[dict[int, int]] = [{}]
    link, longest, prefixes, last = [-1], [0], [], 0
    for word in words:
        new, at = len(go), last
        go.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        while at >= 0 and word not in go[at]:
            go[at][word] = new
            at = link[at]
        if at >= 0:
            to = go[at][word]
            if longest[to] > longest[at] + 1:
                copy = len(go)
                go.append(go[to].copy())
                link.append(link[to])
                longest.append(longest[at] + 1)
                link[to] = copy
                while at >= 0 and go[at].get(word) == to:
                    go[at][word] = copy
                    at = link[at]
                to = copy
            link[new] = to
        last = new
        prefixes.append(new)
    return link, longest, prefixes


def heavy_paths(link: list[int], longest: list[int]) -> list[int]:
    """The top state of every state's heavy path in the tree of suffix links."""
    order = np.argsort(longest, kind="stable").tolist()
    size, heavy = [1] * len(link), [-1] * len(link)
    for state in reversed(order[1:]):
        size[link[state]] += size[state]
    for state in order[1:]:
        above = link[state]
        if heavy[above] < 0 or size[state] > size[heavy[above]]:
            heavy[above] = state
    top = list(range(len(link)))
    for state in order[1:]:
        if heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def runs_of(words: list[int]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, in order of start and period."""
    link, longest, prefixes = suffix_automaton(words)
    top = heavy_paths(link, longest)
    held: list[list[tuple[int, int]]] = [[] for _ in link]  # by path: (longest string, place it ended last), shortest on top
    found: dict[tuple[int, int], int] = {}
    for end, state in enumerate(prefixes):
        while state > 0:
            path, reach = held[top[state]], longest[state]
            while path:
                long, before = path[-1]
                # The last ``length`` words also ended at ``before``, and no longer ones did.
                length, period = min(long, reach), end - before
                if (length >= (PERIODS - 1) * period and length + period >= WORDS
                        and (end + 1 == len(words) or words[end + 1] != words[end + 1 - period])):
                    found.setdefault((end, period), length + period)
                if long <= reach:
                    path.pop()
                if long >= reach:
                    break
            path.append((reach, end))
            state = link[top[state]]
    return sorted((end + 1 - length, length, period) for (end, period), length in found.items())


def find_runs(documents: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """Every row's id, ``runs`` (by start, then period; words count from 0) and ``collapsed``: the text's words
    joined by one blank, without those that repeat a run's first period.

    Words are separated by ASCII white space. A NULL text has no words. Memory grows with the
    longest repetitive passage, by about 1 KB a word.
    """
    rows = spread(documents.select(F.col(row_id).alias("id"), F.col(text).alias("text")))
    pairs = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RollingHash()
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                words, offsets = split_words(chunk, hasher)
                runs: list[list[dict]] = [[] for _ in range(chunk.rows)]
                drop = np.zeros(len(words), bool)
                for low, high in suspects(words, offsets):
                    row = int(np.searchsorted(offsets, low, "right")) - 1
                    for start, length, period in runs_of(np.unique(words[low:high], return_inverse=True)[1].tolist()):
                        drop[low + start + period:low + start + length] = True
                        runs[row].append({"start": low + start - int(offsets[row]), "length": length, "period": period})
                texts = []
                for row in range(chunk.rows):
                    held = chunk.data[chunk.offsets[row]:chunk.offsets[row + 1]].tobytes().split()
                    if runs[row]:
                        held = [held[i] for i in np.flatnonzero(~drop[offsets[row]:offsets[row + 1]])]
                    texts.append(b" ".join(held))
                yield pa.record_batch([batch.column("id").slice(chunk.first, chunk.rows), pa.array(runs, pairs),
                                       pa.array(texts, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    kind = documents.schema[row_id].dataType.simpleString()
    return rows.mapInArrow(search, f"id {kind}, runs array<{RUN}>, collapsed string").withColumnRenamed("id", row_id)


def summarize_runs(found: DataFrame, row_id: str = "doc_id") -> DataFrame:
    """One line for each row of ``find_runs``: the number of runs, the one with the greatest
    length over period (ties: smallest start, then period), and hashes of all runs and of the collapsed text."""
    by_exponent = F.array_sort("runs", lambda x, y: (
        F.when(x["length"] * y["period"] > y["length"] * x["period"], -1)
        .when(x["length"] * y["period"] < y["length"] * x["period"], 1)
        .when(x["start"] != y["start"], F.when(x["start"] < y["start"], -1).otherwise(1))
        .when(x["period"] < y["period"], -1).when(x["period"] > y["period"], 1).otherwise(0)))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return (found.select("*", F.get(by_exponent, F.lit(0)).alias("best"))
            .select(row_id, F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))


ship_by_value(__name__)
