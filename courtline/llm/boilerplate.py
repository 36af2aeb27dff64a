"""Content and boilerplate lines, told apart by a linear-chain conditional random field.

Every line has log-odds of being content, from its own features, and neighbouring lines
gain from being labelled alike. Viterbi decoding finds the best labelling of all lines of a text. A
text is kept if the share of its bytes in content lines is large enough.

With two labels the decoding needs one number a line: how much better the best
labelling up to here ends in content. It can't matter to the next line by more than the gain of being
labelled alike, so it is clipped to that gain. Where it isn't clipped away, the label follows the next line's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.text import Chunk, RollingHash, chunks, equal_windows, split_words
from courtline.operators.partitioning import spread
from courtline.session import ship_by_value
from courtline.sources.tables import read_table

MAX_ROWS, MAX_CHARS = 4_000, 20_000  # labelled texts to fit on, and the longest of them
STEPS = 120
PULL_PENALTY = 0.05  # labels of whole texts make neighbouring lines look more alike than they are
WINDOW = 8  # words in a repeated sequence
FEWEST_WORDS, MOST_REPEATED = 20, 30  # a text with fewer words, or a larger percentage of repeated ones, is dropped
MARKS = ("0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ".,;:'\"()?-", "!", "#*$%&|<>", "+=@^~_\\/{}[]`")
SYMBOLS = MARKS[4]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass
class Lines:
    """Line offsets of each text, and of every line its bytes and features. ``counts`` has a row for each of ``COUNTS``."""

    offsets: np.ndarray
    length: np.ndarray
    features: np.ndarray
    counts: np.ndarray


def _within(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def read_lines(chunk: Chunk, hasher: RollingHash) -> Lines:
    """Split texts at line breaks (an empty text is one empty line)."""
    data, ends = chunk.data, chunk.offsets
    breaks = np.flatnonzero(data == 10)
    bounds = np.sort(np.concatenate([ends, breaks + 1]), kind="stable")
    starts, stops = bounds[:-1], bounds[1:]
    offsets = np.concatenate([[0], np.cumsum(1 + np.diff(np.searchsorted(breaks, ends)))])
    last = np.zeros(len(starts), bool)
    last[offsets[1:] - 1] = True
    size = stops - starts - ~last  # without the line break

    words, first = split_words(Chunk(0, data, bounds), hasher)  # no word holds a line break
    held = np.diff(first)
    order, same = equal_windows(words, first[offsets], WINDOW)
    same[:-1] |= same[1:]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, order[same], 1)
    np.add.at(change, order[same] + WINDOW, -1)
    repeated = np.cumsum(change[:-1]) > 0

    sums = hasher.prefix(data)
    line = hasher.of(sums, starts, starts + size)
    row = np.repeat(np.arange(chunk.rows), np.diff(offsets))
    sorted_lines = np.lexsort((line, row))
    again = np.zeros(len(line), bool)
    alike = (np.diff(line[sorted_lines]) == 0) & (np.diff(row[sorted_lines]) == 0)
    again[sorted_lines[1:]] = alike  # equal lines keep their order, so this spares the first
    again &= held > 0

    shares = np.stack([_within(np.isin(data, np.frombuffer(marks.encode(), np.uint8)), bounds) for marks in MARKS], 1)
    solid = ((data & 0xC0) != 0x80) & (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    copied = _within(repeated, first)
    twice = np.zeros(len(words), bool)
    twice[1:] = words[1:] == words[:-1]
    features = np.concatenate([
        np.minimum(5 * shares / np.maximum(size, 1)[:, None], 2),
        np.stack([again, copied / np.maximum(held, 1), _within(twice, first) / np.maximum(held, 1), np.log1p(size) / 8, np.minimum(size / np.maximum(held, 1), 40) / 20,
                  held == 0, np.ones(len(size))], 1)], 1).astype(np.float32)
    counts = np.stack([_within(x, offsets) for x in (held, _within(solid, bounds), shares[:, MARKS.index(SYMBOLS)], again, copied)])
    return Lines(offsets, size, features, counts)


def _in_step(offsets: np.ndarray) -> list[np.ndarray]:
    """The t-th line of every text that has one, for t = 0, 1 and so on."""
    count = np.diff(offsets)
    order = np.argsort(-count, kind="stable")
    start, ordered = offsets[:-1][order], count[order]
    return [start[:np.searchsorted(-ordered, -t, "left")] + t for t in range(int(count.max(initial=0)))]


def decode(odds: np.ndarray, offsets: np.ndarray, pull: float) -> np.ndarray:
    """The likeliest labels (True is content) of the lines of every text, ties for boilerplate."""
    lead = odds.astype(float)
    for at in _in_step(offsets)[1:]:
        lead[at] += np.clip(lead[at - 1], -pull, pull)
    sure = np.abs(lead) > pull
    sure[offsets[1:] - 1] = True
    decided = np.where(sure, np.arange(len(lead)), len(lead))
    return lead[np.minimum.accumulate(decided[::-1])[::-1]] > 0


def expected(odds: np.ndarray, offsets: np.ndarray, pull: float) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is content, and that it is labelled like the one before."""
    def passed(x: np.ndarray) -> np.ndarray:
        return np.logaddexp(x + pull, 0) - np.logaddexp(x, pull)

    ahead, behind = odds.astype(float), np.zeros(len(odds))
    steps = _in_step(offsets)
    for at in steps[1:]:
        ahead[at] += passed(ahead[at - 1])
    for at in reversed(steps[1:]):
        behind[at - 1] = passed(odds[at] + behind[at])
    before, after = np.concatenate([[0], ahead[:-1]]), odds + behind
    like = pull + np.logaddexp(0, before + after)
    return 1 / (1 + np.exp(-np.clip(ahead + behind, -500, 500))), np.exp(like - np.logaddexp(like, np.logaddexp(before, after)))


@dataclass
class LineModel:
    """Weights of the line features, the gain of neighbours labelled alike, and the least share of content of a kept text."""

    weights: np.ndarray
    pull: float
    share: float


def content_share(content: np.ndarray, lines: Lines) -> np.ndarray:
    """Share of each text's bytes that stand in content lines; lines count one byte more than they have."""
    return _within(content * (lines.length + 1.0), lines.offsets) / _within(lines.length + 1.0, lines.offsets)


def train(lines: Lines, good: np.ndarray, steps: int = STEPS) -> LineModel:
    """Fit on texts marked good or bad as a whole.

    Lines of good texts are content. Lines of bad texts start as boilerplate; after a first
    fit, those that the model surely takes for content count as such in the second. The least share of
    content is the one that tells good from bad texts best, both kinds weighing alike.
    """
    x, offsets = lines.features.astype(float), lines.offsets
    number = np.diff(offsets)
    weight = np.repeat(1 / (number * np.where(good, good.sum(), (~good).sum())[:]), number)
    follows = np.ones(len(x), bool)
    follows[offsets[:-1]] = False
    label = np.repeat(good, number)
    penalty = np.append(np.full(x.shape[1], 1e-4), PULL_PENALTY)
    w, moment, square = np.zeros(x.shape[1] + 1), 0.0, 0.0
    for step in range(1, 2 * steps + 1):
        content, alike = expected(x @ w[:-1], offsets, w[-1])
        if step == steps:
            label = label | (content > 0.95)
        same = np.concatenate([[True], label[1:] == label[:-1]])
        slope = np.append(x.T @ ((content - label) * weight), ((alike - same) * weight)[follows].sum()) + penalty * w
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        w -= 0.1 * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        w[-1] = max(w[-1], 0)
    share = content_share(decode(x @ w[:-1], offsets, w[-1]), lines)
    levels = np.arange(1, 20) / 20
    right = [(share[good] >= level).mean() + (share[~good] < level).mean() for level in levels]
    best = np.flatnonzero(right >= max(right) - 1e-3)
    return LineModel(w[:-1], float(w[-1]), float(levels[best[len(best) // 2]]))


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS, max_chars: int = MAX_CHARS) -> LineModel:
    """Fit on ``documents`` (``id``, ``text``) and ``labels`` (``id``, ``good`` boolean).

    At most ``max_rows`` texts of at most ``max_chars`` characters are read, picked by a hash of their id. Without
    both kinds of text, every line is content.
    """
    chosen = (labels.select("id", "good").dropna().groupBy("id").agg(F.bool_and("good").alias("good"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    rows = (documents.select("id", "text").where(F.char_length("text") <= max_chars)
            .join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id"), "id").limit(max_rows).select("text", "good").toArrow())
    good = rows["good"].to_numpy().astype(bool)
    if not 0 < good.sum() < len(good):
        return LineModel(np.append(np.zeros(len(MARKS) + 6), 1.0), 0.0, 0.5)
    hasher = RollingHash()
    parts = [read_lines(chunk, hasher) for chunk in chunks(rows["text"])]
    number = np.concatenate([np.diff(part.offsets) for part in parts])
    return train(Lines(np.concatenate([[0], np.cumsum(number)]), np.concatenate([part.length for part in parts]),
                       np.concatenate([part.features for part in parts]), np.concatenate([part.counts for part in parts], 1)), good)


def judge(documents: DataFrame, model: LineModel, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """Every row's id, its counts and verdict.

    ``n_words`` (separated by ASCII white space), ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier line), ``n_repeat_words`` (words in sequences of ``WINDOW`` words that the text holds more than
    once), ``content_lines`` (numbers of the lines labelled content), ``content_share``, ``base_failed`` (too few words or
    too many repeated) and ``kept``. A NULL text is empty.
    """
    weights, pull = model.weights, model.pull
    rows = spread(documents.select(F.col(row_id).alias("id"), F.col(text).alias("text")))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RollingHash()
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                lines = read_lines(chunk, hasher)
                content = decode(lines.features @ weights, lines.offsets, pull)
                number = np.flatnonzero(content)
                first = np.searchsorted(number, lines.offsets)
                place = number - np.repeat(lines.offsets[:-1], np.diff(first))
                yield pa.record_batch([batch.column("id").slice(chunk.first, chunk.rows), *map(pa.array, lines.counts),
                                       pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(place, pa.int32())),
                                       pa.array(content_share(content, lines))], ["id", *COUNTS, "content_lines", "content_share"])

    kind = documents.schema[row_id].dataType.simpleString()
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (rows.mapInArrow(label, f"id {kind}, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", content_lines array<int>, content_share double")
            .withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= model.share))
            .withColumnRenamed("id", row_id))


def run_content_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every document, with the line model fitted on the labelled ones."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = fit(documents.select(F.col("doc_id").alias("id"), "text"),
                labels.select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good")))
    return judge(documents, model).select("doc_id", *COUNTS, "base_failed", "kept", "content_share")


ship_by_value(__name__)
