"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its score reads the line's own features and those of the
lines before and after it, and neighbouring labels pull each other. Forward-backward
gives each line's marginal probability of being good; their mean, weighted by line
length, is calibrated to the probability that the document is good.

Only documents carry labels, so in training each line takes its document's label. The
model is fitted on at most ``max_rows`` labelled documents picked by a hash of their id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.text import Chunk, RollingHash, chunks, numbered, word_hashes
from courtline.operators.partitioning import spread
from courtline.session import ship_by_value
from courtline.sources.tables import read_table

MAX_ROWS = 6_000
STEPS = 150
MARKS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", ".,;:'\"()-?", "!", "|",
         "#$%&*+=<>@^~_\\/{}[]`")
FEATURES = len(MARKS) + 7


@dataclass
class QualityModel:
    """Line weights (own, previous and next line's features, then a constant), the
    log-odds gained by equal neighbouring labels, and the calibration's slope and shift."""

    weights: np.ndarray
    pull: float
    slope: float
    shift: float


def line_features(chunk: Chunk, hasher: RollingHash) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of every line, and the line offsets of each text.

    An empty text is one empty line.
    """
    data, ends = chunk.data, chunk.offsets
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([ends[:-1], breaks + 1]), kind="stable")
    text_of_break = np.searchsorted(ends, breaks, "right") - 1
    lines = np.bincount(text_of_break, minlength=chunk.rows)[:chunk.rows] + 1
    offsets = np.concatenate([[0], np.cumsum(lines)])
    stops = np.empty(len(starts), np.int64)
    stops[:-1] = starts[1:] - 1  # the line break is not part of the line
    stops[offsets[1:] - 1] = ends[1:]
    length = stops - starts
    size = np.maximum(length, 1)
    out = np.zeros((len(starts), FEATURES), np.float32)
    total = np.zeros(len(data) + 1, np.int32)
    for k, marks in enumerate(MARKS):
        hit = np.zeros(256, bool)
        hit[list(marks.encode())] = True
        np.cumsum(hit[data], out=total[1:])
        out[:, k] = (total[stops] - total[starts]) / size
    words, first = word_hashes(Chunk(0, data, np.append(starts, len(data))), hasher)
    sizes = np.diff(first)
    again = np.concatenate([[0], np.cumsum(np.concatenate([[False], words[1:] == words[:-1]]))])
    repeated = again[first[1:]] - again[np.minimum(first[:-1] + 1, first[1:])]
    sums = hasher.prefix(data)
    line = hasher.of(sums, starts, stops)
    same = np.concatenate([[False], line[1:] == line[:-1]])
    same[offsets[:-1]] = False
    k = len(MARKS)
    out[:, k] = repeated / np.maximum(sizes, 1)
    out[:, k + 1] = same
    out[:, k + 2] = np.log1p(length) / 8
    out[:, k + 3] = np.minimum(length / np.maximum(sizes, 1), 40) / 20
    out[:, k + 4] = length == 0
    out[offsets[:-1], k + 5] = 1
    out[offsets[1:] - 1, k + 6] = 1
    return out, length, offsets


def neighbourhood(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each line's features, then those of the line before and after (zero beyond the text)."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[offsets[:-1]] = 0
    after[offsets[1:] - 1] = 0
    return np.concatenate([features, before, after, np.ones((len(features), 1), np.float32)], 1)


def marginals(odds: np.ndarray, offsets: np.ndarray, pull: float) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and that it and the line before are labelled alike.

    ``odds`` are the lines' own log-odds. Texts run in step: the t-th lines of all texts
    that have one are handled together.
    """
    count = np.diff(offsets)
    order = np.argsort(-count, kind="stable")
    start, ordered = offsets[:-1][order], count[order]
    live = [int(np.searchsorted(-ordered, -t, "left")) for t in range(int(count.max(initial=0)))]
    own = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    own = np.stack([1 - own, own])
    stay = 1 / (1 + np.exp(-pull))
    forward, backward = np.empty_like(own), np.ones_like(own)
    for t, n in enumerate(live):
        at = start[:n] + t
        f = own[:, at]
        if t:
            p = forward[:, at - 1]
            f = f * (stay * p + (1 - stay) * p[::-1])
        forward[:, at] = f / f.sum(0)
    for t in range(len(live) - 1, 0, -1):
        at = start[:live[t]] + t
        b = own[:, at] * backward[:, at]
        b = stay * b + (1 - stay) * b[::-1]
        backward[:, at - 1] = b / b.sum(0)
    both = forward * backward
    good = both[1] / both.sum(0)
    ahead = own * backward
    alike = np.ones(len(odds))
    alike[1:] = stay * (forward[:, :-1] * ahead[:, 1:]).sum(0)
    alike[1:] /= alike[1:] + (1 - stay) * (forward[::-1, :-1] * ahead[:, 1:]).sum(0)
    return good, alike


def document_odds(good: np.ndarray, length: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Log-odds of the length-weighted mean of the lines' marginals."""
    weight = length + 1.0
    mean = np.add.reduceat(good * weight, offsets[:-1]) / np.add.reduceat(weight, offsets[:-1])
    mean = np.clip(mean, 1e-6, 1 - 1e-6)
    return np.log(mean / (1 - mean))


def _adam(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x -= rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    return x


def train(features: np.ndarray, length: np.ndarray, offsets: np.ndarray, label: np.ndarray,
          steps: int = STEPS) -> QualityModel:
    """Maximum likelihood with a small quadratic penalty, then a calibration on the same texts."""
    x = neighbourhood(features, offsets).astype(float)
    count = np.diff(offsets)
    y, follows = np.repeat(label, count), np.ones(len(x), bool)
    follows[offsets[:-1]] = False
    weight = np.repeat(1 / count, count)  # every document counts alike

    def slope(w: np.ndarray) -> np.ndarray:
        good, alike = marginals(x @ w[:-1], offsets, w[-1])
        g = np.append(x.T @ ((good - y) * weight), -((1 - alike) * weight)[follows].sum())
        return g / len(label) + 1e-4 * w

    w = _adam(slope, np.zeros(x.shape[1] + 1), steps, 0.1)
    odds = document_odds(marginals(x @ w[:-1], offsets, w[-1])[0], length, offsets)

    def calibration(c: np.ndarray) -> np.ndarray:
        miss = 1 / (1 + np.exp(-np.clip(c[0] * odds + c[1], -30, 30))) - label
        return np.array([(miss * odds).mean(), miss.mean()]) + 1e-3 * (c - [1, 0])

    c = _adam(calibration, np.array([1.0, 0.0]), 500, 0.05)
    return QualityModel(w[:-1], float(w[-1]), float(max(c[0], 1e-3)), float(c[1]))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = RollingHash()
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            x, length, offsets = line_features(chunk, hasher)
            yield pa.record_batch({
                "label": batch.column("label").slice(chunk.first, chunk.rows),
                "length": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(length, pa.int64())),
                "x": pa.ListArray.from_arrays(pa.array(offsets * FEATURES, pa.int32()), pa.array(x.ravel()))})


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> QualityModel:
    """Fit on ``documents`` (``id``, ``text``) and ``labels`` (``id``, ``label`` 0 or 1).

    NULL ids and labels are ignored; of several labels for one id the smallest counts.
    Without both kinds of label the model scores every text as the known kind.
    """
    chosen = (labels.select("id", F.col("label").cast("int").alias("label")).dropna()
              .groupBy("id").agg(F.min("label").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))  # bounded, so it can be broadcast
    rows = documents.select("id", "text").join(F.broadcast(chosen), "id").select("text", "label")
    got = spread(rows).mapInArrow(_features, "label int, length array<bigint>, x array<float>").toArrow().combine_chunks()
    label = got["label"].to_numpy().astype(float)
    if not 0 < label.sum() < len(label):
        return QualityModel(np.zeros(3 * FEATURES + 1), 0.0, 1.0, 3.0 if label.sum() else (-3.0 if len(label) else 0.0))
    length = got["length"].combine_chunks() if isinstance(got["length"], pa.ChunkedArray) else got["length"]
    x = got["x"].combine_chunks() if isinstance(got["x"], pa.ChunkedArray) else got["x"]
    offsets = np.concatenate([[0], np.cumsum(length.value_lengths().to_numpy())])
    return train(x.flatten().to_numpy().reshape(-1, FEATURES), length.flatten().to_numpy(), offsets, label)


def score(documents: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` plus ``score`` (0 to 1, higher is better) and ``bad_lines``
    (lines more likely bad than good). NULL and empty texts are one empty line."""
    keep = keep or []
    weights, pull, slope, shift = model.weights, model.pull, model.slope, model.shift
    rows = spread(documents.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)], F.col(text).alias("text")))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RollingHash()
        for batch in batches:
            scores, bad = np.zeros(len(batch)), np.zeros(len(batch), np.int64)
            for chunk in chunks(batch.column("text")):
                x, length, offsets = line_features(chunk, hasher)
                good, _ = marginals(neighbourhood(x, offsets) @ weights, offsets, pull)
                odds = slope * document_odds(good, length, offsets) + shift
                at = slice(chunk.first, chunk.first + chunk.rows)
                scores[at] = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
                bad[at] = np.add.reduceat((good < 0.5).astype(np.int64), offsets[:-1])
            yield pa.record_batch([*batch.columns[:-1], pa.array(scores), pa.array(bad)],
                                  [*batch.schema.names[:-1], "score", "bad_lines"])

    kinds = "".join(f"k{i} {documents.schema[c].dataType.simpleString()}, " for i, c in enumerate(keep))
    return rows.mapInArrow(judge, f"{kinds}score double, bad_lines bigint").toDF(*keep, "score", "bad_lines")


def drop_bad(documents: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """The rows of ``documents`` that score at least one half, columns unchanged."""
    plain = numbered(documents)
    scored = score(plain, model, text=plain.columns[documents.columns.index(text)], keep=plain.columns)
    return scored.where("score >= 0.5").select(*plain.columns).toDF(*documents.columns)


def fit_on_labels(spark: SparkSession, documents: DataFrame, tables_dir: str) -> QualityModel:
    """Fit on the labelled documents outside the held-out third."""
    labels = read_table(spark, tables_dir, "labels").where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)
    return fit(documents.select(F.col("doc_id").alias("id"), "text"),
               labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")))


def run_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; ``predicted`` is 1 from a score of 0.5."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    return (score(documents, fit_on_labels(spark, documents, tables_dir), keep=["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted"), "bad_lines"))


ship_by_value(__name__)
