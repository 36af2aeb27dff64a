"""Repeated passages by a logarithmic family of suffix arrays.

A byte is removed when a string of ``length`` bytes that covers it also starts somewhere
else, in the same text or another. An array of all suffixes would be many times the
corpus, so suffixes are sampled: every string of ``length`` bytes picks the ``GRAM``
bytes inside it that hash lowest, and equal strings pick the same ones. Suffixes sort by
the hash of those leading bytes.

New batches get an array each. It is merge-scanned against the existing levels for
suffixes that start alike, and two levels of equal size merge into the next one, so a
corpus of n batches has at most log2(n) + 1 levels. Where suffixes start alike, the
strings around them are compared: first whole runs of neighbouring strings, then blocks
of them, and only at the edges of matches string by string. No pairs of occurrences are
built.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.text import RollingHash, chunks, mix, text_key, texts_of
from courtline.operators.joins import broadcast_if_small
from courtline.operators.partitioning import spread
from courtline.session import ship_by_value
from courtline.sources.tables import read_table, save_and_reload

LENGTH = 400
GRAM = 64
BATCHES = 4
BLOCK = 16  # neighbouring strings compared together


def sampled_suffixes(data: np.ndarray, offsets: np.ndarray, hasher: RollingHash, length: int = LENGTH,
                     gram: int = min(GRAM, LENGTH)) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings that picked the same suffix.

    Returns the row, the first string's place in the chunk, the number of strings, the
    suffix's place after the first string's start, the suffix's leading hash, and a hash of
    the whole run with that place.
    """
    n, width = len(data), length - gram + 1
    if n < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64, np.uint64))
    sums = hasher.prefix(data)
    leading = hasher.of(sums, slice(0, n - gram + 1), slice(gram, n + 1))
    low = np.uint64(0xFFFFFFFF)
    least = (leading & ~low) | np.arange(len(leading), dtype=np.uint64)  # equal hashes: the first one
    step = 1
    while step * 2 <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    strings = n - length + 1
    picked = (np.minimum(least[:strings], least[width - step:width - step + strings]) & low).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:strings]
    whole = np.flatnonzero(np.arange(strings) + length <= offsets[row + 1])
    if not len(whole):
        return sampled_suffixes(data[:0], offsets[:1], hasher, length, gram)
    picked = picked[whole]
    first = np.flatnonzero(np.concatenate([[True], picked[1:] != picked[:-1]]))
    count = np.diff(np.append(first, len(picked)))
    start, suffix = whole[first], picked[first]
    run = hasher.of(sums, start, start + count - 1 + length)
    place = ((suffix - start) * (1 << 20) + count).astype(np.uint64)
    return row[start], start, count, suffix - start, leading[suffix], mix(run + mix(place))


def _suffixes(length: int, gram: int):
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RollingHash()
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                row, start, count, place, suffix, run = sampled_suffixes(chunk.data, chunk.offsets, hasher, length, gram)
                yield pa.record_batch({
                    "key": batch.column("key").take(pa.array(row + chunk.first)), "suffix": pa.array(suffix.view(np.int64)),
                    "run": pa.array(run.view(np.int64)), "start": pa.array(start - chunk.offsets[row]),
                    "strings": pa.array(count.astype(np.int32)), "place": pa.array(place.astype(np.int32))})
    return sample


class SuffixIndex:
    """Sorted arrays of sampled suffixes in levels; level k holds 2**k batches."""

    def __init__(self) -> None:
        self.levels: dict[int, DataFrame] = {}
        self.matches: DataFrame | None = None

    def add(self, suffixes: DataFrame) -> None:
        """Index a batch (column ``suffix``) and collect the suffixes that it repeats in ``matches``."""
        array = self._write(suffixes.groupBy("suffix").agg(F.count(F.lit(1)).alias("copies")))
        found = array.where("copies > 1").select("suffix")
        for level in self.levels.values():
            found = found.unionByName(array.join(level, "suffix", "left_semi").select("suffix"))
        found = save_and_reload(found.distinct(), "suffix_matches")
        self.matches = found if self.matches is None else self.matches.unionByName(found)
        size = 0
        while size in self.levels:
            array = self._write(array.unionByName(self.levels.pop(size)).groupBy("suffix").agg(F.sum("copies").alias("copies")))
            size += 1
        self.levels[size] = array

    @staticmethod
    def _write(array: DataFrame) -> DataFrame:
        return save_and_reload(array.sortWithinPartitions("suffix"), "suffix_array")


def _each(count: np.ndarray) -> np.ndarray:
    """0 .. n - 1 for every n of ``count``, one after another."""
    return np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)


def _spell(batches: Iterator[pa.RecordBatch], hash_runs) -> Iterator[pa.RecordBatch]:
    """``hash_runs(hasher, sums, size, *fields of the asked runs)`` for every text."""
    hasher = RollingHash()
    for batch in batches:
        for text, runs in zip(batch.column("text"), batch.column("runs"), strict=True):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            fields = (x.to_numpy().astype(np.int64) for x in runs.values.flatten())
            yield hash_runs(hasher, hasher.prefix(data), len(data), *fields)


def _blocks(length: int, size: int):
    """Blocks of ``size`` strings, cut at fixed distances from the suffix.

    ``core`` hashes what all strings of the block cover, so texts that share one of them
    share the core. ``full`` hashes what any of them covers, so texts that share it share
    them all.
    """
    def cut(hasher, sums, end, suffix, run, start, strings, place) -> pa.RecordBatch:
        nearest = place - strings + 1
        count = place // size - nearest // size + 1
        block = np.repeat(nearest // size, count) + _each(count)
        suffix, run, start, nearest, place = (np.repeat(x, count) for x in (suffix, run, start, nearest, place))
        last = start + place - block * size
        first = last - size + 1
        low, high = np.maximum(first, 0), np.minimum(last + length, end)
        clipped = ((low - first) * size + (last + length - high)).astype(np.uint64)
        return pa.record_batch({
            "suffix": suffix, "run": run, "block": block.astype(np.int32),
            "core": mix(hasher.of(sums, last, first + length)).view(np.int64),
            "full": mix(hasher.of(sums, low, high) + mix(clipped)).view(np.int64),
            "low": (place - np.minimum(place, block * size + size - 1)).astype(np.int32),
            "high": (place - np.maximum(nearest, block * size)).astype(np.int32)})
    return lambda batches: _spell(batches, cut)


def _strings(length: int):
    """Hash of every string from the ``low``-th to the ``high``-th of the asked runs."""
    def cut(hasher, sums, end, suffix, run, start, low, high) -> pa.RecordBatch:
        count = high - low + 1
        nth = np.repeat(low, count) + _each(count)
        at = np.repeat(start, count) + nth
        return pa.record_batch({
            "suffix": np.repeat(suffix, count), "run": np.repeat(run, count),
            "string": mix(hasher.of(sums, at, at + length)).view(np.int64), "nth": nth.astype(np.int32)})
    return lambda batches: _spell(batches, cut)


def _differ(rows: DataFrame, keys: list[str], column: str) -> DataFrame:
    """The ``keys`` that hold more than one value of ``column``."""
    return (rows.groupBy(*keys).agg(F.min(column).alias("_a"), F.max(column).alias("_b"))
            .where("_a != _b").select(*keys))


def repeated_spans(documents: DataFrame, text: str = "text", length: int = LENGTH, batches: int = BATCHES) -> DataFrame:
    """``key`` (see ``text_key``) and ``spans`` (overlapping byte ranges: ``start``, ``end``) of
    every text that holds a repeated string of ``length`` bytes.

    Copies of a text repeat all of it. NULL, empty and shorter texts have no such string.
    """
    keyed = documents.select(text_key(F.col(text)).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    suffixes = save_and_reload(spread(keyed).mapInArrow(
        _suffixes(length, min(GRAM, length)), "key binary, suffix bigint, run bigint, start bigint, strings int, place int"), "suffixes")
    index = SuffixIndex()
    for batch in range(batches):
        index.add(suffixes.where(F.pmod(F.xxhash64("key"), F.lit(batches)) == batch))
    repeated = save_and_reload(suffixes.join(index.matches.distinct(), "suffix", "left_semi"), "repeated_suffixes")
    runs = save_and_reload(repeated.groupBy("suffix", "run").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "start")).alias("at"), F.first("strings").alias("strings"),
        F.first("place").alias("place")), "suffix_runs")
    # Runs that differ around one suffix may still share some of their strings.
    differing = runs.join(_differ(runs, ["suffix"], "run"), "suffix", "left_semi")
    asked = differing.select("at.key", F.struct("suffix", "run", "at.start", "strings", "place").alias("run"))
    texts = save_and_reload(texts_of(keyed, asked), "repeating_texts")
    size = min(BLOCK, length - min(GRAM, length) + 1)
    blocks = save_and_reload(_with_runs(texts, asked).mapInArrow(
        _blocks(length, size), "suffix bigint, run bigint, block int, core bigint, full bigint, low int, high int"), "run_blocks")
    alike = blocks.join(_differ(blocks, ["suffix", "block", "full"], "run"), ["suffix", "block", "full"], "left_semi")
    edges = (blocks.join(_differ(blocks, ["suffix", "block", "core"], "full"), ["suffix", "block", "core"], "left_semi")
             .join(differing.select("suffix", "run", "at"), ["suffix", "run"])
             .select("at.key", F.struct("suffix", "run", "at.start", "low", "high").alias("run")))
    strings = save_and_reload(_with_runs(texts, edges).mapInArrow(
        _strings(length), "suffix bigint, run bigint, string bigint, nth int"), "edge_strings")
    single = strings.join(_differ(strings, ["suffix", "string"], "run"), ["suffix", "string"], "left_semi")
    partly = (alike.select("suffix", "run", "low", "high")
              .unionByName(single.select("suffix", "run", F.col("nth").alias("low"), F.col("nth").alias("high")))
              .groupBy("suffix", "run").agg(F.min("low").alias("low"), F.max("high").alias("high")))
    whole = runs.where("copies > 1").select("suffix", "run", F.lit(0).alias("low"), (F.col("strings") - 1).alias("high"))
    covered = whole.unionByName(partly.join(whole, ["suffix", "run"], "left_anti"))
    span = F.struct((F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high") + length).alias("end"))
    return repeated.join(covered, ["suffix", "run"]).groupBy("key").agg(F.collect_set(span).alias("spans"))


def _with_runs(texts: DataFrame, asked: DataFrame) -> DataFrame:
    return texts.join(asked.groupBy("key").agg(F.collect_list("run").alias("runs")), "key").select("text", "runs")


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by the given ranges; ranges that touch are one run."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
    return starts[new], reach[np.append(new[1:] - 1, len(reach) - 1)]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        texts = batch.column("text").cast(pa.binary())
        for text, spans in zip(texts, batch.column("spans"), strict=True):
            data, kept, at, removed = text.as_py(), hashlib.sha256(), 0, 0
            starts, ends = merge_spans(*(x.to_numpy() for x in spans.values.flatten()))
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
                kept.update(data[at:start])
                removed, at = removed + end - start, end
            kept.update(data[at:])
            out.append((removed, len(starts), kept.hexdigest()))
        removed, n, digest = zip(*out, strict=True) if out else ((), (), ())
        yield pa.record_batch([batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(removed, pa.int64()),
                               pa.array(n, pa.int64()), pa.array(digest, pa.string())],
                              ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size, what repeated strings of 400 bytes cover, and a digest of the rest."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spans = save_and_reload(repeated_spans(documents), "repeated_spans")
    keyed = documents.withColumn("key", text_key(F.col("text")))
    touched = broadcast_if_small(spans.select("key"))
    cut = (keyed.join(touched, "key", "left_semi").join(spans, "key").select("doc_id", "text", "spans").mapInArrow(
        _cut, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, n_removed bigint, "
              "n_spans bigint, kept_sha256 string"))
    zero = F.lit(0).cast("bigint")
    return cut.unionByName(keyed.join(touched, "key", "left_anti").select(
        "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), zero.alias("n_removed"), zero.alias("n_spans"),
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")))


ship_by_value(__name__)
