"""Text in bulk: UTF-8 bytes, words and shingles of an Arrow column as numpy arrays.

The helpers work on runs of rows holding about ``CHUNK_BYTES`` of text, so memory
follows the chunk (or the longest single text), not the Arrow batch. NULL is empty text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.operators.joins import broadcast_if_small
from courtline.session import ship_by_value

CHUNK_BYTES = 1 << 18
MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
SHINGLE_WORDS = 5


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_key(text: Column) -> Column:
    """A 128-bit key of the whole text; rows with equal text share it (NULL is empty)."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def numbered(documents: DataFrame) -> DataFrame:
    """``documents`` with columns ``c0``, ``c1`` and so on, so that no helper column clashes with them."""
    return documents.toDF(*[f"c{i}" for i in range(len(documents.columns))])


def texts_of(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """One row (``key``, ``text``) for every key of ``keys``, however many rows hold that text."""
    wanted = broadcast_if_small(keys.select("key").distinct())
    return keyed.join(wanted, "key", "left_semi").groupBy("key").agg(F.first("text").alias("text"))


def words(text: Column) -> Column:
    """The words of a text as an array: runs of letters, digits and non-ASCII characters, lower-cased."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(parts, lambda word: word != "")


@dataclass
class Chunk:
    """Consecutive rows of a text column: ``data[offsets[i]:offsets[i + 1]]`` is row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Split a text column into runs of whole rows with about ``max_bytes`` of UTF-8 each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Chunk(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def shards(batches: Iterator[pa.RecordBatch], rows: int, size: int) -> Iterator[pa.RecordBatch]:
    """Cut all rows of a task into shards of at most ``rows`` rows and ``size`` bytes of column ``text``,
    wherever its batches end (a longer single text is its own)."""
    held = None
    for batch in batches:
        held = pa.concat_batches([held, batch]) if held is not None else batch
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(held.column("text")), 0).to_numpy())])
        start = 0
        while start < len(held):
            end = max(int(np.searchsorted(ends, ends[start] + size, "right")) - 1, start + 1)
            end = min(end, start + rows)
            if end >= len(held):
                break  # the next batch may add to it
            yield held.slice(start, end - start)
            start = end
        held = held.slice(start)
    if held is not None and len(held):
        yield held


def spans(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``first[i] .. first[i] + count[i] - 1`` for every i, in one array."""
    ends = np.cumsum(count)
    return np.repeat(first - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)


class RollingHash:
    """64-bit hashes of any byte ranges of one array, each from two prefix sums."""

    def __init__(self) -> None:
        self.byte = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            n = max(n, CHUNK_BYTES + 1)
            inverse = np.uint64(pow(MULTIPLIER, -1, 1 << 64))
            for name, by in (("powers", np.uint64(MULTIPLIER)), ("inverses", inverse)):
                steps = np.full(n, by, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def prefix(self, data: np.ndarray) -> np.ndarray:
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.byte[data] * self.powers[:len(data)], out=sums[1:])
        return sums

    def of(self, sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Hash of ``data[start:end]``, wherever it stands."""
        return (sums[end] - sums[start]) * self.inverses[start]


def _word_bytes() -> np.ndarray:
    """Per byte: itself (A-Z lower-cased) if it belongs to a word, else 0."""
    table = np.zeros(256, np.uint8)
    for low, high in ((0x30, 0x3A), (0x61, 0x7B), (0x80, 0x100)):
        table[low:high] = np.arange(low, high)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


WORD_BYTES = _word_bytes()


def word_hashes(chunk: Chunk, hasher: RollingHash) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word and the word offsets of each row.

    A word is a run of letters, digits and non-ASCII characters; A-Z count as a-z.
    """
    data = WORD_BYTES[chunk.data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = data != 0
    begins = inside[1:] & ~inside[:-1]
    begins[chunk.offsets] |= inside[chunk.offsets + 1]
    ends = inside[:-1] & ~inside[1:]
    ends[chunk.offsets] |= inside[chunk.offsets]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
    hashes = mix(hasher.of(hasher.prefix(data), starts, stops))
    return hashes, np.searchsorted(starts, chunk.offsets)


def split_words(chunk: Chunk, hasher: RollingHash) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (a run of bytes other than ASCII white space) and each row's word offsets."""
    solid = np.zeros(len(chunk.data) + 2, bool)
    solid[1:-1] = (chunk.data != 0x20) & ((chunk.data < 0x09) | (chunk.data > 0x0D))
    begins, ends = solid[1:] & ~solid[:-1], solid[:-1] & ~solid[1:]
    begins[chunk.offsets] |= solid[chunk.offsets + 1]
    ends[chunk.offsets] |= solid[chunk.offsets]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
    return mix(hasher.of(hasher.prefix(chunk.data), starts, stops)), np.searchsorted(starts, chunk.offsets)


def equal_windows(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all runs of ``size`` words inside a row, equal ones of a row next to each other in
    order, and whether each equals the one before."""
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    number = max(len(words) - size + 1, 0)
    total = np.zeros(number, np.uint64)
    for k in range(size):
        total = total * np.uint64(MULTIPLIER) + words[k:number + k]
    inside = np.flatnonzero(row[:number] == row[size - 1:]) if number else np.zeros(0, np.int64)
    total = mix(total + row[:number].astype(np.uint64) * np.uint64(MULTIPLIER))
    order = inside[np.argsort(total[inside], kind="stable")]
    same = np.zeros(len(order), bool)
    same[1:] = (total[order[1:]] == total[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
    return order, same


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words inside a row, and the shingle offsets of each row.

    A row with fewer words (but not none) has one shingle of all its words.
    """
    counts = np.diff(offsets)
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(number)])
    first = np.repeat(offsets[:-1] - out[:-1], number) + np.arange(out[-1])
    length = np.repeat(np.minimum(counts, size), number)
    total = np.zeros(len(first), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        total = total * np.uint64(MULTIPLIER) + np.where(k < length, padded[first + k], np.uint64(k + 1))
    return mix(total), out


ship_by_value(__name__)
