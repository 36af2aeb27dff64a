"""Token alignment between two tokenizers, scored by how often tokens are linked in the corpus.

A byte-level tokenizer (A) and a sentence-piece tokenizer (B) cut the same bytes. Where both
end a token, the two tokens are linked; such places cut a text into groups.

The links are kept as an inverted index: for every pair of ids, and every block of
documents, bitmaps over the documents of the block. Plane k holds the documents that link the pair so
often that bit k of the number is set. ORed planes are the documents of a pair, and their popcounts,
weighted by the planes, its links. The counts then return to the documents through the
same bitmaps.

A tokenizer treats a word alike wherever it stands, so every distinct word of a block is
tokenized and aligned once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.text import shards, spans
from courtline.llm.tokens import PIECES, distinct_words, encoder, read_pieces, read_vocabulary, tokenizer_file, word_starts
from courtline.operators.joins import broadcast_if_small
from courtline.operators.partitioning import spread
from courtline.session import ship_by_value
from courtline.sources.tables import read_table, save_and_reload

BLOCK_BYTES = 4 << 20
BLOCK_ROWS = 1 << 16  # document numbers in a block have 16 bits
COUNTS = ["n_a", "n_b", "n_groups"]


@dataclass
class Side:
    """One tokenizer: ids of each word, and the text bytes of every id."""

    encode: Callable[[list[str]], list[list[int]]]
    pieces: pa.Array

    def tokens(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids and the number of ids of each word."""
        found = self.encode(words)
        size = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, size.sum()), size


def sides(vocabulary: tuple, pieces: tuple[bytes, list[bytes]]) -> tuple[Side, Side]:
    """Both tokenizers over words that start with a blank (the second one adds it itself)."""
    from sentencepiece import SentencePieceProcessor

    encode, model = encoder(vocabulary, plain=True), SentencePieceProcessor(model_proto=pieces[0])
    ranks = vocabulary[0]
    known = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        known[i] = token
    return (Side(lambda words: [encode(word) for word in words], pa.array(known, pa.large_binary())),
            Side(lambda words: model.encode([word[1:] for word in words], num_threads=1), pa.array(pieces[1], pa.large_binary())))


def _sums(values: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Sum of each run of ``size`` values."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(size)
    return total[ends] - total[ends - size]


def _faithful(words: pa.Array, side: Side, ids: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the tokens of each word join to its very bytes."""
    length = pc.binary_length(words).to_numpy()
    good = _sums(pc.binary_length(side.pieces).to_numpy()[ids], size) == length
    keep = np.repeat(good, size)
    joined = np.frombuffer(side.pieces.take(pa.array(ids[keep])).buffers()[2] or b"", np.uint8)
    text = np.frombuffer(words.filter(pa.array(good)).cast(pa.large_binary()).buffers()[2] or b"", np.uint8)
    n = int(length[good].sum())
    good[good] = _sums(joined[:n] != text[:n], length[good]) == 0
    return good


@dataclass
class AlignedWords:
    """Per word: whether it can be aligned, numbers of A tokens, B tokens and groups, and its
    groups as text. ``linked`` holds its pairs of ids (A << 32 | B), as many as groups."""

    good: np.ndarray
    counts: np.ndarray
    groups: pa.Array
    linked: np.ndarray


def align_words(words: pa.Array, a: Side, b: Side) -> AlignedWords:
    """Cut every word where tokens of both sides end.

    Groups read ``a1,a2|b1;a3|b2,b3;``. A word whose tokens do not join to its bytes has none.
    """
    texts = words.to_pylist()
    (ids_a, size_a), (ids_b, size_b) = a.tokens(texts), b.tokens(texts)
    good = _faithful(words, a, ids_a, size_a) & _faithful(words, b, ids_b, size_b)
    ids_a, ids_b = ids_a[np.repeat(good, size_a)], ids_b[np.repeat(good, size_b)]
    size_a, size_b = size_a * good, size_b * good
    end_a, end_b = (np.cumsum(pc.binary_length(side.pieces).to_numpy()[ids]) for side, ids in ((a, ids_a), (b, ids_b)))
    ends = np.zeros((2, int(end_a[-1] if len(end_a) else 0) + 1), bool)
    ends[0, end_a], ends[1, end_b] = True, True
    last_a, last_b = ends[1, end_a], ends[0, end_b]
    counts = np.stack([size_a, size_b, _sums(last_a, size_a)])

    # A group's A tokens come before its B tokens.
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    before_b = np.concatenate([[0], np.flatnonzero(last_b) + 1])  # B tokens before each group
    before_a = np.concatenate([[0], np.flatnonzero(last_a) + 1])
    n = max(len(a.pieces), len(b.pieces))
    mixed = np.empty(len(ids_a) + len(ids_b), np.int64)
    mixed[np.arange(len(ids_a)) + before_b[group_a]] = ids_a + n * last_a
    mixed[np.arange(len(ids_b)) + before_a[group_b + 1]] = ids_b + 2 * n * last_b
    written = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(n)], pa.large_string())
    text = written.take(pa.array(mixed))
    at = np.frombuffer(text.buffers()[1], np.int64)[np.concatenate([[0], np.cumsum(size_a + size_b)])]
    groups = pa.Array.from_buffers(pa.large_string(), len(words), [None, pa.py_buffer(at), text.buffers()[2]])
    return AlignedWords(good, counts, groups, ids_a[last_a].astype(np.int64) << 32 | ids_b[last_b])


def bitmaps_of(pair: np.ndarray, document: np.ndarray, count: np.ndarray, documents: int) -> tuple[np.ndarray, pa.Array]:
    """Every pair once, in order, and its planes: lists of bitmaps over ``documents`` documents.

    A bitmap is a list of 16-bit document numbers, or one bit for each document where that is shorter.
    The input is sorted by pair and document.
    """
    planes = np.bitwise_count(np.int64((1 << int(count.max(initial=0)).bit_length()) - 1))
    first = np.flatnonzero(np.diff(pair, prepend=-1))
    which = np.cumsum(np.diff(pair, prepend=-1) != 0) - 1
    deep = np.array([int(x).bit_length() for x in np.maximum.reduceat(count, first)]) if len(first) else np.zeros(0, np.int64)
    start = np.concatenate([[0], np.cumsum(deep)])  # the first plane of each pair
    parts = [(start[which[hit]] + k, document[hit]) for k in range(planes) for hit in [np.flatnonzero(count >> k & 1)]]
    plane = np.concatenate([p for p, _ in parts] or [np.zeros(0, np.int64)])
    held = np.concatenate([d for _, d in parts] or [np.zeros(0, np.int64)])
    order = np.argsort(plane, kind="stable")
    plane, held = plane[order], held[order]
    number = np.bincount(plane, minlength=start[-1])
    bits = -(-documents // 8)
    dense = 2 * number >= bits
    size = np.where(dense, bits, 2 * number)
    at = np.concatenate([[0], np.cumsum(size)])
    data = np.zeros(at[-1], np.uint8)
    listed = ~dense[plane]
    place = at[:-1][plane] + 2 * (np.arange(len(plane)) - (np.cumsum(number) - number)[plane])
    data[place[listed]], data[place[listed] + 1] = held[listed] & 255, held[listed] >> 8
    byte = at[:-1][plane[~listed]] + held[~listed] // 8
    np.bitwise_or.at(data, byte, (1 << (held[~listed] % 8)).astype(np.uint8))
    values = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)])
    return pair[first], pa.ListArray.from_arrays(pa.array(start, pa.int32()), values)


def members(planes: pa.Array, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, document and weight (2**plane) of every set bit. ``documents`` is each row's block size."""
    count = planes.value_lengths().to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(planes)), count)
    weight = np.int64(1) << spans(np.zeros(len(count), np.int64), count)
    flat = planes.flatten()
    size = pc.binary_length(flat).to_numpy().astype(np.int64)
    data = np.frombuffer(flat.buffers()[2] or b"", np.uint8)
    start = np.frombuffer(flat.buffers()[1], np.int32)[flat.offset:flat.offset + len(flat)].astype(np.int64)
    dense = size == -(-documents[row] // 8)
    listed = spans(start[~dense], size[~dense] // 2) if (~dense).any() else np.zeros(0, np.int64)
    listed = np.repeat(start[~dense], size[~dense] // 2) + 2 * (listed - np.repeat(start[~dense], size[~dense] // 2))
    numbers = data[listed].astype(np.int64) | data[listed + 1].astype(np.int64) << 8
    owner = np.repeat(np.flatnonzero(~dense), size[~dense] // 2)
    bytes_at = spans(start[dense], size[dense])
    bit = np.flatnonzero(np.unpackbits(data[bytes_at], bitorder="little"))
    dense_owner = np.repeat(np.flatnonzero(dense), size[dense])[bit // 8]
    within = bytes_at[bit // 8] - start[dense_owner]
    owner = np.concatenate([owner, dense_owner])
    return row[owner], np.concatenate([numbers, within * 8 + bit % 8]), weight[owner]


def popcounts(planes: pa.Array, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents (bits of all planes ORed) and links (bits weighted by plane) of every row."""
    count = planes.value_lengths().to_numpy().astype(np.int64)
    flat = planes.flatten()
    size = pc.binary_length(flat).to_numpy().astype(np.int64)
    dense = size == -(-np.repeat(documents, count) // 8)
    start = np.frombuffer(flat.buffers()[1], np.int32)[flat.offset:flat.offset + len(flat)].astype(np.int64)
    bits = size // 2
    bits[dense] = _sums(np.bitwise_count(np.frombuffer(flat.buffers()[2] or b"", np.uint8)[spans(start[dense], size[dense])]), size[dense])
    links = _sums(bits << spans(np.zeros(len(count), np.int64), count), count)
    found = links.copy()
    several = count > 1
    row, document, _ = members(planes.filter(pa.array(several)), documents[several])
    found[several] = np.bincount(np.unique(row << 16 | document) >> 16, minlength=int(several.sum()))
    return found, links


def _index(block: pa.RecordBatch, number: int, a: Side, b: Side) -> tuple[pa.Table, pa.Table]:
    """The documents of a block, and the bitmaps of all pairs that they link."""
    nothing, blank = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    filled = pc.binary_join_element_wise(nothing, pc.fill_null(block.column("text"), "").cast(pa.large_string()), blank)
    data, offsets = np.frombuffer(filled.buffers()[2], np.uint8), np.frombuffer(filled.buffers()[1], np.int64)[:len(block) + 1]
    starts = word_starts(data, offsets)
    which, words = distinct_words(data, starts)
    aligned = align_words(words, a, b)
    first = np.searchsorted(starts, offsets)
    size = np.diff(first)
    good = (_sums(~aligned.good[which], size) == 0) & (np.diff(offsets) > 1)
    joined = aligned.groups.take(pa.array(which))
    ends = np.frombuffer(joined.buffers()[1], np.int64)[first]
    groups = pc.ascii_rtrim(pa.Array.from_buffers(pa.large_string(), len(block), [None, pa.py_buffer(ends), joined.buffers()[2]]), ";")
    documents = pa.table({"id": block.column("id"), "block": pa.array(np.full(len(block), number)), "document": pa.array(np.arange(len(block)), pa.int32()),
                          **{name: pa.array(_sums(n[which], size) * good) for name, n in zip(COUNTS, aligned.counts, strict=True)},
                          "groups": pc.if_else(pa.array(good), groups, "")})

    known, pair = np.unique(aligned.linked, return_inverse=True)
    count = aligned.counts[2]
    start = np.cumsum(count) - count
    row = np.repeat(np.arange(len(block)), size)
    which, row = which[good[row]], row[good[row]]
    key, times = np.unique(pair[spans(start[which], count[which])] * BLOCK_ROWS + np.repeat(row, count[which]), return_counts=True)
    held, planes = bitmaps_of(key // BLOCK_ROWS, key % BLOCK_ROWS, times, len(block))
    return documents, pa.table({"block": pa.array(np.full(len(held), number)), "documents": pa.array(np.full(len(held), len(block)), pa.int32()),
                                "a": pa.array(known[held] >> 32, pa.int32()), "b": pa.array(known[held] & 0xFFFFFFFF, pa.int32()), "planes": planes})


def link_index(documents: DataFrame, text: str = "text", row_id: str = "doc_id", groups: Column | None = None,
               byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """The inverted index of all linked pairs (rows with ``a``, ``b`` and ``planes``) and one row for each
    document (``id``, its counts and ``groups``), saved.

    ``groups`` is an expression over the column of that name, for example a hash, kept in its place.
    """
    shared = documents.sparkSession.sparkContext.broadcast(
        (read_vocabulary(byte_level or tokenizer_file()), read_pieces(pieces or tokenizer_file(name=PIECES))))
    rows = spread(documents.select(F.col(row_id).alias("id"), F.col(text).alias("text")))
    kind = documents.schema[row_id].dataType.simpleString()
    fields = {"id": kind, "block": "bigint", "document": "int", **dict.fromkeys(COUNTS, "bigint"), "groups": "string",
              "documents": "int", "a": "int", "b": "int", "planes": "array<binary>"}

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = sides(*shared.value)
        number = TaskContext.get().partitionId() << 32
        for block in shards(batches, BLOCK_ROWS, BLOCK_BYTES):
            schema = pa.schema([block.schema.field("id"), ("block", pa.int64()), ("document", pa.int32()), *[(c, pa.int64()) for c in COUNTS],
                                ("groups", pa.large_string()), ("documents", pa.int32()), ("a", pa.int32()), ("b", pa.int32()),
                                ("planes", pa.list_(pa.binary()))])
            for table in _index(block, number, a, b):
                missing = {f.name: pa.nulls(len(table), f.type) for f in schema if f.name not in table.schema.names}
                columns = [missing[f.name] if f.name in missing else table[f.name] for f in schema]
                yield from pa.table(columns, schema=schema).to_batches(max_chunksize=1 << 12)
            number += 1

    found = rows.mapInArrow(index, ", ".join(f"{name} {kind}" for name, kind in fields.items()))
    return save_and_reload(found.withColumn("groups", F.col("groups") if groups is None else groups), "token_links")


def pair_counts(index: DataFrame) -> DataFrame:
    """Per pair of ids ``a`` and ``b``: the ``documents`` that link it and its ``links``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents, links = popcounts(batch.column("planes"), batch.column("documents").to_numpy())
            yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(documents), pa.array(links)], ["a", "b", "documents", "links"])

    postings = index.where("a IS NOT NULL").select("a", "b", "documents", "planes")
    return (postings.mapInArrow(count, "a int, b int, documents bigint, links bigint")
            .groupBy("a", "b").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links")))


def align(documents: DataFrame, text: str = "text", row_id: str = "doc_id", groups: Column | None = None,
          byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the two tokenizers align on each document, and how usual its links are.

    Returns the row's id, ``n_a``, ``n_b``, ``n_groups``, ``groups`` (``a1,a2|b1;a3|b2,b3``; see
    ``link_index``), ``n_links``, ``n_best`` (links whose pair is the commonest of its B id, ties included) and
    ``count_sum`` (the links' counts in the corpus, added up). A text that is NULL, empty, or
    not restored by the tokens of either side has zeros and no groups. Rows with equal ids stay apart.
    """
    index = link_index(documents, text, row_id, groups, byte_level, pieces)
    pairs = save_and_reload(pair_counts(index), "token_pairs")
    top = pairs.groupBy("b").agg(F.max("links").alias("top"))
    scores = pairs.join(top, "b").select("a", "b", "links", (F.col("links") == F.col("top")).alias("best"))
    plain = ["id", "block", "document", *COUNTS, "groups"]
    scored = (index.where("a IS NOT NULL").join(broadcast_if_small(scores), ["a", "b"])
              .select("block", "documents", "planes", "links", "best"))
    both = index.where("a IS NULL").select(*plain).unionByName(scored, allowMissingColumns=True)

    def gather(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        found = pc.is_valid(table["document"])
        held = table.filter(found).select(plain)
        postings = table.filter(pc.invert(found)).combine_chunks()
        total = np.zeros((3, len(held)), np.int64)
        for batch in postings.to_batches(max_chunksize=1 << 14):
            row, document, weight = members(batch.column("planes"), batch.column("documents").to_numpy())
            links, best = batch.column("links").to_numpy()[row], batch.column("best").to_numpy(zero_copy_only=False)[row]
            for k, value in enumerate((weight, weight * best, weight * links)):
                np.add.at(total[k], document, value)
        at = held["document"].to_numpy()
        for name, value in zip(("n_links", "n_best", "count_sum"), total, strict=True):
            held = held.append_column(name, pa.array(value[at]))
        return held.drop(["block", "document"])

    kind = documents.schema[row_id].dataType.simpleString()
    out = both.groupBy("block").applyInArrow(gather, f"id {kind}, " + ", ".join(f"{c} bigint" for c in COUNTS)
                                             + f", groups {index.schema['groups'].dataType.simpleString()}, n_links bigint, n_best bigint, count_sum bigint")
    return out.withColumnRenamed("id", row_id)


def run_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alignment of every document, its groups as a hash."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return (align(read_table(spark, tables_dir, "documents"), groups=digest)
            .select("doc_id", *COUNTS, "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")))


ship_by_value(__name__)
