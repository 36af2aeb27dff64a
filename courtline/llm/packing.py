"""Lexical retrieval packing: training windows filled with related documents.

Related documents are first brought together from the whole corpus: rare words that occur
in the same documents form groups, and every document is dealt to a task and sorted by its
group. Each task then packs its rows, a shard of bounded size at a time. A shard has a BM25 inverted
index over hashed words, weighted by document frequencies counted over the whole corpus. A window starts with a seed document; the index returns the unused documents
closest to it, which fill the window in that order. The document that reaches the end of
the window is cut, and its rest starts the next one. So only the last window of a task can
stay short: it is cut into sequences whose lengths are powers of two, which need no
padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.text import RollingHash, chunks, shards, word_hashes
from courtline.llm.tokens import encoder, read_vocabulary, tokenizer_file
from courtline.operators.partitioning import spread
from courtline.session import ship_by_value
from courtline.sources.tables import read_table, save_and_reload

WINDOW = 2048
END_OF_TEXT = 1  # the id that closes every document
TERMS = 1 << 18  # hashed words
SHARD_ROWS = 1_000
SHARD_BYTES = 8 << 20
ORDERS = 16  # terms that stand for a document when related ones are brought together
SATURATION, LENGTH_WEIGHT = 1.2, 0.75  # BM25's k1 and b


def term_counts(texts: pa.Array, hasher: RollingHash) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, terms and counts of every distinct (row, term), in order."""
    rows, terms, counts = [], [], []
    for chunk in chunks(texts):
        words, offsets = word_hashes(chunk, hasher)
        row = np.repeat(np.arange(chunk.rows, dtype=np.int64), np.diff(offsets))
        key, count = np.unique(row * TERMS + (words % np.uint64(TERMS)).astype(np.int64), return_counts=True)
        rows.append(key // TERMS + chunk.first)
        terms.append(key % TERMS)
        counts.append(count)
    empty = [np.zeros(0, np.int64)]
    return np.concatenate(rows or empty), np.concatenate(terms or empty), np.concatenate(counts or empty)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher, total = RollingHash(), np.zeros(TERMS + 2, np.int64)
    for batch in batches:
        for start in range(0, len(batch), SHARD_ROWS):
            part = batch.column(0).slice(start, SHARD_ROWS)
            _, terms, counts = term_counts(part, hasher)
            total[:TERMS] += np.bincount(terms, minlength=TERMS)
            total[TERMS:] += len(part), counts.sum()
    used = np.flatnonzero(total)
    yield pa.record_batch({"term": pa.array(used, pa.int32()), "n": pa.array(total[used])})


def corpus_statistics(documents: DataFrame, text: str = "text") -> tuple[np.ndarray, float, int]:
    """BM25's inverse document frequency of every hashed term, the mean document length and the number of documents.

    Counted over all documents; the result has ``TERMS`` entries at any corpus size.
    """
    counted = (spread(documents.select(text)).mapInArrow(_document_frequencies, "term int, n bigint")
               .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(TERMS + 2)
    total[counted["term"].to_numpy()] = counted["n"].to_numpy()
    n, words = total[TERMS:]
    return np.log1p((n - total[:TERMS] + 0.5) / (total[:TERMS] + 0.5)).astype(np.float32), float(words / max(n, 1)), int(n)


def term_orders(idf: np.ndarray, documents: int) -> np.ndarray:
    """Random orders of all terms in which rare ones tend to come early, and those of a single document last.

    Two documents have the same first term in an order as often as their weighted terms overlap.
    """
    alone = np.log1p((documents - 0.5) / 1.5)
    weight = np.where(idf < alone * (1 - 1e-6), np.maximum(idf, 1e-6).astype(np.float64) ** 2, 1e-15)
    drawn = np.random.default_rng(0).exponential(size=(ORDERS, TERMS)) / weight
    return np.argsort(drawn, 1).astype(np.int32)


def first_terms(texts: pa.Array, orders: np.ndarray, ranks: np.ndarray, hasher: RollingHash) -> np.ndarray:
    """Every text's first term in each order (``TERMS`` for a text without words)."""
    row, terms, _ = term_counts(texts, hasher)
    used, start = np.unique(row, return_index=True)
    found = np.full((len(texts), len(orders)), TERMS, np.int64)
    if len(used):
        for k, (order, rank) in enumerate(zip(orders, ranks, strict=True)):
            found[used, k] = order[np.minimum.reduceat(rank[terms], start)]
    return found


def most_common(labels: np.ndarray) -> np.ndarray:
    """The most frequent value of every row, the smallest of several."""
    labels = np.sort(labels, 1)
    count = sum((labels == labels[:, k, None]).astype(np.int8) for k in range(labels.shape[1]))
    return labels[np.arange(len(labels)), count.argmax(1)]


def _first_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        yield batch, batch.column("first").flatten().to_numpy().reshape(-1, ORDERS).astype(np.int64)


def term_groups(firsts: DataFrame, rounds: int = 3) -> np.ndarray:
    """A group for every term, shared by terms that stand for the same documents, from all rows of ``firsts``.

    Documents choose a group and terms follow the choice of most of their documents, in turn. Only one
    number a term reaches the driver.
    """
    session = firsts.sparkSession.sparkContext
    group = np.arange(TERMS + 1)
    seen = firsts.select(F.explode("first").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).toArrow()
    number = np.zeros(TERMS + 1, np.int64)
    number[seen["term"].to_numpy()] = seen["n"].to_numpy()
    for step in range(rounds):
        shared = session.broadcast(group if step else number)

        def choices(batches: Iterator[pa.RecordBatch], later: bool = step > 0) -> Iterator[pa.RecordBatch]:
            for _, first in _first_arrays(batches):
                held = shared.value[first]
                choice = most_common(held) if later else first[np.arange(len(first)), held.argmax(1)]
                pair, count = np.unique(first * (TERMS + 1) + choice[:, None], return_counts=True)
                yield pa.record_batch({"term": pair // (TERMS + 1), "choice": pair % (TERMS + 1), "n": count})

        chosen = (firsts.mapInArrow(choices, "term bigint, choice bigint, n bigint").groupBy("term", "choice").agg(F.sum("n").alias("n"))
                  .groupBy("term").agg(F.max(F.struct("n", (-F.col("choice")).alias("less")))["less"].alias("less")).toArrow())
        group[chosen["term"].to_numpy()] = -chosen["less"].to_numpy()
    return group


def places(first: np.ndarray, group: np.ndarray) -> np.ndarray:
    """A number for every document, near for related ones: its group, then its first terms."""
    return (most_common(group[first]) * (TERMS + 1) + first[:, 0]) * (TERMS + 1) + first[:, 1]


def bring_together(rows: DataFrame, idf: np.ndarray, documents: int) -> DataFrame:
    """``rows`` (id, text) dealt and sorted by place, so that related texts of any partition are neighbours.

    Groups of terms and the bounds between partitions come from all rows. A place that fills several
    partitions (many copies of a text, say) is dealt over all of them by a hash of id and text, so that a
    task that runs again deals its rows alike.
    """
    session = rows.sparkSession.sparkContext
    dealt = spread(rows)
    partitions = dealt.rdd.getNumPartitions()
    shared = session.broadcast(term_orders(idf, documents))
    kind = rows.schema["id"].dataType.simpleString()

    def with_firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders, hasher = shared.value, RollingHash()
        ranks = np.empty_like(orders)
        np.put_along_axis(ranks, orders, np.arange(TERMS, dtype=np.int32)[None], 1)
        for batch in batches:
            for start in range(0, len(batch), SHARD_ROWS):
                part = batch.slice(start, SHARD_ROWS)
                first = first_terms(part.column("text"), orders, ranks, hasher).astype(np.int32)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(first.ravel()), ORDERS).cast(pa.list_(pa.int32()))
                yield pa.record_batch([part.column("id"), part.column("text"), lists], ["id", "text", "first"])

    held = save_and_reload(dealt.select("id", "text").mapInArrow(with_firsts, f"id {kind}, text string, first array<int>"), "packed_terms")
    group = session.broadcast(term_groups(held.select("first")))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, first in _first_arrays(batches):
            yield pa.record_batch([*batch.columns[1:], pa.array(places(first, group.value))], [*batch.schema.names[1:], "place"])

    shares = [i / partitions for i in range(1, partitions)]
    bounds = (held.select("first").mapInArrow(placed, "place bigint")
              .agg(F.percentile_approx("place", shares, 100 * partitions)).first()[0] if shares else None)
    bounds = np.array(bounds or [], np.int64)

    def targeted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in placed(batches):
            place = batch.column("place").to_numpy()
            low, high = np.searchsorted(bounds, place, "left"), np.searchsorted(bounds, place, "right")
            target = low + batch.column("deal").to_numpy() % (high - low + 1)
            yield pa.record_batch([batch.column("id"), batch.column("text"), pa.array(place), pa.array(target, pa.int32())],
                                  ["id", "text", "place", "target"])

    hashed = held.select("first", "id", "text", F.pmod(F.xxhash64("id", "text"), F.lit(1 << 31)).alias("deal"))
    return (hashed.mapInArrow(targeted, f"id {kind}, text string, place bigint, target int")
            .repartitionById(partitions, F.col("target")).sortWithinPartitions("place").select("id", "text"))


class ShardIndex:
    """BM25 inverted index over the texts of one shard."""

    def __init__(self, texts: pa.Array, idf: np.ndarray, mean_length: float, hasher: RollingHash) -> None:
        self.size = len(texts)
        row, self.terms, count = term_counts(texts, hasher)
        length = np.bincount(row, count, self.size)
        norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * length / max(mean_length, 1))
        weight = idf[self.terms] * count * (SATURATION + 1) / (count + norm[row])
        self.first = np.searchsorted(row, np.arange(self.size + 1))
        order = np.argsort(self.terms, kind="stable")
        self.row, self.weight = row[order], weight[order]
        ends = np.cumsum(np.bincount(self.terms, minlength=TERMS))
        self.high = ends[self.terms]
        self.low = np.where(self.terms > 0, ends[self.terms - 1], 0)

    def scores(self, seed: int) -> np.ndarray:
        """Every text's score for the words of text ``seed``."""
        own = slice(self.first[seed], self.first[seed + 1])
        low, count = self.low[own], self.high[own] - self.low[own]
        ends = np.cumsum(count)
        at = np.repeat(low - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)
        return np.bincount(self.row[at], self.weight[at], self.size)


class Packer:
    """Fills one window after another; ``pieces`` are (row, start, length, crc, tokens, sequence, offset)."""

    def __init__(self, window: int, first_sequence: int) -> None:
        self.window, self.sequence = window, first_sequence
        self.open: list[tuple] = []
        self.used, self.pieces = 0, []

    def add(self, row: object, ids: np.ndarray) -> bool:
        """Append a document, cutting it at window ends. Whether it closed a window."""
        start, closed = 0, False
        while start < len(ids):
            part = ids[start:start + self.window - self.used]
            self.open.append((row, start, part, len(ids)))
            self.used, start = self.used + len(part), start + len(part)
            if self.used == self.window:
                self._close(self.open)
                self.open, self.used, closed = [], 0, True
        return closed

    def _close(self, parts: list[tuple]) -> None:
        offset = 0
        for row, start, ids, tokens in parts:
            self.pieces.append((row, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), tokens, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def finish(self) -> None:
        """Cut what is left into sequences whose lengths are powers of two, longest first."""
        left, self.open = self.open, []
        while self.used:
            room = 1 << (self.used.bit_length() - 1)
            self.used -= room
            parts = []
            while room:
                row, start, ids, tokens = left.pop(0)
                parts.append((row, start, ids[:room], tokens))
                if len(ids) > room:
                    left.insert(0, (row, start + room, ids[room:], tokens))
                room -= len(parts[-1][2])
            self._close(parts)


def pack(documents: DataFrame, text: str = "text", row_id: str = "doc_id", window: int = WINDOW,
         tokenizer: str | None = None) -> DataFrame:
    """Pieces of every document in sequences of at most ``window`` tokens.

    Returns the row's id, ``start`` (tokens of the document before the piece), ``length``,
    ``ids_crc32`` (of the piece's ids as little-endian 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (place in the sequence). A NULL or empty text is the closing id alone. Rows with equal ids are
    packed as separate documents.
    """
    session = documents.sparkSession.sparkContext
    idf, mean_length, number = corpus_statistics(documents, text)
    rows = bring_together(documents.select(F.col(row_id).alias("id"), F.col(text).alias("text")), idf, number)
    shared = session.broadcast((read_vocabulary(tokenizer or tokenizer_file()), idf, mean_length))
    kind = documents.schema[row_id].dataType.simpleString()
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, idf, mean_length = shared.value
        encode, hasher = encoder(vocabulary, arrays=True), RollingHash()
        packer = Packer(window, TaskContext.get().partitionId() << 40)
        id_type = None

        def out() -> pa.RecordBatch:
            columns = list(zip(*packer.pieces, strict=True)) or [()] * len(names)
            packer.pieces = []
            return pa.record_batch([pa.array(columns[0], id_type), *[pa.array(c, pa.int64()) for c in columns[1:]]], names)

        for shard in shards(batches, SHARD_ROWS, SHARD_BYTES):
            id_type = shard.schema.field("id").type
            texts = pc.fill_null(shard.column("text"), "")
            pack_shard(packer, shard.column("id").to_pylist(), texts, ShardIndex(texts, idf, mean_length, hasher), encode)
            yield out()
        if id_type is not None:
            packer.finish()
            yield out()

    return rows.mapInArrow(fill, f"id {kind}, " + ", ".join(f"{x} bigint" for x in names[1:])).withColumnRenamed("id", row_id)


def pack_shard(packer: Packer, ids: list, texts: pa.Array, index: ShardIndex, encode) -> None:
    """Pack all texts of a shard, each window with the seed's closest unused neighbours."""
    unused = np.ones(len(texts), bool)

    def add(i: int) -> bool:
        unused[i] = False
        return packer.add(ids[i], np.append(encode(texts[i].as_py()), np.uint32(END_OF_TEXT)))

    for first in range(len(texts)):
        if unused[first]:
            seed = first
            add(seed)
            while packer.used and unused.any():  # the rest of a cut document seeds the next window
                seed = fill_window(add, index, unused, seed)


def fill_window(add, index: ShardIndex, unused: np.ndarray, seed: int) -> int:
    """Add the seed's closest unused neighbours until the window closes; returns the last one."""
    scores = index.scores(seed)
    scores[~unused] = -1
    last = seed
    for i in np.argsort(-scores, kind="stable")[:int(unused.sum())]:
        last = int(i)
        if add(last):
            break
    return last


def run_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into windows of 2048 tokens."""
    return pack(read_table(spark, tables_dir, "documents"))


ship_by_value(__name__)
