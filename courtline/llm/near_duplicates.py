"""Near-duplicate texts: a Jaccard join over word shingles by a MinHash LSH forest.

Every text has a signature of MinHash values, cut into trees. In a tree, texts that share
a prefix of the values stand together in the sorted trie. The join starts with the longest
prefix that theory allows for the target recall and shortens it while an audit on the
data's own borderline pairs misses the target. Texts that meet in any tree form groups,
and inside a group the exact similarity of every two different texts decides. Large groups
are compared block by block.

Equal texts are one class, compared once and counted with their number of copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.components import connected_components
from courtline.llm.text import RollingHash, chunks, mix, numbered, shingle_hashes, text_key, texts_of, word_hashes
from courtline.operators.joins import broadcast_if_small
from courtline.operators.partitioning import spread
from courtline.session import ship_by_value
from courtline.sources.tables import read_table, save_and_reload

SIMILARITY = 0.8
TREES, DEPTH = 16, 8
RECALL = 0.99
BORDER = 0.1  # audited pairs are at most so much more similar than the threshold
BLOCK = 1_000  # texts of a group compared at a time


def _signatures(batches):
    """MinHash values of every text with at least one word."""
    hasher = RollingHash()
    seeds = mix(np.arange(1, 2 * TREES * DEPTH + 1, dtype=np.uint64)).astype(np.uint32)
    flips, factors = seeds[::2], seeds[1::2] | np.uint32(1)
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            shingles, offsets = shingle_hashes(*word_hashes(chunk, hasher))
            some = np.flatnonzero(np.diff(offsets))
            if not len(some):
                continue
            values, starts = (shingles >> np.uint64(32)).astype(np.uint32), offsets[:-1][some]
            out = np.empty((len(some), TREES * DEPTH), np.uint32)
            for k in range(TREES * DEPTH):
                out[:, k] = np.minimum.reduceat((values ^ flips[k]) * factors[k], starts)
            keys = batch.column("key").slice(chunk.first, chunk.rows).take(pa.array(some))
            flat = pa.array(out.view(np.int32).ravel())
            yield pa.record_batch([keys, pa.FixedSizeListArray.from_arrays(flat, TREES * DEPTH).cast(pa.list_(pa.int32()))],
                                  ["key", "signature"])


def prefixes(signatures: DataFrame, depth: int, *keep: str) -> DataFrame:
    """One row per text and tree: the hash of the tree's first ``depth`` values."""
    places = F.array(*[F.struct(F.lit(t).alias("tree"), F.xxhash64(F.lit(t), F.slice("signature", t * DEPTH + 1, depth))
                                .alias("prefix")) for t in range(TREES)])
    return signatures.select("key", *keep, F.inline(places))


def _matched_depths(short: int):
    """For every pair, and every tree in which it shares ``short`` values, its longest shared prefix in another tree;
    ``n`` counts equal results."""
    def matched(batches):
        for batch in batches:
            one, other = (np.stack([np.asarray(x.values) for x in batch.column(c)]) if len(batch) else
                          np.zeros((0, TREES * DEPTH), np.int32) for c in ("signature", "partner"))
            same = one == other
            depth = np.sort(np.cumprod(same.reshape(-1, TREES, DEPTH), 2).sum(2), 1)
            found = (depth >= short).sum(1)
            yield pa.record_batch({"similarity": pa.array(np.tile(same.mean(1) if len(same) else np.zeros(0), 2)),
                                   "depth": pa.array(np.concatenate([depth[:, -2], depth[:, -1]]), pa.int64()),
                                   "n": pa.array(np.concatenate([np.minimum(found, 1), np.maximum(found - 1, 0)]), pa.int64())})
    return matched


def prefix_depth(signatures: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest prefix with which pairs at the threshold meet often enough.

    Theory gives the start. The audit takes every text with the first one that shares a short
    prefix in any tree, keeps pairs whose signatures agree on little more than ``similarity``, and
    shortens the prefix until the wanted share of them meets in a tree.
    """
    depth = max((d for d in range(1, DEPTH + 1) if 1 - (1 - similarity ** d) ** TREES >= recall), default=1)
    short = min(3, depth)
    placed = prefixes(signatures, short)
    first = placed.groupBy("tree", "prefix").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first != last")
    pairs = placed.join(first.drop("last"), ["tree", "prefix"]).where("key != first").select("first", "key").distinct()
    texts = signatures.groupBy("key").agg(F.first("signature").alias("signature"))
    audited = (pairs.join(texts, "key").drop("key")
               .join(texts.toDF("first", "partner"), "first").select("signature", "partner"))
    counts = (audited.mapInArrow(_matched_depths(short), "similarity double, depth bigint, n bigint")
              .where(F.col("similarity").between(similarity, similarity + BORDER))
              .groupBy("depth").agg(F.sum("n").alias("n")).collect())
    met = {row["depth"]: row["n"] for row in counts}
    while depth > 1 and sum(n for d, n in met.items() if d >= depth) < recall * sum(met.values()):
        depth -= 1
    return depth


def similar(shingles: np.ndarray, offsets: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the Jaccard similarity of the shingle sets of two rows reaches ``similarity``, for all rows."""
    n = len(offsets) - 1
    row = np.repeat(np.arange(n, dtype=np.int64), np.diff(offsets))
    _, place, count = np.unique(shingles, return_inverse=True, return_counts=True)
    pairs = np.unique(place * np.int64(n) + row)  # sets: a repeated shingle counts once
    place, row = pairs // n, pairs % n
    size = np.bincount(row, minlength=n).astype(np.float32)
    shared = count[place] > 1
    place, row = place[shared], row[shared]
    place = np.cumsum(np.concatenate([[0], place[1:] != place[:-1]])) if len(place) else place
    both = np.zeros((n, n), np.float32)
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
        low, high = np.searchsorted(place, [start, start + 4096])
        held = np.zeros((n, min(4096, int(place[-1]) + 1 - start)), np.float32)
        held[row[low:high], place[low:high] - start] = 1
        both += held @ held.T
    out = both * (1 + similarity) >= similarity * (size[:, None] + size[None, :]) - 1e-4
    np.fill_diagonal(out, False)
    return out


def _compare(similarity: float):
    """Links of the texts of one block, or between the texts of two blocks."""
    def compare(keys: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        low, high = keys[1].as_py(), keys[2].as_py()
        hasher, shingles, offsets = RollingHash(), [], [np.zeros(1, np.int64)]
        for chunk in chunks(table["text"]):
            values, ends = shingle_hashes(*word_hashes(chunk, hasher))
            shingles.append(values)
            offsets.append(ends[1:] + offsets[-1][-1])
        linked = similar(np.concatenate(shingles), np.concatenate(offsets), similarity)
        if low != high:
            block = table["block"].to_numpy()
            linked &= block[:, None] != block[None, :]
        links = linked @ table["copies"].to_numpy().astype(np.float64)
        least = np.arange(len(linked))
        while True:  # the smallest row reachable inside this block
            near = np.minimum(least, np.where(linked, least[None, :], len(least)).min(1, initial=len(least)))
            near = near[near]
            if (near == least).all():
                break
            least = near
        return pa.table({"key": table["key"], "links": pa.array(links.astype(np.int64)),
                         "partner": table["key"].take(pa.array(least))})
    return compare


def near_duplicates(documents: DataFrame, text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Texts linked to others: ``key`` (see ``text_key``), ``component`` (one key for all texts
    connected by links) and ``links`` (rows with another text of at least ``similarity``; each
    copy counts).

    Only texts with a near duplicate or a copy are returned. Texts without words have no
    links, copies included. A text of one to four words is a single shingle.
    """
    keyed = documents.select(text_key(F.col(text)).alias("key"), F.col(text).alias("text"))
    signatures = save_and_reload(spread(keyed).mapInArrow(_signatures, "key binary, signature array<int>"), "signatures")
    placed = prefixes(signatures, prefix_depth(signatures, similarity))
    shared = (placed.groupBy("tree", "prefix").agg(F.min("key").alias("first"), F.max("key").alias("last"))
              .where("first != last").drop("last"))
    met = placed.join(shared, ["tree", "prefix"]).select(F.col("first").alias("a"), F.col("key").alias("b"))
    groups = connected_components(met)
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    copies = signatures.groupBy("key").agg(F.count(F.lit(1)).alias("copies"))
    members = save_and_reload(groups.withColumnRenamed("node", "key").join(sizes, "component").join(copies, "key")
                              .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")), "similar_groups")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = (members.join(texts_of(keyed, members), "key").withColumn("other", other)
             .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "key", "copies", "text"))
    found = save_and_reload(tasks.groupBy("component", "low", "high").applyInArrow(
        _compare(similarity), "key binary, links bigint, partner binary"), "similar_texts")
    joined = connected_components(found.select(F.col("key").alias("a"), F.col("partner").alias("b")))
    links = found.groupBy("key").agg(F.sum("links").alias("near"))
    return (copies.join(links, "key", "left").join(joined.withColumnRenamed("node", "key"), "key", "left")
            .select("key", F.coalesce("component", "key").alias("component"),
                    (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("links")).where("links > 0"))


def drop_near_duplicates(documents: DataFrame, text: str = "text", similarity: float = SIMILARITY,
                         row_id: str = "doc_id") -> DataFrame:
    """``documents`` with one row left of each group of near duplicates and copies: the one with
    the smallest ``row_id`` (of repeated rows any one). Rows whose text has no words all stay."""
    plain = numbered(documents)
    words, own = (plain.columns[documents.columns.index(c)] for c in (text, row_id))
    groups = save_and_reload(near_duplicates(plain, words, similarity).select("key", "component"), "duplicate_groups")
    placed = plain.withColumn("key", text_key(F.col(words))).join(broadcast_if_small(groups), "key", "left")
    first = placed.where("component is not null").groupBy("component").agg(F.min(own).alias("first"))
    chosen = (placed.where("component is not null").join(broadcast_if_small(first), "component")
              .where(F.col(own).eqNullSafe(F.col("first"))).dropDuplicates(["component"]))
    kept = placed.where("component is null").select(*plain.columns).unionByName(chosen.select(*plain.columns))
    return kept.toDF(*documents.columns)


def run_near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of equal texts, its links and its group of near duplicates."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    keyed = documents.select("doc_id", text_key(F.col("text")).alias("key"))
    groups = save_and_reload(near_duplicates(documents), "near_duplicate_documents")
    classes = groups.join(keyed.groupBy("key").agg(F.min("doc_id").alias("class_id")), "key")
    components = classes.groupBy("component").agg(F.min("class_id").alias("component_id"))
    known = classes.join(components, "component").drop("component")  # ids found per text, before any copy joins
    return (keyed.join(known, "key", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


ship_by_value(__name__)
