"""Near-duplicate vectors by hierarchical navigable small-world graphs.

Distinct vectors are dealt to shards of bounded size, and every shard gets a graph: each
layer holds a fraction of the one below, and a vector's neighbours are close ones that lie
in different directions. Every vector is searched in every shard. A search follows a beam
of the best vectors seen and widens it while the whole beam is linked, so a dense group is
found whole; each shard's starting width is doubled until an audit against all its vectors
finds the wanted share of links. Cosines are verified in double precision.

Links are counted where they are found. Only one edge for each linked group of a shard
leaves a search, so no group is written out pair by pair.
"""

from __future__ import annotations

import math
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.components import connected_components
from courtline.session import ship_by_value
from courtline.sources.tables import read_table, save_and_reload

COSINE = 0.95
SHARD_VALUES = 1 << 21  # numbers in a shard: 32,768 vectors of 64 values
NEIGHBOURS = 12
CANDIDATES = 32
LAYER_SHARE = 16  # every layer holds about one in so many vectors of the one below
BEAM = 16
RECALL = 0.99
AUDITED = 256
BLOCK = 512  # vectors handled together


def units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, in double precision."""
    x = vectors.astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)  # neither tiny nor huge values under- or overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def layer_neighbours(x: np.ndarray) -> np.ndarray:
    """Neighbour lists of one layer (-1: none): close vectors, each closer to the vector than to
    those chosen before it, then the nearest others, and the vectors that chose it."""
    n = len(x)
    width = min(CANDIDATES, n - 1)
    if width < 1:
        return np.full((n, 1), -1, np.int32)
    chosen = []
    for start in range(0, n, BLOCK):
        block = np.arange(start, min(start + BLOCK, n))
        near = x[block] @ x.T
        near[np.arange(len(block)), block] = -np.inf
        best = np.argpartition(-near, width - 1, 1)[:, :width]
        score = np.take_along_axis(near, best, 1)
        order = np.argsort(-score, 1)
        best, score = np.take_along_axis(best, order, 1), np.take_along_axis(score, order, 1)
        between = np.einsum("bid,bjd->bij", x[best], x[best], optimize=True)
        taken = np.zeros(best.shape, bool)
        for k in range(width):
            taken[:, k] = ~(taken & (between[:, k] >= score[:, k, None])).any(1)
        rank = np.argsort(np.where(taken, 0, 1), 1, kind="stable")[:, :NEIGHBOURS]
        chosen.append(np.stack([np.repeat(block, rank.shape[1]), np.take_along_axis(best, rank, 1).ravel()]))
    edges = np.concatenate(chosen, 1)
    node, other = np.unique(np.concatenate([edges, edges[::-1]], 1), axis=1)
    order = np.lexsort((-np.einsum("nd,nd->n", x[node], x[other]), node))
    node, other = node[order], other[order]
    own = np.isin(node.astype(np.int64) * n + other, edges[0].astype(np.int64) * n + edges[1])
    # All chosen neighbours stay; of those that chose the vector, as many again.
    asked = np.cumsum(~own) - (np.cumsum(~own) - ~own)[np.searchsorted(node, node)]
    stay = own | (asked <= NEIGHBOURS)
    node, other = node[stay], other[stay]
    rank = np.arange(len(node)) - np.searchsorted(node, node)
    out = np.full((n, int(rank.max()) + 1), -1, np.int32)
    out[node, rank] = other
    return out


class Graph:
    """Layers over one shard's vectors: the members of each layer and their neighbour lists."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.x = units(vectors)
        self.fast = self.x.astype(np.float32)
        self.layers = []
        members = np.arange(len(vectors))
        while True:
            self.layers.append((members, layer_neighbours(self.fast[members])))
            if len(members) <= LAYER_SHARE:
                break
            members = members[::LAYER_SHARE]  # the vectors are dealt by hash, so their order is random
        self.beam = self._audited_beam()

    def search(self, q: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` best vectors found for every row of ``q`` (-1: none), and their cosines."""
        found = np.zeros((len(q), 1), np.int64)
        for depth in range(len(self.layers) - 1, -1, -1):
            members, neighbours = self.layers[depth]
            start = np.where(found >= 0, np.searchsorted(members, found), -1)
            place, score = self._walk(q, self.fast[members] if depth else self.fast, neighbours, start, beam if depth == 0 else 8)
            found = np.where(place >= 0, members[place], -1)
        return found, score

    @staticmethod
    def _walk(q: np.ndarray, x: np.ndarray, neighbours: np.ndarray, start: np.ndarray, beam: int):
        """Best-first search of one layer for all queries in step."""
        rows = np.arange(len(q))[:, None]
        beam = max(min(beam, len(x)), start.shape[1])
        seen = np.zeros((len(q), len(x) + 1), bool)  # the last column stands for no vector
        seen[:, -1] = True
        best = np.full((len(q), beam), -1, np.int64)
        best[:, :start.shape[1]] = start
        score = np.where(best >= 0, np.einsum("qd,qbd->qb", q, x[best]), -np.inf).astype(np.float32)
        seen[rows, best] = True
        fresh = best >= 0
        live, stride = np.arange(len(q)), max(1, beam // 8)  # a wide beam follows several vectors at once
        while len(live):
            open_score = np.where(fresh[live], score[live], -np.inf)
            step = np.argpartition(-open_score, stride - 1, 1)[:, :stride]
            followed = np.where(np.take_along_axis(fresh[live], step, 1), np.take_along_axis(best[live], step, 1), -1)
            fresh[live[:, None], step] = False
            near = np.where(followed[:, :, None] >= 0, neighbours[followed], -1).reshape(len(live), -1).astype(np.int64)
            near.sort(1)
            known = seen[live[:, None], near]
            known[:, 1:] |= near[:, 1:] == near[:, :-1]
            seen[live[:, None], near] = True
            value = np.einsum("qd,qnd->qn", q[live], x[near])
            value[known] = -np.inf
            all_best = np.concatenate([best[live], np.where(known, -1, near)], 1)
            all_score = np.concatenate([score[live], value], 1)
            all_fresh = np.concatenate([fresh[live], ~known], 1)
            top = np.argpartition(-all_score, beam - 1, 1)[:, :beam]
            best[live], score[live] = np.take_along_axis(all_best, top, 1), np.take_along_axis(all_score, top, 1)
            fresh[live] = np.take_along_axis(all_fresh, top, 1)
            live = live[fresh[live].any(1)]
        return best, score

    def links(self, queries: np.ndarray, beam: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Query row and vector of every link found; ``queries`` are unit vectors."""
        todo, rows, others = np.arange(len(queries)), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        beam, fast = beam or self.beam, queries.astype(np.float32)
        while len(todo):
            again = []
            size = max(1, min(BLOCK, (1 << 24) // len(self.x), (1 << 18) // beam))
            for start in range(0, len(todo), size):
                block = todo[start:start + size]
                found, score = self.search(fast[block], beam)
                near = (found >= 0) & (score >= COSINE - 1e-4)
                full = near.all(1) & (found.shape[1] < len(self.x))
                again.append(block[full])
                row, column = np.nonzero(near & ~full[:, None])
                other = found[row, column]
                true = np.einsum("nd,nd->n", queries[block[row]], self.x[other]) >= COSINE
                rows.append(block[row[true]])
                others.append(other[true])
            todo, beam = np.concatenate(again), beam * 4
        return np.concatenate(rows), np.concatenate(others)

    def _audited_beam(self) -> int:
        """The width at which searches find the wanted share of the links that all vectors have."""
        sample = self.x[::max(1, len(self.x) // AUDITED)]
        wanted = int((sample @ self.x.T >= COSINE).sum())
        beam = BEAM
        while beam < len(self.x) and len(self.links(sample, beam)[0]) < RECALL * wanted:
            beam *= 2
        return beam

    def groups(self) -> np.ndarray:
        """For every vector the smallest one it reaches over linked neighbours in the graph."""
        members, neighbours = self.layers[0]
        close = np.einsum("nd,nkd->nk", self.fast, self.fast[neighbours]) >= COSINE + 1e-4
        close &= neighbours >= 0
        least = members.copy()
        while True:
            near = np.where(close, least[neighbours], len(least)).min(1)
            near = np.minimum(least, near)
            near = near[near]
            if (near == least).all():
                return least
            least = near


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _build(keys: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """A shard's graph with the ids, weights and linked groups of its vectors."""
    graph = Graph(_matrix(table["vector"]))
    ids = table["id"].to_numpy()
    held = {name: getattr(graph, name) for name in ("x", "layers", "beam")}
    held |= {"ids": ids, "copies": table["copies"].to_numpy(), "group": ids[graph.groups()]}
    return pa.table({"size": [keys[0]], "shard": [keys[1]], "graph": pa.array([pickle.dumps(held)], pa.large_binary()).cast(pa.binary()),
                     "queries": pa.array([pickle.dumps({k: held[k] for k in ("x", "ids", "group")})], pa.binary())})


def _search(keys: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Links of one shard's vectors to those of another (or the same) shard."""
    held, asked = pickle.loads(table["graph"][0].as_py()), pickle.loads(table["queries"][0].as_py())
    graph = Graph.__new__(Graph)
    graph.x, graph.layers, graph.beam = held["x"], held["layers"], held["beam"]
    graph.fast = graph.x.astype(np.float32)
    row, other = graph.links(asked["x"])
    apart = asked["ids"][row] != held["ids"][other]
    row, other = row[apart], other[apart]
    links = np.bincount(row, held["copies"][other], len(asked["ids"])).astype(np.int64)
    edges = np.unique(np.stack([asked["group"][row], held["group"][other]]), axis=1)
    some, inside = np.flatnonzero(links), np.flatnonzero(asked["group"] != asked["ids"]) if keys[0] == keys[1] else []
    a = np.concatenate([asked["ids"][some], edges[0], asked["ids"][inside]]).astype(np.int64)
    b = np.concatenate([asked["ids"][some], edges[1], asked["group"][inside]]).astype(np.int64)
    return pa.table({"a": a, "b": b, "links": np.concatenate([links[some], np.zeros(len(a) - len(some), np.int64)])})


def near_duplicate_vectors(vectors: DataFrame, vector: str = "embedding", row_id: str = "vec_id",
                           shard_values: int = SHARD_VALUES) -> DataFrame:
    """One row per vector: its id, ``n_links`` (other rows with a cosine of at least ``COSINE``),
    ``component_id`` (the smallest id reachable over links, its own included) and ``kept``.

    Vectors that are NULL, empty, zero or hold NULL or non-finite values link with nothing.
    Vectors of different sizes do not link. Equal vectors are searched once; each row counts.
    ``row_id`` is an integer; rows without one take part but give no component its id.
    """
    x = F.col("vector")
    rows = vectors.select(F.col(row_id).cast("bigint").alias("row"), F.col(vector).alias("vector"))
    usable = F.coalesce((F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
                        & F.exists(x, lambda v: v != 0), F.lit(False))
    keyed = rows.withColumn("key", F.when(usable, F.struct(F.xxhash64(x).alias("a"), F.xxhash64(F.lit(1), x).alias("b"))))
    distinct = save_and_reload(keyed.where("key is not null").groupBy("key").agg(
        F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"), F.min("row").alias("row"))
        .withColumn("id", F.monotonically_increasing_id()).withColumn("size", F.size("vector")), "distinct_vectors")
    sizes = {r["size"]: math.ceil(r["n"] * r["size"] / shard_values) for r in distinct.groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        edges = distinct.select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(0).alias("links"))
    else:
        shards = F.create_map(*[F.lit(v) for pair in sizes.items() for v in pair])[F.col("size")]
        dealt = distinct.withColumn("shard", F.pmod(F.col("key.a"), shards).cast("int"))
        graphs = save_and_reload(dealt.select("size", "shard", "id", "copies", "vector").groupBy("size", "shard").applyInArrow(
            _build, "size int, shard int, graph binary, queries binary"), "vector_graphs")
        asked = graphs.select("size", F.col("shard").alias("from"), "queries",
                              F.explode(F.sequence(F.lit(0), shards - 1)).alias("shard"))
        edges = save_and_reload(asked.join(graphs.drop("queries"), ["size", "shard"]).select("shard", "from", "size", "graph", "queries")
                                .groupBy("shard", "from", "size").applyInArrow(_search, "a bigint, b bigint, links bigint"), "vector_links")
    links = edges.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("near"))
    joined = connected_components(edges.select("a", "b")).withColumnRenamed("node", "id")
    placed = (distinct.select("key", "id", "row", "copies").join(links, "id", "left").join(joined, "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    least = placed.groupBy("component").agg(F.min("row").alias("component_id"))
    known = placed.join(least, "component").select(
        "key", "component_id", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (keyed.select("row", "key").join(known, "key", "left")
            .select(F.col("row").alias(row_id), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "row").alias("component_id"))
            .withColumn("kept", F.col(row_id).eqNullSafe(F.col("component_id"))))


def run_near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


ship_by_value(__name__)
