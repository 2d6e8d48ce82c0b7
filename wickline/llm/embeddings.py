"""Near-duplicate embeddings: a small-world graph per shard, asked by every vector of the same label."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.common import staged
from wickline.llm.components import connected_components
from wickline.llm.hnsw import Graph

#: Vectors in a shard's graph, and queries that one task puts to it, about.
SHARD, QUERIES = 8192, 32768
#: First beam; it is doubled until an audit finds no link missing.
BEAM = 32
#: A beam of this share of a shard gives way to a full comparison, which is faster by then.
WIDEST = 1 / 16
#: One query in so many is audited against all vectors of the shard.
AUDIT = 16


def find_links(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, threshold: float,
               wanted: float = 0.999, wanted_nearest: float = 0.9) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) of different ids with a cosine of at least ``threshold``, found through a graph of the vectors.

    Both are unit vectors in double precision, and so every pair is verified.
    A query whose beam is full of links is asked again with a wider one, up to
    the share WIDEST of the shard; beyond it, queries are compared in full.

    Some queries are audited: compared with every vector.  The graph must find
    the nearest other vector of the share ``wanted_nearest`` of them, linked or
    not, which is harder than to find a link.  Those that have links must
    find the share ``wanted`` of them on average, each query counting the same,
    unless they are so few that one lost query would exceed the tolerance.
    Else all beams widen.
    """

    def compare(some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        q, v = np.nonzero(queries[some] @ vectors.T >= threshold)
        other = query_ids[some[q]] != ids[v]
        return some[q[other]], v[other]

    parts = lambda some: np.array_split(some, -(-len(some) // 512))
    join = lambda found: tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
    beam, everything = BEAM, np.arange(len(queries))
    if beam >= WIDEST * len(vectors):
        return join([compare(some) for some in parts(everything)])
    true, nearest, audited = np.zeros(len(queries), np.int64), np.full(len(queries), -1), np.arange(0, len(queries), AUDIT)
    for some in parts(audited):
        sims = queries[some] @ vectors.T
        sims[query_ids[some][:, None] == ids] = -2
        true[some], nearest[some] = (sims >= threshold).sum(axis=1), sims.argmax(axis=1)
    graph = Graph(vectors.astype(np.float32))
    while beam < WIDEST * len(vectors):
        width, found = beam, []
        by_graph, met = np.ones(len(queries), dtype=bool), np.zeros(len(queries), dtype=bool)
        order = audited  # first the audited ones: if they fail, the others need not be asked
        while len(order):
            todo = order
            while len(todo):
                if width >= WIDEST * len(vectors):
                    found += map(compare, parts(todo))
                    by_graph[todo] = False
                    break
                again = []
                for some in parts(todo):
                    near, sims = graph.search(queries[some].astype(np.float32), width)
                    met[some] = (near == nearest[some][:, None]).any(axis=1)
                    full = (near[:, -1] >= 0) & (sims[:, -1] >= threshold - 1e-5)
                    again.append(some[full])
                    q, k = np.nonzero((sims >= threshold - 1e-5) & (near >= 0) & ~full[:, None])
                    q, v = some[q], near[q, k]
                    sure = (np.einsum("nd,nd->n", queries[q], vectors[v]) >= threshold) & (query_ids[q] != ids[v])
                    found.append((q[sure], v[sure]))
                todo, width = np.concatenate(again), 4 * width
            if order is not audited:
                return _both_ways(*join(found), ids, query_ids)
            judged = audited[by_graph[audited]]
            linked = judged[true[judged] > 0]
            hits = np.bincount(join(found)[0], minlength=len(queries))
            if len(judged) and met[judged].mean() < wanted_nearest:
                break
            if len(linked) * (1 - wanted) >= 1 and np.minimum(hits[linked] / true[linked], 1).mean() < wanted:
                break
            order, width = np.setdiff1d(everything, audited), beam
            if not len(order):
                return _both_ways(*join(found), ids, query_ids)
        beam *= 2
    return join([compare(some) for some in parts(everything)])


def _both_ways(q: np.ndarray, v: np.ndarray, ids: np.ndarray, query_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (q, v), and each turned round where both of its ends are a query and a vector."""

    def places(of: np.ndarray, among: np.ndarray) -> np.ndarray:
        order = np.argsort(among, kind="stable")
        at = order[np.minimum(np.searchsorted(among[order], of), len(among) - 1)]
        return np.where(among[at] == of, at, -1)

    back, to = places(ids, query_ids)[v], places(query_ids, ids)[q]
    known = (back >= 0) & (to >= 0)
    pairs = np.unique(np.concatenate([q * len(ids) + v, back[known] * len(ids) + to[known]]))
    return pairs // len(ids), pairs % len(ids)


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what all the links (a, b) connect, one for each node at most."""
    nodes, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = flat[:len(a)], flat[len(a):]
    label = np.arange(len(nodes))
    while True:  # every node takes the smallest label next to it, then its label's label
        new = label.copy()
        np.minimum.at(new, left, label[right])
        np.minimum.at(new, right, label[left])
        new = new[new]
        if (new == label).all():
            break
        label = new
    return [(int(n), int(r)) for n, r in zip(nodes, nodes[label]) if n != r]


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, shard: int = SHARD, queries: int = QUERIES) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    ``vectors`` has ``vec_id``, ``embedding`` (array of numbers) and ``label``.
    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest vec_id reachable by links, itself
    included) and ``kept`` (it is its own component's).  Vectors without label,
    null, empty or zero vectors and those with null or non-finite parts link
    with nothing; vectors of different lengths don't link.  Equal vectors are
    compared once and count as often as they occur.

    Each label's vectors are dealt into shards of about ``shard``, each with a
    graph of its own, and into blocks of about ``queries``; every block is put
    to every shard.  A task holds one shard and one block, whatever the size of
    the label.  It returns counts and a spanning forest, never all pairs.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"), "label")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(F.forall("v", finite), F.lit(False))
              & F.coalesce(F.exists("v", lambda x: x != 0), F.lit(False)))
    distinct = staged(rows.where(usable).groupBy("label", "v").agg(F.min("vec_id").alias("node"), F.count("*").alias("n")),
                      "embeddings")
    kind = ["label", F.size("v").alias("width")]
    sizes = distinct.groupBy(*kind).agg(F.count("*").alias("all")).select(
        "label", "width", F.ceil(F.col("all") / shard).alias("shards"), F.ceil(F.col("all") / queries).alias("blocks"))
    dealt = (distinct.withColumn("width", F.size("v")).join(sizes, ["label", "width"])
             .withColumns({"own": F.pmod(F.xxhash64("node"), "shards"), "block": F.pmod(F.xxhash64("node", F.lit(1)), "blocks")}))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    part = ["label", "width"]
    dealt = (dealt.select(*part, F.lit(True).alias("indexed"), F.col("own").alias("shard"), every("blocks").alias("block"), "node", "n", "v")
             .union(dealt.select(*part, F.lit(False), every("shards"), "block", "node", "n", "v")))

    def link(table):
        flat = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        v = flat.reshape(table.num_rows, -1)
        v = v / np.abs(v).max(axis=1, keepdims=True)  # keeps squares within range
        v = v / np.linalg.norm(v, axis=1, keepdims=True)
        indexed = table["indexed"].to_numpy()
        node, n = table["node"].to_numpy(), table["n"].to_numpy()
        inside, asked = np.flatnonzero(indexed), np.flatnonzero(~indexed)
        if not len(inside) or not len(asked):
            return pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "to": pa.array([], pa.int64())})
        q, k = find_links(v[inside], node[inside], v[asked], node[asked], threshold)
        count = np.bincount(q, n[inside[k]], len(asked)).astype(np.int64)
        some = np.flatnonzero(count)
        forest = _forest(node[asked[q]], node[inside[k]])
        return pa.table({
            "node": pa.array([*node[asked[some]].tolist(), *(x for x, _ in forest)], pa.int64()),
            "links": pa.array([*count[some].tolist(), *[None] * len(forest)], pa.int64()),
            "to": pa.array([*[None] * len(some), *(x for _, x in forest)], pa.int64())})

    found = staged(dealt.groupBy("label", "width", "shard", "block").applyInArrow(link, "node long, links long, to long"), "embeddings")
    groups = connected_components(found.where("to is not null").select(F.col("node").alias("a"), F.col("to").alias("b")))
    links = found.where("links is not null").groupBy("node").agg(F.sum("links").alias("links"))
    classes = (distinct.join(links, "node", "left").join(groups, "node", "left")
               .select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id")))
    linked = rows.where(usable).join(classes, ["label", "v"]).select("vec_id", "n_links", "component_id")
    single = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(single).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
