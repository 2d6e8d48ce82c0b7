"""SimHash groups, repeated passages and near-duplicate embeddings against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
import xxhash

from wickline.llm.components import connected_components
from wickline.llm.embeddings import find_links, near_duplicates
from wickline.llm.simhash import simhash_groups
from wickline.llm.substrings import remove_repeats


def components(nodes, linked) -> dict:
    """Smallest reachable node of every node, by repeated merging."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def slow_fingerprint(text) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 400), (7, 7), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 201)} | {500: 400}


def test_simhash_groups(odd_docs, odd_texts, no_docs):
    fps = {k: slow_fingerprint(t) for k, t in odd_texts.items()}
    want = components(list(fps), lambda a, b: (fps[a] ^ fps[b]).bit_count() <= 4)
    got = simhash_groups(odd_docs).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {k: (f"{fps[k]:016x}", want[k]) for k in fps}
    assert simhash_groups(no_docs).count() == 0


def test_simhash_tiles_of_any_size_find_the_same(odd_docs):
    from pyspark.sql import functions as F
    from wickline.llm.simhash import fingerprints, near_links
    distinct = fingerprints(odd_docs).groupBy("fp").agg(F.min("doc_id").alias("node"))
    groups = [sorted(map(tuple, connected_components(near_links(distinct, 24, tile)).collect())) for tile in (1 << 17, 3)]
    assert groups[0] and groups[0] == groups[1]


@pytest.mark.parametrize("sizes", [{}, {"hot": 2, "bucket_words": 100}])
def test_repeated_passages(odd_docs, odd_texts, no_docs, sizes):
    """Both ways that windows travel give what comparing all windows gives."""
    words = {k: (t or "").encode().split() for k, t in odd_texts.items()}
    first, want = {}, {}
    for k in sorted(words):
        for i in range(len(words[k]) - 49):
            first.setdefault(tuple(words[k][i:i + 50]), k)
    for k, ws in words.items():
        gone = {j for i in range(len(ws) - 49) if first[tuple(ws[i:i + 50])] < k for j in range(i, i + 50)}
        want[k] = (len(ws), len(gone), b" ".join(w for i, w in enumerate(ws) if i not in gone).decode())
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in remove_repeats(odd_docs, **sizes).collect()}
    assert got == want
    assert remove_repeats(no_docs).count() == 0


def test_near_duplicate_embeddings(spark):
    rng = np.random.default_rng(3)
    rows = []
    for k in range(400):
        centre = np.eye(16)[k % 8] if k % 3 else rng.normal(size=16)
        rows.append((k, (centre + rng.normal(scale=0.06, size=16)).tolist(), k % 2 if k % 50 else None))
    rows += [(k + 1000, v, label) for k, v, label in rows[:5]]  # exact copies
    rows += [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [math.nan] * 16, 0), (2003, [1.0, None], 0), (2004, [], 0),
             (2005, [1.0] + [0.0] * 15, 0), (2006, [1e200] + [0.0] * 15, 0), (2007, [1.0, 0.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")

    def unit(v):
        if not v or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v) / np.abs(v).max()
        return v / np.linalg.norm(v)

    units = {k: (unit(v), label) for k, v, label in rows}

    def linked(a, b):
        (u, x), (v, y) = units[a], units[b]
        return a != b and x is not None and x == y and u is not None and v is not None and len(u) == len(v) and u @ v >= 0.93

    label = components(list(units), linked)
    want = {k: (sum(linked(k, j) for j in units), label[k], label[k] == k) for k in units}
    for sizes in ({}, {"shard": 40, "queries": 30}):
        got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicates(table, **sizes).collect()}
        assert got == want
    assert near_duplicates(table.limit(0)).count() == 0


def test_pairs_are_found_beside_a_large_group(spark):
    rng = np.random.default_rng(7)
    near = lambda centres: centres + rng.normal(scale=0.02, size=centres.shape)
    alone = rng.normal(size=(1500, 64)) / 8
    vectors = np.concatenate([near(np.repeat(rng.normal(size=(1, 64)) / 8, 1500, axis=0)), near(alone), near(alone)])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (units @ units.T >= 0.93).sum(axis=1) - 1
    table = spark.createDataFrame([(k, v, 0) for k, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r["n_links"] for r in near_duplicates(table).collect()}
    assert [got[k] for k in range(len(vectors))] == want.tolist()


def test_widened_beams_reach_the_wanted_recall():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(1000, 24))
    vectors = np.repeat(centres, 3, axis=0) + rng.normal(scale=0.1, size=(3000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, asked = np.arange(3000), np.tile(np.arange(3000), 6)
    q, v = find_links(vectors, ids, vectors[asked], asked, 0.93)
    true = vectors[asked] @ vectors.T >= 0.93
    true[np.arange(len(asked)), asked] = False
    assert true[q, v].all() and len(q) >= 0.998 * true.sum()


def test_graph_search_recalls_nearest_vectors():
    from wickline.llm.hnsw import Graph
    vectors = np.random.default_rng(0).normal(size=(3000, 24)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    found = Graph(vectors).search(vectors[:200], 64)[0][:, :10]
    true = np.argsort(-(vectors[:200] @ vectors.T), axis=1)[:, :10]
    assert np.mean([len(set(f) & set(t)) / 10 for f, t in zip(found, true)]) > 0.9


def test_the_graph_answers_where_links_are_few(monkeypatch):
    import wickline.llm.embeddings as module
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(6000, 32)) @ np.diag(1 / np.arange(1, 33))  # no links but the planted ones
    vectors[5000:5040] = vectors[:40] + rng.normal(scale=1e-3, size=(40, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    asked, search = [], module.Graph.search
    monkeypatch.setattr(module.Graph, "search", lambda self, q, beam, layer=0: asked.append((len(q), beam)) or search(self, q, beam, layer))
    compared, ids = vectors @ vectors.T >= 0.9999, np.arange(6000)
    np.fill_diagonal(compared, False)
    q, v = find_links(vectors, ids, vectors, ids, 0.9999)
    assert sorted(zip(q.tolist(), v.tolist())) == sorted(zip(*map(np.ndarray.tolist, np.nonzero(compared))))
    assert sum(n for n, beam in asked if beam == module.BEAM) >= len(vectors)
