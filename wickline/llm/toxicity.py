"""Toxicity scores by votes of the nearest labelled examples.

Texts are TF-IDF vectors over words and word beginnings that tell the classes
apart; all other words share one dimension, so the share of telling words
counts and not just their presence.  The nearest examples by cosine are found
exactly with a block-max inverted index and vote by their similarity.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.common import staged

_WORD = re.compile(r"[^\W\d_]+")
_PREFIXES = range(3, 7)
#: Examples in a block of the inverted index.
BLOCK = 64
#: Weight of the dimension that all other words share; telling words weigh about 1 to 8.
OTHER = 0.05
PRIOR_VOTES = 0.25


def terms_of(word: str) -> list[str]:
    """The word itself (marked by a final ``$``) and its beginnings of 3 to 6 letters."""
    return [word + "$", *(word[:k] for k in _PREFIXES if len(word) >= k)]


@dataclass
class Examples:
    """Labelled examples in a block-max inverted index.

    ``postings`` of term t in block b are ``start[t, b]`` to ``start[t, b + 1]``;
    ``most[t, b]`` is the largest weight among them.  Equal vectors are one
    example with several votes.
    """

    terms: dict[str, int]
    idf: np.ndarray
    votes: np.ndarray
    toxic: np.ndarray
    start: np.ndarray
    most: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    neighbours: int
    prior: float
    memo: dict = field(default_factory=dict, repr=False)

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        return vector(text, self.terms, self.idf)

    def nearest(self, ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples nearest to a vector, and their cosines, in falling order.

        Blocks are opened in the order of the best cosine they could hold, until
        the next block can't beat the examples found.
        """
        bound = values @ self.most[ids]
        order = np.argsort(-bound, kind="stable")
        found, cosine = np.zeros(0, np.int64), np.zeros(0)
        for at in range(0, len(order), 4):
            if len(found) and self.votes[found].sum() >= self.neighbours and bound[order[at]] < cosine[-1]:
                break
            blocks = np.sort(order[at:at + 4])
            first, last = self.start[ids][:, blocks].ravel(), self.start[ids][:, blocks + 1].ravel()
            n = last - first
            at_posting = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            scores = np.bincount(self.example[at_posting],
                                 self.weight[at_posting] * np.repeat(np.repeat(values, len(blocks)), n))
            new = np.flatnonzero(scores)
            found, cosine = np.append(found, new), np.append(cosine, scores[new])
            best = np.lexsort((found, -cosine))
            best = best[:1 + int(np.searchsorted(np.cumsum(self.votes[found[best]]), self.neighbours))]
            found, cosine = found[best], cosine[best]
        return found, cosine

    def score(self, text: str | None) -> float:
        """Share of toxic votes among the nearest examples, weighted by cosine.

        PRIOR_VOTES votes for the overall share of toxic texts keep scores without
        evidence near that share; a text without words gets exactly it.
        """
        ids, values = self.vector(text)
        if not len(ids):
            return self.prior
        key = ids.tobytes() if len(ids) == 1 else None
        if key in self.memo:
            return self.memo[key]
        found, cosine = self.nearest(ids, values)
        left = self.neighbours - np.cumsum(self.votes[found]) + self.votes[found]
        votes = np.minimum(self.votes[found], left) * cosine ** 2
        share = float((votes @ (self.toxic[found] / self.votes[found]) + PRIOR_VOTES * self.prior)
                      / (votes.sum() + PRIOR_VOTES))
        if key:
            self.memo[key] = share
        return share


def vector(text: str | None, terms: dict[str, int], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Term numbers and weights of a text, of length one; term 0 stands for all other words."""
    counts: Counter = Counter()
    for word, n in Counter(_WORD.findall((text or "").lower())).items():
        known = [terms[t] for t in terms_of(word) if t in terms]
        for t in known or (0,):
            counts[t] += n
    ids = np.array(sorted(counts), dtype=np.int64)
    values = np.array([counts[t] for t in ids.tolist()], dtype=np.float64) * idf[ids]
    return ids, values / np.sqrt(values @ values) if len(ids) else values


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each label every term occurs, for each batch."""
    for batch in batches:
        counts: tuple[Counter, Counter] = Counter(), Counter()
        for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
            words = set(_WORD.findall((text.as_py() or "").lower()))
            counts[label].update({t for w in words for t in terms_of(w)})
        names = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(
            pa.array([c[t] for t in names], pa.int64()) for c in counts)], ["term", "clean", "toxic"])


def _document_frequencies(docs: DataFrame, terms: dict[str, int]) -> np.ndarray:
    """In how many texts of ``docs`` every term occurs; place 0 holds the number of texts."""
    heads = {t.rstrip("$")[:_PREFIXES[0]] for t in terms}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                words = [w for w in set(_WORD.findall((text.as_py() or "").lower())) if w[:_PREFIXES[0]] in heads]
                counts.update({terms[t] for w in words for t in terms_of(w) if t in terms})
            counts[0] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())],
                                         ["term", "n"])

    found = np.zeros(len(terms) + 1)
    for r in docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        found[r["term"]] = r["n"]
    return found


def learn(labelled: DataFrame, per_class: int = 4000, max_terms: int = 2048, neighbours: int = 15,
          docs: DataFrame | None = None) -> Examples:
    """Build the examples from ``labelled`` rows (``doc_id``, ``text``, ``toxic`` 0 or 1).

    At most ``per_class`` rows of each label are used, those with the smallest
    hashes of their ids, so memory is bounded however many labels there are.
    Terms are the ``max_terms`` most telling ones by a chi-square test, at
    least twice as frequent in toxic texts as in clean ones.  They weigh by
    their document frequency in all of ``docs`` (``labelled`` if not given).
    """
    spark = labelled.sparkSession
    labelled = labelled.where(F.col("toxic").isin(0, 1))
    rows = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    ids = None
    for label in (0, 1):
        some = labelled.where(F.col("toxic") == label).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        ids = some if ids is None else ids.union(some)
    ids = spark.createDataFrame([(r[0],) for r in ids.collect()], "doc_id long")  # 2 * per_class ids at most
    chosen = staged(labelled.join(F.broadcast(ids), "doc_id", "left_semi")
                    .select("text", F.col("toxic").cast("int").alias("toxic")), "toxicity")
    n = {0: 0, 1: 0} | {r["toxic"]: r["n"] for r in chosen.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    clean, toxic = F.col("clean") / max(n[0], 1), F.col("toxic") / max(n[1], 1)
    both = (F.col("clean") + F.col("toxic")) / max(n[0] + n[1], 1)
    chi = (toxic - clean) ** 2 / (both * (1 - both) + 1e-9) * (n[0] * n[1] / max(n[0] + n[1], 1))
    told = (chosen.mapInArrow(_term_counts, "term string, clean long, toxic long")
            .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where((chi > 15) & (toxic > 2 * clean)).orderBy(chi.desc(), "term").limit(max_terms).collect())
    terms = {r["term"]: i + 1 for i, r in enumerate(told)}
    found = _document_frequencies(labelled if docs is None else docs, terms)
    idf = np.append(OTHER, np.maximum(np.log((1 + found[0]) / (1 + found[1:])), OTHER))
    return index(chosen, terms, idf, neighbours, rows.get(1, 0) / max(sum(rows.values()), 1))


def index(chosen: DataFrame, terms: dict[str, int], idf: np.ndarray, neighbours: int, prior: float) -> Examples:
    """Put the vectors of the chosen texts into an inverted index."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [vector(t.as_py(), terms, idf) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i.tolist() for i, _ in found], pa.list_(pa.int64())),
                 pa.array([np.round(v, 6).tolist() for _, v in found], pa.list_(pa.float64())), batch.column(1)],
                ["ids", "weights", "toxic"])

    rows = (chosen.mapInArrow(vectors, "ids array<long>, weights array<double>, toxic int").where(F.size("ids") > 0)
            .groupBy("ids", "weights").agg(F.count("*").alias("votes"), F.sum("toxic").alias("toxic"))
            .collect())  # a row for each chosen text at most
    heaviest = [r["ids"][int(np.argmax(r["weights"]))] for r in rows]
    rows = [rows[i] for i in sorted(range(len(rows)), key=lambda i: (heaviest[i], rows[i]["ids"], rows[i]["weights"]))]
    example = np.repeat(np.arange(len(rows)), [len(r["ids"]) for r in rows]).astype(np.int64)
    term = np.array([t for r in rows for t in r["ids"]], dtype=np.int64)
    weight = np.array([w for r in rows for w in r["weights"]], dtype=np.float64)
    order = np.lexsort((example, term))
    example, term, weight = example[order], term[order], weight[order]
    blocks = max(1, -(-len(rows) // BLOCK))
    slot = term * blocks + example // BLOCK
    start = np.searchsorted(slot, np.arange(len(idf) * blocks + 1)).astype(np.int64)
    most = np.zeros(len(idf) * blocks)
    np.maximum.at(most, slot, weight)
    start = np.stack([start[b:b + len(idf) * blocks:blocks] for b in range(blocks)] + [start[blocks::blocks]], axis=1)
    return Examples(terms, idf, np.array([r["votes"] for r in rows], dtype=np.int64),
                    np.array([r["toxic"] for r in rows], dtype=np.float64), start, most.reshape(len(idf), blocks),
                    example, weight, neighbours, prior)


def toxicity_scores(docs: DataFrame, examples: Examples, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) for every document.

    Whole texts are scored.  Null and empty texts get the share of toxic texts
    among the labelled ones; repeated rows are scored each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([examples.score(t.as_py()) for t in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def without_toxic(docs: DataFrame, examples: Examples, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, columns unchanged, whose text scores below ``threshold``."""
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([examples.score(t.as_py()) < threshold for t in batch.column(text)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
