"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.common import staged
from wickline.llm.components import connected_components

#: Most fingerprints in a tile: a pair of tiles is at most 2^34 comparisons, some tens of seconds.
TILE = 1 << 17
SEED = 42


def fingerprint(text: str | None, words: int = 4) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased, words are runs of characters other than space and
    \\x09-\\x0D, and a text with fewer than ``words`` words is one shingle.
    A bit is set if it is set in over half of the shingles' XXH64 hashes.
    """
    parts = (text or "").encode("utf-8").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) + 1) - 1
    starts = [0, *(ends[:max(0, len(parts) - words)] + 1).tolist()]
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[s:e], SEED) for s, e in zip(starts, ends[min(words, len(parts)) - 1:].tolist())],
                      dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint's bits as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), dtype=np.uint64,
                              count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, "doc_id long, fp long")


def _links(fp: np.ndarray, node: np.ndarray, left: np.ndarray, right: np.ndarray, radius: int):
    """A spanning forest of the links between rows ``left`` and rows ``right`` of one tile pair.

    Each row of the smaller side is compared with the whole other side at
    once.  Only links that join two groups are kept, so a large group of near
    copies gives as many links as it has members, not the square.
    """
    if len(left) > len(right):
        left, right = right, left
    label, other, out = np.arange(len(fp)), fp[right], []
    for i in left:
        near = np.flatnonzero(np.bitwise_count(other ^ fp[i]) <= radius)
        if not len(near):
            continue
        found = label[right[near]]
        if (found == label[i]).all():
            continue
        groups = np.unique(np.append(found, label[i]))
        out += [(node[groups[0]], node[g]) for g in groups[1:]]
        label[np.isin(label, groups[1:])] = groups[0]
    return out


def near_links(distinct: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``radius`` bits of each other.

    ``distinct`` has one row per fingerprint: ``fp`` and its ``node`` number.
    Fingerprints are dealt into tiles by their count of one bits.  Two
    fingerprints that differ in d bits have counts at most d apart, so tile
    pairs whose counts differ by more than ``radius`` are skipped; all others
    are compared in full.  Each tile pair is one group of at most two tiles.
    """
    ones = F.bit_count("fp").cast("int")
    sizes = {r["ones"]: r["n"] for r in distinct.groupBy(ones.alias("ones")).agg(F.count("*").alias("n")).collect()}
    tiles = F.array(*[F.lit(-(-sizes.get(k, 0) // tile)) for k in range(65)])  # tiles of each bit count
    own = F.col("ones") * 2**24 + F.pmod(F.xxhash64("fp"), F.greatest(F.element_at(tiles, F.col("ones") + 1), F.lit(1)))
    near = F.filter(F.sequence(F.col("ones") - radius, F.col("ones") + radius), lambda k: (k >= 0) & (k <= 64))
    near = F.flatten(F.transform(F.filter(near, lambda k: F.element_at(tiles, k + 1) > 0), lambda k: F.transform(
        F.sequence(F.lit(0), F.element_at(tiles, k + 1) - 1), lambda j: (k * 2**24 + j).cast("long"))))
    dealt = (distinct.select("fp", "node", ones.alias("ones"))
             .select("fp", "node", own.cast("long").alias("own"), F.explode(near).alias("other"))
             .select("fp", "node", "own", F.least("own", "other").alias("t1"), F.greatest("own", "other").alias("t2")))

    def compare(key, table):
        fp = table["fp"].to_numpy().view(np.uint64)
        node, own = table["node"].to_numpy(), table["own"].to_numpy()
        t1, t2 = (k.as_py() for k in key)
        found = _links(fp, node, np.flatnonzero(own == t1), np.flatnonzero(own == t2), radius)
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return dealt.groupBy("t1", "t2").applyInArrow(compare, "a long, b long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                   radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest doc_id of its group.  Null and empty
    texts have fingerprint zero and are linked like any other; repeated
    doc_ids keep a row each.  Documents with equal fingerprints are folded
    into one before the comparison, so exact copies cost nothing there.
    """
    marked = staged(fingerprints(docs, id_col, text_col, words), "simhash")
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("node"))
    groups = connected_components(near_links(distinct, radius))
    groups = distinct.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return marked.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
