"""Repeated passages across documents, found exactly with super-k-mers.

A window is a run of ``window`` words.  Every window has a minimiser: the
smallest hash among its runs of GRAM words.  Equal windows have equal
minimisers, and neighbouring windows mostly share theirs, so a stretch of such
windows (a super-k-mer) travels once, as packed text, to the minimiser's
bucket.  There, sorting brings equal windows together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.common import hash_spans, mix, text_bytes, text_slices, word_spans

GRAM = 4
#: Words of packed text that a bucket holds on average; it takes some 200 MB to sort them.
BUCKET_WORDS = 2_000_000
#: Super-k-mers with one minimiser that may go to its bucket.  With more, their
#: windows travel one by one, as hashes, which spreads them evenly.
HOT = 20_000


def super_kmers(texts: pa.Array, window: int):
    """All super-k-mers of some texts.

    Returns the text bytes, word starts and ends, and for each super-k-mer its
    minimiser, text number, first word (within all words) and number of windows,
    and each text's first word.
    """
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    none = np.zeros(0, np.int64)
    if len(starts) < window:
        return data, starts, ends, (none.view(np.uint64), none, none, none), first
    h = hash_spans(data, starts, ends)
    grams = h[:len(h) - GRAM + 1].copy()
    for k in range(1, GRAM):
        grams = mix(grams + np.uint64(k)) ^ h[k:len(h) - GRAM + 1 + k]
    low, width, want = mix(grams), 1, window - GRAM + 1
    while width < want:
        step = min(width, want - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    at = np.flatnonzero(doc[:len(low)] == doc[window - 1:window - 1 + len(low)])
    if not len(at):
        return data, starts, ends, (none.view(np.uint64), none, none, none), first
    new = np.append(True, (low[at][1:] != low[at][:-1]) | (doc[at][1:] != doc[at][:-1]))
    new |= (at - at[np.flatnonzero(new)][np.cumsum(new) - 1]) % 4096 == 0  # long repetitive stretches are cut
    begin = np.flatnonzero(new)
    return data, starts, ends, (low[at[begin]], doc[at[begin]], at[begin], np.diff(np.append(begin, len(at)))), first


def _spans(doc: np.ndarray, at: np.ndarray, window: int) -> pa.RecordBatch:
    """Runs of neighbouring removed windows as spans of words: ``doc_id``, ``at`` and ``to``."""
    order = np.lexsort((at, doc))
    doc, at = doc[order], at[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1)) if len(at) else np.zeros(0, bool)
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(at)) - 1 if len(at) else begin
    return pa.RecordBatch.from_arrays([pa.array(doc[begin]), pa.array(at[begin]), pa.array(at[last] + window)],
                                      ["doc_id", "at", "to"])


def repeats_in_bucket(doc: np.ndarray, at: np.ndarray, n_windows: np.ndarray, texts: list[bytes],
                      window: int) -> pa.RecordBatch:
    """The windows of a bucket's super-k-mers that also start in a document with a smaller id.

    Words are numbered exactly and windows sorted by a hash of their numbers.
    Neighbours with equal hashes are compared word by word; should different
    windows ever share a hash, all are sorted by their words instead.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    bounds = np.append(0, np.flatnonzero(data == 32) + 1).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    word = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    begin = np.cumsum(n_windows + window - 1) - (n_windows + window - 1)
    inner = np.arange(n_windows.sum()) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    start, doc, at = np.repeat(begin, n_windows) + inner, np.repeat(doc, n_windows), np.repeat(at, n_windows) + inner

    code = mix(word.astype(np.uint64) + np.uint64(1))
    h, width = code, 1
    while width < window:  # hashes of 1, 2, 4 ... words, the last step overlapping
        step = min(width, window - width)
        h = mix(h[:-step] * np.uint64(3) + np.uint64(step)) ^ h[step:]
        width += step
    order = np.argsort(h[start], kind="stable")
    same = np.flatnonzero(h[start[order[1:]]] == h[start[order[:-1]]])
    a, b = start[order[same]], start[order[same + 1]]
    equal = np.zeros(len(order), dtype=bool)
    equal[same + 1] = True
    if any((word[a + k] != word[b + k]).any() for k in range(window)):
        order = np.lexsort([word[start + k] for k in range(window)])
        a, b = start[order[:-1]], start[order[1:]]
        equal[1:] = np.logical_and.reduce([word[a + k] == word[b + k] for k in range(window)])
    group = np.cumsum(~equal) - 1
    least = np.minimum.reduceat(doc[order], np.flatnonzero(~equal)) if len(order) else doc
    gone = order[doc[order] > least[group]] if len(order) else order
    return _spans(doc[gone], at[gone], window)


def repeated_spans(docs: DataFrame, window: int = 50, hot: int = HOT, bucket_words: int = BUCKET_WORDS) -> DataFrame:
    """Word spans (``doc_id``, ``at``, ``to``) whose windows also start in a document with a smaller id.

    The first pass counts super-k-mers by minimiser.  The hot minimisers it
    finds are at most one in ``hot`` super-k-mers and no more than 100,000.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch.column(1)):
                low, _, _, n = super_kmers(texts, window)[3]
                keys, which, times = np.unique(low, return_inverse=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(times),
                     pa.array(np.bincount(which, n + window - 1, len(keys)).astype(np.int64))], ["low", "n", "words"])

    counts = (docs.mapInArrow(count, "low long, n long, words long").groupBy("low")
              .agg(F.sum("n").alias("n"), F.sum("words").alias("words")))
    total = counts.agg(F.sum("n"), F.sum("words"), F.max("n")).first()
    limit = max(hot, (total[0] or 0) // 100_000)
    hot_keys = np.sort(np.array([r[0] for r in counts.where(F.col("n") > limit).select("low").collect()]
                                if (total[2] or 0) > limit else [], dtype=np.int64))
    buckets = max(1, -(-(total[1] or 0) // bucket_words))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, texts in text_slices(batch.column(1), 16 << 20):
                data, starts, ends, (low, doc, at, n), first = super_kmers(texts, window)
                keep = np.flatnonzero(~np.isin(low.view(np.int64), hot_keys))
                bucket = (mix(low[keep]) % np.uint64(buckets)).astype(np.int64)
                keep, bucket = keep[np.argsort(bucket, kind="stable")], np.sort(bucket)
                raw = data.tobytes()
                cuts = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(keep)) if len(keep) else [0]
                rows = []
                for s, e in zip(cuts[:-1], cuts[1:]):
                    k = keep[s:e]
                    packed = b" ".join(b" ".join(raw[x:y].split()) for x, y in zip(
                        starts[at[k]].tolist(), ends[at[k] + n[k] + window - 2].tolist()))
                    rows.append({"bucket": int(bucket[s]), "doc": ids[row + doc[k]].tobytes(),
                                 "at": (at[k] - first[doc[k]]).tobytes(), "n": n[k].tobytes(), "size": len(packed),
                                 "packed": pa.compress(packed, codec="zstd", asbytes=True)})
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                    [("bucket", pa.int64()), ("doc", pa.binary()), ("at", pa.binary()), ("n", pa.binary()),
                     ("size", pa.int64()), ("packed", pa.binary())]))

    def sort(key, table):
        numbers = lambda name: np.frombuffer(b"".join(table[name].to_pylist()), dtype=np.int64)
        texts = [pa.decompress(p, size, codec="zstd", asbytes=True)
                 for p, size in zip(table["packed"].to_pylist(), table["size"].to_pylist())]
        return pa.Table.from_batches([repeats_in_bucket(numbers("doc"), numbers("at"), numbers("n"), texts, window)])

    spans = (docs.mapInArrow(pack, "bucket long, doc binary, at binary, n binary, size long, packed binary")
             .groupBy("bucket").applyInArrow(sort, "doc_id long, at long, to long"))
    return spans.union(_hot_spans(docs, hot_keys, window)) if len(hot_keys) else spans


def _hot_spans(docs: DataFrame, hot_keys: np.ndarray, window: int) -> DataFrame:
    """Repeated windows of hot minimisers, one row per window with a 256-bit hash of its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, texts in text_slices(batch.column(1)):
                data, starts, ends, (low, doc, at, n), first = super_kmers(texts, window)
                raw, out = data.tobytes(), ([], [], [])
                for k in np.flatnonzero(np.isin(low.view(np.int64), hot_keys)).tolist():
                    words = raw[starts[at[k]]:ends[at[k] + n[k] + window - 2]].split()
                    for i in range(n[k]):
                        out[0].append(hashlib.sha256(b" ".join(words[i:i + window])).digest())
                        out[1].append(ids[row + doc[k]])
                        out[2].append(at[k] - first[doc[k]] + i)
                yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.binary()), pa.array(out[1], pa.int64()),
                                                  pa.array(out[2], pa.int64())], ["h", "doc_id", "at"])

    windows = docs.mapInArrow(run, "h binary, doc_id long, at long")
    least = windows.groupBy("h").agg(F.min("doc_id").alias("least"))
    return (windows.join(least, "h").where("doc_id > least")
            .select("doc_id", "at", (F.col("at") + window).alias("to")))


def remove_repeats(docs: DataFrame, window: int = 50, **sizes: int) -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller doc_id.

    Words are runs of characters other than space and \\x09-\\x0D.  Windows are
    judged on the input, not on what is left.  Returns one row per document:
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined
    by single spaces.  Null, empty and short texts lose nothing.  Rows that
    repeat a doc_id count as one document and lose what any of them loses.
    """
    spans = (repeated_spans(docs, window, **sizes).groupBy("doc_id")
             .agg(F.collect_list(F.struct("at", "to")).alias("spans")))
    joined = docs.select(F.col("doc_id").cast("long"), "text").join(spans, "doc_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode("utf-8").split()
                total.append(len(words))
                if spans.is_valid:
                    edge = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(edge, np.minimum(spans.values.field("at").to_numpy(), len(words)), 1)
                    np.add.at(edge, np.minimum(spans.values.field("to").to_numpy(), len(words)), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode("utf-8"))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return joined.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")
