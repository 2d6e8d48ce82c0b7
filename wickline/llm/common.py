"""Helpers shared by the corpus operators."""

from __future__ import annotations

import posixpath
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.session import checkpoint_root

#: UTF-8 bytes that separate words: space and \x09-\x0D.
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of ``tables_dir``, with the columns it has."""
    return spark.read.parquet(posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet"))


def new_folder(spark: SparkSession, kind: str) -> str:
    """The path of a fresh folder for written data in the cluster's shared folder."""
    return posixpath.join(checkpoint_root(spark), "wickline", kind, uuid.uuid4().hex)


def staged(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Later steps start from these files, so a lost executor costs them a reread
    and not the work before.
    """
    spark = df.sparkSession
    path = new_folder(spark, kind)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id) -> F.Column:
    """True for the third of all documents that no classifier learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def text_slices(texts: pa.Array, max_bytes: int = 4 << 20):
    """Cut an Arrow text column into slices of about ``max_bytes``, texts kept whole.

    Yields (first row, slice); null texts become empty.  NumPy work on a slice
    then needs memory in proportion to ``max_bytes`` or the longest text.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        base = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a ``large_string`` array and the n + 1 offsets of its texts."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words in ``data``, and the n + 1 word numbers where texts begin.

    A word is a run of characters other than space and \\x09-\\x0D.
    """
    n = len(data)
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    space = np.ones(n + 2, dtype=bool)
    space[1:-1] = _IS_SPACE[data]
    word = ~space
    starts = np.flatnonzero(word[1:-1] & (space[:-2] | edge[:-1]))
    ends = np.flatnonzero(word[1:-1] & (space[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def spans(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The spans ``values[start:start + length]`` strung together."""
    upto = np.cumsum(lengths)
    total = int(upto[-1]) if len(upto) else 0
    return values[np.repeat(starts - upto + lengths, lengths) + np.arange(total)]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of a common integer hash)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, eight bytes at a time for all spans together."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    lanes = np.ndarray((len(padded) - 7,), dtype="<u8", buffer=padded, strides=(1,))
    length = ends - starts
    out = length.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    todo, at = np.arange(len(starts)), 0
    while len(todo):
        left = np.minimum(length[todo] - at, 8).astype(np.uint64)
        keep = np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - left * np.uint64(8))
        out[todo] = mix(out[todo] ^ (lanes[starts[todo] + at] & keep))
        at += 8
        todo = todo[length[todo] > at]
    return out
