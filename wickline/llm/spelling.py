"""Grouping of spelling variants: each rare word points to a frequent one that differs in one letter.

Comparing all words is out of the question, and sending every possible edit of
every word through a shuffle is hardly better.  So each word's edits are first
looked up in Bloom filters of the vocabulary, one for each word length, that
every executor holds; nearly all edits are no words and end there.  A join with
the vocabulary then removes the few that only seemed to be.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.common import mix, staged

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Code points that words consist of after lower-casing A to Z.
LETTERS = np.array([*range(0x61, 0x7B), *range(0xC0, 0x100)], dtype=np.int64)
#: A filter block is eight longs; a word sets one bit in each, chosen by six bits of its hash.
_LANES = 8
#: Filter blocks altogether, so at most 64 MB are broadcast; with more words than
#: that suits (some 30 million), more edits pass and the join has more to remove.
MOST_BLOCKS = 1 << 20
#: Longer words share the filter of this length.
_LONGEST = 64
#: Words that share a block, about.
_WORDS_A_BLOCK = 32
#: Letters of words looked at together.
_SLICE = 1 << 18

_weights = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``: the words of at least ``min_length`` letters that occur ``min_count`` times in all texts.

    A word is a run of A-Z, a-z and U+00C0 to U+00FF; only A to Z are lower-cased.
    """
    words = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return (docs.select(F.explode(words).alias("word")).where(F.length("word") >= min_length)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def _powers(n: int) -> np.ndarray:
    """_BASE ** 0 to _BASE ** (n - 1), modulo 2 ** 64."""
    return np.cumprod(np.append(np.uint64(1), np.full(n - 1, _BASE)), dtype=np.uint64)


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and letters (as a matrix of code points) of words of equal length, some at a time."""
    coded = words.cast(pa.large_binary())
    sizes = np.fromiter((len(w) for w in coded.to_pylist()), dtype=np.int64, count=len(coded))
    _, offsets, data = coded.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[coded.offset:coded.offset + len(coded)]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    for length in np.unique(sizes):
        rows = np.flatnonzero(sizes == length)
        step = max(1, _SLICE // int(length))
        for at in range(0, len(rows), step):
            some = rows[at:at + step]
            yield some, data[starts[some, None] + np.arange(length)]


def _hashes(letters: np.ndarray) -> np.ndarray:
    """The sum of each letter's weight times a power of its place: an edit changes it by one term."""
    return (_weights[letters] * _powers(letters.shape[1])).sum(axis=1, dtype=np.uint64)


def _spots(h: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block number, and the scrambled hash that chooses the bits in it."""
    h = mix(h)
    return (h % np.uint64(blocks)).astype(np.int64), mix(h + _BASE)


def _lane_bits(h: np.ndarray, lane: int) -> np.ndarray:
    return np.uint64(1) << (h >> np.uint64(6 * lane) & np.uint64(63))


def filters(vocabulary: DataFrame, most_blocks: int = MOST_BLOCKS) -> dict[int, np.ndarray]:
    """Bloom filters of ``vocabulary``'s words, as a (blocks, 8) array for each word length up to _LONGEST."""
    lengths = {r["length"]: r["n"] for r in vocabulary.groupBy(F.least(F.length("word"), F.lit(_LONGEST)).alias("length"))
               .agg(F.count("*").alias("n")).collect()}
    share = min(1.0, most_blocks * _WORDS_A_BLOCK / max(1, sum(lengths.values())))
    blocks = {length: max(1, int(n * share / _WORDS_A_BLOCK)) for length, n in lengths.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch.column(0)):
                length = min(letters.shape[1], _LONGEST)
                block, h = _spots(_hashes(letters), blocks[length])
                lanes = [pa.array(_lane_bits(h, k).view(np.int64)) for k in range(_LANES)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(h), length)), pa.array(block), *lanes],
                                                 ["length", "block", *[f"b{k}" for k in range(_LANES)]])

    bits = (vocabulary.select(F.encode("word", "ISO-8859-1"))
            .mapInArrow(place, "length long, block long, " + ", ".join(f"b{k} long" for k in range(_LANES)))
            .groupBy("length", "block").agg(*[F.bit_or(f"b{k}").alias(f"b{k}") for k in range(_LANES)]))
    found = {length: np.zeros((n, _LANES), dtype=np.uint64) for length, n in blocks.items()}
    table = bits.toArrow()
    length, block, *lanes = [c.to_numpy() for c in table.columns]
    lanes = np.stack(lanes, axis=1).view(np.uint64) if len(block) else np.zeros((0, _LANES), dtype=np.uint64)
    for n in found:
        found[n][block[length == n]] = lanes[length == n]
    return found


def _maybe(h: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Places in ``h`` of the hashes whose bits are all set."""
    block, h = _spots(h, len(bits))
    left = np.arange(len(h))
    for lane in range(_LANES):
        set_ = bits[block[left], lane] & _lane_bits(h[left], lane) != 0
        left = left[set_]
    return left


def edits(vocabulary: DataFrame, blooms: dict[int, np.ndarray]) -> DataFrame:
    """``word``, ``n`` and ``edited``: edits of one letter that the filters take for words.

    An edit deletes a letter or replaces it with a later one.  Each pair of near
    words so comes up from one side only: from the longer word, or from the one
    with the earlier letter.
    """
    held = vocabulary.sparkSession.sparkContext.broadcast(blooms)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blooms = held.value
        for batch in batches:
            words, counts = batch.column(0), batch.column(1)
            for rows, letters in _by_length(words):
                m, length = letters.shape
                power, weight = _powers(length), _weights[letters]
                terms = weight * power
                whole = terms.sum(axis=1, dtype=np.uint64)[:, None]
                source, edited = [], []
                same, shorter = blooms.get(min(length, _LONGEST)), blooms.get(min(length - 1, _LONGEST))
                if shorter is not None:
                    before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
                    moved = weight[:, 1:] * power[:-1]
                    after = np.zeros_like(terms)
                    after[:, :-1] = np.cumsum(moved[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
                    hits = _maybe((before + after).ravel(), shorter)
                    row, at = hits // length, hits % length
                    keep = np.arange(length - 1) + (np.arange(length - 1) >= at[:, None])
                    source.append(row)
                    edited.append(letters[row[:, None], keep])
                if same is not None:
                    for letter in LETTERS[1:]:
                        place = np.flatnonzero(letters.ravel() < letter)
                        row, at = place // length, place % length
                        h = whole[row, 0] + (_weights[letter] - weight[row, at]) * power[at]
                        hits = _maybe(h, same)
                        new = letters[row[hits]].copy()
                        new[np.arange(len(hits)), at[hits]] = letter
                        source.append(row[hits])
                        edited.append(new)
                texts = [bytes(t).decode("latin-1") for some in edited for t in some]
                take = pa.array(rows[np.concatenate([*source, np.zeros(0, dtype=np.int64)])])
                yield pa.RecordBatch.from_arrays([words.take(take), counts.take(take), pa.array(texts, pa.string())],
                                                 ["word", "n", "edited"])

    coded = vocabulary.select(F.encode("word", "ISO-8859-1").alias("word"), "n")
    return (coded.mapInArrow(probe, "word binary, n long, edited string")
            .select(F.decode("word", "ISO-8859-1").alias("word"), "n", "edited").distinct())


def group_variants(vocabulary: DataFrame, ratio: int = 2, most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """Point each word to its most frequent near word, if that is ``ratio`` times as frequent.

    ``vocabulary`` has one row for every ``word`` (letters up to U+00FF) with its
    count ``n``.  Two words are near if one inserted, deleted or replaced
    letter is all that differs.  Returns ``word``, ``form`` (the near word with the largest
    count, of equal ones the first in code-point order, or null), ``root`` (the
    word at the end of the chain of forms, else the word itself), ``n``,
    ``n_near`` (near words) and ``form_n`` (the form's count, or null).
    """
    vocabulary = staged(vocabulary.select("word", "n"), "spelling")
    found = edits(vocabulary, filters(vocabulary, most_blocks))
    pairs = found.join(vocabulary.select(F.col("word").alias("edited"), F.col("n").alias("m")), "edited")
    ends = lambda a, n, b, m: F.struct(F.col(a).alias("word"), F.col(n).alias("n"), F.col(b).alias("near"), F.col(m).alias("m"))
    best = (pairs.select(F.explode(F.array(ends("word", "n", "edited", "m"), ends("edited", "m", "word", "n"))).alias("p"))
            .select("p.*").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("m")).alias("m"), "near")).alias("best")))
    frequent = -F.col("best.m") >= ratio * F.col("n")
    words = staged(vocabulary.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.m")).alias("form_n")), "spelling")
    roots = _roots(words.where("form is not null").select("word", F.col("form").alias("root")))
    return (words.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _roots(links: DataFrame) -> DataFrame:
    """Follow every link to its end.  Each round doubles the steps taken; counts grow along a chain, so it ends."""
    while True:
        links = staged(links, "spelling")
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Group the spelling variants among the words of all texts (column ``text``; null texts have no words).

    See ``count_words`` for what a word is and ``group_variants`` for the result.
    Other columns are ignored; repeated rows count as often as they occur.
    """
    return group_variants(count_words(docs, min_length, min_count), ratio)
