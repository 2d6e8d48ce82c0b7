"""Documents as files of token ids: encoding, grammar-compressed shards, reading back."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain, repeat
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.common import spans, text_bytes, text_slices
from wickline.llm.repair import Grammar, compress, expand, expanded_lengths

#: One row of a token file; shards are sorted by ``first_doc`` (the first document's
#: id, or its number in a random order) and ``part``.  Binary columns hold little-endian unsigned 32-bit integers.
SHARD = ("first_doc long, part int, n_tokens long, doc_ids array<long>, doc_ends binary, symbols binary, "
         "first_symbol int, rules binary, lengths binary")
#: Bytes of encoded pieces that a Python worker remembers, about.
REMEMBERED = 200_000_000
_encoders: dict[str, "Encoder"] = {}


def _byte_letters() -> np.ndarray:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else from U+0100 on."""
    letters = np.arange(256, dtype="<u4")
    others = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    letters[others] = 0x100 + np.arange(len(others))
    return letters


_BYTE_LETTERS = _byte_letters()

#: One Latin word, perhaps with the space before it: nothing to split, only to merge.
_WORD = "^[ ]?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+$"

#: A space starts a new piece unless white space may follow it; the lead bytes
#: C2, E1, E2 and E3 begin all white space outside ASCII.
_STARTS_PIECE = np.zeros(256, dtype=bool)
_STARTS_PIECE[0x21:] = True
_STARTS_PIECE[[0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False
_LETTER, _MARK = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK[list(b"\n!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")] = True  # an apostrophe can belong to a word


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer file, each different piece of text once.

    Such a tokenizer never merges across the start of a space that a word
    follows, nor across either side of a line end that a word follows, nor
    across a letter and a punctuation mark, so texts are cut there and the
    pieces' ids strung together: the same ids as for the whole text, at a
    fraction of the work.  The tokenizer's added tokens stay whole; white space
    before one counts as the end of a text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        """Start with no pieces: ``known`` numbers them, and piece k has ``ids[starts[k]:starts[k + 1]]``."""
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)
        self.held = 0

    def _numbers(self, different: pa.Array) -> np.ndarray:
        """The numbers of some different pieces; new ones are encoded first."""
        pieces = different.to_numpy(zero_copy_only=False).tolist()
        if self.held > REMEMBERED:
            self._forget()
        found = np.fromiter(map(self.known.get, pieces, repeat(-1)), dtype=np.int64, count=len(pieces))
        new = np.flatnonzero(found < 0)
        unseen = different.take(pa.array(new))
        is_word = pc.and_not(pc.match_substring_regex(unseen, _WORD), pc.is_in(unseen, pa.array(self.added, unseen.type)))
        is_word = is_word.to_numpy(zero_copy_only=False)
        words, others = ([pieces[k] for k in new[kind].tolist()] for kind in (is_word, ~is_word))
        letters = _BYTE_LETTERS[np.frombuffer("\n".join(words).encode("utf-8"), dtype=np.uint8)].tobytes().decode("utf-32-le")
        letters = letters.split(chr(_BYTE_LETTERS[10]))
        for at in range(0, len(words), 10_000):
            coded = list(map(self.model.tokenize, letters[at:at + 10_000]))
            self._remember(words[at:at + 10_000], coded, map(attrgetter("id"), chain.from_iterable(coded)))
        for at in range(0, len(others), 10_000):
            coded = [e.ids for e in self.tokenizer.encode_batch_fast(others[at:at + 10_000], add_special_tokens=False)]
            self._remember(others[at:at + 10_000], coded, chain.from_iterable(coded))
        found[np.concatenate([new[is_word], new[~is_word]])] = np.arange(len(self.known) - len(new), len(self.known))
        return found

    def _remember(self, pieces: list[str], coded: list[list], ids: Iterator[int]) -> None:
        """Number new pieces; ``coded`` has as many entries for each as it has ids."""
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.ids = np.append(self.ids, np.fromiter(ids, dtype=np.uint32))
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(np.fromiter(map(len, coded), dtype=np.int64)))
        self.held += 200 * len(pieces) + 8 * sum(map(len, pieces))

    def _added_tokens(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
        """Start and end of every added token that stands within one text; the longest counts where several start."""
        whole = data.tobytes()
        here = sorted((t for t in (a.encode("utf-8") for a in self.added) if t in whole), key=len, reverse=True)
        if not here:
            return []
        find, bounds = re.compile(b"|".join(map(re.escape, here))), offsets.tolist()
        return [m.span() for a, b in zip(bounds, bounds[1:]) for m in find.finditer(whole, a, b)]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, ``end_id`` after each, and the position after each text's last id."""
        data, offsets = text_bytes(texts)
        cut = np.zeros(len(data) + 1, dtype=bool)
        if len(data):
            added = self._added_tokens(data, offsets)
            word = _STARTS_PIECE[data]
            word[[a for a, _ in added] + offsets[offsets < len(data)].tolist()] = False  # a text ends before these
            line = (data[:-1] == 10) & word[1:]
            cut[:-2] = ((data[:-1] == 32) & word[1:]) | line
            letter = _LETTER[data]
            letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # U+00C0 to U+00FF without two signs
            cut[1:-1] |= line | (letter[:-1] & _MARK[data[1:]])
            for a, b in added:
                cut[a:b] = False
                cut[[a, b]] = True
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        pieces = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
        coded = pieces.dictionary_encode()
        which = self._numbers(coded.dictionary)[coded.indices.to_numpy()]
        start = self.starts[which]
        n = self.starts[which + 1] - start
        upto = np.append(0, np.cumsum(n))
        tokens = spans(self.ids, start, n)
        ends = upto[np.searchsorted(bounds, offsets[1:])]
        return np.insert(tokens, ends, end_id).astype(np.uint32), ends + np.arange(1, len(ends) + 1)


def encoder(path: str) -> Encoder:
    """The tokenizer of a file, loaded once in a Python worker."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2, shuffled: bool = False) -> None:
    """Write the token ids of ``docs`` (``doc_id``, ``text``) to ``path``, in ascending doc_id order.

    With ``shuffled``, documents stand in a random order instead, in which the
    copies of a repeated document are far apart and every stretch has the
    sources' shares of the whole.

    Documents are dealt by ranges of that order and cut into shards of a few MB of
    text.  A shard is one row of a Parquet file (see SHARD): its documents'
    ids as Re-Pair symbols with the shard's own grammar.  Null and empty texts
    consist of the end id; documents with equal ids are all kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = 0
        for batch in batches:
            for at, texts in text_slices(batch.column(2)):
                ids, ends = encoder(tokenizer).encode(texts, end_id)
                symbols, doc_ends, grammar = compress(ids, ends)
                doc_ids = batch.column(1).slice(at, len(texts))
                row = {"first_doc": batch.column(0)[at].as_py(), "part": part, "n_tokens": len(ids), "doc_ids": doc_ids.to_pylist(),
                       "doc_ends": doc_ends.astype("<u4").tobytes(), "symbols": symbols.astype("<u4").tobytes(),
                       "first_symbol": grammar.first, "rules": grammar.rules.astype("<u4").tobytes(),
                       "lengths": grammar.lengths.astype("<u4").tobytes()}
                part += 1
                yield pa.RecordBatch.from_pylist([row], schema=schema)

    schema = pa.schema([("first_doc", pa.int64()), ("part", pa.int32()), ("n_tokens", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.binary()), ("symbols", pa.binary()),
                        ("first_symbol", pa.int32()), ("rules", pa.binary()), ("lengths", pa.binary())])
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))
    # The row's number differs between copies, and written tables keep it when a task is repeated.
    order = F.xxhash64(doc_id, F.monotonically_increasing_id()) if shuffled else doc_id
    (docs.select(order.alias("order"), doc_id.alias("doc_id"), "text")
     .repartitionByRange("order").sortWithinPartitions("order", F.xxhash64("text"))
     .mapInArrow(run, SHARD).write.parquet(path))


def shard_symbols(row: dict) -> tuple[np.ndarray, np.ndarray, Grammar]:
    """A shard's symbols, the symbol count up to each document's end, and its grammar."""
    numbers = lambda name: np.frombuffer(row[name], dtype="<u4")
    return (numbers("symbols"), numbers("doc_ends"),
            Grammar(row["first_symbol"], numbers("rules").reshape(-1, 2), numbers("lengths")))


def read_document(row: dict, k: int) -> np.ndarray:
    """The ids of the ``k``-th document of a shard; only its own symbols are expanded."""
    symbols, ends, grammar = shard_symbols(row)
    return expand(symbols[ends[k - 1] if k else 0:ends[k]], grammar)


def token_index(files: DataFrame) -> DataFrame:
    """Decode token files and say where each document's ids lie.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (with the end id) and ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit integers).  Only one number per shard is summed in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                symbols, doc_ends, grammar = shard_symbols(row)
                ids = expand(symbols, grammar)
                upto = np.append(0, np.cumsum(expanded_lengths(symbols, grammar)))
                ends = upto[doc_ends]
                starts = np.append(0, ends[:-1])
                data = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(data[4 * s:4 * e]) for s, e in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"], pa.int64()),
                     pa.array(ends - starts, pa.int64()), pa.array(crc, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("first_doc", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("first_doc", "part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return (files.join(starts, ["first_doc", "part"]).select(*files.columns, "start")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
            .withColumn("doc_id", F.when(F.col("doc_id") != -2**63, F.col("doc_id"))))
