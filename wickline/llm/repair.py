"""Re-Pair grammar compression of token ids, with random access to documents.

Frequent pairs of neighbouring ids become new symbols, again and again.  The
grammar lists each new symbol's two parts; a sequence is read back by putting
the parts in place of the symbols until none is left.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wickline.llm.common import spans


@dataclass
class Grammar:
    """``rules[i]`` are the two parts of symbol ``first + i``; ``lengths[i]`` is how many ids it stands for."""

    first: int
    rules: np.ndarray
    lengths: np.ndarray


def _frequent_pairs(keys: np.ndarray, least: int, most: int) -> np.ndarray:
    """The up to ``most`` keys that occur at least ``least`` times, sorted."""
    if len(keys) < least:
        return keys[:0]
    keys = np.sort(keys)
    edge = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
    often = keys[least - 1:] == keys[:len(keys) - least + 1]
    starts = np.flatnonzero(edge[:-least] & often)
    counts = np.flatnonzero(edge[least:] & often) + least - starts
    return np.sort(keys[starts[np.argsort(-counts, kind="stable")[:most]]])


def _pair_numbers(parts: np.ndarray, symbols: np.ndarray, n_symbols: int) -> np.ndarray:
    """Which of the pairs ``parts`` each symbol forms with the next one; -1 for none.

    A table has a row for every left part and a column for every right part;
    its first row and column stand for all other symbols.
    """
    place = np.zeros((2, n_symbols), dtype=np.int64)
    sizes = []
    for side in (0, 1):
        different = np.unique(parts[:, side])
        place[side, different] = np.arange(1, len(different) + 1)
        sizes.append(len(different) + 1)
    table = np.full(sizes, -1, dtype=np.min_scalar_type(-len(parts)))  # a small table stays in the processor's cache
    table[place[0, parts[:, 0]], place[1, parts[:, 1]]] = np.arange(len(parts))
    place[0] *= sizes[1]
    return table.ravel()[place[0][symbols[:-1]] + place[1][symbols[1:]]]


def compress(ids: np.ndarray, ends: np.ndarray, rounds: int = 6, least: int = 8,
             pairs: int = 4096) -> tuple[np.ndarray, np.ndarray, Grammar]:
    """Compress ``ids`` (uint32), whose documents end after the positions in ``ends``.

    Each round replaces up to ``pairs`` of the most frequent pairs at once,
    from left to right without overlap and never across documents.  Returns
    the symbols, the number of symbols up to each document's end, and the
    grammar.
    """
    first = int(ids.max()) + 1 if len(ids) else 1
    used = np.zeros(first, dtype=bool)
    used[ids] = True
    names = np.flatnonzero(used)  # symbols are numbered without gaps here, so that a pair mostly fits 32 bits
    symbols = (np.cumsum(used) - 1)[ids]
    rules, lengths = [np.zeros((0, 2), np.int64)], np.ones(len(names), dtype=np.int64)
    for _ in range(rounds):
        kind, bits = (np.uint32, 16) if len(names) <= 1 << 16 else (np.uint64, 32)
        keys = symbols.astype(kind)
        keys = keys[:-1] << kind(bits) | keys[1:]
        across = ends[ends < len(symbols)] - 1
        chosen = _frequent_pairs(np.delete(keys, across), least, pairs).astype(np.int64)
        if not len(chosen):
            break
        parts = np.stack([chosen >> bits, chosen & (1 << bits) - 1], axis=1)
        pair = _pair_numbers(parts, symbols, len(names))
        pair[across] = -1
        at = np.flatnonzero(pair >= 0)
        run = np.append(True, np.diff(at) != 1)  # in a run of overlapping pairs every second one is taken
        at = at[(at - np.maximum.accumulate(np.where(run, at, 0))) & 1 == 0]
        symbols[at] = pair[at].astype(np.int64) + len(names)
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols, ends = symbols[keep], ends - np.searchsorted(at, ends)
        rules.append(names[parts])
        names = np.append(names, first + sum(map(len, rules[:-1])) + np.arange(len(parts)))
        lengths = np.append(lengths, lengths[parts].sum(axis=1))
    rules = np.concatenate(rules).astype(np.uint32)
    grammar = Grammar(first, rules, lengths[len(lengths) - len(rules):].astype(np.uint32))
    return names[symbols].astype(np.uint32), ends, grammar


def expand(symbols: np.ndarray, grammar: Grammar) -> np.ndarray:
    """The ids that a run of symbols stands for; each different symbol is expanded once."""
    number = np.zeros(grammar.first + len(grammar.rules), dtype=np.int64)
    number[symbols] = 1
    ids = np.flatnonzero(number).astype(np.uint32)
    number[ids] = np.arange(len(ids))
    sizes = expanded_lengths(ids, grammar)
    while len(at := np.flatnonzero(ids >= grammar.first)):
        parts = grammar.rules[ids[at] - grammar.first]
        n = np.ones(len(ids), dtype=np.int64)
        n[at] = 2
        ids = np.repeat(ids, n)
        at = at + np.arange(len(at))
        ids[at], ids[at + 1] = parts[:, 0], parts[:, 1]
    which = number[symbols]
    return spans(ids, (np.cumsum(sizes) - sizes)[which], sizes[which])


def expanded_lengths(symbols: np.ndarray, grammar: Grammar) -> np.ndarray:
    """How many ids each symbol stands for, without expanding it."""
    n = np.ones(len(symbols), dtype=np.int64)
    at = np.flatnonzero(symbols >= grammar.first)
    n[at] = grammar.lengths[symbols[at] - grammar.first]
    return n
