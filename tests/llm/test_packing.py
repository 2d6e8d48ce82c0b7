"""Packing of documents: every piece in its place, no sequence overfull, few sequences."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from wickline.llm.packing import pack, plan_packing


def places(plan) -> dict[int, list[tuple[int, int]]]:
    """Place and length of everything in each sequence, and a check that each piece has one place."""
    found, numbers = defaultdict(list), defaultdict(list)
    for length, since, until, first, each, place in plan.rules:
        numbers[length].extend(range(since, until))
        for k in range(until - since):
            found[first + k // each].append((place + k % each * length, length))
    assert all(sorted(n) == list(range(len(n))) for n in numbers.values())
    return found, {length: len(n) for length, n in numbers.items()}


@pytest.mark.parametrize("name", ["small", "narrow", "wide", "same", "halves", "none"])
def test_plans_are_gapless_and_close_to_the_bound(name):
    rng = np.random.default_rng(2)
    lengths = {"small": rng.integers(1, 40, 3000), "narrow": rng.normal(125, 8, 3000), "wide": rng.integers(1, 513, 3000),
               "same": np.full(1000, 200), "halves": np.r_[np.full(50, 257), np.full(50, 255)], "none": []}[name]
    counts = {int(n): int(k) for n, k in zip(*np.unique(np.array(lengths, dtype=int), return_counts=True))}
    plan = plan_packing(counts, 512)
    found, placed = places(plan)
    assert placed == counts and len(found) == plan.sequences
    for items in found.values():
        at = 0
        for place, length in sorted(items):
            assert place == at
            at += length
        assert at <= 512
    bound = {"same": 500, "halves": 50}.get(name, -(-sum(n * k for n, k in counts.items()) // 512))
    assert plan.sequences <= 1.03 * bound


def test_packed_pieces_hold_the_documents_tokens(spark, odd_docs, odd_texts, no_docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    twice = odd_docs.union(odd_docs.where("doc_id < 5")).repartition(5)
    rows = pack(twice, path, capacity=256).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(docs) == set(odd_texts)
    for k, text in odd_texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        first = len(ids) % 256 or 256
        bounds = [0, *range(first, len(ids) + 1, 256)]
        want = [(i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
        assert sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in docs[k]) == sorted(want * (1 + (k < 5)))
    for items in sequences.values():
        ends = np.cumsum([n for _, n in sorted(items)])
        assert [at for at, _ in sorted(items)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= 1.02 * -(-sum(r["length"] for r in rows) // 256) + 1
    assert pack(no_docs, path).count() == 0
