"""Spelling variants against a search that tries every edit of every word."""

from __future__ import annotations

import random
import re
from collections import Counter

from wickline.llm.spelling import LETTERS, group_variants, spelling_variants

TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def slow_groups(counts: dict[str, int]) -> set[tuple]:
    letters = [chr(x) for x in LETTERS]
    near = {}
    for w in counts:
        cuts = [(w[:i], w[i:]) for i in range(len(w) + 1)]
        tried = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}
        near[w] = sorted((x for x in tried if x != w and x in counts), key=lambda x: (-counts[x], x))
    form = {w: near[w][0] if near[w] and counts[near[w][0]] >= 2 * counts[w] else None for w in counts}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


def test_variants_in_odd_texts(spark, no_docs):
    rng = random.Random(9)
    words = ["Straße", "straàe", "Étagère", "ÉTAGÈRE", "résumé", "resumé", "resume", "abcde", "abcd", "aabcde", "abbcde", "x" * 3000, "x" * 2999]
    texts = [" ".join(rng.choice(words[:k]) for _ in range(60)) + ("-" if k % 2 else "\n") for k in range(1, len(words) + 1)]
    texts += [None, "", " 12 ", texts[3], texts[3]]
    docs = spark.createDataFrame([(None, t, 1, "x") for t in texts], "doc_id long, text string, n int, word string")
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(TO_LOWER)))
    want = slow_groups({w: n for w, n in counts.items() if len(w) >= 5 and n >= 3 and len(w) < 100})
    got = {tuple(r) for r in spelling_variants(docs).collect()}
    assert {r for r in got if len(r[0]) < 100} == want
    assert len({r[2] for r in got if len(r[0]) > 100}) in (1, 2)
    assert spelling_variants(no_docs).count() == 0


def test_full_filters_and_long_chains_change_nothing(spark):
    rng = random.Random(1)
    counts = {"".join(rng.choice("abc") for _ in range(rng.randint(3, 6))): rng.randint(1, 40) for _ in range(400)}
    counts |= {"q" * k: 3 ** (k - 4) for k in range(5, 25)}  # a chain: each is near the next
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    want = slow_groups(counts)
    for most_blocks in (1 << 20, 12):
        assert {tuple(r) for r in group_variants(vocabulary, most_blocks=most_blocks).collect()} == want
