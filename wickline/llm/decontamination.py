"""Benchmark passages inside documents, found by winnowed fingerprints and exact extension.

Everything here is a column expression or a join; no Python runs on the rows.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters between words once A-Z are lower-cased: all of ASCII but digits and a-z.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words in a window: a shared run of this many words always shares a fingerprint.
WINDOW = 13
#: Words in a fingerprinted gram; the smallest of each WINDOW - GRAM + 1 neighbours is kept.
GRAM = 6


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: str) -> Column:
    """The words of a text column: A-Z lower-cased, other letters kept; none for null."""
    raw = F.coalesce(F.col(text), F.lit(""))
    ascii_only = F.length(raw) == F.octet_length(raw)
    lowered = F.when(ascii_only, F.lower(raw)).otherwise(
        F.translate(raw, string.ascii_uppercase, string.ascii_lowercase))
    return F.filter(F.split(lowered, SEPARATORS), lambda w: w != "")


def _runs(of: Column, length: int, make: Callable[[Column], Column]) -> Column:
    """``make`` applied to every run of ``length`` consecutive elements."""
    return F.when(F.size(of) >= length, F.transform(
        F.sequence(F.lit(1), F.size(of) - (length - 1)), lambda i: make(F.slice(of, i, length))))


def _with_later(of: Column, step: int, other: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each element of ``of`` joined with the element of ``other`` that stands ``step`` places later."""
    return F.zip_with(of, F.slice(other, step + 1, F.size(other)), lambda a, b: join(a, b))


def _grams(ws: Column) -> Column:
    """A hash for every run of GRAM = 6 words, built from hashes of 2 and 4 words.

    The last places hold hashes of shorter runs.
    """
    return let(F.transform(ws, lambda w: F.xxhash64(w)), lambda one: let(
        _with_later(one, 1, one, F.xxhash64), lambda two: _with_later(
            _with_later(two, 2, two, F.xxhash64), 4, two, F.xxhash64)))


def fingerprint(ws: Column) -> Column:
    """The smallest gram hash of every window, each once; null for texts shorter than a window.

    A window holds WINDOW - GRAM + 1 = 8 grams; their minimum is taken over 2, 4 and 8.
    """
    least = lambda of, step: let(of, lambda xs: _with_later(xs, step, xs, F.least))
    return F.when(F.size(ws) >= WINDOW, F.array_distinct(F.slice(
        least(least(least(_grams(ws), 1), 2), 4), 1, F.size(ws) - (WINDOW - 1))))


def contamination(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Measure how much of each document consists of benchmark passages.

    A window is WINDOW consecutive words of an item; an item with fewer words,
    but not none, is one window.  Document words inside any occurrence of a
    window are hit.  Returns one row per document: ``doc_id``, ``n_words``,
    ``n_hit``, ``n_items`` (items with occurring windows), ``items_sha256``
    (SHA-256 of their ids, sorted as text and joined by commas) and
    ``contaminated`` (some word is hit, and at least ``min_share`` of them).

    Null and empty texts have no words and are clean.  Items without an id
    count as hits but not as items.  Repeated documents keep a row each.

    Documents and items meet on fingerprints first.  Only around matching
    fingerprints are windows spelled out and joined with the items' windows as
    text, so hash collisions cannot count.  Items shorter than a window have no
    guaranteed fingerprint; documents give all their runs of such lengths.
    """
    docs = docs.select(F.col("doc_id"), F.xxhash64("text").alias("text_key"), F.col("text"))
    key = ["doc_id", "text_key"]
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words("text").alias("ws"))
    text_of = lambda run: F.array_join(run, " ")
    windows = items.select("item_id", F.explode(F.when(
        F.size("ws") >= WINDOW, _runs(F.col("ws"), WINDOW, text_of)).when(
        F.size("ws") > 0, F.array(text_of(F.col("ws"))))).alias("window")).distinct()

    wanted = items.select(F.explode(fingerprint(F.col("ws"))).alias("h")).distinct()
    shared = (docs.select(*key, F.explode(let(words("text"), fingerprint)).alias("h")).join(wanted, "h")
              .groupBy(*key).agg(F.collect_set("h").alias("hs")))
    reach = WINDOW - GRAM
    starts = lambda gs, hs, n: F.array_distinct(F.flatten(F.transform(
        F.filter(F.sequence(F.lit(1), F.size(gs)), lambda i: F.array_contains(hs, F.element_at(gs, i))),
        lambda i: F.sequence(F.greatest(i - reach, F.lit(1)), F.greatest(F.least(i, n - (WINDOW - 1)), F.lit(1))))))
    spelled = let(words("text"), lambda ws: F.transform(
        let(_grams(ws), lambda gs: starts(gs, F.col("hs"), F.size(ws))),
        lambda s: F.struct(s.alias("at"), F.lit(WINDOW).alias("len"), text_of(F.slice(ws, s, WINDOW)).alias("window"))))
    runs = docs.join(shared, key).select(*key, F.explode(spelled).alias("r"))

    short = [r[0] for r in items.where(F.size("ws").between(1, WINDOW - 1)).select(F.size("ws")).distinct().collect()]
    for n in sorted(short):
        every = let(words("text"), lambda ws: F.when(F.size(ws) >= n, F.transform(
            F.sequence(F.lit(1), F.size(ws) - (n - 1)), lambda s: F.struct(
                s.alias("at"), F.lit(n).alias("len"), text_of(F.slice(ws, s, n)).alias("window")))))
        runs = runs.union(docs.select(*key, F.explode(every).alias("r")))

    found = (runs.select(*key, "r.*").join(windows, "window").groupBy(*key)
             .agg(F.collect_set(F.struct("at", "len")).alias("spans"), F.collect_set("item_id").alias("ids")))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("n"), F.lit(1).alias("to")),
        lambda a, s: F.struct((a["n"] + F.greatest(s["at"] + s["len"] - F.greatest(a["to"], s["at"]), F.lit(0))).alias("n"),
                              F.greatest(a["to"], s["at"] + s["len"]).alias("to")))["n"]
    found = found.select(*key, covered.cast("long").alias("n_hit"), F.size("ids").cast("long").alias("n_items"),
                         F.array_join(F.array_sort("ids"), ",").alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (docs.select(*key, F.size(words("text")).cast("long").alias("n_words"))
            .join(found, key, "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"),
                    F.coalesce("n_items", F.lit(0).cast("long")).alias("n_items"),
                    F.sha2(F.coalesce("items", F.lit("")), 256).alias("items_sha256"),
                    ((n_hit > 0) & (n_hit >= F.col("n_words") * min_share)).alias("contaminated")))
