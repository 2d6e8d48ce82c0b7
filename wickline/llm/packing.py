"""Packing documents into training sequences of fixed length, with as few sequences as possible.

Lengths are whole numbers of tokens up to the capacity, so how many pieces there
are of each length says all that packing needs.  The plan is made from these
counts alone: a table of rules such as "the pieces of length 300 from the 5,000th
to the 8,999th go to the sequences from 72,000 on, two in each, from place 1,100".
Its size depends on the capacity, not on the corpus, and every piece finds its
place by its length and its number among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.common import staged, text_slices
from wickline.llm.tokens import encoder

#: Pieces longer than a share of the capacity count as large; the share that gives fewest sequences is taken.
LARGE = (1 / 8, 1 / 5, 1 / 3, 1 / 2)
#: Groups of equally many large pieces; all of a group count as long as its longest.
GROUPS = 48
PIECES = "doc_id {id}, piece int, start long, length int, ids_crc32 long, part int, nth long"
RULES = "length int, since long, until long, first_sequence long, each int, place int"


@dataclass
class Packing:
    """Sequences as runs of equally filled ones, and the rules that filled them."""

    capacity: int
    sequences: int = 0
    rules: list[tuple[int, int, int, int, int, int]] = field(default_factory=list)
    #: Runs of sequences by their free places: (first sequence, how many).
    free: dict[int, list[tuple[int, int]]] = field(default_factory=dict)

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def leave(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.free.setdefault(room, []).append((first, count))

    def best_fit(self, length: int, since: int, until: int) -> None:
        """Put pieces of one length where they leave least room; open sequences when none has any."""
        while since < until:
            rooms = [r for r in self.free if r >= length]
            room = min(rooms, default=self.capacity)
            each, left = room // length, until - since
            if rooms:
                first, count = self.free[room].pop()
                if not self.free[room]:
                    del self.free[room]
            else:
                count = -(-left // each)
                first = self.open(count)
            full = min(count, left // each)
            if full:
                self.rules.append((length, since, since + full * each, first, each, self.capacity - room))
                self.leave(room - each * length, first, full)
                since += full * each
            if full < count and since < until:  # the last sequence gets fewer
                self.rules.append((length, since, until, first + full, until - since, self.capacity - room))
                self.leave(room - (until - since) * length, first + full, 1)
                full, since = full + 1, until
            self.leave(room, first + full, count - full)


def _best_pattern(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """How often to take each size so that the worth that fits into one sequence is greatest."""
    before = np.arange(capacity + 1) - sizes[:, None]  # room left by taking each size, for every room
    best, took = [np.zeros(capacity + 1)], []
    for _ in range(capacity // sizes.min()):
        value = np.where(before >= 0, best[-1][before.clip(0)] + worth[:, None], 0.0)
        took.append(value.argmax(axis=0))
        best.append(value.max(axis=0))
    pattern, room = np.zeros(len(sizes), dtype=int), capacity
    many = int(np.argmax([b[capacity] for b in best]))
    for k in range(many, 0, -1):
        if best[k][room] <= 0 or sizes[took[k - 1][room]] > room:
            break
        pattern[took[k - 1][room]] += 1
        room -= sizes[took[k - 1][room]]
    return best[many][capacity], pattern


def configurations(wanted: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Fillings of one sequence and how often to use each, for a few different sizes.

    The linear programme that covers ``wanted`` pieces of each size with fewest
    sequences, solved by the simplex method; new fillings enter while the
    prices say that one would pay.  Counts are rounded down, so a few pieces
    (fewer than one sequence for each size) are left over.
    """
    sizes, need = np.array(list(wanted)), np.array(list(wanted.values()), dtype=float)
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(50 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, pattern = _best_pattern(sizes, np.maximum(prices, 0), capacity)
        if value <= 1 + 1e-9:
            break
        amounts, change = np.linalg.solve(basis, need), np.linalg.solve(basis, pattern.astype(float))
        ratios = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratios.argmin())] = pattern
    amounts = np.floor(np.linalg.solve(basis, need) + 1e-6).clip(0).astype(np.int64)
    return [({int(size): int(each) for size, each in zip(sizes, basis[:, k]) if each}, int(amounts[k]))
            for k in range(len(sizes)) if amounts[k]]


def plan_packing(counts: dict[int, int], capacity: int) -> Packing:
    """The plan with fewest sequences over all shares in LARGE."""
    return min((grouped_packing(counts, capacity, share) for share in LARGE), key=lambda plan: plan.sequences)


def grouped_packing(counts: dict[int, int], capacity: int, share: float) -> Packing:
    """Place ``counts[length]`` pieces of each length into sequences of ``capacity`` tokens.

    Large lengths are sorted into groups of equally many pieces and rounded up
    to the longest of their group.  Configurations of the few sizes that
    remain are chosen by linear programming, then filled with the actual
    pieces.  What is left over, and all small pieces, go where they fit best, from the
    longest down, also into the room that rounding left.
    """
    plan, taken = Packing(capacity), dict.fromkeys(counts, 0)

    def take(queue: list[list[int]], count: int) -> Iterator[tuple[int, int, int]]:
        """The next pieces of a group, as runs (length, first number, how many)."""
        while count and queue:
            length, left = queue[0]
            n = min(count, left)
            yield length, taken[length], n
            taken[length] += n
            queue[0][1] -= n
            count -= n
            if not queue[0][1]:
                queue.pop(0)

    if counts.get(capacity):  # nothing fits beside these
        plan.rules.append((capacity, 0, counts[capacity], plan.open(counts[capacity]), 1, 0))
        taken[capacity] = counts[capacity]
    large = sorted((n for n in counts if capacity * share < n < capacity), reverse=True)
    total = sum(counts[n] for n in large)
    groups: list[list[list[int]]] = []
    room = 0
    for length in large:
        left = counts[length]
        while left:
            if not room:
                groups.append([])
                room = -(-total // GROUPS)
            n = min(left, room)
            groups[-1].append([length, n])
            left, room = left - n, room - n
    queues: dict[int, list[list[int]]] = {}
    for group in groups:  # groups with the same longest length are one size
        queues.setdefault(group[0][0], []).extend(group)
    if queues:
        wanted = {size: sum(n for _, n in queue) for size, queue in queues.items()}
        for pattern, times in configurations(wanted, capacity):
            runs = [(plan.open(times), times, 0)]  # sequences filled alike so far
            for size in [s for s, k in pattern.items() for _ in range(k)]:
                filled = []
                for first, count, used in runs:
                    for length, since, n in take(queues[size], count):
                        plan.rules.append((length, since, since + n, first, 1, used))
                        filled.append((first, n, used + length))
                        first, count = first + n, count - n
                    if count:
                        filled.append((first, count, used))
                runs = filled
            for first, count, used in runs:
                plan.leave(capacity - used, first, count)
    for length in sorted(counts, reverse=True):
        plan.best_fit(length, taken[length], counts[length])
    return plan


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Tokenise documents and cut the ones longer than ``capacity``, the short piece first.

    Returns a row for every piece, with ``part`` (the task) and ``nth`` (its number among that
    task's pieces of the same length).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                ids, ends = encoder(tokenizer).encode(texts, end_id)
                begins = np.append(0, ends[:-1])
                sizes = ends - begins
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                short = (sizes - (pieces - 1) * capacity)[doc]
                start = np.where(piece == 0, 0, short + (piece - 1) * capacity)
                length = np.where(piece == 0, short, capacity)
                data = memoryview(ids.astype("<u4").tobytes())
                first = begins[doc] + start
                crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(first.tolist(), (first + length).tolist())]
                order = np.argsort(length, kind="stable")
                ranked = length[order]
                nth = np.empty(len(length), dtype=np.int64)
                nth[order] = np.arange(len(length)) - np.searchsorted(ranked, ranked) + seen[ranked]
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(texts)).take(pa.array(doc)), pa.array(piece.astype(np.int32)),
                    pa.array(start), pa.array(length.astype(np.int32)), pa.array(crc, pa.int64()),
                    pa.array(np.full(len(doc), part, dtype=np.int32)), pa.array(nth)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES.format(id=docs.schema["doc_id"].dataType.simpleString()))


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack the token ids of ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity``.

    A document consists of its text's ids and ``end_id``; a null text counts as
    empty.  Documents that fit are never cut; longer ones become pieces of
    ``capacity`` tokens, the first one shorter.  Documents with equal or null
    ids are all packed; other columns are ignored.

    Returns a row for every piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset`` (its
    place in the sequence, without gaps from 0).
    """
    spark = docs.sparkSession
    pieces = staged(token_pieces(docs, tokenizer, capacity, end_id), "packing")
    parts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = staged(parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "packing")
    # A row for each length, so ``capacity`` rows at most.
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    rules = spark.createDataFrame(plan_packing(counts, capacity).rules, RULES)
    number = F.col("before") + F.col("nth")
    found = (pieces.join(parts.drop("n"), ["length", "part"])
             .withColumn("number", number)
             .join(F.broadcast(rules), ["length"])  # bounded by the capacity, see plan_packing
             .where("number >= since and number < until"))
    nth = F.col("number") - F.col("since")
    return found.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                        (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                        (F.col("place") + nth % F.col("each") * F.col("length")).alias("offset"))
