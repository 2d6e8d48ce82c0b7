"""Mixing sources to target weights by temperature, as permutations of blocks within a budget."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Words in a block, about; a source has as many blocks as its words fill.
BLOCK_WORDS = 1 << 20


def temperature_weights(words: np.ndarray, budget: float, entropy: float = 0.95, repeats: float = 4.0) -> np.ndarray:
    """Weights proportional to ``share ** a``, flattened until they meet a target.

    ``a`` falls from 1 (the corpus as it is) until the weights' entropy reaches
    ``entropy`` times the highest possible, but never so far that some source
    would be repeated more than ``repeats`` times within ``budget`` words.
    Both quantities are monotone in ``a``, so bisection finds it.
    """
    share = words / words.sum()

    def weights(a: float) -> np.ndarray:
        w = np.exp(a * (np.log(share) - np.log(share).max()))
        return w / w.sum()

    def meets(a: float) -> bool:
        """Flat enough, or as flat as the repetition limit allows."""
        w = weights(a)
        flat = -(w * np.log(w)).sum() >= entropy * np.log(len(w))
        return bool(flat or (w * budget > repeats * words).any())

    if len(words) == 1 or meets(1.0):
        return share
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if meets(middle) else (low, middle)
    return weights(high)


def mixture(docs: DataFrame, budget_share: float = 1.0, entropy: float = 0.95, repeats: float = 4.0,
            block_words: int = BLOCK_WORDS, seed: int = 42, ordered: bool = False) -> DataFrame:
    """Draw documents so that sources have temperature weights of a word budget.

    The budget is ``budget_share`` times the words of ``docs``.  A source gets
    weight * budget words: whole passes over all its documents, then a part of
    one more.  Its documents are dealt into blocks by hash; each pass takes the
    blocks in an order of its own and stops at the document that fills the
    source's share.  Every pass is so a fresh permutation, and no source's rows
    are ever sorted or summed in one task, only its blocks.

    Returns all columns of ``docs`` plus ``epoch`` (the pass, from 0) for every
    drawn copy.  With ``ordered``, it also has ``turn`` (the block's place in that pass, from 0)
    and ``place`` (a number): sorted by all three, a source's copies stand as
    drawn.  A null source is a source of its own.  Texts without words use
    no budget and appear once in every full pass.  Columns of ``docs`` with
    the names of added ones are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("epoch", *(["turn", "place"] if ordered else []))
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(doc.alias("doc"), F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("src"),
                       F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"[ \t-\r]+"), lambda w: w != ""))
                       .cast("long").alias("words"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("spot"))
    sizes = rows.drop("doc").groupBy("src").agg(F.sum("words").alias("words"))
    sizes = [(r["src"], r["words"]) for r in sizes.where("words > 0").orderBy("src").collect()]  # a row for each source
    total = sum(n for _, n in sizes)
    shares = temperature_weights(np.array([n for _, n in sizes], float), total * budget_share, entropy, repeats) if sizes else []
    plan = spark.createDataFrame([(s, round(float(w) * total * budget_share / n, 9), -(-n // block_words))
                                  for (s, n), w in zip(sizes, shares)], "src string, passes double, blocks long")

    few = len(sizes) <= 100_000  # a row of some 50 bytes each; with more sources, documents are shuffled by source
    rows = rows.join(F.broadcast(plan) if few else plan, "src", "left").withColumns({
        "block": F.pmod("spot", F.coalesce("blocks", F.lit(1))), "passes": F.coalesce("passes", F.lit(1.0))})
    blocks = rows.groupBy("src", "block", "passes").agg(F.sum("words").alias("words"))
    turn = lambda epoch: F.xxhash64(F.lit(seed), epoch, "src", "block")
    in_pass = Window.partitionBy("src", "epoch").orderBy(turn(F.col("epoch")), "block")
    turns = (blocks.select("src", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor("passes"))).alias("epoch"))
             .select("src", "block", "epoch", (F.row_number().over(in_pass) - 1).alias("turn"))
             .groupBy("src", "block").agg(F.sort_array(F.collect_list(F.struct("epoch", "turn"))).alias("turns")))
    ahead = Window.partitionBy("src").orderBy(turn(F.floor("passes")), "block")
    blocks = blocks.select(
        "src", "block", F.sum("words").over(ahead).alias("upto"), F.col("words").alias("in_block"),
        (F.sum("words").over(Window.partitionBy("src")) * (F.col("passes") - F.floor("passes"))).alias("wanted"))
    whole, none = F.col("upto") <= F.col("wanted"), F.col("upto") - F.col("in_block") >= F.col("wanted")
    blocks = blocks.select("src", "block", F.when(whole, F.lit(float("inf"))).when(none, F.lit(-1.0)).otherwise(
        F.col("wanted") - F.col("upto") + F.col("in_block")).alias("room"))

    cut = blocks.where("room >= 0 and room < double('inf')")  # at most one block of each source is cut
    order = Window.partitionBy("src", "block").orderBy("spot", "words")
    last = (rows.select("src", "block", "spot", "words").join(cut, ["src", "block"])
            .withColumn("upto", F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .where("upto <= room and words > 0").groupBy("src", "block").agg(F.max("spot").alias("last_spot")))
    plan = blocks.join(last, ["src", "block"], "left").join(turns, ["src", "block"]).select(
        "src", "block", "turns", F.when(F.col("room") == float("inf"), F.lit(2**63 - 1)).when(F.col("room") < 0, F.lit(None))
        .otherwise(F.col("last_spot")).alias("last_spot"))
    extra = F.when((F.col("spot") <= F.col("last_spot")) & (F.col("words") > 0), 1).otherwise(0)
    copies = (F.floor("passes") + extra).cast("int")
    order = [F.element_at("turns", F.col("epoch") + 1)["turn"].alias("turn"), "place"] if ordered else []
    return (rows.join(plan, ["src", "block"]).where(copies > 0)
            .select("doc", "turns", F.col("spot").alias("place"), F.explode(F.sequence(F.lit(0), copies - 1)).alias("epoch"))
            .select("doc.*", "epoch", *order))
