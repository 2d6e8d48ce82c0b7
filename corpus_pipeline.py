"""Prepares a training corpus: from documents to a mixed, tokenised and indexed one.

STAGES lists the steps in order.  Each takes the session, the documents that the
step before kept, and the folder with the other tables; all but the last return
documents with the same columns.  Between steps documents are written to the
shared folder, so a lost executor repeats a part of one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.llm.common import read, staged
from wickline.llm.decontamination import contamination
from wickline.llm.mixing import mixture
from wickline.llm.queries import learned_toxicity, token_files
from wickline.llm.simhash import simhash_groups
from wickline.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that resemble those labelled toxic."""
    return without_toxic(docs, learned_toxicity(spark, tables_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    groups = simhash_groups(docs, words=4, radius=4)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    found = contamination(docs, read(spark, tables_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Flatten the sources' shares within the words there are; documents of small sources can repeat."""
    return mixture(docs).select(docs.columns)


def write_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token files in a random order, copies of a document far apart, and return their index."""
    return token_files(docs, shuffled=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark contamination", drop_contaminated),
    ("source mixture", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables_dir), "corpus")
    return STAGES[-1][1](spark, docs, tables_dir)
