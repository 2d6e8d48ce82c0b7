"""The corpus operators applied to landed tables.

Each function takes the session and the folder with the tables
(``<table>.parquet``) and returns one row per document, vector, page or
conversation of the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.common import held_out, new_folder, read
from wickline.llm.decontamination import contamination
from wickline.llm.embeddings import near_duplicates
from wickline.llm.language import identify_languages, learn_languages
from wickline.llm.mixing import mixture
from wickline.llm.packing import pack
from wickline.llm.simhash import simhash_groups
from wickline.llm.substrings import remove_repeats
from wickline.llm.tokens import SHARD, token_index, write_tokens
from wickline.llm.toxicity import learn, toxicity_scores
from wickline.llm.webpages import extract_text
from wickline.llm.whitening import whiten


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents: 4-word shingles, fingerprints at most 4 bits apart."""
    return simhash_groups(read(spark, tables_dir, "documents"), words=4, radius=4)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how much of each document are passages of the benchmark."""
    return contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def learned_toxicity(spark: SparkSession, tables_dir: str):
    """Examples from the labelled documents outside the held-out third."""
    labels = read(spark, tables_dir, "labels").where(~held_out("doc_id")).select("doc_id", "toxic")
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return learn(docs.join(labels, "doc_id"), docs=docs)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity from its nearest labelled examples."""
    scores = toxicity_scores(read(spark, tables_dir, "documents"), learned_toxicity(spark, tables_dir))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the documents of a training mixture: every copy with its pass and its place in it."""
    return mixture(read(spark, tables_dir, "documents"), ordered=True).select("doc_id", "source", "epoch", "n_chars", "turn", "place")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_files(docs: DataFrame, shuffled: bool = False) -> DataFrame:
    """Write documents as token files to the shared folder and index what was written.

    They stand in ascending doc_id order, or in a random one if ``shuffled``.

    The tokenizer file lies in the folder named by the environment variable
    TOKENIZER_DIR.
    """
    path = new_folder(docs.sparkSession, "tokens")
    write_tokens(docs, tokenizer_file(), path, shuffled=shuffled)
    return token_index(docs.sparkSession.read.schema(SHARD).parquet(path))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into token files and say where each one's ids lie."""
    return token_files(read(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model learned outside the held-out third."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs, learn_languages(docs.where(~held_out("doc_id"))))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that stand in an earlier document too."""
    found = remove_repeats(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_text(read(spark, tables_dir, "pages").select("page_id", "url", "html"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link embeddings of equal label with a cosine of 0.93 or more and name their groups."""
    return near_duplicates(read(spark, tables_dir, "embeddings"), threshold=0.93)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten all embeddings onto eight components.

    ``deviation`` is null where it doesn't fit a long, beyond some hundred thousand vectors.
    """
    found = whiten(read(spark, tables_dir, "embeddings"), components=8)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most 2048."""
    return pack(read(spark, tables_dir, "documents"), tokenizer_file(), capacity=2048)
