"""The corpus operators applied to the tables of a folder.

Every function takes (spark, base_dir) and returns one row per input row or pair.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobgov.llm import (chat, decontamination, filter_audit, hard_negatives, html_extract, language_id, minhash,
                        neighbours, pieces, secret_scan, simhash, toxicity, url_filter)
from jobgov.llm.common import part_of, table
from jobgov.llm.url_filter import Rule

URL_RULES = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
             Rule("block", "net", "/es/"), Rule("block", "net", "/fr/")]


def vocabulary(folder: str | None = None) -> bytes:
    """The content of the SentencePiece model in a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how many of their words."""
    return decontamination.contamination(table(spark, base_dir, "documents"),
                                         table(spark, base_dir, "benchmark"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(table(spark, base_dir, "documents"))


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds secrets, openly or encoded."""
    return secret_scan.secret_spans(table(spark, base_dir, "documents"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    return language_id.languages(table(spark, base_dir, "documents"), part_of(F.col("doc_id"), 4) == 2)


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labels of four fifths of them."""
    return toxicity.toxicity(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"),
                             part_of(F.col("doc_id"), 5) == 0)


def chats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every formatted conversation holds when it is read back."""
    return chat.digests(chat.format_chats(chat.message_records(table(spark, base_dir, "conversations"))))


def token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, with a digest of what they decode to."""
    return pieces.encoded_and_checked(table(spark, base_dir, "documents"), vocabulary())


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages the url rules allow or block, equivalent addresses included."""
    return url_filter.judge(table(spark, base_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest(table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0, factor=1.5)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, base_dir, "pages")
    return html_extract.extract(pages, html_extract.fit(pages))


def mined_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five hard negatives for each of the five positives of every hundredth vector.

    Every seventh vector takes the next of ten labels, so that near vectors of another label exist.
    """
    vectors = table(spark, base_dir, "embeddings").withColumn("label", F.when(
        F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five quality filters remove from each language, in every order."""
    return filter_audit.audit(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return minhash.near_duplicate_groups(table(spark, base_dir, "documents"), size=2)
