"""Clean a document table for training, stage by stage.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the folder of the corpus tables, and
returns what it keeps with the columns of ``docs``; the last returns token ids.  ``run`` writes each stage's
result as Parquet to the session's shared checkpoint folder and gives it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobgov.llm import decontamination, pieces, secret_scan, simhash, toxicity
from jobgov.llm.common import broadcast_if_small, stored, table
from jobgov.llm.queries import vocabulary


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents whose toxicity reaches their language's threshold.

    Learns from the labels of the documents at hand.  Every document is judged by itself, whatever its id.
    """
    labelled = docs.select("doc_id", "text", "lang").join(
        broadcast_if_small(table(spark, sf_dir, "labels").select("doc_id", "toxic"), toxicity.LABEL_BYTES), "doc_id")
    model = toxicity.fit(labelled)
    return toxicity.score_rows(docs, model).where(~toxicity.is_toxic(model)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group: the one with the least id, or any if none has one.

    The documents are stored with a number each, which tells them apart also without an id.
    """
    numbered = stored(docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("number")))
    groups = simhash.near_duplicate_groups(numbered.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text")))
    least = F.min(F.struct(F.col("id").isNull().alias("without"), "id", "number"))
    kept = (groups.select(F.col("doc_id").alias("number"), "component_id")
            .join(numbered.select("number", F.col("row.doc_id").alias("id")), "number")
            .groupBy("component_id").agg(least.alias("least")).select("least.number"))
    return numbered.join(kept, "number", "left_semi").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that hold a passage of the benchmark.  Documents are told apart by their texts' digests."""
    digest = F.sha2("text", 256)
    found = (decontamination.contamination(docs.select(digest.alias("doc_id"), "text"), table(spark, sf_dir, "benchmark"))
             .where("contaminated").select(F.col("doc_id").alias("digest")).distinct())
    return (docs.select(F.struct(*docs.columns).alias("row"), digest.alias("digest"))
            .join(found, "digest", "left_anti").select("row.*"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, its secrets replaced by a mark; ``n_chars`` follows the new text."""
    clean = secret_scan.redacted(docs)
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        clean = clean.withColumn("n_chars", F.coalesce(length, F.col("n_chars")))
    return clean.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document: doc_id, token_ids, n_tokens, text_sha256."""
    return pieces.encoded_and_checked(docs, vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", remove_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
