"""From raw documents to packed training sequences.

Four stages, each over all that the one before it has kept: toxic documents go, one document
of each group of near copies stays, secrets are blacked out, and the rest is packed into sequences of token ids.

Every stage but the last returns the columns of its input, whatever they are called, and an empty table for an
empty one. Rows with null or empty texts are documents without words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm import packing, secret_scan, simhash, toxicity
from reelscope.llm.queries import tokenizer_file
from reelscope.session import work_path
from reelscope.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity below 0.3, learned from the labelled ones among them.

    A document without words has the toxicity of no word and stays; repeated rows stay or go together.
    """
    labelled = toxicity.labelled_texts(docs, read_table(spark, tables_dir, "labels"), F.lit(True))
    scored = toxicity.score_toxicity(docs, toxicity.train_classifier(labelled, limit=0.3))
    return scored.where("score < 0.3").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints link at two or fewer bits.

    Rows are numbered in a written table, so that repeated and missing ids are told apart. Documents without
    words are copies of each other: one of them stays.
    """
    path = work_path(spark, "numbered")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")).write.parquet(path)
    numbered = spark.read.parquet(path)
    groups = simhash.near_duplicates(numbered.select(F.col("row").alias("doc_id"), "doc.text"), shingle_words=3, max_bits=2)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("row"))
    return numbered.join(copies, "row", "left_anti").select("doc.*")


def black_out_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret. Null and empty texts stay as they are, and so do repeated rows."""
    found = secret_scan.find_secrets(docs)
    texts = found.select("doc", secret_scan.redact(F.col("doc.text"), F.col("spans")).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return texts.select(*(changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in sequences of at most 4096. A document without words is its end alone."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [("toxicity", drop_toxic), ("near_copies", drop_near_copies), ("secrets", black_out_secrets), ("packing", pack)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; each result is written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
