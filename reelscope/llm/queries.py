"""Each operator applied to its whole table of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm import language_model, packing, piece_codec, quality, secret_scan, sharding, simhash, top_matches, toxicity, vector_links
from reelscope.session import work_path
from reelscope.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, which the environment variable TOKENIZER_DIR names if it isn't given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 4096 tokens."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its links at a cosine of 0.93 and the group these make."""
    return vector_links.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), min_cosine=0.93)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, shuffled and written as 16 shards of equal length."""
    docs = read_table(spark, tables_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    shuffled = sharding.shuffle_into_shards(docs, size, shards=16)
    written = sharding.write_shards(shuffled, work_path(spark, "shards"))
    text = F.coalesce("row.text", F.lit(""))
    return written.select("row.doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"),
                          F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _digest(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials and keys in all documents, by kind and position."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))
    return found.select("doc.doc_id", *(_count(r.kind) for r in secret_scan.RULES), F.sha2(_digest(F.col("spans")), 256).alias("base_sha256"), _digest(F.col("spans")).alias("spans"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for each one whose id is divisible by 100."""
    return top_matches.top_matches(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def _remainder(n: int) -> Column:
    """A fixed split of documents by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability under a language model learned from four fifths of them."""
    return language_model.score_texts(read_table(spark, tables_dir, "documents"), held_out=_remainder(5) == 1)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(_remainder(4) == 2, F.lit(True))
    labelled = toxicity.labelled_texts(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), toxicity.train_classifier(labelled, limit=0.3))
    return scored.select("doc.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, learned from the good ones among four fifths of them."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = F.coalesce(_remainder(5) == 0, F.lit(True))
    model = quality.train_classifier(docs.where(~held_out), labels.where(~held_out & (F.col("quality") == 1)))
    return docs.select("doc_id", held_out.alias("held_out"), quality.quality("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's piece ids, and a checksum of the text that these decode to."""
    docs, model = read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model")
    encoded = piece_codec.encode_texts(docs, model)
    return piece_codec.decode_texts(encoded, model).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_ids"), F.crc32("text").alias("decoded_crc32"))
