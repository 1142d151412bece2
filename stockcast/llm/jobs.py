"""Corpus jobs: each applies one operator to the whole ``documents`` or ``embeddings`` table.

Every job takes a session and the folder that holds the tables, one Parquet
file or folder each, and returns a DataFrame.  Tokenizer files lie in the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.llm import (
    alignment, embeddings, filter_audit, language, licenses, mixing, packing, quality, repeats, sharding, simhash, token_store,
)
from stockcast.llm.frames import new_folder
from stockcast.sources.tables import table_path

QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def best_fit_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"), capacity=1024, end_id=2)


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.simhash_groups(read_table(spark, tables_dir, "documents"), shingle_words=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the documents, with their places."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents"))


def token_store_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a new token store, and check what it returns for every document."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_folder(spark, "tokens")
    token_store.write_store(docs, folder, tokenizer("word_bpe_49k.json"), end_id=1)
    found = token_store.read_documents(docs.select("doc_id"), folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model fitted without the held-out fifth."""
    docs, held_out = read_table(spark, tables_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels), ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def rendezvous_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document among 40 shards, and its shard among 41."""
    return sharding.document_shards(read_table(spark, tables_dir, "documents"), shards=40)


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.95 or more."""
    return embeddings.embedding_links(read_table(spark, tables_dir, "embeddings"), threshold=0.95)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without passages that earlier ones have, and the spans taken out."""
    return repeats.remove_repeats(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half epochs takes."""
    _, report = mixing.mix_documents(read_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS, epochs=1.5, most=2.0)
    return report.drop("row")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers fit together in every document."""
    return alignment.align_tokenizers(read_table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes from every source, in all 120 orders."""
    return filter_audit.audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model fitted without the held-out third."""
    docs, held_out = read_table(spark, tables_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = language.identify_languages(docs, language.fit_languages(docs.where(~held_out)), ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "outlier")
