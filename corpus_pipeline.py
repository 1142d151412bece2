"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, as a table that was
written and read back, and all but the last return documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.llm import jobs, mixing, packing, quality, repeats, simhash
from stockcast.llm.frames import replace_columns, stage

# Column that numbers the copies of a document in the mix.
COPY = "mix_copy"


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, jobs.read_table(spark, tables_dir, "labels"))
    # the row stays in one piece, so that a column of its own named "score" survives
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    scored = quality.score_quality(rows, model, ["row"])
    return scored.where(F.col("score") >= jobs.QUALITY_THRESHOLD).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    # the row stays in one piece, so that a column of its own named "removed" survives
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    return replace_columns(repeats.remove_repeats(rows), "row", text=F.col("text")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources stand in the target weights."""
    return mixing.repeat_by_mix(docs, jobs.SOURCE_WEIGHTS, copy_col=COPY)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences.

    The rows hold the tokens themselves, as earlier stages have changed the texts.
    """
    return packing.pack_documents(docs, jobs.tokenizer("byte_bpe_50k.json"), capacity=1024, end_id=2, with_ids=True, copy_col=COPY)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table under a folder."""
    docs = jobs.read_table(spark, tables_dir, "documents")
    for name, stage_function in STAGES[:-1]:
        docs = stage(stage_function(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
