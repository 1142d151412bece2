"""The whole pipeline and the corpus jobs on odd tables."""

from __future__ import annotations

import zlib

import pytest

import corpus_pipeline
from stockcast.llm import jobs


@pytest.fixture(scope="session")
def odd_tables(spark, odd_docs, tmp_path_factory) -> str:
    """Odd documents as a table, with labels for some of them."""
    folder = str(tmp_path_factory.mktemp("tables"))
    odd_docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(50)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_the_columns_of_the_documents(spark, odd_docs, odd_tables):
    docs = odd_docs
    for name, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, odd_tables)
        assert docs.columns[: len(odd_docs.columns)] == odd_docs.columns, name
        own = {(r.removed, r.slot) for r in odd_docs.collect()}
        assert {(r.removed, r.slot) for r in docs.collect()} <= own, name


def test_pipeline_runs_on_odd_documents(spark, odd_tables):
    rows = corpus_pipeline.run(spark, odd_tables).collect()
    ids = {r.doc_id for r in jobs.read_table(spark, odd_tables, "documents").collect()}
    assert rows and {r.doc_id for r in rows} <= ids and all(0 <= r.offset and r.offset + r.length <= 1024 for r in rows)


def test_quality_job_returns_every_document(spark, odd_tables):
    got = jobs.quality_scores(spark, odd_tables).collect()
    assert len(got) == jobs.read_table(spark, odd_tables, "documents").count()
    for r in got:
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
        assert r.held_out == (None if r.doc_id is None else zlib.crc32(str(r.doc_id).encode()) % 5 == 0)


def test_sharding_job_moves_records_only_into_the_new_shard(spark, odd_tables):
    rows = jobs.rendezvous_shards(spark, odd_tables).collect()
    docs = jobs.read_table(spark, odd_tables, "documents").collect()
    sizes = sorted(len((d.text or "").encode()) + 16 for d in docs)
    assert sorted(r["size"] for r in rows) == sizes and all(r.grown_shard in (r.shard, 40) for r in rows)
    for shard in {r.shard for r in rows}:
        slots = sorted(r["slot"] for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {r.text_crc32 for r in rows} == {zlib.crc32((d.text or "").encode()) for d in docs}


def test_token_store_job_round_trip(spark, odd_tables):
    found = set(jobs.token_store_round_trip(spark, odd_tables).collect())  # a repeated id is returned as often as it is asked for
    rows = sorted(found, key=lambda r: (r.start, r.n_tokens))
    assert sum(r.n_tokens for r in rows) == rows[-1].start + rows[-1].n_tokens and all(r.n_tokens > 0 for r in rows)
