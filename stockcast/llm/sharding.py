"""Sharding by rendezvous hashing.

Every record ranks all shards by a hash of its key and the shard, weighted by
the shard's capacity, and goes to the first.  A shard that is added takes over
just the records that now rank it first; no others move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.llm.frames import add_positions, replace_columns

# Rows of a shard that one task numbers.
BUCKET_ROWS = 50_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that ranks first for a key; shares follow the positive ``weights``.

    A shard's rank is an exponential waiting time at the rate of its weight, made
    from a uniform hash of key and shard.  A null key is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("at least one shard is needed, and weights must be positive")
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)])

    def waiting(shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard["shard"]), 11) + 0.5) * F.lit(2.0**-53)
        return F.struct((-F.log(uniform) / shard["weight"]).alias("time"), shard["shard"].alias("shard"))

    return F.array_min(F.transform(shards, waiting))["shard"]


def shard_records(records: DataFrame, key_col: str, weights: Sequence[float]) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard, gapless from 0.

    The shard depends on the key and the weights alone, so rows with equal keys
    share one.  Slots follow a hash of the key and then the columns' values;
    rows that are equal in all columns take any order among themselves.  All
    columns must be orderable.  Existing columns of these names are replaced.
    """
    key = F.col(key_col)
    shard = rendezvous_shard(key, weights)
    buckets = max(1, -(-records.count() // (BUCKET_ROWS * len(weights))))
    rows = records.select(
        F.struct(*records.columns).alias("_row"), shard.alias("_shard"),
        F.pmod(F.xxhash64(key, F.lit("bucket")), F.lit(buckets)).alias("_bucket"),
        F.xxhash64(key).alias("_order"), F.lit(1).alias("_one"))
    placed = add_positions(rows, "_shard", "_bucket", ["_order", "_row"], "_one", "_slot")
    return replace_columns(placed, "_row", shard=F.col("_shard"), slot=F.col("_slot"))


def document_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Deal documents to equal shards by id, with sizes, checksums and the shard after adding one more.

    ``size`` is the text's UTF-8 bytes plus 16 for the record's frame, and
    ``text_crc32`` the checksum of those bytes; a null text has no bytes.
    """
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select(
        "doc_id", (F.octet_length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.lit("key").alias("law"))
    placed = shard_records(rows, "doc_id", [1.0] * shards)
    return placed.withColumn("grown_shard", rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)))
