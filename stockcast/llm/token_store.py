"""Tokenised documents in flat binary files, with constant-time access by key.

A store is a folder:

- ``shards/NAME.ids``: the token ids of many documents end to end, as
  little-endian unsigned 16- or 32-bit integers, in ascending order of keys;
- ``index/NAME.npz``: minimal perfect hash tables.  A key's hash names its table
  and its slot there; the slot holds a fingerprint, which tells unknown keys,
  and where the key's ids lie: shard, first id and number of ids;
- ``shards.parquet`` and ``tables.parquet``: the files that belong to the store,
  with the number of ids before each shard.

Files get names of their own for each attempt of a task, and the two lists name
only those of attempts that succeeded, so lost executors leave no wrong data.
"""

from __future__ import annotations

import functools
import io
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockcast.llm.tokens import ID_BYTES, encoder

TABLE_KEYS = 200_000  # keys per hash table
READ_BYTES = 8 << 20


def _files(folder: str):
    """The file system that holds a folder, and the folder's path there."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))


class PerfectHash:
    """Slots from 0 for distinct 64-bit hashes, without storing the hashes.

    Level by level, each hash picks a bit; those that have theirs alone keep it
    and the others go on.  A slot is the number of kept bits before one's own.
    """

    SPARSE = 1.5  # bits per hash at each level

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        ranks = np.cumsum(np.concatenate(levels) if levels else np.zeros(0, bool)) - 1
        self._ranks = np.split(ranks, np.cumsum([len(x) for x in levels])[:-1]) if levels else []

    @staticmethod
    def _bits(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (hashes ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(hashes):
            size = int(len(hashes) * cls.SPARSE) + 8
            bits = cls._bits(hashes, len(levels), size)
            alone = np.bincount(bits, minlength=size) == 1
            levels.append(alone)
            hashes = hashes[~alone[bits]]
        return cls(levels)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's slot; -1 for some that the table was not built from, any slot for the rest."""
        slots = np.full(len(hashes), -1)
        for level, (kept, ranks) in enumerate(zip(self.levels, self._ranks, strict=True)):
            bits = self._bits(hashes, level, len(kept))
            slots = np.where((slots < 0) & kept[bits], ranks[bits], slots)
        return slots


def _hashes(key: str) -> tuple[Column, Column]:
    """A key's hash and its fingerprint, from independent hash functions."""
    return F.xxhash64(key), F.pmod(F.xxhash64(key, F.lit("fingerprint")), F.lit(1 << 32))


def write_store(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1, id_col: str = "doc_id",
                text_col: str = "text") -> None:
    """Tokenise all documents, each followed by ``end_id``, and write them to a new store.

    A null or empty text is the end id alone.  A null key comes first and is a
    key like any other.  Rows with equal keys lie next to each other, in the
    order of their texts, and are found together under their key.
    """
    spark = docs.sparkSession

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer_path)
        width, end = (2 if max(tokens.vocabulary_size - 1, end_id) < 1 << 16 else 4), end_id.to_bytes(ID_BYTES, "little")
        store, path = _files(folder)
        name, at, out = f"{uuid.uuid4().hex}-{8 * width}", 0, None
        for batch in batches:
            if out is None:
                store.create_dir(f"{path}/shards", recursive=True)
                out = store.open_output_stream(f"{path}/shards/{name}.ids")
            sizes = []
            for ids in tokens.encode(s.as_py() for s in batch.column(1)):
                ids += end
                out.write(np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes())
                sizes.append(len(ids) // ID_BYTES)
            firsts = at + np.cumsum([0, *sizes])
            at = int(firsts[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([name] * len(sizes), pa.string()), pa.array(firsts[:-1], pa.int64()),
                 pa.array(sizes, pa.int64())], ["key", "shard", "first", "n_tokens"])
        if out is not None:
            out.close()

    key_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    written = rows.mapInArrow(write_shard, f"key {key_type}, shard string, first long, n_tokens long")
    written.write.parquet(f"{folder}/entries.parquet")
    written = spark.read.parquet(f"{folder}/entries.parquet")

    shards = written.groupBy("shard").agg(F.min("key").alias("key"), F.sum("n_tokens").alias("n_tokens"),
                                          F.count("*").alias("documents"), F.max(F.col("key").isNull()).alias("null_key"))
    # one row per shard, each of many thousands of documents
    before = Window.orderBy(F.desc("null_key"), "key", "shard").rowsBetween(Window.unboundedPreceding, -1)
    shards.select("shard", "documents", "n_tokens", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start")
                  ).write.parquet(f"{folder}/shards.parquet")

    tables = max(1, -(-written.count() // TABLE_KEYS))
    hash_, mark = _hashes("key")
    keys = written.groupBy("key").agg(F.min("shard").alias("shard"), F.min("first").alias("first"), F.sum("n_tokens").alias("n_tokens"))
    keys = keys.select(F.pmod(hash_, F.lit(tables)).alias("table"), hash_.alias("hash"), mark.alias("mark"), "shard", "first", "n_tokens")

    def write_table(rows: pa.Table) -> pa.Table:
        store, path = _files(folder)
        hashes, mark = rows.column("hash").to_numpy().view(np.uint64), rows.column("mark").to_numpy().astype(np.uint32)
        shard = rows.column("shard").combine_chunks().dictionary_encode()
        first, n_tokens = (rows.column(c).to_numpy() for c in ("first", "n_tokens"))
        names, shard = np.array(shard.dictionary.to_pylist()), shard.indices.to_numpy()
        # different keys with one hash cannot share a slot: all but one go to a short list beside the table
        _, chosen = np.unique(hashes, return_index=True)
        rest = np.setdiff1d(np.arange(len(hashes)), chosen)
        table = PerfectHash.build(hashes[chosen])
        order = np.empty(len(chosen), np.int64)
        order[table.slots(hashes[chosen])] = chosen
        order = np.concatenate([order, rest])
        data = io.BytesIO()
        np.savez(data, names=names, rest=hashes[rest], mark=mark[order], shard=shard[order], first=first[order],
                 n_tokens=n_tokens[order], sizes=[len(x) for x in table.levels],
                 bits=np.packbits(np.concatenate(table.levels)))
        name = uuid.uuid4().hex
        store.create_dir(f"{path}/index", recursive=True)
        with store.open_output_stream(f"{path}/index/{name}.npz") as out:
            out.write(data.getvalue())
        return pa.table({"table": rows.column("table")[:1], "file": [name], "tables": pa.array([tables], pa.int64())})

    keys.groupBy("table").applyInArrow(write_table, "table long, file string, tables long").write.parquet(f"{folder}/tables.parquet")


class HashTable:
    """One index file, read into memory."""

    def __init__(self, folder: str, name: str):
        store, path = _files(folder)
        with store.open_input_file(f"{path}/index/{name}.npz") as f:
            self._data = dict(np.load(io.BytesIO(f.read())))
        sizes = self._data["sizes"]
        bits = np.unpackbits(self._data["bits"], count=int(sizes.sum())).astype(bool)
        self._hash = PerfectHash(np.split(bits, np.cumsum(sizes)[:-1]) if len(sizes) else [])

    def find(self, hashes: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Which keys the table holds, and for those the shard, first id and number of ids."""
        d = self._data
        slots, keys = self._hash.slots(hashes), len(d["mark"]) - len(d["rest"])
        known = (slots >= 0) & (d["mark"][slots] == marks)
        for i in np.flatnonzero(~known & np.isin(hashes, d["rest"])):
            for j in np.flatnonzero(d["rest"] == hashes[i]) + keys:
                if d["mark"][j] == marks[i]:
                    slots[i], known[i] = j, True
        slots = slots[known]
        return known, {"shard": d["names"][d["shard"][slots]], "first": d["first"][slots], "n_tokens": d["n_tokens"][slots]}


def read_documents(keys: DataFrame, folder: str, key_col: str = "doc_id") -> DataFrame:
    """Look up keys in a store and read their ids.

    Returns a row for each row of ``keys`` that the store knows: the key,
    ``start`` (ids of all documents before it in the store), ``n_tokens`` and
    ``token_ids``, the ids as little-endian unsigned 32-bit integers.  The ids of
    documents with equal keys come together.  A fingerprint of 32 bits lets an
    unknown key pass for a known one once in four billion times.
    """
    spark, key_type = keys.sparkSession, keys.schema[key_col].dataType.simpleString()
    tables = spark.read.parquet(f"{folder}/tables.parquet")
    count = tables.agg(F.max("tables")).first()[0] or 1
    hash_, mark = _hashes("key")
    asked = keys.select(F.col(key_col).alias("key")).select(
        "key", hash_.alias("hash"), mark.alias("mark"), F.pmod(hash_, F.lit(count)).alias("table"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = functools.lru_cache(maxsize=1)(lambda name: HashTable(folder, name))
        for batch in batches:
            files, which = np.unique(batch.column("file").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            for i, name in enumerate(files):
                part = batch.take(pa.array(np.flatnonzero(which == i)))
                known, found = opened(name).find(part.column("hash").to_numpy().view(np.uint64), part.column("mark").to_numpy())
                yield pa.RecordBatch.from_arrays([part.column("key").filter(pa.array(known)), *map(pa.array, found.values())],
                                                 ["key", *found])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _files(folder)
        name, file = None, None
        for batch in batches:
            ids, size, done = [], 0, 0
            for i, (shard, first, n) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("shard", "first", "n_tokens")), strict=True)):
                if shard != name:
                    name, file = shard, store.open_input_file(f"{path}/shards/{shard}.ids")
                width = int(shard.rpartition("-")[2]) // 8
                file.seek(first * width)
                ids.append(np.frombuffer(file.read(n * width), f"<u{width}").astype("<u4").tobytes())
                size += n * ID_BYTES
                if size > READ_BYTES or i == len(batch) - 1:
                    part = batch.slice(done, len(ids))
                    yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("key", "start", "n_tokens")), pa.array(ids, pa.binary())],
                                                     [key_col, "start", "n_tokens", "token_ids"])
                    ids, size, done = [], 0, i + 1

    # keys of one index file go to one task, which opens it once
    places = asked.repartition("table").join(tables.select("table", "file"), "table").sortWithinPartitions("file").mapInArrow(
        look_up, f"key {key_type}, shard string, first long, n_tokens long")
    shards = spark.read.parquet(f"{folder}/shards.parquet").select("shard", F.col("start").alias("base"))
    places = places.join(shards, "shard").select("key", "shard", "first", "n_tokens", (F.col("base") + F.col("first")).alias("start"))
    places = places.repartition("shard").sortWithinPartitions("shard", "first")
    return places.mapInArrow(read, f"`{key_col}` {key_type}, start long, n_tokens long, token_ids binary")


def store_size(spark: SparkSession, folder: str) -> dict[str, int]:
    """How many documents and ids a store holds."""
    return spark.read.parquet(f"{folder}/shards.parquet").agg(
        F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"), F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n_tokens")).first().asDict()
