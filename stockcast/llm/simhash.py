"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most three bits have a common point
half-way: one bit flipped in one of them gives the other with two bits flipped.
Every fingerprint therefore sends the points around it to the tasks that own
them, and fingerprints that meet in a point are near each other; nothing is
compared pair by pair, however many copies a text has.

The points are chosen so that few are needed.  Three different bits always have
two in the same half of the fingerprint, so two-bit flips inside a half
suffice; and fingerprints three bits apart have an even and an odd number of
ones, so only the odd ones need to flip two bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.components import connected_components, local_roots
from stockcast.llm.frames import replace_columns, stage

BITS = 64
HASH_SEED = 42

# Points per task: bounds the memory of a task, whatever the table's size.
SLICE_POINTS = 1_500_000

_ONE = np.uint64(1) << np.arange(BITS, dtype=np.uint64)
_HALVES = [(i, j) for i in range(BITS) for j in range(i + 1, BITS) if i // 32 == j // 32]
#: What is flipped: nothing, one bit, or two bits of one half.
FLIPS = np.concatenate([[np.uint64(0)], _ONE, np.array([_ONE[i] | _ONE[j] for i, j in _HALVES])])
_NEAR = 1 + BITS  # flips before this one change a bit at most
_EVEN_FLIPS = np.arange(1, _NEAR, dtype=np.uint16)
_ODD_FLIPS = np.arange(len(FLIPS), dtype=np.uint16)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 for a text without words.

    Letters A to Z are lower-cased.  A text of fewer words is one shingle.  Each
    bit is set when more than half of the shingles' XXH64 hashes have it set.
    """
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: ASCII case and white space only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 65_536):
        part = hashes[i: i + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def add_fingerprints(docs: DataFrame, keep: list[str], shingle_words: int = 3, text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of each document with its ``fingerprint`` as a signed long."""
    fields = ", ".join(f"`{docs.schema[c].name}` {docs.schema[c].dataType.simpleString()}" for c in keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(0)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(prints.view(np.int64))],
                                             [*batch.schema.names[1:], "fingerprint"])

    # the text goes first and under a name of its own, as it may also be one of the columns to keep
    return docs.select(F.col(text_col).alias("_text"), *keep).mapInArrow(run, f"{fields}, fingerprint long")


def _slice_of(points: np.ndarray, slices: int) -> np.ndarray:
    mixed = (points ^ (points >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) % np.uint64(slices)).astype(np.int64)


def _send_points(slices: int):
    """For each batch of fingerprints, one row per slice with the flips that lead into it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            odd = np.bitwise_count(prints) % 2 == 1
            for at in range(0, len(prints), 2048):
                part, is_odd = prints[at: at + 2048], odd[at: at + 2048]
                own = np.concatenate([np.repeat(part[is_odd], len(_ODD_FLIPS)), np.repeat(part[~is_odd], len(_EVEN_FLIPS))])
                flip = np.concatenate([np.tile(_ODD_FLIPS, is_odd.sum()), np.tile(_EVEN_FLIPS, (~is_odd).sum())])
                to = _slice_of(own ^ FLIPS[flip], slices)
                order = np.argsort(to.astype(np.uint16) if slices <= 65_536 else to, kind="stable")
                to, own, flip = to[order], own[order], flip[order]
                starts = np.flatnonzero(np.diff(to, prepend=-1))
                ends = [*starts[1:], len(to)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(to[starts]),
                    pa.array([own[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    pa.array([flip[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                ], ["slice", "prints", "flips"])

    return run


def _meet(table: pa.Table) -> pa.Table:
    """Links of the fingerprints that meet in a slice, each to the smallest that it reaches there.

    Those that changed a bit at most to reach a point are within two bits of
    each other; those that changed two are within three of any of the former.
    """
    own = np.frombuffer(b"".join(table.column("prints").to_pylist()), np.uint64)
    flip = np.frombuffer(b"".join(table.column("flips").to_pylist()), np.uint16)
    points = own ^ FLIPS[flip]
    ordered = np.sort(points)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    a = b = np.empty(0, np.uint64)
    if len(shared):
        which = np.minimum(np.searchsorted(shared, points), len(shared) - 1)
        met = shared[which] == points
        which, own, near = which[met], own[met], flip[met] < _NEAR
        hub = np.zeros(len(shared), np.uint64)
        hub[which[near]] = own[near]
        has = np.zeros(len(shared), bool)
        has[which[near]] = True
        linked = has[which] & (own != hub[which])
        a, b = own[linked], hub[which][linked]
    nodes, roots = local_roots(a.view(np.int64), b.view(np.int64))
    return pa.table({"a": nodes, "b": roots})


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Group distinct 64-bit fingerprints linked by chains of at most three different bits.

    ``prints`` has one column of longs without repeats.  Returns ``node`` and
    ``component`` for those that have a link.
    """
    count = prints.count()
    per_print = (len(_ODD_FLIPS) + len(_EVEN_FLIPS)) / 2
    slices = max(1, int(-(-count * per_print // SLICE_POINTS)))
    # a fingerprint grows to hundreds of points, so a task takes no more than make up a slice
    points = prints.repartition(slices).mapInArrow(_send_points(slices), "slice long, prints binary, flips binary")
    links = points.groupBy("slice").applyInArrow(lambda t: _meet(t), "a long, b long")
    return connected_components(links)


def _fingerprint_groups(rows: DataFrame) -> DataFrame:
    """Each distinct ``fingerprint`` of the rows with its ``component``, written."""
    prints = stage(rows.select("fingerprint").distinct(), "classes")
    near = near_fingerprints(prints).toDF("fingerprint", "component")
    named = prints.join(near, "fingerprint", "left").select("fingerprint", F.coalesce("component", "fingerprint").alias("component"))
    return stage(named, "classes")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's fingerprint and near-duplicate group.

    Returns ``id_col``, ``fingerprint`` (signed long) and ``component_id``, the
    smallest id in the group of documents reachable over links of at most three
    different bits, the document itself included.  Null and empty texts have
    fingerprint 0 and link like any other.  Rows with a null id take part and
    are returned; their group's id comes from the other rows, or is null.
    """
    rows = stage(add_fingerprints(docs, [id_col], shingle_words, text_col).toDF("id", "fingerprint"), "fingerprints")
    named = _fingerprint_groups(rows)
    least = rows.groupBy("fingerprint").agg(F.min("id").alias("least")).join(named, "fingerprint")
    groups = least.groupBy("component").agg(F.min("least").alias("component_id"))
    return (
        rows.join(named.join(groups, "component").select("fingerprint", "component_id"), "fingerprint")
        .select(F.col("id").alias(id_col), "fingerprint", "component_id")
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep exactly one row of each near-duplicate group, with all its columns.

    It is the row with the smallest id, a null id last.  Of rows that share that
    id, the one whose columns hash lowest stays, so reruns agree; of rows equal
    in every column, one stays.  Columns must be of types that can be hashed.
    """
    # two hashes of the whole row, 128 bits together, name a row without its text
    row = F.struct(*docs.columns).alias("_row")
    hashed = docs.select(row, F.col(text_col).alias("_text"), F.col(id_col).alias("_id"),
                         F.xxhash64(*docs.columns).alias("_a"), F.xxhash64(F.lit(1), *docs.columns).alias("_b"))
    rows = stage(add_fingerprints(hashed, ["_id", "_a", "_b"], shingle_words, "_text"), "fingerprints")
    copies = rows.groupBy("fingerprint", "_id", "_a", "_b").agg(F.count("*").alias("copies"))
    rank = F.struct(F.col("_id").isNull().alias("last"), "_id", "_a", "_b", "copies")
    first = copies.groupBy("fingerprint").agg(F.min(rank).alias("first")).join(_fingerprint_groups(rows), "fingerprint")
    first = stage(first.groupBy("component").agg(F.min("first").alias("first")).select("first.*"), "kept")
    single = hashed.join(first.where("copies = 1"), ["_a", "_b"], "left_semi")
    # only rows that are repeated in full have to be brought together
    repeated = hashed.join(first.where("copies > 1"), ["_a", "_b"], "left_semi").dropDuplicates(["_a", "_b"])
    return replace_columns(single.unionByName(repeated).select("_row"), "_row").select(*docs.columns)
