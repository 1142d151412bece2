"""How quality filters overlap, and what each one removes in every order.

Which filters a document fails is a mask of five bits, and a mask alone decides
what happens to the document at each step of each order.  So every mask maps to
one big integer with a 64-bit field for each outcome of each step of all 120
orders.  Adding up the integers of a part's documents counts all its outcomes at
once; no count reaches 2**64, so no field runs into the next.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.frames import stage

FILTERS = "ABCDE"
ORDERS = ["".join(p) for p in permutations(FILTERS)]
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 200, 50, 2
_SYMBOLS = re.compile(rb"[#$%&*|]")
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_COPY = 1 << FILTERS.index("E")
# Outcomes counted per step: the document stays, goes here, or failed this filter but was gone before.
_OUTCOMES = ("kept", "removed", "redundant")
_FIELD_BYTES = 8


def failed_filters(data: bytes, n_chars: int) -> int:
    """The mask of the filters A to D that a text in UTF-8 fails."""
    words = data.split()  # at the space and U+0009 to U+000D
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITALS_PERCENT * n_chars) << 2
            | (_SYMBOLS.search(data) is not None) << 3)


@functools.cache
def packed_outcomes(mask: int) -> int:
    """The big integer of a mask: a 1 in the field of each outcome that its documents have."""
    fields = np.zeros((len(ORDERS), len(FILTERS), len(_OUTCOMES)), "<u8")
    for i, order in enumerate(ORDERS):
        gone = False
        for j, name in enumerate(order):
            fails = bool(mask >> FILTERS.index(name) & 1)
            fields[i, j] = [not (gone or fails), fails and not gone, fails and gone]
            gone |= fails
    return int.from_bytes(fields.tobytes(), "little")


def unpack_outcomes(total: int) -> np.ndarray:
    """Counts by order, step and outcome from a sum of packed outcomes."""
    shape = (len(ORDERS), len(FILTERS), len(_OUTCOMES))
    return np.frombuffer(total.to_bytes(int(np.prod(shape)) * _FIELD_BYTES, "little"), "<u8").reshape(shape).astype(np.int64)


def _audit_part(rows: pd.DataFrame) -> pd.DataFrame:
    """All steps of all orders for one part, from the number of its documents per mask and label."""
    whole = good = toxic = 0
    unique = np.zeros(len(FILTERS), np.int64)
    for mask, is_good, is_toxic, n in zip(rows["mask"], rows["good"], rows["toxic"], rows["n"], strict=True):
        outcomes = int(n) * packed_outcomes(int(mask))  # the sum over n equal integers
        whole, good, toxic = whole + outcomes, good + outcomes * bool(is_good), toxic + outcomes * bool(is_toxic)
        if mask and not mask & (mask - 1):
            unique[int(mask).bit_length() - 1] += n
    counts, removed = unpack_outcomes(whole), _OUTCOMES.index("removed")
    which = np.array([[FILTERS.index(name) for name in order] for order in ORDERS])
    in_all_orders = np.zeros(len(FILTERS), np.int64)
    np.add.at(in_all_orders, which, counts[:, :, removed])
    steps = len(FILTERS)
    return pd.DataFrame({
        "part": rows["part"].iloc[0], "filter_order": np.repeat(ORDERS, steps), "step": np.tile(np.arange(1, steps + 1), len(ORDERS)),
        **{name: counts[:, :, k].ravel() for k, name in enumerate(_OUTCOMES)}, "unique_fails": unique[which].ravel(),
        "good_lost": unpack_outcomes(good)[:, :, removed].ravel(), "toxic_lost": unpack_outcomes(toxic)[:, :, removed].ravel(),
        "shapley": in_all_orders[which].ravel(),
    })


def audit_filters(docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What each of five filters removes from each part of a corpus, in each order of the filters.

    A text fails A with under 200 words, B if under half of its words are
    distinct, C if over 2% of its characters are capitals A-Z, D if it holds one
    of ``#$%&*|``, and E if a document with a smaller id has the same text.  A
    null text is an empty one and a null part is ''.  Of equal texts without an
    id, those fail E for which one with an id exists; equal ids are no smaller
    than each other.  ``labels`` marks documents as good and as toxic; ids it
    lacks, and null ids, are neither.

    Per part, order and step the result counts documents that are kept after the
    step, removed in it, and failing its filter but removed before; those that
    fail its filter alone; good and toxic ones removed in it; and what the filter
    removes in all orders together.  Parts without documents have no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(0), "")
            sizes, data = pc.utf8_length(texts).to_pylist(), texts.cast(pa.binary())
            masks, digests = [], []
            for n, text in zip(sizes, data, strict=True):
                text = text.as_py()
                masks.append(failed_filters(text, n))
                digests.append(hashlib.sha256(text).digest())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(masks, pa.int32()), pa.array(digests, pa.binary())],
                                             ["id", "part", "mask", "digest"])

    rows = docs.select(F.col(text_col).alias("_text"), F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"))
    rows = stage(rows.mapInArrow(run, f"id {kind}, part string, mask int, digest binary"), "filter-masks")
    # a join on text and id, which spreads the copies of a text that makes up much of the corpus
    first = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    same = rows["digest"].eqNullSafe(first["digest"]) & rows["id"].eqNullSafe(first["id"])
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = rows.join(first, same, "left").select(
        rows["id"], "part", F.when(F.col("first"), F.col("mask")).otherwise(F.col("mask").bitwiseOR(_COPY)).alias("mask"))
    marked = marked.join(marks, "id", "left").fillna(0, ["good", "toxic"])
    counts = marked.groupBy("part", "mask", "good", "toxic").agg(F.count("*").alias("n"))
    columns = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return counts.groupBy("part").applyInPandas(
        _audit_part, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns))
