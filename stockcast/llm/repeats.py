"""Removing passages that repeat across documents.

Texts are cut into sentences and lines.  Units that are equal after lower-casing
and evening out white space share a digest; digests are grouped over the whole
corpus, the earliest occurrence stays, and later ones go where enough of them
stand in a row to make a passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.frames import replace_columns, stage

# A unit ends after a line break, or after the white space behind the end of a sentence.
_ENDS = re.compile(r"\n|(?<=[.!?])[^\S\n]+|(?<=[\u3002\uff01\uff1f])")

MIN_WORDS = 25


def units(text: str) -> Iterator[tuple[int, int, int, bytes]]:
    """Start, end, words and digest of each unit of a text that has words; the ends are exclusive."""
    import xxhash

    start = 0
    for end in (*(m.end() for m in _ENDS.finditer(text)), len(text)):
        words = text[start:end].lower().split()
        if words:
            yield start, end, len(words), xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "replace"))
            start = end


def _unit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["unit", "start", "end", "words", "digest"]
    types = [pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
    for batch in batches:
        for at in range(0, len(batch), 1024):
            part = batch.slice(at, 1024)
            rows = [(i, k, *unit) for i, text in enumerate(part.column(0)) for k, unit in enumerate(units(text.as_py() or ""))]
            which, *columns = zip(*rows, strict=True) if rows else [()] * 6
            taken = pa.array(which, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(c.take(taken) for c in part.columns[1:]), *map(pa.array, columns, types)], [*part.schema.names[1:], *names])


def long_runs(repeated: list[dict], min_words: int) -> list[tuple[int, int]]:
    """Spans of neighbouring units, in order of place, that hold enough words together."""
    runs: list[list[int]] = []
    for u in repeated:
        if runs and runs[-1][1] == u["start"]:
            runs[-1][1:] = [u["end"], runs[-1][2] + u["words"]]
        else:
            runs.append([u["start"], u["end"], u["words"]])
    return [(start, end) for start, end, words in runs if words >= min_words]


def _cutter(min_words: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for part in (batch.slice(at, 1024) for batch in batches for at in range(0, len(batch), 1024)):
            texts, removed = [], []
            for text, repeated in zip(part.column(0), part.column(1), strict=True):
                text, at, parts = text.as_py(), 0, []
                spans = long_runs(repeated.as_py() or [], min_words)
                for start, end in spans:
                    parts.append(text[at:start])
                    at = end
                texts.append("".join(parts) + text[at:] if spans else text)
                removed.append([{"start": a, "end": b} for a, b in spans])
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()), pa.array(removed, spans_type), part.column(2)], ["_text", "_removed", "_row"])

    return cut


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS, rank_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut passages that an earlier document, or an earlier place in the same one, already has.

    Documents rank by ``rank_col``, null first, then by a hash of the text.  A
    run of repeated units is removed if it holds ``min_words`` words or more, so
    short lines that many texts share stay.  All rows and columns are returned;
    the text column holds what is kept and ``removed`` the spans taken out, as
    character offsets into the original text.  Null texts stay null; a text may
    end up empty.  Rows equal in rank and text count as one document and are
    treated alike, so remove exact copies first where one should go.
    """
    order = [F.col(rank_col).alias("rank"), F.xxhash64(text_col).alias("hash")]
    kind = docs.schema[rank_col].dataType.simpleString()
    found = docs.select(F.col(text_col).alias("_text"), *order).mapInArrow(
        _unit_rows, f"rank {kind}, hash long, unit int, start int, end int, words int, digest binary")
    place = F.struct("rank", "hash", "unit")
    first = found.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    # written, so that the join can be split where very many documents share a unit
    first = stage(first.select("digest", "first"), "repeated-units")
    later = found.join(first, "digest").where(place > F.col("first")).drop("digest", "first")
    # a document's units, so no more than its text has
    later = later.groupBy("rank", "hash").agg(F.array_sort(F.collect_set(F.struct("start", "end", "words"))).alias("_units"))
    others = F.struct(*[c for c in docs.columns if c.lower() != text_col.lower()])
    rows = docs.select(F.col(text_col).alias("_text"), others.alias("_row"), *order)
    rows = rows.join(later, rows["rank"].eqNullSafe(later["rank"]) & (rows["hash"] == later["hash"]), "left")
    rows = rows.select("_text", "_units", "_row")
    row_type = rows.schema["_row"].dataType.simpleString()
    cut = rows.mapInArrow(_cutter(min_words), f"_text string, _removed array<struct<start:int,end:int>>, _row {row_type}")
    result = replace_columns(cut, "_row", **{text_col: F.col("_text"), "removed": F.col("_removed")})
    return result.select(*[c for c in docs.columns if c.lower() != "removed"], "removed")
