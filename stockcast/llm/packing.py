"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut; every remaining piece is placed by
the sum-of-squares rule: among the open sequences that can take it, choose the
one after which the squared counts of open sequences per free length sum to the
least.  That keeps free lengths spread, so later pieces find a fitting gap.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.tokens import ID_BYTES, encoder

# Documents whose pieces are packed together.  More would save less than one
# sequence in a thousand; this bound keeps every task small.
GROUP_DOCUMENTS = 8192

# Token bytes that a task gathers before it passes them on.
BATCH_BYTES = 4 << 20


def sum_of_squares_bins(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each length, placed in the given order.

    With N(g) open bins of gap g, moving one bin from gap g to g - s changes the
    sum of N(g) squared by 2 (N(g - s) - N(g) + 1), or by 1 - 2 N(s) when the
    bin becomes full.  A new bin is opened only when no open one has room.
    """
    counts = np.zeros(capacity + 1)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, used = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        gap = capacity
        if size < capacity:
            at_gap = counts[size:capacity]
            change = np.where(at_gap > 0, counts[: capacity - size] - at_gap + 1, np.inf)
            if at_gap[0] > 0:
                change[0] = 0.5 - at_gap[0]
            best = int(change.argmin())
            if change[best] < np.inf:
                gap = best + size
        if gap == capacity:
            bins[i] = used
            used += 1
        else:
            bins[i] = open_bins[gap].pop()
            counts[gap] -= 1
            offsets[i] = capacity - gap
        if gap > size:
            open_bins[gap - size].append(int(bins[i]))
            counts[gap - size] += 1
    return bins, offsets


def cut_tokens(batches: Iterator[pa.RecordBatch], tokenizer_path: str, capacity: int, end_id: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    """The pieces of the texts in the last column, after the other columns; see :func:`token_pieces`.

    They come in small batches: a text's ids take more room than the text.
    """
    encode, end = encoder(tokenizer_path).encode, end_id.to_bytes(ID_BYTES, "little")

    def pieces(keys: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        which, piece, start, length, crc, part = zip(*rows, strict=True)
        which = pa.array(which, pa.int64())
        columns = [*(c.take(which) for c in keys.columns), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))]
        names = [*keys.schema.names, "piece", "start", "length", "ids_crc32"]
        if with_ids:
            columns, names = [*columns, pa.array(part, pa.binary())], [*names, "token_ids"]
        return pa.RecordBatch.from_arrays(columns, names)

    for batch in batches:
        keys, rows, held = batch.select(list(range(batch.num_columns - 1))), [], 0
        for i, ids in enumerate(encode(s.as_py() for s in batch.column(batch.num_columns - 1))):
            ids += end
            n = len(ids) // ID_BYTES
            cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
            for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                part = ids[a * ID_BYTES: b * ID_BYTES]
                rows.append((i, k, a, b - a, zlib.crc32(part), part if with_ids else None))
            held += len(ids)
            if held >= BATCH_BYTES:
                yield pieces(keys, rows)
                rows, held = [], 0
        if rows:
            yield pieces(keys, rows)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
                 id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False,
                 copy_col: str | None = None) -> DataFrame:
    """Tokenise each document, append ``end_id`` and cut it into pieces of at most ``capacity`` ids.

    Only a longer document is cut; its first piece takes what is left over, so
    all others are full.  One row per piece: the id, ``piece`` from 0, ``start``
    (ids before it), ``length``, ``ids_crc32`` of its little-endian 32-bit ids
    and, with ``with_ids``, those bytes as ``token_ids``.  A null or empty text
    is the end id alone; null and repeated document ids are kept as they are.
    ``copy_col`` names a column that tells rows with one id apart; it follows the id.
    """
    keys = [id_col, copy_col] if copy_col else [id_col]
    key_types = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keys)

    schema = f"{key_types}, piece int, start long, length long, ids_crc32 long"
    return docs.select(*keys, text_col).mapInArrow(
        lambda batches: cut_tokens(batches, tokenizer_path, capacity, end_id, with_ids), schema + ", token_ids binary" * with_ids)


def pack_pieces(pieces: DataFrame, groups: int, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece lies, gapless from 0 in its sequence.

    Pieces are dealt to ``groups`` by a hash of their columns and packed inside
    them, the longest first.  The order within a group is fixed by the columns,
    so a repeated task gives the same sequences.
    """
    fields = [f for f in pieces.schema.fields if f.name not in ("sequence_id", "offset")]
    order = [f.name for f in fields if f.dataType.simpleString() != "binary"]
    spread = F.pmod(F.xxhash64(*order), F.lit(groups))

    def place(table: pa.Table) -> pa.Table:
        group = table.column("_group")[0].as_py()
        table = table.drop_columns("_group")
        # the rows stay in place, as sorting them would copy all token ids
        turn = pc.sort_indices(table.select(order), [("length", "descending"), *((c, "ascending") for c in order)]).to_numpy()
        bins, offsets = sum_of_squares_bins(table.column("length").to_numpy()[turn], capacity)
        place_of = np.argsort(turn)
        table = table.append_column("sequence_id", pa.array(bins[place_of] + (group << 32)))
        return table.append_column("offset", pa.array(offsets[place_of]))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return (
        pieces.select(*[f.name for f in fields], spread.alias("_group"))
        .groupBy("_group").applyInArrow(place, f"{schema}, sequence_id long, offset long")
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False,
                   copy_col: str | None = None) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` ids as the rule can.

    One row per piece as in :func:`token_pieces`, with ``sequence_id`` and
    ``offset``.  An empty table gives an empty result.
    """
    groups = max(1, -(-docs.count() // GROUP_DOCUMENTS))
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col, with_ids, copy_col)
    return pack_pieces(pieces, groups, capacity)
