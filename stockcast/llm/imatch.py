"""Document fingerprints from the terms that tell texts apart.

Terms that are neither too common nor too rare, by the share of documents that
hold them, form a lexicon.  A fingerprint hashes a document's sorted distinct
lexicon terms, once for each of many random subsets of the lexicon.  Subsets
come in several sizes: equal hashes of large ones show near-equal texts, and
the share of equal hashes among the small ones measures the overlap of others.

Some texts have few lexicon terms or none, such as short ones, and texts of
which there are so many copies that all their words are common.  So every
fingerprint also hashes random subsets of all the text's terms.  These count
the more, the fewer lexicon terms the two compared texts have.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# The lexicon's band: the share of documents that hold a term.  The lower end
# bounds the lexicon's size at any scale: at most (mean distinct terms of a
# document) / LOW_SHARE terms can be in as many documents.
LOW_SHARE, HIGH_SHARE = 0.001, 0.1

LEVELS = 10  # a subset of level k holds a term with probability 2^-(k+1)
SUBSETS, ALL_SUBSETS = 12, 8  # of each level, over the lexicon's terms and over all terms
FEW_TERMS = 4.0  # with so many lexicon terms, they and all terms count alike
DIGITS = 4  # hexadecimal digits of each subset's hash; zeros: no term
_COUNTER_TERMS = 200_000


def _terms(text: str | None) -> set[str]:
    return set((text or "").lower().split())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flush(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["term", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update(_terms(text.as_py()))
            if len(counts) > _COUNTER_TERMS:
                yield flush(counts)
                counts = Counter()
    yield flush(counts)


def lexicon(docs: DataFrame, text_col: str = "text", low: float = LOW_SHARE, high: float = HIGH_SHARE) -> list[str]:
    """Terms held by a share of all documents from ``low`` to ``high``, in order.

    Null texts count as documents without terms.  The frequencies cover every
    document; only the lexicon, whose size ``low`` bounds, comes to the driver.
    """
    documents = docs.count()
    counts = docs.select(text_col).mapInArrow(_count_terms, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    band = counts.where(F.col("n").between(low * documents, high * documents))
    return sorted(r["term"] for r in band.select("term").toLocalIterator())


def _hashes(terms: list[str]) -> np.ndarray:
    import xxhash

    return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))


def _members(hashes: np.ndarray, subsets: int, seed: int) -> np.ndarray:
    """Which terms each subset of every level holds; a row per subset."""
    seeds = np.array([(seed + k) * 0x9E3779B97F4A7C15 % 2**64 for k in range(1, subsets + 1)], np.uint64)
    draw = (hashes ^ seeds[:, None]) * np.uint64(0xD6E8FEB86659FD93)
    draw = (draw ^ (draw >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    limits = np.uint32(2**31) >> np.arange(LEVELS, dtype=np.uint32)
    return ((draw >> np.uint64(32)).astype(np.uint32) < limits[:, None, None]).reshape(LEVELS * subsets, len(hashes))


def _digits(hashes: np.ndarray, members: np.ndarray) -> str:
    # terms are distinct, and each one's hash is scrambled, so their sum stands for the sorted list
    total = members @ hashes
    total = (total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    short = (total >> np.uint64(64 - 4 * DIGITS)).astype(np.uint32)
    return np.where(members.any(1), np.maximum(short, 1), 0).astype(">u2").tobytes().hex()


class Fingerprinter:
    """Fingerprints texts by one lexicon: subsets of the lexicon first, then those of all terms."""

    def __init__(self, terms: list[str]):
        self._at = {t: i for i, t in enumerate(terms)}
        self._hashes = _hashes(terms)
        self._members = _members(self._hashes, SUBSETS, 0).T.copy()  # a row per term

    def fingerprint(self, text: str | None) -> str:
        found = list(_terms(text))
        known = [i for i in map(self._at.get, found) if i is not None]
        hashes = _hashes(found)
        return _digits(self._hashes[known], self._members[known].T) + _digits(hashes, _members(hashes, ALL_SUBSETS, SUBSETS))


def add_fingerprints(rows: DataFrame, terms: list[str], columns: dict[str, str]) -> DataFrame:
    """Replace text columns by fingerprints: ``columns`` maps each text column to its fingerprint's name.

    Null and empty texts have the fingerprint of a text without terms.  Equal
    texts have equal fingerprints.
    """
    shared = rows.sparkSession.sparkContext.broadcast(terms)
    others = [c for c in rows.columns if c not in columns]
    fields = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in others] + [f"`{n}` string" for n in columns.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = Fingerprinter(shared.value).fingerprint
        for batch in batches:
            texts = batch.columns[len(others):]
            prints = [[make(t.as_py()) for t in row] for row in zip(*texts, strict=True)]
            made = [pa.array(column, pa.string()) for column in zip(*prints, strict=True)] or [pa.array([], pa.string())] * len(texts)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(others)], *made], [*others, *columns.values()])

    return rows.select(*others, *columns).mapInArrow(run, ", ".join(fields))


def _overlap(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Estimated share of common terms among all terms of two texts.

    If a subset holds m of these terms on average, it holds none with probability
    exp(-m), and none that only one text has with probability exp(-m (1 - share)).
    Levels at which every subset holds a term tell nothing more.
    """
    empty, same = ((x == 0) & (y == 0)).mean(2), (x == y).mean(2)
    useful = empty > 0
    terms, others = (-np.log(f, out=np.zeros_like(f), where=useful).sum(1) for f in (empty, same))
    return 1 - np.divide(others, terms, out=np.ones_like(terms), where=terms > 0)


def _term_count(x: np.ndarray) -> np.ndarray:
    """About how many terms a text has, from the subsets that hold any.

    With n terms, about log2(n) + 0.33 levels are full for a large n; the sum over levels of
    1 - (1 - 2^-(k+1))^n is 1 for a single term.
    """
    return 2 ** (x > 0).mean(2).sum(1) - 1


def fingerprint_likeness(a: list[str], b: list[str]) -> np.ndarray:
    """How alike each two fingerprints are, from 0 to 1; equal ones are alike by 1.

    This is the overlap of the texts' lexicon terms, blended with that of all
    their terms where one of the two has few lexicon terms.
    """
    x, y = (np.frombuffer(bytes.fromhex("".join(f)), ">u2").reshape(-1, LEVELS * (SUBSETS + ALL_SUBSETS)) for f in (a, b))
    (x_lexicon, x_all), (y_lexicon, y_all) = (
        (f[:, : LEVELS * SUBSETS].reshape(-1, LEVELS, SUBSETS), f[:, LEVELS * SUBSETS:].reshape(-1, LEVELS, ALL_SUBSETS)) for f in (x, y))
    terms = np.minimum(_term_count(x_lexicon), _term_count(y_lexicon))
    weight = terms / (terms + FEW_TERMS)
    near = weight * _overlap(x_lexicon, y_lexicon) + (1 - weight) * _overlap(x_all, y_all)
    return np.where((x == y).all(1), 1.0, near)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Column form of :func:`fingerprint_likeness`."""
    return pd.Series(fingerprint_likeness(a.tolist(), b.tolist()))
