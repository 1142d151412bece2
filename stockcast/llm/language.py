"""Tell a text's language by the nearest of several centroids per language.

A text is a vector: how often each sequence of three bytes occurs in its
letters, hashed to a fixed number of slots, damped, weighted by how few texts
have it, and scaled to length one.  Each language gets several centroids, as
texts of one language differ by kind.  A text takes the language of the centroid
with the highest cosine, and is marked as an outlier when it lies farther from
that centroid than nearly all texts which the centroid was made from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.frames import stage

UNKNOWN = "und"
SLOTS = 4096
CENTROIDS = 4
# Texts per language that centroids are made from, about: those whose ids hash lowest.
FIT_ROWS = 1000
# Share of those texts that lie within a centroid's reach.
REACH = 0.999
_MULTIPLIER = 2654435761  # spreads neighbouring codes over the slots
# Letters in lower case and bytes of other scripts stay; all else counts as a space.
_FOLD = np.array([b if b > 127 or chr(b).islower() else ord(chr(b).lower()) if chr(b).isupper() else 32 for b in range(256)], np.uint32)


def has_letter(text: str) -> bool:
    """Whether any character is a letter, of any script."""
    return any(map(str.isalpha, text))


def gram_counts(text: str) -> np.ndarray:
    """How often the sequences of three bytes in a whole text fall into each slot."""
    data = _FOLD[np.frombuffer(f" {text} ".encode("utf-8", "replace"), np.uint8)]
    data = data[np.concatenate([[True], (data[1:] != 32) | (data[:-1] != 32)])]  # one space between words
    codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]).astype(np.uint64)
    return np.bincount((codes * _MULTIPLIER >> 12) % SLOTS, minlength=SLOTS)


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=-1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


def text_vectors(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """Damped, weighted counts of each text as a row of length one; zero without letters."""
    rows = np.zeros((len(texts), SLOTS), np.float32)
    for row, text in zip(rows, texts, strict=True):
        row[:] = gram_counts(text)
    return _unit(np.log1p(rows) * weights)


def cluster(rows: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` centroids of rows of length one, and the least cosine within the reach of each.

    The first centroid is the row next to the mean; each further one is the row
    farthest from those so far.  Equal rows give fewer centroids.
    """
    chosen = [int((rows @ rows.mean(0)).argmax())]
    while len(chosen) < min(k, len(rows)):
        nearest = (rows @ rows[chosen].T).max(1)
        if nearest.min() > 1 - 1e-6:
            break
        chosen.append(int(nearest.argmin()))
    centroids = rows[chosen]
    for _ in range(rounds):
        own = (rows @ centroids.T).argmax(1)
        centroids = _unit(np.array([rows[own == i].mean(0) if (own == i).any() else c for i, c in enumerate(centroids)]))
    near = rows @ centroids.T
    own = near.argmax(1)
    reach = [np.quantile(near[own == i, i], 1 - REACH) if (own == i).any() else 1.0 for i in range(len(centroids))]
    return centroids, np.array(reach)


@dataclass
class LanguageModel:
    """Slot weights, and the centroids of all languages with their names and reach."""

    weights: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    reach: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine from 0 to 1 and outlier mark of each text."""
        texts = [t or "" for t in texts]
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        near = text_vectors(texts, self.weights) @ self.centroids.T
        best = near.argmax(1) if len(texts) else np.empty(0, int)
        score = np.clip(near[np.arange(len(texts)), best], 0, 1).astype(float)
        known = np.array([has_letter(t) for t in texts], bool)
        names = [self.languages[i] if k else UNKNOWN for i, k in zip(best, known, strict=True)]
        return names, np.where(known, score, 0.0), ~known | (score < self.reach[best])


def fit_languages(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
                  fit_rows: int = FIT_ROWS, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from documents whose language is given.

    The number of texts that have each slot is counted over all of them.  The
    centroids of a language are made in one task from about ``fit_rows`` of its
    texts, or all if it has fewer.  So neither a task nor what reaches the driver
    grows with the corpus: ``centroids`` rows of ``SLOTS`` numbers per language.  Rows with a
    null language, and texts without letters, are left out, and rows that share
    an id or have none count once; with none left, every text is of unknown
    language.
    """
    known = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"), F.xxhash64(id_col).alias("at"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        have, texts = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                have += gram_counts(text.as_py() or "") > 0
                texts += 1
        yield pa.RecordBatch.from_arrays([pa.array([*range(SLOTS), -1], pa.int32()), pa.array([*have, texts], pa.int64())], ["slot", "n"])

    slots = dict(map(tuple, known.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n")).collect()))
    texts = slots.pop(-1, 0)
    weights = np.log((1 + texts) / (1 + np.array([slots.get(i, 0) for i in range(SLOTS)]))).astype(np.float32) + 1

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["at", "text"])  # the same centroids in every run
        vectors = text_vectors([t for t in rows["text"] if t and has_letter(t)], weights)
        if not len(vectors):
            return pd.DataFrame({"lang": [], "centroid": [], "reach": []})
        found, reach = cluster(vectors, centroids)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": [c.astype(float) for c in found], "reach": reach})

    texts_of = F.broadcast(known.groupBy("lang").agg(F.count("*").alias("n")))  # a row per language
    place = F.col("at") / 2.0**64 + 0.5  # evenly from 0 to 1
    chosen = known.join(texts_of, "lang").where(place * F.col("n") <= fit_rows).groupBy("lang", "at").agg(F.min("text").alias("text"))
    chosen = stage(chosen, "language-texts")
    found = chosen.groupBy("lang").applyInPandas(fit, "lang string, centroid array<double>, reach double").collect()
    found.sort(key=lambda r: (r.lang, r.reach))
    return LanguageModel(weights, [r.lang for r in found], np.array([r.centroid for r in found], np.float32).reshape(-1, SLOTS), np.array([r.reach for r in found]))


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of each document with ``lang_pred``, ``score`` and ``outlier``.

    ``lang_pred`` is a learned language, or ``und`` for a null text and one
    without any letter.  ``score`` is the cosine to the nearest centroid.
    ``outlier`` marks texts beyond that centroid's reach, whose language may not
    be among those learned; callers decide whether to reject them.  These columns
    replace namesakes in ``keep``.
    """
    keep = [c for c in keep if c not in ("lang_pred", "score", "outlier")]
    fields = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep), "lang_pred string, score double, outlier boolean"])
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded: a few rows of SLOTS numbers per language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                names, score, outlier = shared.value.predict(part.column(0).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(outlier, pa.bool_())],
                                                 [*part.schema.names[1:], "lang_pred", "score", "outlier"])

    return docs.select(F.col(text_col).alias("_text"), *keep).mapInArrow(run, fields)
