"""A text-quality classifier that can be read as tables.

A generalised additive model: each feature, and a few pairs of features, has a
lookup table of scores over its bins.  Boosting goes round the features again
and again; at each turn a shallow tree over one feature's bins is fitted to what
is still unexplained and added to that feature's table.  A score is the sum of
one entry per table, put through the logistic function.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled rows that the model is fitted on, at most: those whose ids hash lowest.
FIT_ROWS = 20_000

FEATURES = (
    "log_bytes", "log_words", "word_length", "upper", "digits", "full_stops", "commas", "exclamations", "symbols",
    "non_ascii", "lines_per_word", "distinct_words", "distinct_pairs", "distinct_lines", "short_words",
)
_BYTE = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "full_stops": b".", "commas": b",;:",
    "exclamations": b"!?", "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}
_KINDS = np.array([[b in chars for b in range(256)] for chars in _BYTE.values()], float)


def text_features(text: str | None) -> np.ndarray:
    """The features of one whole text, in the order of ``FEATURES``; a null text is an empty one."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), data.split(b"\n")
    n, w = max(1, len(data)), max(1, len(words))
    # a long text repeats words by nature: compare with the number expected at its length
    distinct = len(set(words)) / w ** 0.9
    pairs = len(set(zip(words, words[1:], strict=False))) / max(1, w - 1)
    return np.array([
        np.log1p(len(data)), np.log1p(len(words)), len(data) / w, *(_KINDS @ counts / n), counts[128:].sum() / n,
        len(lines) / w, distinct, pairs, len(set(lines)) / len(lines), sum(len(x) < 3 for x in words) / w,
    ])


def _bin_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int, ridge: float) -> np.ndarray:
    """Fit a tree with few leaves to binned sums; returns the value of each bin."""
    parts = [(0, len(gradient))]
    g, h = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])

    def score(a, b):
        return (g[b] - g[a]) ** 2 / (h[b] - h[a] + ridge)

    while len(parts) < leaves:
        best = (1e-9, None, None)
        for k, (a, b) in enumerate(parts):
            if b - a > 1:
                cuts = np.arange(a + 1, b)
                gains = score(a, cuts) + score(cuts, b) - score(a, b)
                if gains.max() > best[0]:
                    best = (gains.max(), k, int(cuts[gains.argmax()]))
        if best[1] is None:
            break
        a, b = parts.pop(best[1])
        parts += [(a, best[2]), (best[2], b)]
    values = np.zeros(len(gradient))
    for a, b in parts:
        values[a:b] = (g[b] - g[a]) / (h[b] - h[a] + ridge)
    return values


@dataclass
class AdditiveModel:
    """Lookup tables of the single features and of pairs, over shared bins."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    BINS, PAIR_BINS = 32, 8

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.1, pairs: int = 5,
            leaves: int = 3, ridge: float = 5.0) -> AdditiveModel:
        """Fit labels 0 and 1 by cyclic boosting; then add the pairs that explain most of the rest."""
        share = (y.sum() + 1) / (len(y) + 2)
        quantiles = np.linspace(0, 1, cls.BINS + 1)[1:-1]
        edges = [np.unique(np.quantile(c, quantiles)) if len(y) else np.empty(0) for c in x.T]
        model = cls(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
        if len(np.unique(y)) < 2:
            return model
        bins = model._bins(x)
        total = np.full(len(y), model.base)

        def boost(key: np.ndarray, table: np.ndarray) -> None:
            p = 1 / (1 + np.exp(-total))
            step = rate * _bin_tree(np.bincount(key, y - p, len(table)), np.bincount(key, p * (1 - p), len(table)), leaves, ridge)
            table += step
            total[:] += step[key]

        for _ in range(rounds):
            for j, table in enumerate(model.tables):
                boost(bins[j], table)
        p = 1 / (1 + np.exp(-total))
        gains = {}
        for i in range(len(edges)):
            for j in range(i):
                key = model._pair(bins, i, j)
                g, h = np.bincount(key, y - p, cls.PAIR_BINS**2), np.bincount(key, p * (1 - p), cls.PAIR_BINS**2)
                gains[i, j] = (g * g / (h + ridge)).sum()
        for i, j in sorted(gains, key=gains.get, reverse=True)[:pairs]:
            model.pairs[i, j] = np.zeros(cls.PAIR_BINS**2)
        for _ in range(rounds // 3):
            for (i, j), table in model.pairs.items():
                boost(model._pair(bins, i, j), table)
        return model

    def _bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, c, side="right") for e, c in zip(self.edges, x.T, strict=True)]

    def _pair(self, bins: list[np.ndarray], i: int, j: int) -> np.ndarray:
        a, b = (bins[k] * self.PAIR_BINS // len(self.tables[k]) for k in (i, j))
        return a * self.PAIR_BINS + b

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        bins = self._bins(x)
        total = self.base + sum(t[b] for t, b in zip(self.tables, bins, strict=True))
        total = total + sum(t[self._pair(bins, i, j)] for (i, j), t in self.pairs.items())
        return 1 / (1 + np.exp(-total))


def _features(texts: pa.Array) -> np.ndarray:
    return np.array([text_features(t.as_py()) for t in texts]).reshape(-1, len(FEATURES))


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                text_col: str = "text", max_rows: int = FIT_ROWS) -> AdditiveModel:
    """Fit the classifier on labelled documents.

    ``labels`` names documents by ``id_col`` and marks good ones 1 and others 0;
    rows with a null id or label are left out.  At most ``max_rows`` of them are
    used, those whose ids hash lowest, so that neither the broadcast nor the
    features gathered for fitting grow with the corpus.  Without labels of both
    kinds every document gets the same score.
    """
    chosen = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label")).dropna()
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(list(_features(batch.column(0))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], rows], ["_id", "_label", "features"])

    texts = docs.select(F.col(id_col).alias("_key"), F.col(text_col).alias("_text"))
    known = texts.join(F.broadcast(chosen), F.col("_key") == F.col("_id"))  # max_rows bounds it
    kind = docs.schema[id_col].dataType.simpleString()
    rows = known.select("_text", F.col("_id").cast(kind), "_label").mapInArrow(run, f"_id {kind}, _label double, features array<double>")
    table = rows.toArrow().sort_by([("_id", "ascending"), ("_label", "ascending")])
    x = np.array(table.column("features").to_pylist()).reshape(-1, len(FEATURES))
    return AdditiveModel.fit(x, (table.column("_label").to_numpy() > 0.5).astype(float))


def score_quality(docs: DataFrame, model: AdditiveModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of each document, and ``score``: how likely its text is good, from 0 to 1.

    Python gets the texts alone and returns the scores alone, so whole rows need no second copy there.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(_features(texts)) if len(texts) else np.empty(0), pa.float64())

    return docs.select(*[c for c in keep if c != "score"], score(text_col).alias("score"))
