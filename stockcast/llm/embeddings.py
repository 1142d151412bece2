"""Near-duplicate embeddings by binary codes of random rotations.

A vector's code holds the signs of its coordinates after random rotations.
Bands of the code bring similar vectors together in buckets.  Inside a bucket
the code, with the correction factor stored beside it, gives an unbiased
estimate of each inner product and a bound on its error.  Only pairs that the
bound leaves open are computed exactly.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.components import connected_components, local_roots
from stockcast.llm.frames import stage

# A pair at the threshold is missed by all bands once in so many times; closer pairs far less often.
MISS = 1e-6
BUCKET_VECTORS = 256  # the bands' width is chosen for buckets of about this size
BLOCK_VECTORS = 2048  # larger buckets are compared in blocks of this size, in tasks of their own
BOUND = 6.0  # standard errors of the estimate
LONG = 4096  # longer vectors are compared exactly, as a rotation of all their coordinates takes too much memory


def band_plan(vectors: int, threshold: float) -> tuple[int, int]:
    """Bits per band, and the number of bands.

    Signs of two vectors at angle a differ with probability a / pi.
    """
    bits = max(4, round(math.log2(max(1, vectors / BUCKET_VECTORS))))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISS) / math.log1p(-same))


@functools.lru_cache(maxsize=4)
def rotations(dimensions: int, rows: int, seed: int = 7) -> np.ndarray:
    """The first rows of random orthogonal matrices that lie one below the other."""
    rng = np.random.default_rng(seed)
    sizes = [min(dimensions, rows - at) for at in range(0, rows, dimensions)]
    return np.concatenate([np.linalg.qr(rng.standard_normal((dimensions, k)))[0].T for k in sizes])


def _unit(vector: list | None) -> bytes | None:
    """A vector in double precision at length 1; None if it cannot be compared."""
    if not vector or None in vector:
        return None
    x = np.array(vector, np.float64)
    with np.errstate(all="ignore"):
        x = x / np.abs(x).max()  # no overflow of the squares
        x = x / np.sqrt((x * x).sum())
    return x.tobytes() if np.isfinite(x).all() else None


def linked_pairs(a: np.ndarray, b: np.ndarray, rotation: np.ndarray, threshold: float) -> np.ndarray:
    """A matrix of which rows of ``a`` and ``b``, all of length 1, have an inner product of the threshold at least.

    With s the signs of the rotated a and f = |a|_1 / sqrt(d), s.b / |a|_1 is an
    unbiased estimate of a.b, with standard error sqrt((1 - f^2) / (f^2 (d - 1))).
    """
    d = a.shape[1]
    ra, rb = a @ rotation.T, b @ rotation.T
    length = np.abs(ra).sum(1)  # the correction factor
    f2 = np.minimum(1, length**2 / d)
    error = BOUND * np.sqrt((1 - f2) / (f2 * max(1, d - 1)))
    estimate = (np.sign(ra).astype(np.float32) @ rb.T.astype(np.float32)) / length[:, None]
    is_open = estimate + error[:, None] >= threshold - 1e-6
    rows, columns = is_open.any(1), is_open.any(0)
    exact = np.zeros(is_open.shape, bool)
    exact[np.ix_(rows, columns)] = a[rows] @ b[columns].T >= threshold
    return exact & is_open


def embedding_links(vectors: DataFrame, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Find all pairs of vectors whose cosine is ``threshold`` or more, and group what they link.

    Returns a row per vector: its id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable, itself included) and
    ``kept`` (whether it has that id).  Vectors link with those of their own
    length only.  Those that are null, empty or zero, and those with null or
    non-finite components, link with nothing.  Equal vectors are compared once and counted as often as they
    occur; rows that share an id are vectors of their own with one id.
    """
    kind = vectors.schema[id_col].dataType.simpleString()

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [_unit(v.as_py()) for v in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(units, pa.binary())], ["id", "unit"])

    rows = stage(vectors.select(id_col, vector_col).mapInArrow(normalise, f"id {kind}, unit binary"), "vectors")
    classes = rows.where("unit is not null").groupBy("unit").agg(F.count("*").alias("copies"), F.min("id").alias("least"))
    classes = stage(classes.withColumn("class", F.monotonically_increasing_id()), "vectors")
    bits, bands = band_plan(classes.count(), threshold)
    powers = 1 << np.arange(bits, dtype=np.int64)

    def codes_of(x: np.ndarray) -> np.ndarray:
        return ((x @ rotations(x.shape[1], bits * bands).T > 0).reshape(len(x), bands, bits) * powers).sum(2)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each band and vector, under the band's code."""
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                units = part.column(0).to_pylist()
                lengths = np.array([len(u) // 8 for u in units], np.int64)
                codes = np.empty((len(part), bands), np.int64)
                for d in np.unique(lengths).tolist():
                    at_d = np.flatnonzero(lengths == d)
                    codes[at_d] = codes_of(np.frombuffer(b"".join([units[k] for k in at_d]), np.float64).reshape(-1, d))
                taken = part.take(pa.array(np.repeat(np.arange(len(part)), bands)))
                band = np.tile(np.arange(bands, dtype=np.int64), len(part))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(np.repeat(lengths, bands)), pa.array(band << 40 | codes.ravel())],
                                                 [*part.schema.names, "length", "bucket"])

    sent_type = "unit binary, copies long, class long, length long, bucket long"
    sent = classes.select("unit", "copies", "class").mapInArrow(send, sent_type)
    # Large buckets: deal the vectors to blocks, and bring each two blocks together in a task of their own.
    sizes = classes.select("unit", "copies", "class").mapInArrow(send, sent_type)
    sizes = sizes.groupBy("length", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_VECTORS)
    sent = sent.join(sizes.select("length", "bucket", blocks.alias("blocks")), ["length", "bucket"]).withColumn("block", F.pmod(F.xxhash64("class"), "blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    sent = sent.select("length", "bucket", "unit", "copies", "class", "block", other)
    sent = sent.select("length", "bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "unit", "copies", "class")

    def compare(table: pa.Table) -> pa.Table:
        band = table.column("bucket")[0].as_py() >> 40
        i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
        d = table.column("length")[0].as_py()
        x = np.frombuffer(b"".join(table.column("unit").to_pylist()), np.float64).reshape(-1, d)
        ids, copies, block = (table.column(c).to_numpy() for c in ("class", "copies", "block"))
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        linked = x[left] @ x[right].T >= threshold if d > LONG else linked_pairs(x[left], x[right], rotations(d, d), threshold)
        if i == j:
            np.fill_diagonal(linked, False)
        a, b = np.nonzero(linked)
        # a pair counts in the first band that brings it together
        codes = codes_of(x)
        for at in range(0, len(a), 1 << 18):
            s = slice(at, at + (1 << 18))
            linked[a[s], b[s]] = ~(codes[left[a[s]], :band] == codes[right[b[s]], :band]).any(1)
        a, b = np.nonzero(linked)
        links = np.zeros(len(x), np.int64)
        links[left] += linked @ copies[right]
        if i != j:
            links[right] += linked.T @ copies[left]
        root = np.arange(len(x))
        nodes, roots = local_roots(left[a], right[b])
        root[nodes] = roots
        found = links > 0
        return pa.table({"class": ids[found], "links": links[found], "root": ids[root][found]})

    found = stage(sent.groupBy("length", "bucket", "i", "j").applyInArrow(compare, "class long, links long, root long"), "links")
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("class", "root"))
    named = classes.join(links, "class", "left").join(groups.withColumnRenamed("node", "class"), "class", "left")
    named = stage(named.select("unit", "copies", "least", F.coalesce("links", F.lit(0)).alias("links"),
                               F.coalesce("component", "class").alias("component")), "classes")
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(smallest, "component").select("unit", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    result = rows.join(named, "unit", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
