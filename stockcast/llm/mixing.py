"""Mixing sources to target weights in an even order.

Each source's documents form a shuffled stream that is cut into blocks of equal
size.  A schedule of slots decides which source gives the next block: the
multiples of the golden ratio, taken modulo one, fall evenly over the sources'
cumulative shares, so every stretch of the mix is close to the target weights.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.frames import WORD_PATTERN, add_positions, replace_columns, small_frame, stage

BLOCK_WORDS = 1024
BUCKET_ROWS = 2_000  # documents or slots that are put in order together
_GOLDEN_32 = 2_654_435_769  # the golden ratio's fraction in 32 bits


def share_by_weight(sizes: Mapping[object, int], weights: Mapping[object, float], total: float, most: float) -> dict[object, float]:
    """Share ``total`` among the keys by weight, none above ``most`` times its size.

    What a full key cannot take is shared among the others, again by weight.
    """
    target, open_keys, left = dict.fromkeys(sizes, 0.0), set(sizes), float(total)
    while open_keys:
        rate = left / sum(weights[k] for k in open_keys)
        full = {k for k in open_keys if rate * weights[k] > most * sizes[k]}
        for k in full or open_keys:
            target[k] = most * sizes[k] if full else rate * weights[k]
        if not full:
            break
        open_keys -= full
        left = total - sum(target[k] for k in sizes if k not in open_keys)
    return target


def _schedule(spark, targets: list[int], block: int) -> DataFrame:
    """Slots (``slot``, ``source``, ``rank``): which block of which source comes at each place.

    A source gets exactly the blocks that its target needs: the even sequence
    may miss that by a few, which are left out or follow at the end.
    """
    total, quotas = sum(targets), [-(-t // block) for t in targets]
    slots, edges = -(-total // block), []
    for t in targets[:-1]:
        edges.append((edges[-1] if edges else 0.0) + t / max(1, total))
    point = F.pmod(F.pmod(F.col("id"), F.lit(1 << 30)) * F.lit(_GOLDEN_32), F.lit(1 << 32)) / F.lit(float(1 << 32))
    source = F.size(F.filter(F.array(*map(F.lit, edges)).cast("array<double>"), lambda e: e <= point))
    rows = spark.range(slots).select(
        F.col("id").alias("slot"), source.alias("source"), F.floor(F.col("id") / BUCKET_ROWS).alias("bucket"), F.lit(1).alias("one"))
    ranked = add_positions(rows, "source", "bucket", ["slot"], "one", "rank")
    quota = F.array(*map(F.lit, quotas)).cast("array<long>")
    got = {r["source"]: r["n"] for r in rows.groupBy("source").agg(F.count("*").alias("n")).collect()}
    missing, end = [], slots  # late blocks follow one another
    for s, q in enumerate(quotas):
        had = got.get(s, 0)
        if had < q:
            missing.append((s, had, q, end))
            end += q - had
    ranked = ranked.where(F.col("rank") < F.element_at(quota, F.col("source") + 1)).select("slot", "source", "rank")
    if missing:
        late = small_frame(spark, missing, "source int, had long, quota long, first long")
        late = late.select("source", "had", "first", F.explode(F.sequence("had", F.col("quota") - 1)).alias("rank"))
        ranked = ranked.unionByName(late.select((F.col("first") + F.col("rank") - F.col("had")).alias("slot"), "source", "rank"))
    return ranked


def mix_documents(docs: DataFrame, weights: list[float], epochs: float = 1.5, most: float = 2.0, block: int = BLOCK_WORDS,
                  id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """Mix all documents so that sources stand in the given weights.

    The mix holds ``epochs`` times all words.  Sources in the order of their
    names, null last, take the ``weights`` in turn; none gives more than
    ``most`` times its own words.  Returns two tables:

    - the mix: per slot its parts, with ``slot``, the document's ``row``, the
      ``epoch``, ``start`` (words before the part in the document) and ``words``;
    - the documents: ``row``, id, ``size`` in words (0 for a null text),
      ``source_size``, ``target`` of its source and ``taken``, the words the mix
      takes from it with repeats.

    The order within a source follows a hash of the id, so reruns agree.  Only
    one row per source is brought to the driver.
    """
    spark = docs.sparkSession
    size = F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(WORD_PATTERN)).cast("long")
    rows = stage(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                             F.col(source_col).alias("name"), size.alias("size")), "sizes")
    found = [(r["name"], r["size"], r["n"]) for r in
             rows.groupBy("name").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()]
    found.sort(key=lambda r: (r[0] is None, r[0] or ""))
    sizes = {i: r[1] for i, r in enumerate(found)}
    target = share_by_weight(sizes, {i: weights[i % len(weights)] for i in sizes}, epochs * sum(sizes.values()), most)
    sources = small_frame(
        spark, [(name, i, n, target[i], int(target[i] + 1e-6)) for i, (name, n, _) in enumerate(found)],
        f"name {docs.schema[source_col].dataType.simpleString()}, source int, source_size long, target double, quota long")
    buckets = max(1, -(-sum(r[2] for r in found) // BUCKET_ROWS))
    named = rows.join(F.broadcast(sources), rows["name"].eqNullSafe(sources["name"]))  # one row per source
    named = named.drop("name").withColumn("order", F.xxhash64("id", F.lit("mix")))
    named = named.withColumn("bucket", F.pmod("order", F.lit(buckets)))
    stream = add_positions(named.where("size > 0"), "source", "bucket", ["order", "id", "size", "row"], "size", "at")
    epoch = F.explode(F.sequence(F.lit(0), F.lit(max(0, int(-(-most // 1)) - 1)))).alias("epoch")
    turns = stream.select("row", "source", "quota", "size", epoch, "at", "source_size")
    turns = turns.withColumn("a", F.col("epoch") * F.col("source_size") + F.col("at"))
    turns = turns.withColumn("b", F.least(F.col("a") + F.col("size"), "quota")).where("a < b")
    parts = turns.withColumn("rank", F.explode(F.sequence(F.floor(F.col("a") / block), F.floor((F.col("b") - 1) / block))))
    first = F.greatest("a", F.col("rank") * block)
    parts = parts.select("source", "rank", "row", "epoch", (first - F.col("a")).alias("start"),
                         (F.least("b", (F.col("rank") + 1) * block) - first).alias("words"))
    slots = _schedule(spark, [int(target[i] + 1e-6) for i in sizes], block)
    mix = slots.join(parts, ["source", "rank"]).select("slot", "row", "epoch", "start", "words")
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    report = named.join(taken, "row", "left").select(
        "row", F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    return mix, report


def repeat_by_mix(docs: DataFrame, weights: list[float], copy_col: str | None = None, **options) -> DataFrame:
    """The documents as often as the mix takes them, whole and with all their columns.

    A document that the mix takes in part stays if at least half of it is taken.
    Texts without words are not taken.  Rows that share an id are repeated alike.
    ``copy_col`` names a column to add that numbers each row's copies from 0.
    """
    id_col = options.get("id_col", "doc_id")
    _, report = mix_documents(docs, weights, **options)
    times = report.groupBy(F.col(id_col).alias("_id")).agg(
        F.floor(F.sum("taken") / F.greatest(F.sum("size"), F.lit(1)) + 0.5).cast("int").alias("_times")).where("_times > 0")
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col(id_col).alias("_key"))
    rows = rows.join(times, rows["_key"].eqNullSafe(times["_id"]))
    copies = rows.select("_row", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)).alias("_copy"))
    return replace_columns(copies, "_row", **({copy_col: F.col("_copy")} if copy_col else {}))
