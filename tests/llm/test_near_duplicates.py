from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import xxhash

from stockcast.llm import embeddings, simhash
from stockcast.llm.components import connected_components, local_roots


def reach(nodes, edges) -> dict:
    """Smallest reachable node by plain search."""
    near, found = defaultdict(set), {}
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    for n in sorted(nodes):
        todo = [] if n in found else [n]
        while todo:
            x = todo.pop()
            if x not in found:
                found[x] = n
                todo += near[x]
    return found


def test_components_equal_plain_search(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(200, 260)] + [(rng.randrange(150), rng.randrange(150)) for _ in range(90)] + [(500, i) for i in range(501, 560)]
    expected = {n: c for n, c in reach({n for e in edges for n in e if e[0] != e[1]}, edges).items()}
    frame = spark.createDataFrame([*edges, (None, 3), (7, 7)], "a long, b long")
    assert {r["node"]: r["component"] for r in connected_components(frame).collect()} == expected
    a, b = np.array([e for e in edges if e[0] != e[1]]).T
    assert dict(zip(*(x.tolist() for x in local_roots(a, b)), strict=True)) == expected
    assert connected_components(frame.limit(0)).count() == 0


def slow_fingerprint(text: str | None) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lower = lower.replace(c, " ")
    words = [w for w in lower.split(" ") if w]
    shingles = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark, odd_docs, no_docs):
    rows = odd_docs.collect()
    prints = [slow_fingerprint(r["text"]) for r in rows]
    assert [simhash.fingerprint(r["text"]) for r in rows] == prints
    edges = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    groups, least = reach(range(len(rows)), edges), defaultdict(lambda: 1 << 60)
    for i, g in groups.items():
        least[g] = min(least[g], 1 << 60 if rows[i]["doc_id"] is None else rows[i]["doc_id"])
    expected = sorted((str(r["doc_id"]), prints[i], str(least[groups[i]] if least[groups[i]] < 1 << 60 else None)) for i, r in enumerate(rows))
    found = simhash.simhash_groups(odd_docs).collect()
    assert sorted((str(r["doc_id"]), r["fingerprint"] % 2**64, str(r["component_id"])) for r in found) == expected
    assert simhash.simhash_groups(no_docs).count() == 0
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(str(c) for c in {least[g] if least[g] < 1 << 60 else None for g in groups.values()})


def test_one_row_of_each_near_duplicate_group_stays(spark):
    # made up for the test: repeated rows, one id on two texts, a group without ids
    one, two, three = "alpha beta gamma delta", "some other words entirely here", "nothing like those two at all"
    rows = [(1, one, "a"), (1, one, "a"), (1, one, "b"), (2, one, "a"), (1, two, "a"), (None, two, "a"), (None, three, "a"), (None, three, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = [tuple(r) for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(r[:2] for r in kept if r[0]) == [(1, one), (1, two)]
    assert len(kept) == 3 and (None, three, "a") in kept
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_no_link_up_to_three_bits_is_lost(spark):
    rng, values = random.Random(11), set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(12):  # walks whose steps flip one to five bits
            values.add(value)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                value ^= 1 << bit
    values |= {0, 2**64 - 1, 7, 1 << 63}
    values = sorted(values)
    edges = [(a, b) for i, a in enumerate(values) for b in values[:i] if (a ^ b).bit_count() <= 3]
    expected = defaultdict(set)
    for v, c in reach(values, edges).items():
        expected[c].add(v)
    signed = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "fingerprint long")
    found = defaultdict(set)
    for r in simhash.near_fingerprints(signed).collect():
        found[r["component"]].add(r["node"] % 2**64)
    assert sorted(map(sorted, found.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)


def test_embedding_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 16)  # several blocks per bucket
    rng = np.random.default_rng(2)
    x = rng.standard_normal((300, 24)).astype(np.float32)
    for i in range(100, 300):  # noisy copies, many of one vector
        x[i] = x[i % 7 if i < 220 else i % 60] + rng.normal(0, rng.choice([0.05, 0.2, 0.3]), 24)
    x[50] = x[51] = x[52]
    x[53] = 2 * x[52]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0], [float("inf")] + [0.0] * 23]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900 + i, v) for i, v in enumerate(odd)]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    components = reach(range(300), np.argwhere(linked).tolist())
    expected = {i: (int(linked[i].sum()), components[i]) for i in range(300)} | {900 + i: (0, 900 + i) for i in range(6)}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = embedding_rows = embeddings.embedding_links(frame).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_rows} == expected
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)
    assert embeddings.embedding_links(frame.limit(0)).count() == 0


def test_vectors_link_with_those_of_their_length(spark):
    """The first row has a length of its own, as a malformed row would."""
    x = np.random.default_rng(3).standard_normal((3, 24))
    long = np.random.default_rng(4).standard_normal(5000)
    rows = [(0, [1.0] * 5), (1, x[0]), (2, x[0] + 0.01), (3, x[1]), (4, long), (5, long + 0.01), (6, x[2][:7]), (7, x[2][:7] * 3 + 0.01)]
    frame = spark.createDataFrame([(i, [float(c) for c in v]) for i, v in rows], "vec_id long, embedding array<double>").coalesce(1)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embeddings.embedding_links(frame).collect()}
    assert found == {0: (0, 0), 1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (1, 6), 7: (1, 6)}
