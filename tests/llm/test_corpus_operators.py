from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from stockcast.llm import imatch, licenses, mixing, quality, repeats, sharding
from tests.llm.conftest import made_up_text


def test_adding_a_shard_moves_rows_only_into_it(spark, odd_docs, no_docs):
    rows = spark.range(20_000).select("id")
    weights = [1.0, 2.0, 1.0, 4.0]
    placed = {r["id"]: r for r in sharding.shard_records(rows, "id", weights).collect()}
    grown = {r["id"]: r["shard"] for r in sharding.shard_records(rows, "id", [*weights, 2.0]).collect()}
    assert all(grown[i] in (4, r["shard"]) for i, r in placed.items())
    assert abs(sum(s == 4 for s in grown.values()) / 20_000 - 0.2) < 0.02
    for shard, weight in enumerate(weights):
        slots = sorted(r["slot"] for r in placed.values() if r["shard"] == shard)
        assert slots == list(range(len(slots)))
        assert abs(len(slots) / 20_000 - weight / 8) < 0.02
    odd = sharding.shard_records(odd_docs, "doc_id", weights)
    assert odd.count() == odd_docs.count() and odd.columns.count("slot") == 1
    assert sharding.shard_records(no_docs, "doc_id", weights).count() == 0
    with pytest.raises(ValueError):
        sharding.shard_records(rows, "id", [])


def test_targets_are_shared_by_weight_up_to_the_cap():
    sizes, weights = {0: 100, 1: 1000, 2: 50, 3: 0}, {0: 3, 1: 1, 2: 2, 3: 3}
    target = mixing.share_by_weight(sizes, weights, 1.5 * 1150, 2.0)
    assert target == {0: 200.0, 1: 1425.0, 2: 100.0, 3: 0.0}


def test_mix_takes_each_source_to_its_target(odd_docs, no_docs):
    mix, report = mixing.mix_documents(odd_docs, [3.0, 1.0, 2.0], block=64)
    rows, parts = report.collect(), defaultdict(list)
    assert Counter(r["doc_id"] for r in rows) == Counter(r["doc_id"] for r in odd_docs.collect())
    taken, target = defaultdict(int), {}
    source = {r["doc_id"]: r["source"] for r in odd_docs.collect()}
    for r in rows:
        assert r["taken"] <= 2 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    for p in mix.collect():
        parts[p["slot"]].append(p["words"])
    assert sum(map(sum, parts.values())) == sum(taken.values())
    assert Counter(map(sum, parts.values()))[64] >= len(parts) - len(target)  # all blocks are full but each source's last
    again = mixing.mix_documents(odd_docs.repartition(5), [3.0, 1.0, 2.0], block=64)[1]
    assert sorted((str(r["doc_id"]), r["taken"]) for r in again.collect()) == sorted((str(r["doc_id"]), r["taken"]) for r in rows)
    assert mixing.mix_documents(no_docs, [1.0])[1].count() == 0
    repeated = mixing.repeat_by_mix(odd_docs, [3.0, 1.0, 2.0])
    assert repeated.columns == odd_docs.columns and repeated.count() > 0


def test_mix_starts_no_python_workers(odd_docs, capsys):
    for table in mixing.mix_documents(odd_docs, [3.0, 1.0, 2.0], block=64):
        table.explain()
    plan = capsys.readouterr().out
    assert "LocalTableScan" in plan and "ExistingRDD" not in plan


def test_every_stretch_of_the_schedule_is_mixed(spark):
    slots = [r["source"] for r in mixing._schedule(spark, [50_000, 30_000, 20_000], 100).orderBy("slot").collect()]
    for at in range(0, 900, 100):
        count = Counter(slots[at: at + 100])
        assert abs(count[0] - 50) <= 4 and abs(count[1] - 30) <= 4


def test_repeated_passages_leave_later_documents_only(spark, odd_docs, no_docs):
    rng = random.Random(9)
    passage, other = made_up_text(rng, 60), [made_up_text(rng, 80) for _ in range(4)]
    texts = [f"{other[0]}.\n{passage}.\nEnd one.", f"{other[1]}.\n  {passage.upper()}.\n{other[2]}", f"Short line.\n{other[3]}.", "Short line.\nmore", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    for i in (0, 2, 3, 4):
        assert found[i]["text"] == texts[i] and found[i]["removed"] == []
    cut = "".join(texts[1][s["start"]: s["end"]] for s in found[1]["removed"])
    assert cut.split() == (passage.upper() + ".").split()
    assert found[1]["text"].split() == f"{other[1]}.\n{other[2]}".split()
    result = repeats.remove_repeats(odd_docs)
    assert result.count() == odd_docs.count() and result.columns.count("removed") == 1
    assert repeats.remove_repeats(no_docs).count() == 0


def test_units_cover_the_text():
    text = "One two. Three!? four\n\nfive 3.14 six.Seven。eight \n"
    spans = [(a, b) for a, b, _, _ in repeats.units(text)]
    assert [text[a:b] for a, b in spans] == ["One two. ", "Three!? ", "four\n", "\nfive 3.14 six.Seven。", "eight \n"]


def test_fingerprints_tell_edited_texts_from_others(spark, odd_docs, no_docs):
    rng = random.Random(4)
    texts = [made_up_text(rng, 400) for _ in range(60)]
    rows = [(i, t, t[: len(t) * 2 // 3] + texts[i - 1][: len(t) // 3], texts[i - 1]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string")
    terms = imatch.lexicon(docs, low=0.02, high=0.5)
    counts = Counter(t for r in rows for t in set(r[1].lower().split()))
    assert terms == sorted(t for t, n in counts.items() if 0.02 * 60 <= n <= 30)
    prints = imatch.add_fingerprints(docs, terms, {"text": "a", "edited": "b", "other": "c"})
    near = prints.select(imatch.likeness("a", "a").alias("same"), imatch.likeness("a", "b").alias("edited"), imatch.likeness("a", "c").alias("other")).toPandas()
    assert (near["same"] == 1).all() and (near["edited"] > near["other"]).mean() > 0.9
    odd = imatch.add_fingerprints(odd_docs, imatch.lexicon(odd_docs), {"text": "print"}).collect()
    by_id = defaultdict(set)
    for r in odd:
        by_id[r["doc_id"]].add(r["print"])
    assert by_id[3] == by_id[65] == by_id[66] and by_id[60] == by_id[61] == by_id[62]
    assert imatch.lexicon(no_docs) == [] and imatch.add_fingerprints(no_docs, [], {"text": "print"}).count() == 0


def test_texts_with_few_lexicon_terms_are_judged_by_all_their_terms():
    words = [f"w{i}" for i in range(600)]
    make = imatch.Fingerprinter(["rare", *words[400:]]).fingerprint

    def near(a, b):
        return imatch.fingerprint_likeness([make(" ".join(a))], [make(" ".join(b))])[0]

    a, b, c = words[:150], words[200:350], words[400:550]
    assert make(" ".join([*a, "rare"])) != make(" ".join([*b, "rare"])) and near([*a, "rare"], [*b, "rare"]) < 0.4
    # an edit that brings lexicon terms into a text without any; 100 of 200 terms are common
    assert 0.3 < near(a, a[:100] + c[:50]) < 0.7
    assert 0.3 < near(c, c[:100] + a[:50]) < 0.8 and near(a, b) < 0.1 and near(a, reversed(a)) == 1
    assert near(["one"], ["two"]) == near(["one"], []) == 0 and near([], []) == 1


def test_quality_model_learns_held_out_labels(spark, odd_docs, no_docs):
    rng = random.Random(6)
    texts = [made_up_text(rng, rng.randint(20, 200)) for _ in range(400)]
    texts = [t if i % 3 else t.replace(" ", " ### ") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, model, ["doc_id"]).collect()}
    assert np.mean([(scores[i] > 0.5) == (i % 3 > 0) for i in range(300, 400)]) > 0.95
    odd = quality.score_quality(odd_docs, model, odd_docs.columns)
    assert odd.columns.count("score") == 1 and all(0 <= r["score"] <= 1 for r in odd.collect())
    flat = quality.fit_quality(no_docs, labels.limit(0))
    assert {r["score"] for r in quality.score_quality(odd_docs, flat, ["doc_id"]).collect()} == {0.5}


def test_scoring_sends_texts_alone_to_python(odd_docs, capsys):
    model = quality.AdditiveModel.fit(np.zeros((0, len(quality.FEATURES))), np.zeros(0))
    quality.score_quality(odd_docs, model, ["doc_id", "text", "source"]).explain()
    plan = capsys.readouterr().out
    assert re.search(r"ArrowEvalPython \[score\(text#\d+\)", plan) and "MapInArrow" not in plan


def test_pairs_capture_an_interaction():
    x = np.random.default_rng(0).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.AdditiveModel.fit(x, y)
    assert (1, 0) in model.pairs and ((model.score(x) > 0.5) == y).mean() > 0.95


def test_license_notices_are_found_with_their_version(odd_docs, no_docs, spark):
    notices = {
        "Text before.\nLicensed under the Apache License, Version 2.0.\nAfter": ["Apache-2.0"],
        "this work is  licensed under the GNU General Public License, version 2": ["GPL-2.0"],
        "Licensed under CC BY-NC 4.0. And more words.": ["CC-BY-NC-4.0"],
        "Licensed under the GNU General Public License, version 7.": [],
        "A fishing license needs permission from the town.": [],
        "Copyright. All rights reserved.": ["LicenseRef-All-Rights-Reserved"],
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    found = defaultdict(list)
    for r in licenses.find_licenses(docs).collect():
        found[r["doc_id"]].append(r["license"])
        assert list(notices)[r["doc_id"]][r["start"]: r["end"]] == r["matched"]
    assert [found[i] for i in range(len(notices))] == list(notices.values())
    assert licenses.find_licenses(odd_docs).count() == licenses.find_licenses(no_docs).count() == 0


def test_license_notices_may_differ_in_function_words_and_share_a_line():
    def names(text, notices=None):
        return [f[2] for f in licenses.LicenseScanner(notices).scan(text)]

    assert names("Licensed under Apache 2.0") == ["Apache-2.0"]
    assert names("It is licensed under the terms of the MIT License, see below.") == ["MIT"]
    assert names("Released under the GPLv3.") == ["GPL-3.0"]
    assert names("Licensed under the terms of the Apache License, Version 3.0.") == []
    assert names("Licensed under the Eclipse Public License, version 2.0") == ["EPL-2.0"]
    assert names("// SPDX-License-Identifier: (MIT OR Apache-2.0)\n# SPDX-License-Identifier: GPL-2.0-only.") == ["(MIT OR Apache-2.0)", "GPL-2.0-only"]
    long_names = ["CC-BY-NC-SA-4.0", "CC-BY-NC-ND-4.0", "CC-BY-NC-4.0", "LGPL-2.1", "AGPL-3.0"]
    line = " ".join(f"Licensed under the {licenses.NAMES[n][-1 if n[0] == 'C' else 0]}." for n in long_names)
    assert names(f"{line} Licensed under the MIT License. {line}") == [*long_names, "MIT", *long_names]
    # a made-up licence of several paragraphs
    own = "\n\n".join(made_up_text(random.Random(i), 150) + " license" for i in range(4))
    assert names(f"Before.\n\n{own}\n\nAfter.", [("Own", own)]) == ["Own"]


def test_late_blocks_of_the_mix_follow_one_another(spark):
    """Three sources of 65 words in blocks of 64: each needs a second block, and no slot is left out or shared."""
    slots = mixing._schedule(spark, [65, 65, 65], 64).collect()
    assert sorted(r.slot for r in slots) == list(range(len(slots))) and len(slots) == 6
    assert sorted((r.source, r["rank"]) for r in slots) == [(s, k) for s in range(3) for k in range(2)]
