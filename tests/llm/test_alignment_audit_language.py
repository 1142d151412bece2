"""Token alignment, filter audit and language identification against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from stockcast.llm import alignment, filter_audit, jobs, language
from tests.llm.conftest import made_up_text


@pytest.fixture(scope="session")
def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_alignment(texts, byte_path, piece_path):
    """Token by token: cut where both sides end, and count linked pairs over all texts."""
    a_side, b_side = Tokenizer.from_file(byte_path), SentencePieceProcessor(model_file=piece_path)
    a_side.encode_special_tokens = True
    chars = {c: i for i, c in alignment_bytes().items()}
    rows, counts = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = a_side.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        a_bytes = [bytes(chars[c] for c in a_side.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            rows.append((0, 0, [], ""))
            continue
        ends_b, end, at = {}, 0, 0
        for j, x in enumerate(b_bytes):
            end += len(x)
            ends_b[end] = j
        groups, links, group_a, first_b = [], [], [], 0
        for i, x in enumerate(a_bytes):
            at += len(x)
            group_a.append(a[i])
            if at in ends_b:
                j = ends_b[at]
                groups.append(",".join(map(str, group_a)) + "|" + ",".join(map(str, b[first_b: j + 1])))
                links.append((a[i], b[j]))
                group_a, first_b = [], j + 1
        counts.update(links)
        rows.append((len(a), len(b), links, ";".join(groups)))
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [(n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(g.encode()).hexdigest() if g else "") for n_a, n_b, links, g in rows]


def alignment_bytes() -> dict[int, str]:
    """Byte to character, read off the library's own decoder where a byte is a character by itself."""
    decode, table = ByteLevel(), {}
    for char in map(chr, range(33, 324)):
        text = decode.decode([char])
        if len(text) == 1 and ord(text) < 128:
            table[ord(text)] = char
    rest = [chr(c) for c in [*range(161, 173), *range(174, 256)]]
    table |= {ord(c): c for c in rest}
    others = [b for b in range(128, 256) if b not in table]
    return table | {b: chr(256 + 34 + i) for i, b in enumerate(others)}  # 34 bytes up to DEL come before them


ODD_TEXTS = ["", None, " ", "a ", "  two  spaces ", "line\n\n next\r\n\t tab", "</s> <s> <0x41> <|endoftext|> [INST]", "a▁b", "日本 語 é ½ ﬁ",
             "\x00 \x1c x", "end 　 \x85 y", "word", "word word", "q" * 5000]


@pytest.mark.parametrize("common", [3, 1 << 16])
def test_alignment_equals_token_by_token(spark, odd_docs, byte_tokenizer, piece_model, common):
    rng = random.Random(3)
    noise = ["".join(rng.choice(" \n\t\r\r　abX19é½.;'-_日") for _ in range(rng.randint(1, 80))) for _ in range(1500)]
    texts = [*ODD_TEXTS, *noise, *[r.text for r in odd_docs.collect()]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a string").repartition(3)
    got = alignment.align_tokenizers(docs, byte_tokenizer, piece_model, common_pairs=common)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert [tuple(r)[1:] for r in sorted(got.collect())] == plain_alignment(texts, byte_tokenizer, piece_model)


def test_alignment_keeps_null_and_repeated_ids(odd_docs, no_docs, byte_tokenizer, piece_model):
    got = alignment.align_tokenizers(odd_docs, byte_tokenizer, piece_model).collect()
    assert Counter(r.doc_id for r in got) == Counter(r.doc_id for r in odd_docs.collect())
    assert alignment.align_tokenizers(no_docs, byte_tokenizer, piece_model).count() == 0


def test_groups_follow_chains_of_overlaps():
    last_a, last_b = alignment.groups_of(np.array([2, 4, 6, 7]), np.array([1, 3, 5, 6, 7]))
    assert last_a.tolist() == [3, 3, 3, 4] and last_b.tolist() == [3, 3, 3, 3, 4]


def plain_audit(docs, labels):
    """Apply every order step by step to every document."""
    rows = []
    for doc_id, text, source in docs:
        text = text or ""
        words = text.encode().split()
        copy = any(o[0] is not None and (doc_id is None or o[0] < doc_id) and (o[1] or "") == text for o in docs)
        rows.append((source or "", {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text), "E": copy}, labels.get(doc_id, (0, 0))))
    out = {}
    for part in {r[0] for r in rows}:
        mine, shapley = [r for r in rows if r[0] == part], Counter()
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [r for r in left if r[1][name]]
                left = [r for r in left if not r[1][name]]
                shapley[name] += len(gone)
                out[part, order, step] = [len(left), len(gone), sum(r[1][name] for r in mine) - len(gone),
                                          sum(r[1][name] and sum(r[1].values()) == 1 for r in mine), sum(r[2][0] == 1 for r in gone), sum(r[2][1] == 1 for r in gone)]
        for order in map("".join, permutations("ABCDE")):
            for step, name in enumerate(order, 1):
                out[part, order, step].append(shapley[name])
    return out


def test_filter_audit_equals_stepwise_filtering(spark, odd_docs, no_docs):
    rng = random.Random(8)
    texts = [made_up_text(rng, 250), made_up_text(rng, 20) + " 5%", "AB " * 300, "ab " * 300, None, ""]
    more = [(100 + i, texts[i % 6] if i % 4 else made_up_text(rng, 210), "en", f"s{i % 2}", None, None, None) for i in range(40)]
    docs = odd_docs.unionByName(spark.createDataFrame([*more, (None, texts[0], "en", "s1", None, None, None)], odd_docs.schema))
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(0, 140, 3)] + [(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(docs, labels)
    known = {r.doc_id: (r.quality, r.toxic) for r in labels.collect() if r.doc_id is not None}
    expected = plain_audit([(r.doc_id, r.text, r.source) for r in docs.collect()], known)
    assert {(r[0], r[1], r[2]): list(r[3:]) for r in got.collect()} == expected
    assert filter_audit.audit_filters(no_docs, labels).count() == 0


def test_packed_outcomes_do_not_overflow():
    total = sum((2**40 + m) * filter_audit.packed_outcomes(m) for m in range(32))
    kept, removed, redundant = np.moveaxis(filter_audit.unpack_outcomes(total), 2, 0)
    assert (kept[:, -1] == 2**40).all()  # only documents that fail nothing are left at the end
    assert (kept[:, 0] + removed[:, 0] == 32 * 2**40 + sum(range(32))).all() and (redundant[:, 0] == 0).all()


def test_languages_of_unseen_texts(spark, tables_small):
    got = jobs.document_languages(spark, tables_small).collect()
    docs = {r.doc_id: r for r in jobs.read_table(spark, tables_small, "documents").collect()}
    assert sorted(r.doc_id for r in got) == sorted(docs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in got)
    unseen = [r for r in got if r.held_out and language.has_letter(docs[r.doc_id].text or "")]
    assert sum(r.lang_pred == docs[r.doc_id].lang for r in unseen) >= 0.95 * len(unseen)


def test_language_of_odd_texts(spark, odd_docs, no_docs):
    model = language.fit_languages(odd_docs)
    got = language.identify_languages(odd_docs, model, ["doc_id", "slot", "text"]).collect()
    assert len(got) == odd_docs.count()
    for r in got:
        assert (r.lang_pred == "und") == (not language.has_letter(r.text or "")) and (r.lang_pred in ("en", "de", "und"))
    strange = spark.createDataFrame([("привет мир",), ("жук",)], "text string")  # no trained text has these letters
    assert all(r.outlier and r.lang_pred != "und" for r in language.identify_languages(strange, model, []).collect())
    empty = language.fit_languages(no_docs)
    assert {r.lang_pred for r in language.identify_languages(odd_docs, empty, ["doc_id"]).collect()} == {"und"}
    assert language.identify_languages(no_docs, model, ["doc_id"]).count() == 0


def test_clusters_are_reproducible_and_cover_kinds():
    rng = np.random.default_rng(0)
    kinds = np.eye(3, 8)[rng.integers(0, 3, 90)] + rng.normal(0, 0.02, (90, 8))
    rows = kinds / np.linalg.norm(kinds, axis=1, keepdims=True)
    centroids, reach = language.cluster(rows, 3)
    assert sorted(centroids.argmax(1)) == [0, 1, 2] and (reach > 0.9).all()
    assert len(language.cluster(np.ones((5, 4)) / 2, 3)[0]) == 1
