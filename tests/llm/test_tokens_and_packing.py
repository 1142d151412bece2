from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from stockcast.llm import packing, token_store
from stockcast.llm.frames import new_folder
from stockcast.llm.tokens import WordCachedEncoder, encoder
from tests.llm.conftest import made_up_text


def plain_ids(path: str, text: str | None, end: int) -> list[int]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab É'sll.,!1 \t\n\r\x0b\x1c\x85  　Σς́ж東<|endoftext>"), max_size=40))
def test_cached_ids_equal_whole_text_ids(byte_tokenizer, word_tokenizer, text):
    for path in (byte_tokenizer, word_tokenizer):
        ids = np.frombuffer(next(encoder(path).encode([text])), "<u4").tolist()
        assert [*ids, 0] == plain_ids(path, text, 0)


def test_words_of_any_latin_letters_keep_their_ids(byte_tokenizer, word_tokenizer):
    rng, letters = random.Random(4), [c for c in map(chr, range(0x250)) if c.isalpha()]
    kinds = [letters[:52], letters, ["ing", "The", "ß", "İ", "on", "re", "é"]]  # made up, not any real text
    words = ["".join(rng.choices(rng.choice(kinds), k=rng.randint(0, 9))) for _ in range(20_000)]
    text = "".join(rng.choice([" ", " ", "\n", "\n ", "\n\n", "  ", "\t", ". ", "'"]) + w for w in words)
    for path in (byte_tokenizer, word_tokenizer):
        assert [*np.frombuffer(next(encoder(path).encode([text])), "<u4").tolist(), 0] == plain_ids(path, text, 0)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_plain_words_go_straight_to_the_model(name):
    """The full tokenizer takes several times as long for one word, and most new words are plain."""
    words = WordCachedEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))._cache
    assert words["\n"] is not None
    words._encode = None
    assert all(words[w] for w in ("sol", " Kaloter", " péün", "\nMiter", "\n unso"))


def test_capitals_share_the_ids_of_small_letters(word_tokenizer):
    tokens = WordCachedEncoder(word_tokenizer)
    list(tokens.encode(["x kalo, Kalo KALO kaLo"]))
    assert set(tokens._cache) == {"x", " kalo", ","}


def test_ids_stay_the_same_when_words_are_forgotten(byte_tokenizer, word_tokenizer):
    # made up; some marks join a small letter but not its capital
    texts = ["Kalo miter, UNSO É", "T\u0308a t\u0308a J\u030c j\u030c", "kalo miter so", "Dra kalo", "unso Miter", None] * 3
    for path in (byte_tokenizer, word_tokenizer):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in WordCachedEncoder(path, cache_words=6).encode(texts)]
        assert [[*ids, 0] for ids in found] == [plain_ids(path, t, 0) for t in texts]


def test_bins_are_gapless_and_close_to_the_lower_bound():
    rng = np.random.default_rng(0)
    lengths = np.sort(rng.integers(1, 1025, 5000))[::-1]
    bins, offsets = packing.sum_of_squares_bins(lengths, 1024)
    order = np.lexsort([offsets, bins])
    at = defaultdict(int)
    for i in order:
        assert offsets[i] == at[bins[i]]
        at[bins[i]] += lengths[i]
    assert max(at.values()) <= 1024
    assert len(at) <= 1.01 * lengths.sum() / 1024


def test_sum_of_squares_rule_chooses_the_least_sum():
    lengths, capacity, gaps = [6, 5, 5, 3, 2, 4, 1, 3, 2], 10, []
    bins, _ = packing.sum_of_squares_bins(np.array(lengths), capacity)
    for size, chosen in zip(lengths, bins, strict=True):
        def total(k, size=size):
            after = [g - size if i == k else g for i, g in enumerate(gaps)]
            return sum(n * n for g, n in Counter(after).items() if g)
        fitting = [k for k, g in enumerate(gaps) if g >= size]
        if fitting:
            assert total(chosen) == min(map(total, fitting))
            gaps[chosen] -= size
        else:
            assert chosen == len(gaps)
            gaps.append(capacity - size)


def test_pack_documents_keeps_every_token(odd_docs, no_docs, byte_tokenizer):
    rows = packing.pack_documents(odd_docs, byte_tokenizer, capacity=64, end_id=2, with_ids=True).collect()
    texts = Counter((r["doc_id"], tuple(plain_ids(byte_tokenizer, r["text"], 2))) for r in odd_docs.collect())
    single = {k[0]: k[1] for k, n in texts.items() if n == 1}
    by_doc, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["ids_crc32"] == zlib.crc32(r["token_ids"])
    assert by_doc.keys() == {k[0] for k in texts}
    for key, ids in single.items():
        pieces = sorted(by_doc[key], key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(len(pieces)))
        assert b"".join(bytes(r["token_ids"]) for r in pieces) == np.array(ids, "<u4").tobytes()
        assert [r["start"] for r in pieces] == np.cumsum([0, *[r["length"] for r in pieces[:-1]]]).tolist()
        assert all(r["length"] == 64 for r in pieces[1:]) and len(pieces) == -(-len(ids) // 64)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack_documents(no_docs, byte_tokenizer).count() == 0


def test_pieces_come_in_small_batches(byte_tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "BATCH_BYTES", 2000)
    rng = random.Random(9)
    texts = [None, "", *(made_up_text(rng, 100) for _ in range(40))]
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    found = list(packing.cut_tokens([batch, batch.slice(0, 0)], byte_tokenizer, 64, 2, True))
    longest = max(len(plain_ids(byte_tokenizer, t, 2)) for t in texts) * 4
    assert len(found) > 5 and all(sum(map(len, b["token_ids"].to_pylist())) < 2000 + longest for b in found)
    ids = defaultdict(bytes)
    for r in pa.Table.from_batches(found).to_pylist():
        ids[r["doc_id"]] += r["token_ids"]
    assert ids == {i: np.array(plain_ids(byte_tokenizer, t, 2), "<u4").tobytes() for i, t in enumerate(texts)}


def test_packed_rows_hold_every_copy_of_the_mixed_texts(spark, byte_tokenizer):
    rng = random.Random(8)
    rows = [(i, made_up_text(rng, 1500), f"s{i % 3}") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").cache()
    copies = Counter(r["doc_id"] for r in mixed.collect())
    found = defaultdict(list)
    for r in corpus_pipeline.pack_sequences(spark, mixed, "").collect():
        found[r["doc_id"], r[corpus_pipeline.COPY]].append((r["piece"], bytes(r["token_ids"])))
    assert max(copies.values()) > 1 and found.keys() == {(i, k) for i, n in copies.items() for k in range(n)}
    for (i, _), pieces in found.items():
        assert b"".join(ids for _, ids in sorted(pieces)) == np.array(plain_ids(byte_tokenizer, rows[i][1], 2), "<u4").tobytes()


def test_token_store_returns_what_was_written(spark, odd_docs, no_docs, word_tokenizer):
    folder = new_folder(spark, "tokens")
    token_store.write_store(odd_docs, folder, word_tokenizer, end_id=1)
    keys = odd_docs.select("doc_id").distinct().unionByName(spark.createDataFrame([(10_000 + i,) for i in range(500)], "doc_id long"))
    found = {r["doc_id"]: r for r in token_store.read_documents(keys, folder).collect()}
    expected, at = defaultdict(list), 0
    for r in sorted(odd_docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or "")):
        ids = plain_ids(word_tokenizer, r["text"], 1)
        expected[r["doc_id"]].append((at, ids))
        at += len(ids)
    assert found.keys() == expected.keys()
    for key, parts in expected.items():
        ids = [i for _, part in parts for i in part]
        assert (found[key]["start"], found[key]["n_tokens"]) == (parts[0][0], len(ids))
        assert np.frombuffer(found[key]["token_ids"], "<u4").tolist() == ids
    assert token_store.store_size(spark, folder) == {"documents": odd_docs.count(), "n_tokens": at}
    empty = new_folder(spark, "tokens")
    token_store.write_store(no_docs, empty, word_tokenizer)
    assert token_store.read_documents(keys, empty).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 50_000])
def test_perfect_hash_gives_each_key_a_slot_of_its_own(n):
    hashes = np.unique(np.random.default_rng(1).integers(0, 2**64, n, np.uint64))
    slots = token_store.PerfectHash.build(hashes).slots(hashes)
    assert sorted(slots) == list(range(n))
