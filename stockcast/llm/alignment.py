"""Align the tokens of two tokenizers on the same text.

Both sides cover the same bytes.  Where a token of each side ends at the same
byte, the text can be cut; the tokens between two cuts form a group.  Groups are
found by pointer jumping: every token points to the overlapping token that
reaches farthest to the right, and following pointers of pointers leads each
token to the last one of its group in a logarithmic number of vectorised steps.

Both tokenizers treat a word with the white space before it apart from the
punctuation and the words around it, and words repeat.  So each distinct word is
encoded and aligned once, and a document is put together from its words.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockcast.llm.frames import stage

_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_WORDS = re.compile(
    f"[{_SPACE}]*[A-Za-z\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\u024f]++(?=[\\x00-@\\[-`{{-\\x7f]|$)"  # Latin letters that surely end here
    f"|[{_SPACE}]*[^{_SPACE}]+(?:\\r[{_SPACE}]*[^{_SPACE}]*)*"  # some pieces join punctuation to a carriage return
    f"|[{_SPACE}]+"
)
# Documents whose words are looked up, and their new words aligned, at once.
SLICE = 256
# Id pairs whose counts are sent to every task, at most: the most frequent ones.
COMMON_PAIRS = 1 << 16
_B_BITS = 32


def groups_of(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B, the number of the B token that ends its group.

    Tokens are given by the byte offsets at which they end, in order; both sides
    end at the same byte.
    """
    n = len(ends_a)
    # the overlapping token that reaches farthest is the one holding a token's last byte
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    own = n + np.arange(len(ends_b))
    point = np.concatenate([n + over_a, np.where(ends_a[over_b] > ends_b, over_b, own)]) if n else own
    while True:
        further = point[point]
        if (further == point).all():
            return point[:n] - n, point[n:] - n
        point = further


def _byte_of_char() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others follow from U+0100 on, in order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in own)
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class WordAligner:
    """Encodes and aligns words, remembering up to ``cache_words`` of them."""

    def __init__(self, byte_path: str, piece_path: str, cache_words: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(byte_path)
        self._a.encode_special_tokens = True
        self._a.no_padding()
        self._a.no_truncation()
        self._b = SentencePieceProcessor(model_file=piece_path)
        chars = _byte_of_char()
        entries = [self._a.id_to_token(i) or "" for i in range(self._a.get_vocab_size())]
        self._bytes_a = [bytes(chars[c] for c in e) if all(c in chars for c in e) else e.encode() for e in entries]
        pieces = range(self._b.get_piece_size())
        self._bytes_b = [bytes([int(self._b.id_to_piece(i)[3:5], 16)]) if self._b.is_byte(i)
                         else self._b.id_to_piece(i).replace("▁", " ").encode() for i in pieces]
        self._line = len(self._b.encode("\n"))
        self._size_a, self._size_b = (np.array([len(x) for x in t]) for t in (self._bytes_a, self._bytes_b))
        # the text of each id in a list of groups: amid its side of a group, and at the end
        self._text_a, self._text_b = (np.array([[f"{i}," for i in range(n)], [f"{i}{end}" for i in range(n)]], object)
                                      for n, end in ((len(self._bytes_a), "|"), (len(self._bytes_b), ";")))
        self._cache: dict[str, tuple | None] = {}
        self._cache_words = cache_words

    def _learn(self, words: list[str]) -> None:
        ids_a = [e.ids for e in self._a.encode_batch_fast(words, add_special_tokens=False)]
        # after a line break, which no piece joins to anything, no space is put before the word
        ids_b = [ids[self._line:] for ids in self._b.encode(["\n" + w for w in words], num_threads=1)]
        known = []
        for w, a, b in zip(words, ids_a, ids_b, strict=True):
            data = w.encode()
            if b"".join(map(self._bytes_a.__getitem__, a)) == data == b"".join(map(self._bytes_b.__getitem__, b)):
                known.append((w, a, b))
            else:
                self._cache[w] = None
        if not known:
            return
        a, b = (np.array([i for row in known for i in row[side]]) for side in (1, 2))
        ends_a, ends_b = np.cumsum(self._size_a[a]), np.cumsum(self._size_b[b])
        last_a, last_b = groups_of(ends_a, ends_b)
        closes_b = last_b == np.arange(len(b))
        closes_a = np.diff(last_a, append=-1) != 0
        links = (a[closes_a].astype(np.int64) << _B_BITS) | b[closes_b]
        # A's and B's ids of one group side by side
        texts = np.concatenate([self._text_a[closes_a.astype(int), a], self._text_b[closes_b.astype(int), b]])
        texts = texts[np.argsort(np.concatenate([2 * last_a, 2 * last_b + 1]), kind="stable")].tolist()
        before = np.concatenate([[0], np.cumsum(closes_b)])
        i = j = 0
        for w, ids_a, ids_b in known:
            n, m = len(ids_a), len(ids_b)
            self._cache[w] = ("".join(texts[i + j: i + j + n + m]), links[before[j]: before[j + m]].tobytes(), n, m)
            i, j = i + n, j + m

    def align(self, texts: Iterable[str | None]) -> list[tuple[int, int, np.ndarray, str]]:
        """Per text: its number of tokens of A and of B, its links, and its groups as text.

        Texts without tokens, or which either side does not give back, have none.
        """
        cut = [_WORDS.findall(" " + t) if t else [] for t in texts]
        words = {w for one in cut for w in one}
        if len(self._cache) + len(words) > self._cache_words:
            self._cache.clear()
        new = [w for w in words if w not in self._cache]
        if new:
            self._learn(new)
        out = []
        for one in cut:
            found = list(map(self._cache.__getitem__, one))
            if not found or None in found:
                out.append((0, 0, np.empty(0, np.int64), ""))
                continue
            groups, links, n_a, n_b = zip(*found, strict=True)
            out.append((sum(n_a), sum(n_b), np.frombuffer(b"".join(links), np.int64), "".join(groups)[:-1]))
        return out


@functools.lru_cache(maxsize=1)
def _aligner(byte_path: str, piece_path: str) -> WordAligner:
    return WordAligner(byte_path, piece_path)


_SCHEMA = pa.schema([("row", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_links", pa.int64()),
                     ("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))])


def _align_documents(docs: DataFrame, byte_path: str, piece_path: str, id_col: str, text_col: str) -> DataFrame:
    """Counts and digest of each document, and how often each pair of ids is linked in it."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = _aligner(byte_path, piece_path), TaskContext.get().partitionId() << 40
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part, rows = batch.slice(start, SLICE), []
                for n_a, n_b, links, groups in aligner.align(t.as_py() for t in part.column(0)):
                    pairs, times = np.unique(links, return_counts=True)
                    digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                    rows.append((row, n_a, n_b, len(links), digest, pairs, times.astype(np.int32)))
                    row += 1
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _SCHEMA, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(1), *columns], ["_id", *_SCHEMA.names])

    fields = "row long, n_a long, n_b long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
    return docs.select(F.col(text_col).alias("_text"), F.col(id_col).alias("_id")).mapInArrow(run, f"_id {kind}, {fields}")


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text",
                     common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """How the tokens of a byte-level BPE (A) and a sentencepiece model (B) fit together in each document.

    Both read a space and the text.  A link is a token of A and one of B that end
    at the same byte.  Per document, repeated and null ids included, the result
    has the numbers of tokens, groups and links; ``n_best``, the links whose pair
    of ids is linked at least as often in the whole corpus as any other with the
    same B id; ``count_sum``, the corpus counts summed over the links; and a
    digest of the groups.  Null and empty texts, and texts that a tokenizer does
    not give back byte by byte, have no tokens: zeros and an empty digest.

    Counts of the ``common_pairs`` most frequent pairs are sent to all tasks;
    they make up most links and all hot keys.  The others are joined.
    """
    found = stage(_align_documents(docs, byte_path, piece_path, id_col, text_col), "alignment")
    links = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.*")
    counts = links.groupBy("pairs").agg(F.sum("times").alias("n"))
    same_b = Window.partitionBy(F.col("pairs").bitwiseAND((1 << _B_BITS) - 1))  # as many rows as A has ids, at most
    counts = stage(counts.withColumn("best", (F.col("n") == F.max("n").over(same_b)).cast("int")), "pair-counts")
    common = F.broadcast(counts.orderBy(F.desc("n"), "pairs").limit(common_pairs))  # common_pairs bounds it

    def per_row(rows: DataFrame) -> DataFrame:
        return rows.groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))

    sums = per_row(links.join(common, "pairs")).unionByName(per_row(links.join(common, "pairs", "left_anti").join(counts, "pairs")))
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    totals = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return found.drop("pairs", "times").join(sums, "row", "left").select(
        F.col("_id").alias(id_col), "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", *totals, "groups_sha256")
