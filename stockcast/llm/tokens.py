"""Exact tokenisation at corpus speed.

The tokenizers of the ``tokenizers`` library never join characters across the
start of a run of white space, nor from a letter to punctuation or a digit.  So
a text's ids are the ids of its words (each with the white space before it) and
of the punctuation after them, one after the other.  Words repeat, so each
distinct piece is encoded once and its ids are kept as bytes; a text is then
one ``bytes.join``.

Most new pieces are plain words of letters.  The tokenizer always prepares those
for its model in the same way, letter by letter, so they go straight to the model.

Where a tokenizer takes capitals for small letters, texts get small ones first:
then there are fewer different words.
"""

from __future__ import annotations

import functools
import os
import re
import string
from array import array
from collections.abc import Iterable, Iterator
from typing import TYPE_CHECKING

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# White space as the tokenizers' patterns understand it (Unicode White_Space);
# Python's own class also holds the separators U+001C to U+001F.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# Without U+0130: in lower case it ends in a mark that joins the punctuation after it.
_LATIN = "A-Za-z\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\u012f\\u0131-\\u024f"
_PIECES = re.compile(
    " [a-z]++(?=[\\x00-@])|"  # most words, found sooner than by the next line, which holds them too
    f"[{_SPACE}]*[{_LATIN}]++(?=[\\x00-@\\[-`{{-\\x7f]|$)"  # a word of Latin letters that surely ends here
    f"|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+"
)

ID_BYTES = 4


def plain_words(tokenizer: Tokenizer) -> tuple[re.Pattern, dict[int, str]]:
    """Which words can go straight to a tokenizer's model, and how it writes their characters there.

    A character counts if the tokenizer's own normalizer and splitter turn it
    into one part.  Where they don't treat a word as the sum of its letters, join
    a line break to it, or look for whole words to keep as tokens, the pattern
    matches nothing.
    """
    def parts(text: str) -> list[str]:
        text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [p for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else [text]

    written = {c: parts(c) for c in map(chr, range(0x250)) if re.match(f"[{_LATIN}]", c)}
    table = {ord(c): p[0] for c, p in written.items() if len(p) == 1}
    letters = "".join(map(chr, table))
    table[ord(" ")] = parts(" " + letters)[0].removesuffix(letters.translate(table))
    as_letters = all(parts(word) == [word.translate(table)] and parts("\n" + word) == [*parts("\n"), word.translate(table)]
                     for word in (letters, " " + letters, " " + letters[::-1]))
    if not letters or not as_letters or not all(t.special for t in tokenizer.get_added_tokens_decoder().values()):
        return re.compile("(?!)"), {}
    return re.compile(f" ?(?:[a-z]+|[{letters}]+)"), table


def ignores_case(tokenizer: Tokenizer) -> bool:
    """Whether a tokenizer's normalizer makes A-Z small before anything else looks at them."""
    text = "".join(map(chr, range(0x100)))
    texts = [text, text[::-1], " ".join(text)]
    return tokenizer.normalizer is not None and all(t.special for t in tokenizer.get_added_tokens_decoder().values()) and all(
        tokenizer.normalizer.normalize_str(t) == tokenizer.normalizer.normalize_str(small_letters(t)) for t in texts)


def small_letters(text: str) -> str:
    """A text with a-z for A-Z; one with characters above U+00FF stays as it is.

    Among those are marks that join a small letter but not its capital.
    """
    try:
        return text.encode("latin-1").lower().decode("latin-1")
    except UnicodeEncodeError:
        return text


class WordIds(dict):
    """The ids of words as bytes; a word that is not there yet is encoded when asked for.

    ``earlier`` are words known from before, which are taken over when they occur.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.earlier: dict[str, bytes] = {}
        self._encode, self._model = tokenizer.encode, tokenizer.model
        pattern, self._table = plain_words(tokenizer)
        self._plain = pattern.fullmatch
        self._ascii = all(self._plain(c) for c in string.ascii_letters)

    def __missing__(self, word: str) -> bytes:
        letters = word[1:] if word[0] == " " else word
        if word in self.earlier:
            found = self.earlier[word]
        elif self._ascii and letters.isascii() and letters.isalpha() or self._plain(word):
            found = array("I", [t.id for t in self._model.tokenize(word.translate(self._table))]).tobytes()
        elif word[0] == "\n" and self._plain(word[1:]):
            found = self["\n"] + self[word[1:]]
        else:
            found = array("I", self._encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = found
        return found


class WordCachedEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering words.

    ``cache_words`` bounds the memory: when that many words are held, those that
    did not occur lately are forgotten.  Strings of special tokens inside a text are ordinary text.
    """

    def __init__(self, path: str, cache_words: int = 700_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self.vocabulary_size = tokenizer.get_vocab_size()
        self._cache = WordIds(tokenizer)
        self._cache_words = cache_words
        self._fold = small_letters if ignores_case(tokenizer) else str

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as bytes; a null text is an empty one."""
        for text in texts:
            if len(self._cache) > self._cache_words // 2:
                self._cache.earlier = dict(self._cache)
                self._cache.clear()
            yield b"".join(map(self._cache.__getitem__, _PIECES.findall(self._fold(text or ""))))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordCachedEncoder:
    """One encoder per tokenizer file and Python worker, kept between tasks."""
    return WordCachedEncoder(path)
