"""Encode texts with a tokenizers file, one encoding per distinct word instead of one per text.

These tokenizers never let a token reach across white space, so a text's tokens are its words'
tokens in order. Each Python worker remembers the words it has encoded, up to a bound. Texts where
that rule doesn't hold (they contain a special token's string or unusual white space) are encoded
whole, so the ids are always the library's own.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

REMEMBERED_WORDS = 1_000_000
"""A worker forgets its words once it holds this many, which bounds its memory."""
WORDS_PER_CALL = 10_000


@functools.cache
def load(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_all(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class WordMemory:
    """What a worker remembers of one tokenizer: a value for each word it has met."""

    def __init__(self, encode: Callable[[list], Iterable], limit: int = REMEMBERED_WORDS):
        self.encode, self.limit, self.known = encode, limit, {}

    def learn(self, texts: list[list]) -> dict:
        if len(self.known) > self.limit:
            self.known = {}
        new = list(set(chain.from_iterable(texts)).difference(self.known))
        for i in range(0, len(new), WORDS_PER_CALL):
            part = new[i : i + WORDS_PER_CALL]
            self.known.update(zip(part, self.encode(part), strict=True))
        return self.known


@functools.cache
def _specials(path: str) -> tuple[bytes, ...]:
    return tuple(t.content.encode() for t in load(path).get_added_tokens_decoder().values())


@functools.cache
def _word_counts(path: str) -> WordMemory:
    return WordMemory(lambda words: map(len, encode_all(load(path), [w.decode() for w in words])))


def count_tokens(path: str, texts: list[bytes]) -> list[int]:
    """Tokens of each text for a tokenizer that drops white space and splits at it."""
    plain = [not any(s in text for s in _specials(path)) for text in texts]
    words = [text.split() if ok else [] for text, ok in zip(texts, plain)]
    known = _word_counts(path).learn(words)
    return [
        sum(map(known.__getitem__, own)) if ok else len(encode_all(load(path), [text.decode()])[0])
        for text, own, ok in zip(texts, words, plain)
    ]


_ODD_SPACE = (b"\t", b"\r", b"\v", b"\f", b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", b"\xe3\x80\x80", b"\xe2\x81\x9f")
_SPACE_SYMBOLS = "ĠĊ"
"""How byte-level vocabularies spell a space and a line feed."""
_GENERAL_PUNCTUATION = b"\xe2\x80"


def _evenly_spaced(text: bytes) -> bool:
    """Whether all white space is single spaces and line feeds between words."""
    if any(s in text for s in _ODD_SPACE):
        return False
    if _GENERAL_PUNCTUATION in text and any(chr(c).encode() in text for c in (*range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F)):
        return False
    return len(text.split()) == text.count(b" ") + text.count(b"\n") + 1


@functools.cache
def _word_ids(path: str) -> WordMemory:
    vocabulary = load(path).get_vocab()
    begins = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    begins[[i for token, i in vocabulary.items() if token[0] in _SPACE_SYMBOLS]] = True

    def encode(words: list[bytes]) -> Iterable[bytes]:
        # Encoded as one text, which costs a third of single words: each starts with white space.
        text = b"".join([w if w[:1] == b"\n" else b" " + w for w in words]).decode()
        ids = np.array(encode_all(load(path), [text])[0], dtype=np.uint32)
        cuts = (4 * np.flatnonzero(begins[ids])).tolist()
        data = ids.tobytes()
        return (data[a:b] for a, b in zip(cuts, [*cuts[1:], len(data)], strict=True))

    return WordMemory(encode)


def encode_ids(path: str, texts: list[bytes]) -> list[np.ndarray]:
    """Token ids (uint32) of each text for a byte-level tokenizer that keeps white space.

    A word is encoded with the space or line feed before it. A line feed is a token of its own, so
    the first word is encoded after an added one, whose token is dropped.
    """
    even = [_evenly_spaced(t) and not any(s in t for s in _specials(path)) for t in texts]
    words = [(b"\n" + t).replace(b"\n", b" \n").split(b" ")[1:] if ok else [] for t, ok in zip(texts, even)]
    known = _word_ids(path).learn(words)
    return [
        np.frombuffer(b"".join(map(known.__getitem__, own)), dtype=np.uint32)[1:]
        if ok
        else np.array(encode_all(load(path), [text.decode()])[0], dtype=np.uint32)
        for text, own, ok in zip(texts, words, even)
    ]
