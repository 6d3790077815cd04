"""64-bit hashes of words and of word sequences, computed over many texts at once with numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Texts are joined into one byte buffer, so the cost is a few passes over the bytes
and no Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

CHUNK_BYTES = 1_000_000
"""Texts are worked on in groups of about this many bytes, and longer ones in parts of that size, which
bounds the working memory."""

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES_FOLDED = _BYTE_VALUES.copy()
_BYTE_VALUES_FOLDED[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_IS_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_WINDOW_BASE = 0xD1342543DE82EF95

_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the byte base and of its inverse (mod 2^64) for positions below ``size``."""
    global _powers, _inverse_powers
    if len(_powers) < size:
        steps = np.full(max(size, CHUNK_BYTES + CHUNK_BYTES // 8), _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = _BASE_INVERSE
        _inverse_powers = np.multiply.accumulate(steps)
    return _powers, _inverse_powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def in_chunks(texts: Iterable[str | None], most: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, encoded texts) for groups of about ``most`` bytes; null is empty."""
    first, group, size = 0, [], 0
    for i, text in enumerate(texts):
        data = b"" if text is None else text.encode("utf-8", "replace")
        if group and size + len(data) > most:
            yield first, group
            first, group, size = i, [], 0
        group.append(data)
        size += len(data)
    if group:
        yield first, group


def parts(text: bytes, most: int = CHUNK_BYTES) -> list[bytes]:
    """``text`` in parts of about ``most`` bytes, cut at single ASCII spaces, which are left out. Words
    stay whole, so a part is longer where no space comes earlier."""
    found, start = [], 0
    while len(text) - start > most:
        cut = text.rfind(b" ", start + 1, start + most)
        cut = text.find(b" ", start + most) if cut < 0 else cut
        if cut < 0:
            break
        found.append(text[start:cut])
        start = cut + 1
    return [*found, text[start:]]


def hash_words(
    texts: Sequence[bytes], fold_case: bool = False, split_at_marks: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word of every text in order, offsets): text ``i`` owns the words
    ``offsets[i]:offsets[i + 1]``. ``fold_case`` treats A-Z as a-z; ``split_at_marks`` treats every
    ASCII character that is no letter or digit as white space."""
    if any(len(t) > CHUNK_BYTES for t in texts) and len(cut := [parts(t) for t in texts]) < sum(map(len, cut)):
        done = [[hash_words([p], fold_case, split_at_marks)[0] for p in own] for own in cut]
        counts = [sum(map(len, own)) for own in done]
        return np.concatenate([h for own in done for h in own]), np.concatenate(([0], np.cumsum(counts)))
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    starts, ends = spans_outside((_IS_BREAK if split_at_marks else _IS_SPACE)[data])
    text_starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    return hash_spans(data, starts, ends, fold_case), np.searchsorted(starts, text_starts)


def spans_outside(gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the maximal runs of False in ``gap``, whose last value is True."""
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    if not gap[0]:
        edges = np.concatenate(([0], edges))
    return edges[0::2], edges[1::2]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hash of the bytes of every span of ``data``."""
    powers, inverse = _power_tables(len(data) + 1)
    values = (_BYTE_VALUES_FOLDED if fold_case else _BYTE_VALUES)[data]
    values *= powers[: len(data)]
    totals = np.cumsum(values, dtype=np.uint64)
    before = np.where(starts > 0, totals[starts - 1], np.uint64(0))
    return mix((totals[ends - 1] - before) * inverse[starts] + (ends - starts).astype(np.uint64))


def hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``width`` consecutive words (one per start position)."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total, covered = None, 0
    power, span = words, 1
    base = _WINDOW_BASE
    remaining = width
    while True:
        if remaining & 1:
            part = power[covered : covered + count]
            total = part.copy() if total is None else total * np.uint64(base) + part
            covered += span
        remaining >>= 1
        if not remaining:
            return mix(total)
        power = power[:-span] * np.uint64(base) + power[span:]
        base = base * base % 2**64
        span *= 2


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(start position, text index) of every run of ``width`` words that lies within one text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.concatenate(([0], np.cumsum(counts)))[:-1]
    return np.arange(len(text)) - first[text] + offsets[:-1][text], text


def shingle_sets(
    texts: Sequence[bytes], width: int, fold_case: bool = True, keep_short: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct shingle hashes of every text, offsets), shingles of ``width`` words.

    A text with fewer words has its whole word sequence as its only shingle when ``keep_short``,
    else none; a text without words has none.
    """
    words, offsets = hash_words(texts, fold_case)
    starts, owner = window_starts(offsets, width)
    shingles = hash_windows(words, width)[starts] if len(starts) else np.zeros(0, dtype=np.uint64)
    counts = np.diff(offsets)
    if keep_short:
        short = np.flatnonzero((counts > 0) & (counts < width))
        whole = np.array(
            [hash_windows(words[offsets[i] : offsets[i + 1]], int(counts[i]))[0] for i in short], dtype=np.uint64
        )
        shingles = np.concatenate((shingles, whole ^ np.uint64(0x5851F42D4C957F2D)))
        owner = np.concatenate((owner, short))
    sets = [np.unique(part) for part in _split(shingles, owner, len(texts))]
    sizes = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
    return (np.concatenate(sets) if sets else shingles), sizes.astype(np.int64)


def _split(values: np.ndarray, owner: np.ndarray, n: int) -> list[np.ndarray]:
    if len(owner) and np.any(owner[1:] < owner[:-1]):
        order = np.argsort(owner, kind="stable")
        values, owner = values[order], owner[order]
    cuts = np.searchsorted(owner, np.arange(n + 1))
    return [values[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
