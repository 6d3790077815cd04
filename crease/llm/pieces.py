"""Encode and decode texts with the pieces of a SentencePiece model, many words at a time.

Texts are cut into words, and words wherever no piece could join two characters. Parts of equal
length form a matrix of characters and advance together. Hashes of all their short
substrings are looked up among the sorted hashes of the model's pieces, which gives every span's
score at once. A unigram model's best segmentation then comes from a Viterbi pass over the columns,
which keeps, for each position, the best last piece. A BPE model is defined by merges instead: each
word repeatedly joins its best-scoring neighbours, all words in step. Characters without a piece
become their UTF-8 bytes.
"""

from __future__ import annotations

import functools
import heapq
import re
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from crease.llm.subwords import WordMemory
from crease.llm.word_hashes import in_chunks, mix

SPACE = "▁"
LONG_WORD = 256
"""Longer words are merged one by one with a queue, as steps in matrices grow with the square."""
REMEMBERED_PARTS = 400_000
"""A worker forgets the parts of words it has met once it holds this many, at about 0.3 KB each."""
TEXT_BYTES = 1_000_000
"""Texts are encoded in groups of about this many bytes, which bounds the working memory."""
UNKNOWN_PENALTY = 10.0
"""How far an unknown character scores below the worst piece."""

_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOW_BITS = np.uint64((1 << 20) - 1)
_NORMAL, _UNKNOWN, _USER, _UNUSED, _BYTE = 1, 2, 4, 5, 6
_UNIGRAM, _BPE = 1, 2


class PieceModel:
    """A SentencePiece model file without text normalisation rules of its own."""

    def __init__(self, path: str):
        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            proto.ParseFromString(f.read())
        rules = proto.normalizer_spec
        self.merges = proto.trainer_spec.model_type == _BPE
        if proto.trainer_spec.model_type not in (_UNIGRAM, _BPE) or rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("only unigram and BPE models that keep texts as they are can be used")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        usable = [(i, p) for i, p in enumerate(proto.pieces) if p.type in (_NORMAL, _USER)]
        if any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for _, p in usable):
            raise ValueError("pieces that span several words are not supported")
        self.longest = max(len(p.piece) for _, p in usable)
        keys = np.empty(len(usable), dtype=np.uint64)
        self.joined = np.zeros(1 << 20, dtype=bool)
        lengths = np.array([len(p.piece) for _, p in usable])
        for length in np.unique(lengths).tolist():
            same = np.flatnonzero(lengths == length)
            characters = _characters([usable[i][1].piece for i in same.tolist()])
            keys[same] = _span_hashes(characters)(length)[0]
            self.joined[_neighbours(characters)] = True
        order = np.argsort(keys)
        self.keys = keys[order]
        self.maybe = np.zeros(int(_LOW_BITS) + 1, dtype=bool)
        self.maybe[keys & _LOW_BITS] = True
        self.ids = np.array([i for i, _ in usable], dtype=np.int32)[order]
        self.scores = np.array([p.score for _, p in usable], dtype=np.float32)[order]
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == _UNKNOWN)
        self.unknown_score = float(self.scores.min()) - UNKNOWN_PENALTY
        self.text = [
            bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE
            else p.piece.replace(SPACE, " ").encode() if p.type in (_NORMAL, _USER)
            else " ⁇ ".encode() if p.type == _UNKNOWN else b""
            for p in proto.pieces
        ]
        self.parts = WordMemory(self._encode_parts, REMEMBERED_PARTS)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Piece ids (int32) of each text."""
        parts = self._cut([self.prefix + t.decode().replace(" ", SPACE) if t else "" for t in texts])
        known = self.parts.learn(parts)
        return [np.frombuffer(b"".join(map(known.__getitem__, own)), dtype=np.int32) for own in parts]

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for."""
        data = b"".join(map(self.text.__getitem__, ids.tolist()))
        return data[len(self.prefix) and data[:1] == b" " :].decode("utf-8", "replace")

    def _cut(self, texts: list[str]) -> list[list[str]]:
        """Parts of each text that are segmented on their own: words with the spaces before them,
        cut further wherever no piece holds the two characters that meet. Far fewer parts than
        words are new."""
        text = "".join(texts)
        if not text:
            return [[] for _ in texts]
        characters = _characters([text])
        space = characters[0] == ord(SPACE)
        begins = np.ones(len(text), dtype=bool)
        begins[1:] = space[1:] & ~space[:-1]
        if self.bytes:  # else neighbouring unknown characters make one id, so they stay together
            begins[1:] |= ~self.joined[_neighbours(characters)[0]]
        ends = np.cumsum([len(t) for t in texts])
        begins[ends[ends < len(text)]] = True
        at = np.flatnonzero(begins)
        last = np.searchsorted(at, ends).tolist()
        at = at.tolist()
        parts = [text[a:b] for a, b in zip(at, [*at[1:], len(text)])]
        return [parts[a:b] for a, b in zip([0, *last], last)]

    def _encode_parts(self, words: list[str]) -> Iterable[bytes]:
        by_length = defaultdict(list)
        for i, word in enumerate(words):
            by_length[len(word)].append(i)
        out: list[bytes] = [b""] * len(words)
        for length, group in by_length.items():
            size = max(1, 2_000_000 // (length * min(length, self.longest)))
            for a in range(0, len(group), size):
                chosen = group[a : a + size]
                for i, ids in zip(chosen, self._encode_equal([words[i] for i in chosen], length)):
                    out[i] = ids
        return out

    def _encode_equal(self, words: list[str], length: int) -> list[bytes]:
        """Segment words of one length together."""
        spans = min(length, self.longest)
        ids = np.full((len(words), length, spans + 1), -1, dtype=np.int32)
        scores = np.full((len(words), length, spans + 1), -np.inf, dtype=np.float32)
        span_hash = _span_hashes(_characters(words))
        for size in range(1, spans + 1):
            hashes = span_hash(size)
            # Most spans are no piece, and their low bits tell so without a search.
            start, word = np.nonzero(self.maybe[hashes & _LOW_BITS])
            hashes = hashes[start, word]
            at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
            hit = self.keys[at] == hashes
            start, word, at = start[hit], word[hit], at[hit]
            ids[word, start, size] = self.ids[at]
            scores[word, start, size] = self.scores[at]
        if not self.merges:
            sizes = _best_path(scores, np.float32(self.unknown_score))
        elif length <= LONG_WORD:
            sizes = _merge(scores)
        else:
            sizes = np.stack([_merge_one(s) for s in scores])
        rows, starts = np.nonzero(sizes)
        chosen = ids[rows, starts, sizes[rows, starts]]
        ends = np.searchsorted(rows, np.arange(len(words)), side="right").tolist()
        data, firsts = chosen.tobytes(), [0, *ends[:-1]]
        out = [data[4 * a : 4 * b] for a, b in zip(firsts, ends)]
        for row in np.unique(rows[chosen < 0]).tolist():
            own = slice(firsts[row], ends[row])
            out[row] = np.array(self._with_bytes(words[row], starts[own], chosen[own]), dtype=np.int32).tobytes()
        return out

    def _with_bytes(self, word: str, starts: np.ndarray, chosen: np.ndarray) -> list[int]:
        out = []
        for start, piece in zip(starts.tolist(), chosen.tolist()):
            if piece >= 0:
                out.append(piece)
            elif self.bytes:
                out += [self.bytes[b] for b in word[start].encode()]
            elif not out or out[-1] != self.unknown:
                out.append(self.unknown)
        return out


@functools.cache
def load(path: str) -> PieceModel:
    return PieceModel(path)


def _characters(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(len(words), -1)


def _neighbours(characters: np.ndarray) -> np.ndarray:
    """A 20-bit hash of each pair of neighbouring characters in a row."""
    pairs = characters[:, :-1] * np.uint32(0x9E3779B1) + characters[:, 1:] * np.uint32(0x85EBCA77)
    return pairs >> np.uint32(12)


def _span_hashes(characters: np.ndarray):
    """A function of a size that hashes all spans of that size: one row per start, one column per word."""
    length = characters.shape[1]
    powers = np.full(length + 1, _BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.zeros((length + 1, len(characters)), dtype=np.uint64)
    values = mix(characters.astype(np.uint64) + np.uint64(1)).T
    for i in range(length):
        sums[i + 1] = sums[i] * _BASE + values[i]
    return lambda size: sums[size:] - sums[: length - size + 1] * powers[size]


def _best_path(scores: np.ndarray, unknown: np.float32) -> np.ndarray:
    """Viterbi: sizes[w, i] is the size of the piece that starts at i, 0 where none does."""
    words, length, spans = scores.shape
    best = np.full((length + 1, words), -np.inf, dtype=np.float32)
    last = np.ones((length + 1, words), dtype=np.int32)
    best[0] = 0
    for end in range(1, length + 1):
        for size in range(min(end, spans - 1), 0, -1):
            piece = scores[:, end - size, size]
            if size == 1:
                piece = np.where(piece == -np.inf, unknown, piece)
            total = best[end - size] + piece
            better = total > best[end]
            best[end][better], last[end][better] = total[better], size
    sizes = np.zeros((words, length), dtype=np.int32)
    at, every = np.full(words, length), np.arange(words)
    while (active := at > 0).any():
        size = last[at, every]
        sizes[every[active], (at - size)[active]] = size[active]
        at = np.where(active, at - size, 0)
    return sizes


def _merge(scores: np.ndarray) -> np.ndarray:
    """Merges in step: every word joins its best pair, the leftmost of equals, until none is left."""
    words, length, spans = scores.shape
    sizes = np.ones((words, length), dtype=np.int32)
    active = np.arange(words)
    at = np.arange(length)
    pair = np.full((words, length), -np.inf, dtype=np.float32)
    if spans > 2 and length > 1:
        pair[:, :-1] = scores[:, : length - 1, 2]
    while len(active):
        place = pair[active].argmax(axis=1)
        going = pair[active, place] > -np.inf
        active, place = active[going], place[going]
        if not len(active):
            break
        right = place + sizes[active, place]
        sizes[active, place] += sizes[active, right]
        sizes[active, right] = 0
        pair[active, right] = -np.inf
        before = np.where((sizes[active] > 0) & (at < place[:, None]), at, -1).max(axis=1)
        for start, rows in ((place, active), (before[before >= 0], active[before >= 0])):
            middle = start + sizes[rows, start]
            inside = middle < length
            joined = np.where(inside, sizes[rows, start] + sizes[rows, np.minimum(middle, length - 1)], spans)
            found = scores[rows, start, np.minimum(joined, spans - 1)]
            pair[rows, start] = np.where(joined < spans, found, -np.inf)
    return sizes


def _merge_one(scores: np.ndarray) -> np.ndarray:
    """The same merges for one long word, with a queue of pairs."""
    length, spans = scores.shape
    sizes, before = [1] * length, list(range(-1, length - 1))
    queue: list[tuple[float, int, int, int]] = []

    def offer(start: int) -> None:
        middle = start + sizes[start]
        if start >= 0 and middle < length:
            joined = sizes[start] + sizes[middle]
            if joined < spans and scores[start, joined] > -np.inf:
                heapq.heappush(queue, (-float(scores[start, joined]), start, sizes[start], joined))

    for i in range(length - 1):
        offer(i)
    while queue:
        _, start, size, joined = heapq.heappop(queue)
        middle = start + size
        if sizes[start] != size or middle >= length or sizes[middle] != joined - size:
            continue
        sizes[start], sizes[middle] = joined, 0
        if start + joined < length:
            before[start + joined] = start
        offer(start)
        if before[start] >= 0:
            offer(before[start])
    return np.array(sizes, dtype=np.int32)


def _encode_batch(texts: pa.Array, path: str) -> pa.ListArray:
    found, sizes = [np.zeros(0, dtype=np.int32)], [0]
    for _, group in in_chunks((t.as_py() for t in texts), TEXT_BYTES):
        rows = load(path).encode(group)
        sizes += map(len, rows)
        found.append(np.concatenate(rows))
    return pa.ListArray.from_arrays(np.cumsum(sizes, dtype=np.int32), np.concatenate(found))


def _decode_batch(rows: pa.ListArray, path: str) -> pa.Array:
    flat, ends = rows.flatten().to_numpy(), np.cumsum(rows.value_lengths().to_numpy()).tolist()
    return pa.array((load(path).decode(flat[a:b]) for a, b in zip([0, *ends], ends)), type=pa.string(), size=len(rows))


def encoded(text: Column, path: str) -> Column:
    """Piece ids (array<int>) of whole texts with the model file at ``path``, readable on every
    executor; empty for null and empty texts."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _encode_batch(texts, path)

    return ids(F.coalesce(text, F.lit("")))


def decoded(ids: Column, path: str) -> Column:
    """The texts that arrays of piece ids stand for; null ids give an empty text."""

    @F.arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        return _decode_batch(rows, path)

    return texts(F.coalesce(ids, F.expr("cast(array() as array<int>)")))


def encoded_and_decoded(text: Column, path: str) -> Column:
    """Struct of the ``ids`` of ``encoded`` and the ``text`` decoded from them, in one pass: one
    Python worker a task instead of two, and the ids travel once."""

    @F.arrow_udf("struct<ids:array<int>,text:string>")
    def both(texts: pa.Array) -> pa.Array:
        ids = _encode_batch(texts, path)
        return pa.StructArray.from_arrays([ids, _decode_batch(ids, path)], ["ids", "text"])

    return both(F.coalesce(text, F.lit("")))
