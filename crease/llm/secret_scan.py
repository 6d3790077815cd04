"""Secrets in texts: known forms by pattern, others by a linear-chain conditional random field.

A text is a sequence of tokens (runs of letters, digits and the marks that keys are made of). The
field tags each as the beginning of a secret, inside of one, or outside, from the token's shape, the
words and marks around it and the kind of text it stands in. It learns from snippets of the corpus
into which made-up credentials, and harmless look-alikes, are written.

Tags are found by Viterbi's algorithm. Most tokens are so far from being a secret that the best path
cannot pass through them: a bound on running sums finds those exactly, and only the short runs of
tokens between them are decoded.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.word_hashes import in_chunks, parts

BASE_KINDS = ("assign", "access", "hex")
"""Forms that are always reported, in the order in which spans with the same start are listed."""
LEARNED_KIND = "learned"
"""Spans that only the field found. None overlaps a span of the base forms."""

SNIPPETS = 6_000
"""At most about this many snippets of texts, one per text, are learned from."""
SNIPPET_CHARS = 240
EPOCHS = 12
BATCH = 500
LEARNING_RATE = 0.3
DECAY = 1e-4
MIN_CHARS = 6
"""Shorter finds of the field are not reported."""

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Byte classes: 0 outside of tokens, 1 marks that only join, then what tokens are made of.
_LOWER, _UPPER, _DIGIT, _OTHER = 2, 3, 4, 5
_CLASS = np.zeros(256, dtype=np.uint8)
_CLASS[[ord(c) for c in "+/.-"]] = 1
_CLASS[[ord(c) for c in string.ascii_lowercase]] = _LOWER
_CLASS[[ord(c) for c in string.ascii_uppercase]] = _UPPER
_CLASS[[ord(c) for c in string.digits]] = _DIGIT
_CLASS[ord("_")] = _CLASS[128:] = _OTHER
_VOWEL = np.zeros(256, dtype=bool)
_VOWEL[[ord(c) for c in "aeiouyAEIOUY"]] = True
_ASSIGNS, _QUOTES, _BREAKS = (np.isin(np.arange(256), [ord(c) for c in marks]) for marks in ("=:", "\"'`", "\n\r;{}"))

WORD_ROWS = 1 << 12
_BUCKETS = np.array([0, 1, 2, 3, 4, 6, 8, 10, 12, 16, 20, 24, 32, 48, 1 << 40])
_SIZES = (
    len(_BUCKETS) * 32,  # length and which classes occur
    len(_BUCKETS) * 8,  # length and changes of class
    len(_BUCKETS) * 8,  # length and share of vowels among lower-case letters
    8 * 8,  # marks before and after
    WORD_ROWS, WORD_ROWS, WORD_ROWS,  # word before, the one before that, word after
    16,  # kind of text
)
_FIRST_ROW = np.concatenate(([0], np.cumsum(_SIZES)))
_LETTER_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_PADDING = b" " * 8

OUTSIDE, BEGIN, INSIDE = 0, 1, 2


@dataclass
class _Tokens:
    """Tokens of a group of texts: where they start and end in the joined bytes, the text of each, and
    a row of weights per feature (features x tokens)."""

    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    rows: np.ndarray


def _tokens(texts: list[bytes]) -> _Tokens:
    lengths = np.array([len(t) + len(_PADDING) for t in texts])
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    data = np.frombuffer(_PADDING.join([*texts, b""]) + _PADDING, dtype=np.uint8)
    kind = _CLASS[data]
    solid = kind > 1
    inner = np.zeros(len(data), dtype=bool)
    inner[1:-1] = (kind[1:-1] == 1) & solid[2:] & solid[:-2]
    inside = solid | inner
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[0::2], edges[1::2]
    n = len(starts)
    if not n:
        return _Tokens(starts, ends, starts, np.zeros((len(_SIZES), 0), dtype=np.int32))
    owner = np.searchsorted(offsets, starts, side="right") - 1
    length = ends - starts
    size = np.searchsorted(_BUCKETS, length, side="right") - 1

    def counted(flags: np.ndarray, begin: np.ndarray = starts, end: np.ndarray = ends) -> np.ndarray:
        total = np.cumsum(flags, dtype=np.int32)
        return total[end - 1] - np.where(begin > 0, total[begin - 1], 0)

    lower, upper, digit = counted(kind == _LOWER), counted(kind == _UPPER), counted(kind == _DIGIT)
    other, joined = counted(kind == _OTHER), counted(inner)
    classes = (lower > 0) + 2 * (upper > 0) + 4 * (digit > 0) + 8 * (other > 0) + 16 * (joined > 0)
    changed = np.zeros(len(data), dtype=bool)
    changed[1:] = (kind[1:] != kind[:-1]) & inside[1:] & inside[:-1]
    changes = np.minimum(counted(changed), 7)
    vowels = np.minimum(8 * counted(_VOWEL[data]) // np.maximum(lower + upper, 1), 7)

    gap_starts, gap_ends = np.concatenate(([0], ends)), np.concatenate((starts, [len(data)]))
    gap_starts = np.minimum(gap_starts, gap_ends - 1)
    marks = sum(
        (counted(flags[data], gap_starts, gap_ends) > 0) * weight for flags, weight in ((_ASSIGNS, 1), (_QUOTES, 2), (_BREAKS, 4))
    )

    # A word is known by its first eight bytes, case aside, and its length.
    eight = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))[starts]
    word = (eight | np.uint64(0x2020202020202020)) & _LETTER_MASKS[np.minimum(length, 8)]
    word = (word ^ length.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - WORD_ROWS.bit_length() + 1)
    word = np.maximum(word.astype(np.int64), 1)

    def neighbour(shift: int) -> np.ndarray:
        """The word ``shift`` tokens on, 0 beyond the text."""
        out = np.zeros(n, dtype=np.int64)
        here, there = (slice(max(-shift, 0), n - max(shift, 0)), slice(max(shift, 0), n - max(-shift, 0)))
        if n > abs(shift):
            out[here] = np.where(owner[here] == owner[there], word[there], 0)
        return out

    # Texts differ by how many of their tokens follow an assignment and how many hold digits.
    per_text = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
    assigned = np.bincount(owner, weights=marks[:-1] & 1, minlength=len(texts)) / per_text
    numbered = np.bincount(owner, weights=digit > 0, minlength=len(texts)) / per_text
    text_kind = np.searchsorted([0.02, 0.1, 0.3], assigned) * 4 + np.searchsorted([0.02, 0.1, 0.3], numbered)

    rows = np.stack([
        size * 32 + classes, size * 8 + changes, size * 8 + vowels, marks[:-1] * 8 + marks[1:],
        neighbour(-1), neighbour(-2), neighbour(1), text_kind[owner],
    ]).astype(np.int32)
    return _Tokens(starts, ends, owner, rows + _FIRST_ROW[:-1, None].astype(np.int32))


@dataclass
class SecretModel:
    """``weights`` holds a score for BEGIN and INSIDE per feature row (OUTSIDE scores 0);
    ``moves[a, b]`` is the score of tag b after tag a."""

    weights: np.ndarray
    moves: np.ndarray

    def emissions(self, rows: np.ndarray) -> np.ndarray:
        """Scores of BEGIN and INSIDE for every token."""
        total = np.zeros((rows.shape[1], 2), dtype=np.float32)
        for feature in rows:
            total += self.weights[feature]
        return total

    def possible(self, scores: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Tokens that the best path may tag as part of a secret.

        The end of a secret could always be left off instead. So from each of its tokens on, some sum
        of scores, each at most ``gain`` with its transition, must make up for what leaving costs.
        """
        m = self.moves
        enter = max(m[:, BEGIN].max(), m[BEGIN, INSIDE], m[INSIDE, INSIDE]) - m[OUTSIDE, OUTSIDE]
        leave = max(m[a, x] - m[OUTSIDE, x] for a in (BEGIN, INSIDE) for x in (OUTSIDE, BEGIN))
        leave = max(leave, leave + m[OUTSIDE, OUTSIDE] - min(m[BEGIN, OUTSIDE], m[INSIDE, OUTSIDE]))
        gain = scores.max(axis=1).astype(np.float64) + enter
        # No secret reaches across texts: a fall between them that nothing makes up for.
        fall = np.abs(gain).sum() / max(len(gain), 1) * 1000 + 1e4
        sums = np.cumsum(gain) - fall * owner
        before = sums - gain
        best = np.maximum.accumulate(sums[::-1])[::-1]
        return best + leave >= before - 1e-3

    def tags(self, scores: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The best tag of every token."""
        tags = np.zeros(len(scores), dtype=np.int8)
        at = np.flatnonzero(self.possible(scores, owner)) if len(scores) else np.zeros(0, np.int64)
        if not len(at):
            return tags
        cuts = np.flatnonzero((np.diff(at) > 1) | (np.diff(owner[at]) > 0)) + 1
        firsts = at[np.concatenate(([0], cuts))]
        sizes = np.diff(np.concatenate(([0], cuts, [len(at)])))
        order = np.argsort(-sizes, kind="stable")
        firsts, sizes = firsts[order], sizes[order]
        full = np.concatenate((np.zeros((len(scores), 1), np.float32), scores), axis=1)
        # Before and after each run the path is outside. Runs advance together, the longest first.
        state = np.full((len(firsts), 3), -np.inf)
        state[:, OUTSIDE] = 0.0
        back = []
        for step in range(int(sizes[0])):
            live = int(np.searchsorted(-sizes, -step, side="left"))
            ways = state[:live, :, None] + self.moves
            back.append(ways.argmax(axis=1).astype(np.int8))
            state[:live] = ways.max(axis=1) + full[firsts[:live] + step]
        tag = (state + self.moves[:, OUTSIDE]).argmax(axis=1)
        for step in range(int(sizes[0]) - 1, -1, -1):
            live = len(back[step])
            tags[firsts[:live] + step] = tag[:live]
            tag[:live] = back[step][np.arange(live), tag[:live]]
        return tags


# --------------------------------------------------------------------------------------------
# Learning

_KEYS = ("password", "passwd", "pwd", "secret", "client_secret", "token", "auth_token", "api_key", "apikey", "access key", "private_key",
         "credential", "Authorization: Bearer", "bearer", "login", "pass", "PASSWORD", "API_KEY", "db_password")
_HARMLESS = ("page", "total", "order", "version", "date", "id", "phone", "file", "name", "token", "secret", "password", "key", "size", "color")


def _credential(r: random.Random) -> tuple[str, str]:
    """(text before, value) of one made-up credential."""
    some = lambda letters, low, high: "".join(r.choices(letters, k=r.randint(low, high)))
    every = string.ascii_letters + string.digits
    value, long = r.choice([
        (some("0123456789abcdef", 32, 64), True), (some(every, 20, 60), True), ("AKIA" + some(string.ascii_uppercase + string.digits, 16, 16), True),
        (r.choice(["sk_live_", "ghp_", "xoxb-", "pk-"]) + some(every, 20, 40), True), (some(every + "+/", 24, 60), True),
        (some(every, 8, 16) + some(string.digits, 1, 2), False), (some(string.ascii_lowercase, 4, 8) + some(string.digits, 2, 4), False),
    ])
    quote = r.choice(['"', "'", "", ""])
    if long and r.random() < 0.3:
        return quote, value
    return r.choice(_KEYS) + r.choice([" = ", ": ", "=", ":", " is ", " "][: 6 if long else 5]) + quote, value


def _look_alike(r: random.Random) -> str:
    """Something harmless that has digits, marks or a secret's key word."""
    number = lambda low, high: str(r.randint(10**low, 10**high))
    word = lambda: "".join(r.choices(string.ascii_lowercase, weights=[8, 1, 3, 4, 12, 2, 2, 6, 7, 1, 1, 4, 2, 7, 8, 2, 1, 6, 6, 9, 3, 1, 2, 1, 2, 1], k=r.randint(3, 11)))
    return r.choice([
        lambda: number(0, 16), lambda: "-".join([number(3, 4), number(1, 2), number(1, 2)]), lambda: ".".join(number(0, 2) for _ in range(4)),
        lambda: f"{r.choice(['https://', ''])}www.{word()}.com/{'/'.join(word() for _ in range(r.randint(0, 3)))}/{'-'.join(word() for _ in range(r.randint(1, 5)))}{r.choice(['', '.html', '-' + number(1, 4)])}", lambda: f"{word()}.{word()}@{word()}.org", lambda: f"{word()}_{word()}_{word()}",
        lambda: f"{r.choice(_HARMLESS)}{r.choice([' = ', ': ', ' '])}{r.choice([word, lambda: number(0, 5)])()}", lambda: f"{word()}-{word()}-{word()}",
        lambda: "+" + number(9, 12), lambda: " ".join(number(3, 4) for _ in range(4)), lambda: word().upper() + number(1, 4), lambda: f"{word()}.{r.choice(['py', 'txt', 'pdf'])}",
        lambda: word().title() + word().title(), lambda: f"{r.choice(_HARMLESS)} {word()} {word()}",
    ])()


def _examples(snippets: list[str]) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
    """(text, spans of its secrets in bytes): each snippet with made-up credentials and look-alikes."""
    r = random.Random(11)
    # Few snippets are used again, each time with others written into them.
    for snippet in snippets * -(-SNIPPETS // len(snippets)):
        words, text, spans = snippet.split(" "), b"", [m.span(m.lastindex or 0) for p in (_ASSIGN, _ACCESS, _HEX) for m in p.finditer(snippet)]
        if spans:
            encoded = [(len(snippet[:a].encode()), len(snippet[:b].encode())) for a, b in spans]
            yield snippet.encode(), encoded
            continue
        places = set(r.sample(range(len(words)), min(len(words), 3)))
        for i, word in enumerate(words):
            if i in places:
                if r.random() < 0.35:
                    before, value = _credential(r)
                    text += before.encode()
                    spans.append((len(text), len(text) + len(value)))
                    text += value.encode() + (before[-1:].encode() if before[-1:] in ("'", '"') else b"") + b" "
                else:
                    text += _look_alike(r).encode() + b" "
            text += word.encode() + b" "
        yield text, spans


def _fit(snippets: list[str]) -> SecretModel:
    texts, spans = zip(*_examples(snippets))
    tokens = _tokens(list(texts))
    begins = np.concatenate(([0], np.cumsum([len(t) + len(_PADDING) for t in texts])))
    truth = np.zeros(len(tokens.starts), dtype=np.int64)
    for text, found in enumerate(spans):
        for a, b in found:
            first, last = np.searchsorted(tokens.starts, (begins[text] + a, begins[text] + b))
            first -= first > 0 and tokens.ends[first - 1] > begins[text] + a
            truth[first:last] = INSIDE
            truth[first : min(first + 1, last)] = BEGIN
    counts = np.bincount(tokens.owner, minlength=len(texts))
    first = np.cumsum(counts) - counts
    weights, moves = np.zeros((_FIRST_ROW[-1], 2)), np.zeros((3, 3))
    moves[OUTSIDE, INSIDE] = -1e4
    free = moves == 0
    seen = [np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)]
    order = np.random.default_rng(5)
    for _ in range(EPOCHS):
        for chosen in np.array_split(order.permutation(np.flatnonzero(counts)), max(1, len(texts) // BATCH)):
            if not len(chosen):
                continue
            width = counts[chosen].max()
            at = first[chosen, None] + np.minimum(np.arange(width), counts[chosen, None] - 1)
            there = np.arange(width) < counts[chosen, None]
            scores = np.zeros((len(chosen), width, 3))
            for feature in tokens.rows:
                scores[:, :, 1:] += weights[feature[at]]
            scores[~there] = [0.0, -1e4, -1e4]
            gold = np.where(there, truth[at], OUTSIDE)
            share, pairs = _marginals(scores, moves)
            error = (share - np.eye(3)[gold])[:, :, 1:]
            grad = np.zeros_like(weights)
            flat = there.ravel()
            for feature in tokens.rows:
                rows = feature[at].ravel()[flat]
                for tag in range(2):
                    grad[:, tag] += np.bincount(rows, error[:, :, tag].ravel()[flat], minlength=len(grad))
            real = np.zeros_like(moves)
            np.add.at(real, (gold[:, :-1], gold[:, 1:]), 1)
            for value, slope, past in ((weights, grad / len(chosen) + DECAY * weights, seen[0]), (moves, (pairs - real) * free / len(chosen) + DECAY * moves * free, seen[1])):
                past += slope * slope
                value -= LEARNING_RATE * slope / np.sqrt(past)
    return SecretModel(weights.astype(np.float32), moves)


def _marginals(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(probability of each tag at each place, expected number of each transition), by the forward and
    backward sums of all sequences together. Paths begin and end outside."""
    width = scores.shape[1]
    step, local = np.exp(moves), np.exp(scores - scores.max(axis=2, keepdims=True))
    ahead, behind = np.empty_like(local), np.empty_like(local)
    ahead[:, 0] = local[:, 0] * step[OUTSIDE]
    for i in range(1, width):
        ahead[:, i - 1] /= ahead[:, i - 1].sum(axis=1, keepdims=True)
        ahead[:, i] = (ahead[:, i - 1] @ step) * local[:, i]
    ahead[:, -1] /= ahead[:, -1].sum(axis=1, keepdims=True)
    behind[:, -1] = step[:, OUTSIDE]
    for i in range(width - 2, -1, -1):
        behind[:, i] = (behind[:, i + 1] * local[:, i + 1]) @ step.T
        behind[:, i] /= behind[:, i].sum(axis=1, keepdims=True)
    share = ahead * behind
    share /= share.sum(axis=2, keepdims=True)
    both = ahead[:, :-1, :, None] * step * (local[:, 1:] * behind[:, 1:])[:, :, None, :]
    both /= both.sum(axis=(2, 3), keepdims=True)
    return share, both.sum(axis=(0, 1))


def learn_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> SecretModel:
    """Train on snippets of about SNIPPETS texts, chosen with their place by a hash of their key."""
    known = docs.where(F.col(key).isNotNull() & (F.length(text) > 0)).select(F.col(key).alias("key"), F.col(text).alias("text"))
    draw = F.pmod(F.xxhash64("key", F.lit("secret sample")), F.lit(1 << 30))
    share = min(1.0, SNIPPETS / max(known.count(), 1))
    place = F.pmod(F.xxhash64("key", F.lit("snippet")), F.greatest(F.length("text") - SNIPPET_CHARS, F.lit(1))).cast("int") + 1
    rows = known.where(draw < F.lit(share * (1 << 30))).select("key", F.substring("text", place, F.lit(SNIPPET_CHARS)).alias("text"))
    found = rows.limit(2 * SNIPPETS).collect()
    return _fit([r["text"] for r in sorted(found, key=lambda r: (r["key"], r["text"]))] or ["nothing to see here"])


# --------------------------------------------------------------------------------------------
# Finding


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, index of the kind in BASE_KINDS, end) of the known forms, in that order."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    return sorted(found + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)])


def _learned_spans(model: SecretModel, texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """(text, start, end) of the field's finds, in code points. Texts longer than a group are read in
    parts, cut at spaces."""
    if len(texts) == 1 and len(pieces := parts(texts[0])) > 1:
        before = 0
        for piece in pieces:
            yield from ((0, before + start, before + end) for _, start, end in _learned_spans(model, [piece]))
            before += len(piece.decode()) + 1
        return
    tokens = _tokens(texts)
    tags = model.tags(model.emissions(tokens.rows), tokens.owner)
    at = np.flatnonzero(tags)
    begins = np.concatenate(([0], np.cumsum([len(t) + len(_PADDING) for t in texts])))
    text, marks = -1, np.zeros(0)
    for first, after in zip(*(lambda b: (b, np.append(b[1:], len(at))))(np.flatnonzero(tags[at] == BEGIN))):
        owner = int(tokens.owner[at[first]])
        if owner != text:
            text = owner
            marks = np.cumsum((np.frombuffer(texts[text], np.uint8) & 0xC0) != 0x80)
        start, end = int(tokens.starts[at[first]] - begins[text]), int(tokens.ends[at[after - 1]] - begins[text])
        while texts[text][end : end + 1] == b"=":  # padding of encoded bytes
            end += 1
        yield text, int(marks[start]) - 1, int(marks[end - 1])


def secrets(text: Column, model: SecretModel) -> Column:
    """Spans of secrets in ``text``: array of (kind, start, end), by start, then kind as in BASE_KINDS.

    Positions count code points from 0, ``end`` is exclusive. Spans of different base kinds may
    overlap; those of LEARNED_KIND overlap none. Null and empty texts give an empty array.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def found(texts: pd.Series) -> pd.Series:
        out = []
        for first, group in in_chunks(texts):
            spans = [base_spans(t) for t in texts.iloc[first : first + len(group)]]
            for i, start, end in _learned_spans(model, group):
                if end - start >= MIN_CHARS and not any(a < end and start < b for a, _, b in spans[i]):
                    spans[i].append((start, len(BASE_KINDS), end))
            out += [[((*BASE_KINDS, LEARNED_KIND)[k], a, b) for a, k, b in sorted(own)] for own in spans]
        return pd.Series(out)

    return found(F.coalesce(text, F.lit("")))
