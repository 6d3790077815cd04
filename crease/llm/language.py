"""Language of texts: averaged hashed subword embeddings with a linear softmax.

A text is the average of the embeddings of its letter sequences, hashed to a fixed number of rows;
a linear layer turns it into one score per language. Both are trained by stochastic gradient
descent on a bounded sample of labelled texts. Held-back texts of the sample set the temperature
that makes scores probabilities. How probable a language is beside the others does not tell whether
a text is in any of them, so a text is accepted by how usual its letter sequences are in the language
found. Held-back texts, measured against their own and against the other languages, set the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.word_hashes import in_chunks

SAMPLE_TEXTS = 4_000
"""At most about this many labelled texts are learned from, as evenly over languages as possible."""
ROWS = 1 << 15
DIMENSIONS = 16
GRAMS = (1, 2, 3)
EPOCHS = 12
BATCH = 32
LEARNING_RATE = 2.0
REJECTED_SHARE = 0.001
"""Share of texts in the learned languages that may count as none of them."""
DEVIATIONS = 4
"""Texts within so many standard deviations of the held-back ones are accepted, however few those are."""
LEAST_FREQUENCY = 1e-6
"""Letter sequences that a language never showed count as this frequent."""
UNKNOWN = "und"

_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint8)
_GAP = b"\x00" * max(GRAMS)


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(embedding rows of all letter sequences, shape GRAMS x letters; start of each text).

    Whatever is no letter counts as one space. Texts are kept apart by a gap no sequence spans.
    """
    joined = np.frombuffer(_GAP.join([*texts, b""]), dtype=np.uint8)
    lengths = np.array([len(t) + len(_GAP) for t in texts])
    letters = _LETTERS[joined]
    ends = np.cumsum(lengths)
    for i in range(len(_GAP)):
        letters[ends - 1 - i] = 0
    keep = np.ones(len(letters), dtype=bool)
    keep[1:] = (letters[1:] != 32) | (letters[:-1] != 32)
    starts = np.concatenate(([0], np.cumsum(keep)))[ends - lengths]
    letters = letters[keep].astype(np.uint32)
    padded = np.concatenate((letters, np.zeros(max(GRAMS), np.uint32)))
    rows, code = [], np.zeros(len(letters), np.uint32)
    for n in range(1, max(GRAMS) + 1):
        code = code * np.uint32(257) + padded[n - 1 : n - 1 + len(letters)] + np.uint32(1)
        if n in GRAMS:
            mixed = (code ^ np.uint32(n * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)
            rows.append((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE35) >> np.uint32(32 - ROWS.bit_length() + 1))
    return np.stack(rows), starts


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """``weights`` holds, for each embedding row, its product with the linear layer; ``usual`` the
    logarithm of its frequency in each language, and ``spread`` how much that varies from letter to letter."""

    languages: list[str]
    weights: np.ndarray
    temperature: float
    usual: np.ndarray
    least_usual: float
    spread: float = 0.0

    def scores(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(probability of every language, is in any of them) for lower-case texts."""
        rows, starts = _grams(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for language in range(len(self.languages)):
            column = self.weights[:, language]
            per_letter = column[rows[0]]
            for more in rows[1:]:
                per_letter += column[more]
            total[:, language] = np.add.reduceat(per_letter, starts, dtype=np.float64)
        letters = np.diff(np.append(starts, rows.shape[1]))
        found = np.repeat(total.argmax(axis=1), letters)
        usual = np.add.reduceat(sum(self.usual[r, found] for r in rows), starts, dtype=np.float64)
        counts = letters * len(GRAMS)
        # The fewer letters, the further a text's mean may stray by chance.
        limit = self.least_usual - DEVIATIONS * self.spread / np.sqrt(letters)
        return _softmax(total / counts[:, None] / self.temperature), usual / counts >= limit


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def _least_usual(usual: np.ndarray, found: np.ndarray, truth: np.ndarray) -> float:
    """Limit for the mean log frequency of a text's letter sequences, from that of held-back texts in
    every language. Against the other languages they look like texts in a language never learned."""
    every = np.arange(len(truth))
    own = usual[every, found]
    limit = min(np.quantile(own, REJECTED_SHARE), own.mean() - DEVIATIONS * own.std())
    if usual.shape[1] == 1:
        return float(limit)
    others = usual.copy()
    others[every, truth] = -np.inf
    unlearned = np.quantile(others.max(axis=1), 0.99)
    low = np.quantile(own, REJECTED_SHARE)
    return float((low + unlearned) / 2 if unlearned < low else limit)


def _fit(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: list[str]) -> LanguageModel:
    random = np.random.default_rng(7)
    embeddings = random.normal(0, 0.1, (ROWS, DIMENSIONS)).astype(np.float32)
    linear = random.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    order = random.permutation(len(labels))
    held = order[: max(1, len(order) // 5)]
    learned = order[len(held) :] if len(order) > 1 else order

    def dense(chosen: np.ndarray) -> np.ndarray:
        x = np.zeros((len(chosen), ROWS), dtype=np.float32)
        for i, doc in enumerate(chosen):
            rows, share = features[doc]
            x[i, rows] = share
        return x

    steps, step = EPOCHS * -(-len(learned) // BATCH), 0
    for _ in range(EPOCHS):
        random.shuffle(learned)
        for a in range(0, len(learned), BATCH):
            chosen = learned[a : a + BATCH]
            x = dense(chosen)
            hidden = x @ embeddings
            error = _softmax(hidden @ linear)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            rate = np.float32(LEARNING_RATE * (1 - step / steps))
            back = error @ linear.T
            linear -= rate * (hidden.T @ error) / len(chosen)
            # Average embeddings: a row's gradient is scaled by how rarely it occurs in a text.
            embeddings -= rate * 50 * (x.T @ back) / len(chosen)
            step += 1
    weights = embeddings @ linear
    raw = np.concatenate([dense(held[a : a + BATCH]) @ weights for a in range(0, len(held), BATCH)])
    truth = labels[held]
    loss = lambda t: -np.log(_softmax(raw / t)[np.arange(len(held)), truth] + 1e-12).mean()
    temperature = float(min(np.geomspace(0.2, 5, 40), key=loss))
    usual = np.zeros((ROWS, len(languages)), dtype=np.float32)
    for doc in learned:
        rows, share = features[doc]
        usual[rows, labels[doc]] += share
    frequency = usual / np.maximum(usual.sum(axis=0), 1)
    usual = np.log(frequency + np.float32(LEAST_FREQUENCY))
    spread = float(np.sqrt((frequency * (usual - (frequency * usual).sum(axis=0)) ** 2).sum(axis=0)).max())
    seen = np.concatenate([dense(held[a : a + BATCH]) @ usual for a in range(0, len(held), BATCH)])
    return LanguageModel(languages, weights, temperature, usual, _least_usual(seen, raw.argmax(axis=1), truth), spread)


def learn_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Train on about SAMPLE_TEXTS of the labelled texts, chosen by a hash of their key.

    Rows without text, key or label are left out; None if nothing remains.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        "key is not null and text is not null and lang is not null"
    )
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    each = SAMPLE_TEXTS / len(languages)
    share = F.create_map(*[F.lit(v) for l in languages for v in (l, min(1.0, each / counts[l]))])
    draw = F.pmod(F.xxhash64("key", F.lit("language sample")), F.lit(1 << 30)) / (1 << 30)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in in_chunks(t.lower() for t in batch["text"]):
                rows, starts = _grams(texts)
                out = []
                for a, b in zip(starts, np.append(starts[1:], rows.shape[1])):
                    found, n = np.unique(rows[:, a:b], return_counts=True)
                    out.append((found.astype(np.int32).tobytes(), (n / n.sum()).astype(np.float32).tobytes()))
                part = pd.DataFrame(out, columns=["found", "share"])
                part["lang"] = batch["lang"].iloc[first : first + len(texts)].to_numpy()
                yield part

    sample = rows.where(draw < F.element_at(share, F.col("lang"))).drop("key").mapInPandas(
        features, "found binary, share binary, lang string"
    ).limit(2 * SAMPLE_TEXTS).collect()
    if not sample:
        return None
    sample.sort(key=lambda r: (r["lang"], bytes(r["found"])))
    vectors = [(np.frombuffer(r["found"], np.int32), np.frombuffer(r["share"], np.float32)) for r in sample]
    return _fit(vectors, np.array([languages.index(r["lang"]) for r in sample]), languages)


def language(text: Column, model: LanguageModel | None) -> Column:
    """(lang, score, accepted) of each text.

    ``lang`` is one of the learned languages, or ``und`` with score 0 when the text is null or has
    no letter (or nothing was learned). ``accepted`` is false for those, and for texts whose letter
    sequences are too unusual for the language found.
    """

    @F.pandas_udf("lang string, score double, accepted boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        langs, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        accepted = np.zeros(len(texts), dtype=bool)
        if model is not None:
            for first, group in in_chunks(t.lower() for t in texts):
                found, accepted[first : first + len(group)] = model.scores(group)
                langs[first : first + len(group)] = np.array(model.languages, dtype=object)[found.argmax(axis=1)]
                scores[first : first + len(group)] = found.max(axis=1)
        silent = np.array([not _has_letter(t) for t in texts], dtype=bool)
        langs[silent], scores[silent] = UNKNOWN, 0.0
        return pd.DataFrame({"lang": langs, "score": scores, "accepted": accepted & ~silent})

    return predicted(F.coalesce(text, F.lit("")))
