"""Collocations against a plain count of all phrases. All texts are made up for the test."""

import random
import re
from collections import Counter

import pytest

from crease.llm import phrases, word_hashes
from crease.llm.phrases import collocations

COLUMNS = "lang string, text string, phrase long, n string"


def _plain(rows, least, top=2000):
    counts, totals = {}, Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own = counts.setdefault(lang or "und", Counter())
            own.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            longer = (q for q, b in f.items() if len(q) > len(phrase) and b >= least and 100 * b >= 80 * a)
            if any(q[i : i + len(phrase)] == phrase for q in longer for i in range(len(q) - len(phrase) + 1)):
                continue
            score, _, l, r = min((2000000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def _texts():
    r = random.Random(8)
    vocabulary = ["New", "york", "city", "the", "é", "of", "Of", "a", "b", "ÀB", "àb", "x-y", "1", "😀"]
    joints = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", " ! ", "\x0b", "\xa0"]
    text = lambda n: "".join(r.choice(vocabulary) + r.choice(joints) for _ in range(n))
    rows = [(r.choice(["en", "de", None, "und"]), text(r.randint(0, 60))) for _ in range(300)]
    return rows + [("en", "united states of america " * 40), ("en", "hot " * 3000), ("en", None), (None, ""), ("de", " .. "), ("de", rows[0][1]), ("fr", "only once")]


@pytest.mark.parametrize("budget", [phrases.GROUP_SUFFIXES, 50])
def test_equals_a_plain_count(spark, monkeypatch, budget):
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", budget)
    rows = _texts()
    df = spark.createDataFrame([(*row, 1, "x") for row in rows], COLUMNS)
    for least, top in ((5, 2000), (30, 7)):
        assert sorted(map(tuple, collocations(df, least, top=top).collect())) == _plain(rows, least, top)


def test_long_texts_are_read_in_parts(monkeypatch):
    text = " ".join(t or "" for _, t in _texts()).encode()
    whole = phrases._words([text])
    monkeypatch.setattr(phrases, "parts", lambda t: word_hashes.parts(t, 500))
    split = phrases._words([text])
    assert len(word_hashes.parts(text, 500)) > 20
    assert all((a == b).all() for a, b in zip(whole, split))


def test_no_rows_and_no_frequent_phrases(spark):
    for rows in ([], [("en", "a b c", 1, "x")]):
        assert collocations(spark.createDataFrame(rows, COLUMNS)).count() == 0
