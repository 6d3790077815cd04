"""Ranked search against a plain scoring of every text. All texts are made up for the test."""

import math
import os
import random
import re
from collections import Counter

import pytest

from crease.llm import jobs, lexical_search
from crease.llm.lexical_search import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _plain(docs, items, k=50):
    terms = lambda text: TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counted = [(key, Counter(terms(text))) for key, text in docs]
    n, size = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        own = set(terms(text))
        scores = []
        for key, c in counted:
            m = 50 + (50 * c.total() * n) // size if size else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m)) for t in own & c.keys())
            scores += [(-score, key)] if score > 0 and key is not None else []
        out += [(item, rank, key, -s) for rank, (s, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def _texts(r, count, longest):
    vocabulary = ["the", "The", "a", "été", "ÉTÉ", "😀", "x1", "of", *[f"w{i}" for i in range(300)]]
    weights = [30, 5, 20, 3, 1, 1, 5, 20, *[300 / (i + 10) for i in range(300)]]
    return ["".join(w + r.choice([" ", "-", "\n", "_"]) for w in r.choices(vocabulary, weights, k=r.randint(0, longest))) for _ in range(count)]


@pytest.mark.parametrize("terms", [lexical_search.BLOCK_TERMS, 60])
def test_equals_a_plain_scoring(spark, monkeypatch, terms):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", terms)
    r = random.Random(6)
    docs = list(enumerate([None, "", "...", *_texts(r, 900, 80), *_texts(r, 6, 9000), *["same text of all"] * 70])) + [(None, "the w1 w2")]
    items = list(enumerate([None, "", "nowhere", "same of all", *_texts(r, 25, 30)]))
    r.shuffle(docs)
    got = ranked_search(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5),
        spark.createDataFrame(items + items[4:6] + [(None, "the")], "item_id long, text string"), k=10,
    )
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == _plain(docs, items, 10)


def test_registered_rows_equal_a_plain_scoring(spark):
    location = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    tables = [[tuple(r) for r in spark.read.parquet(f"{location}/{name}.parquet").select(key, "text").distinct().collect()]
              for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))]
    assert sorted(map(tuple, jobs.documents_for_items(spark, location).collect())) == _plain(*tables)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b")], "doc_id long, item_id long, text string")
    assert [ranked_search(a, b).count() for a, b in ((none, none), (none, some), (some, none), (some, some))] == [0, 0, 0, 0 + 1]
