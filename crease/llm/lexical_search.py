"""Exact ranked search by words: the best texts for each query, found through hashed maxima.

A text's impact for a term depends on how often the text holds it and on the text's length. The
impacts of a text fold into a short sketch: terms are hashed to its places, and each place keeps the
greatest impact of its terms. Looked up at a query's terms, a sketch gives a bound that no score of
the text exceeds. All queries of a block are looked up in all sketches at once, as a product of two
matrices. Texts are then scored exactly in the order of their bounds, until the next bound is below
the last of the best scores found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.word_hashes import hash_words, in_chunks

BLOCK_TERMS = 50_000
"""Queries are searched for in blocks with about so many terms, which bounds what a worker holds."""
SMALLEST_SKETCH, LARGEST_SKETCH = 64, 4096
SCORED_AT_ONCE = 128
SCALE = 1_000_000_000


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(distinct terms of each text in order, how often each occurs, offsets, number of terms with repeats)."""
    words, offsets = hash_words(texts, fold_case=True, split_at_marks=True)
    sizes = np.diff(offsets)
    order = np.lexsort((words, np.repeat(np.arange(len(texts)), sizes))) if len(texts) > 1 else np.argsort(words)
    words, owner = words[order], np.repeat(np.arange(len(texts)), sizes)
    first = np.flatnonzero(np.concatenate(([True], (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])))) if len(words) else np.zeros(0, np.int64)
    often = np.diff(np.append(first, len(words)))
    return words[first], often, np.searchsorted(owner[first], np.arange(len(texts) + 1)), sizes


class _Block:
    """The terms of some queries: distinct ``terms`` in order, and for each query (``bounds``) the places
    of its own among them."""

    def __init__(self, keys: list, texts: list[bytes]):
        found, _, offsets, _ = _terms(texts)
        self.terms, self.at = np.unique(found, return_inverse=True)
        self.bounds, self.keys = offsets, keys

    def known(self, terms: np.ndarray) -> np.ndarray:
        """The place of each of ``terms`` in the block, -1 for others."""
        if not len(self.terms):
            return np.full(len(terms), -1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)


def _statistics(docs: DataFrame, blocks: list[_Block]) -> tuple[int, int, list[np.ndarray]]:
    """(texts with a term, terms of all texts, number of texts with each term of each block)."""
    terms = np.unique(np.concatenate([b.terms for b in blocks]))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, texts, size = np.zeros(len(terms), dtype=np.int64), 0, 0
        for batch in batches:
            for _, group in in_chunks(batch["text"]):
                found, _, _, sizes = _terms(group)
                texts, size = texts + int((sizes > 0).sum()), size + int(sizes.sum())
                at = np.minimum(np.searchsorted(terms, found), max(len(terms) - 1, 0))
                if len(terms):
                    held += np.bincount(at[terms[at] == found], minlength=len(terms))
        at = np.flatnonzero(held)
        yield pd.DataFrame({"term": np.concatenate(([-1, -2], at)), "n": np.concatenate(([texts, size], held[at]))})

    rows = docs.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found = dict(zip(rows["term"].to_pylist(), rows["n"].to_pylist()))
    held = np.array([found.get(i, 0) for i in range(len(terms))], dtype=np.int64)
    return found.get(-1, 0), found.get(-2, 0), [held[np.searchsorted(terms, b.terms)] for b in blocks]


class _Best:
    """The best ``k`` (score, key) of each query so far: greater scores first, equal ones by key."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores, self.keys = [np.zeros(0, np.int64)] * queries, [np.zeros(0, np.int64)] * queries
        self.least = np.ones(queries, dtype=np.int64)

    def add(self, query: int, scores: np.ndarray, keys: np.ndarray) -> None:
        scores, keys = np.concatenate((self.scores[query], scores)), np.concatenate((self.keys[query], keys))
        order = np.lexsort((keys, -scores))[: self.k]
        order = order[scores[order] > 0]
        self.scores[query], self.keys[query] = scores[order], keys[order]
        if len(order) == self.k:
            self.least[query] = scores[order[-1]]


def _search(block: _Block, weights: np.ndarray, texts: int, size: int, k: int):
    """Searches a partition of texts for all queries of ``block``."""
    queries = len(block.keys)
    mixed = {}

    def per_place(places: int) -> np.ndarray:
        """Each query's weights, added up by the place of their term in a sketch."""
        if places not in mixed:
            table = np.zeros((queries, places))
            owner = np.repeat(np.arange(queries), np.diff(block.bounds))
            np.add.at(table, (owner, (block.terms[block.at] & np.uint64(places - 1)).astype(np.int64)), weights[block.at])
            # Single precision halves the work; its rounding is made up for in the bounds.
            mixed[places] = table.T.astype(np.float32)
        return mixed[places]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = _Best(queries, k)
        for batch in batches:
            keys = batch["key"].to_numpy()
            for first, group in in_chunks(batch["text"]):
                terms, often, offsets, sizes = _terms(group)
                owner = np.repeat(np.arange(len(group)), np.diff(offsets))
                length = 50 + (50 * sizes.astype(np.int64) * texts) // max(size, 1)
                impact = (SCALE * often) // (1000 * often + 20 * length[owner])
                places = np.clip(1 << np.ceil(np.log2(np.maximum(2 * np.diff(offsets), 1))).astype(np.int64), SMALLEST_SKETCH, LARGEST_SKETCH)
                at = block.known(terms)
                for width in np.unique(places[sizes > 0]):
                    chosen = np.flatnonzero((places == width) & (sizes > 0))
                    row = np.full(len(group), -1)
                    row[chosen] = np.arange(len(chosen))
                    # Only terms of the queries can add to a score, so others need no place.
                    used = np.flatnonzero((row[owner] >= 0) & (at >= 0))
                    sketch = np.zeros((len(chosen), width), dtype=np.float32)
                    np.maximum.at(sketch, (row[owner[used]], (terms[used] & np.uint64(width - 1)).astype(np.int64)), impact[used].astype(np.float32))
                    bounds = sketch @ per_place(int(width)) * np.float32(1.0001)
                    for query in np.flatnonzero((bounds >= best.least).any(axis=0)):
                        _rescore(query, bounds[:, query], chosen, at, impact, offsets, keys[first : first + len(group)], best)
        found = [pd.DataFrame({"query": q, "score": best.scores[q], "key": best.keys[q]}) for q in range(queries)]
        yield pd.concat(found) if found else pd.DataFrame({"query": [], "score": [], "key": []})

    def _rescore(query, bounds, chosen, at, impact, offsets, keys, best) -> None:
        own = np.zeros(len(block.terms), dtype=np.int64)
        places = block.at[block.bounds[query] : block.bounds[query + 1]]
        own[places] = weights[places]
        order = np.flatnonzero(bounds >= best.least[query])
        order = order[np.argsort(-bounds[order], kind="stable")]
        for a in range(0, len(order), SCORED_AT_ONCE):
            some = order[a : a + SCORED_AT_ONCE]
            if bounds[some[0]] < best.least[query]:
                break
            docs = chosen[some]
            counts = offsets[docs + 1] - offsets[docs]
            term = np.repeat(offsets[docs] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            values = np.where(at[term] >= 0, own[at[term]], 0) * impact[term]
            best.add(query, np.add.reduceat(values, np.cumsum(counts) - counts), keys[docs])

    return search


def ranked_search(
    docs: DataFrame, queries: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``k`` highest-scoring texts of ``docs`` for each row of ``queries``: (``item``, rank, ``key``, score).

    Terms are runs of ASCII letters and digits and all other characters beyond ASCII; A-Z count as
    a-z. A term in few texts weighs more, and a text's further occurrences of it count less, the more
    so in long texts. Equal scores go by ascending key; texts without a term of the query are left
    out. Null texts have no terms. Texts without key are not found; repeated rows of a text are each
    ranked, those of a query are one.

    Queries are searched for in blocks against all texts, so both tables may grow; each task passes on
    its own ``k`` best texts per query.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    asked = queries.select(F.col(item).cast("long").alias("item"), F.coalesce(F.col(item_text), F.lit("")).alias("text")).distinct()
    blocks, keys, texts, size = [], [], [], 0
    for row in asked.where("item is not null").orderBy("item", "text").toLocalIterator():
        data = row["text"].encode("utf-8", "replace")
        if size and size + len(data) // 5 > BLOCK_TERMS:
            blocks.append(_Block(keys, texts))
            keys, texts, size = [], [], 0
        keys.append(row["item"])
        texts.append(data)
        size += len(data) // 5
    if keys:
        blocks.append(_Block(keys, texts))
    result = f"{item} long, rank int, {key} long, score long"
    if not blocks:
        return spark.createDataFrame([], result)
    count, total, held = _statistics(rows, blocks)
    found = None
    for block, n in zip(blocks, held):
        weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * d + 1))) for d in n.tolist()], dtype=np.int64)
        named = spark.createDataFrame([(i, k) for i, k in enumerate(block.keys)], "query int, item long")
        part = rows.where("key is not null").mapInPandas(_search(block, weights, count, total, k), "query int, score long, key long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
        part = part.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(named, "query")
        part = part.select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score")
        found = part if found is None else found.union(part)
    return found
