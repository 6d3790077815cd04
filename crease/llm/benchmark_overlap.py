"""Find test items inside documents by the word shingles they share.

An item counts as contained when a document holds at least a given share of the item's distinct
word shingles. Items and documents are both Spark tables, so neither has to fit into one process;
only a bit filter of bounded size goes to the workers, where it drops most shingles that no item
has. An item of which at most m shingles may be missing shares one of any m + 1 with a document that
contains it. So documents and items are joined on the m + 1 shingles of each item that the fewest
documents hold, which finds every match, and the pairs found are confirmed by exact counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.key_filter import key_filter, passing
from crease.llm.storage import stored
from crease.llm.word_hashes import hash_windows, hash_words, in_chunks, window_starts

_SET = "shingles array<long>, digest string"


def _shingles(texts: Iterable[str | None], width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, shingle hashes, text of each shingle within the group). Case and
    ASCII punctuation don't count; texts with fewer words than ``width`` have no shingles."""
    for first, group in in_chunks(t and t.lower() for t in texts):
        words, offsets = hash_words(group, split_at_marks=True)
        starts, owner = window_starts(offsets, width)
        yield first, hash_windows(words, width)[starts] if len(starts) else np.zeros(0, np.uint64), owner


def _sets(text: Column, width: int, known: np.ndarray | None = None) -> Column:
    """(distinct shingles, their digest) of each text, only those that pass the filter if there is one."""

    @F.pandas_udf(_SET)
    def found(texts: pd.Series) -> pd.DataFrame:
        out = [np.zeros(0, np.int64)] * len(texts)
        for first, shingles, owner in _shingles(texts, width):
            if known is not None:
                near = np.flatnonzero(passing(known, shingles))
                shingles, owner = shingles[near], owner[near]
            cuts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1], [True]))) if len(owner) else []
            for a, b in zip(cuts[:-1], cuts[1:]):
                out[first + owner[a]] = np.unique(shingles[a:b]).view(np.int64)
        return pd.DataFrame({"shingles": out, "digest": [blake2b(s.tobytes(), digest_size=16).hexdigest() for s in out]})

    # Spark would find the shingles of a deterministic function anew for every filter on them.
    return found.asNondeterministic()(F.coalesce(text, F.lit("")))


def contained_items(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text",
    item: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """(``key``, item_id, containment) for every row of ``docs`` and item of ``benchmark`` it contains.

    Items and texts that are null or have fewer than ``width`` words match nothing; repeated items
    count once.
    """
    items = benchmark.select(F.col(item).cast("long").alias("item_id"), _sets(F.col(item_text), width).alias("s"))
    items = items.where("item_id is not null and size(s.shingles) > 0").select("item_id", "s.*")
    items = stored(items.dropDuplicates(["item_id", "digest"]).withColumnRenamed("digest", "item"), "benchmark_items")
    known = key_filter(items.select(F.explode("shingles")))
    near = docs.select(F.col(key).alias("key"), _sets(F.col(text), width, known).alias("s"))
    near = stored(near.where("size(s.shingles) > 0").select("key", "s.*"), "benchmark_documents")

    sets = near.dropDuplicates(["digest"]).select("digest", F.col("shingles").alias("own"))
    held = sets.select("digest", F.explode("own").alias("shingle"))
    holders = held.groupBy("shingle").agg(F.count("*").alias("n"))
    wanted = items.select("item_id", "item", F.explode("shingles").alias("shingle")).join(holders, "shingle", "left")
    rarest = F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle")))
    missing = F.floor(F.size("all") * (100 - percent) / 100).cast("int")
    keys = wanted.groupBy("item_id", "item").agg(rarest.alias("all")).select(
        "item_id", "item", F.explode(F.slice("all", F.lit(1), missing + 1)).alias("k")
    ).where("k.n > 0").select("item_id", "item", F.col("k.shingle").alias("shingle"))

    pairs = held.join(keys, "shingle").select("digest", "item_id", "item").distinct()
    counted = pairs.join(sets, "digest").join(items, ["item_id", "item"]).select(
        "digest", "item_id", F.size(F.array_intersect("own", "shingles")).alias("shared"), F.size("shingles").alias("size")
    )
    found = counted.where(F.col("shared") * 100 >= F.col("size") * percent)
    return near.select("key", "digest").join(found, "digest").select(
        F.col("key").alias(key), "item_id", (F.col("shared") / F.col("size")).alias("containment")
    )
