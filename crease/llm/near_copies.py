"""Groups of near-identical texts, by an inverted join over MinHash signature coordinates.

1. Each text becomes a set of word shingles and a signature of ``COORDINATES`` minimum hashes.
   Texts with equal sets are one from here on.
2. Texts are posted under their coordinate values. Values that nobody shares are dropped, and of
   the rest each text posts only the rarest: two texts that agree in enough coordinates must meet
   under one of them (prefix), so the long lists of common values are skipped.
3. Texts that meet are compared by how many coordinates agree, then exactly, on full sets. First
   every text of a list meets only the list's smallest; texts which that already puts into one
   group need no further comparison, so a large group of copies costs no more than its size.
   In lists that still hold several groups, the colliding coordinates of texts from different ones
   are counted. Only texts with enough of them are then compared exactly, in blocks, which report
   confirmed links only. Texts that merely share a few values go no further than the count.
4. Groups are the connected components of the confirmed links.

Every table between these steps grows with the texts, though its files may be small. Joins therefore
sort and merge (or hash within a partition); a broadcast would gather whole tables on the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.components import components
from crease.llm.storage import stored
from crease.llm.word_hashes import in_chunks, mix, shingle_sets

COORDINATES = 32
BLOCK_TEXTS = 256
"""Texts still apart are compared with each other in blocks of about this many."""
TASK_TEXTS = 8 * BLOCK_TEXTS
"""Clusters that fit one block are compared together, about this many of their texts at a time."""
SPREAD = 64
"""Number of tasks over which the texts of one cluster are dealt when its size is joined to them."""
MISS_CHANCE = 1e-6
"""Chance that a pair exactly at the asked similarity agrees in too few coordinates."""

_SEEDS = np.random.default_rng(715517).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SIGNED = "id long, n_shingles long, digest binary, signature array<long>"


def least_matches(percent: int) -> int:
    """Coordinates in which a pair of this similarity agrees but for MISS_CHANCE."""
    p, chance = percent / 100, 0.0
    for agreeing in range(COORDINATES + 1):
        chance += comb(COORDINATES, agreeing) * p**agreeing * (1 - p) ** (COORDINATES - agreeing)
        if chance > MISS_CHANCE:
            return max(1, agreeing)
    return COORDINATES


def _signatures(rows: DataFrame, width: int) -> DataFrame:
    """Shingle count, digest of the whole set, and signature of each row (id, text)."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in in_chunks(batch["text"]):
                shingles, offsets = shingle_sets(texts, width)
                sizes = np.diff(offsets)
                full = np.flatnonzero(sizes)
                signature = np.empty((len(full), COORDINATES), dtype=np.int64)
                for j, seed in enumerate(_SEEDS if len(full) else ()):
                    least = np.minimum.reduceat(mix_with(shingles, seed), offsets[:-1][full])
                    signature[:, j] = mix(least ^ seed).view(np.int64)
                digests, signatures = [None] * len(texts), [None] * len(texts)
                for row, i in enumerate(full):
                    digests[i] = hashlib.md5(shingles[offsets[i] : offsets[i + 1]].tobytes()).digest()
                    signatures[i] = signature[row]
                yield pd.DataFrame({
                    "id": batch["id"].iloc[first : first + len(texts)].to_numpy(),
                    "n_shingles": sizes, "digest": digests, "signature": signatures,
                })

    return rows.mapInPandas(sign, _SIGNED)


def mix_with(values: np.ndarray, seed: np.uint64) -> np.ndarray:
    """A different order of the hashes for each odd seed."""
    turned = (values ^ (values >> np.uint64(32))) * seed
    return turned ^ (turned >> np.uint64(29))


def _postings(texts: DataFrame, matches: int) -> DataFrame:
    """(value, id): each text under its rarest shared values, as many as ``matches`` demands."""
    posts = texts.select("id", F.explode("signature").alias("value"))
    shared = posts.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    lists = posts.join(shared.hint("merge"), "value").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("own"))
    prefix = F.slice("own", F.lit(1), F.size("own") - (matches - 1))
    return lists.where(F.size("own") >= matches).select("id", F.explode(prefix).alias("post")).select("post.value", "id")


def _sets(rows: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """Full shingle sets (sorted 64-bit hashes) of the texts whose id is listed."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in in_chunks(batch["text"]):
                shingles, offsets = shingle_sets(texts, width)
                yield pd.DataFrame({
                    "id": batch["id"].iloc[first : first + len(texts)].to_numpy(),
                    "shingles": [shingles[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])],
                })

    return rows.join(ids.hint("shuffle_hash"), "id", "left_semi").mapInPandas(build, "id long, shingles binary")


def _common(x: bytes, y: bytes) -> int:
    """Number of shingles that two packed sets share."""
    x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
    if len(x) > len(y):
        x, y = y, x
    at = np.minimum(np.searchsorted(y, x), len(y) - 1)
    return int((y[at] == x).sum())


def _linked(pairs: DataFrame, texts: DataFrame, percent: int, matches: int) -> DataFrame:
    """The pairs (a, b) whose signatures agree often enough and whose full sets are similar."""

    @F.pandas_udf("long")
    def common(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([_common(x, y) for x, y in zip(left, right)], dtype="int64")

    side = lambda name, *columns: texts.select(F.col("id").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])
    alike = (F.least("n_shingles_a", "n_shingles_b") * 100 >= F.greatest("n_shingles_a", "n_shingles_b") * percent) & (
        F.size(F.array_intersect("signature_a", "signature_b")) >= matches
    )
    likely = (
        pairs.join(side("b", "n_shingles", "signature").hint("merge"), "b")
        .join(side("a", "n_shingles", "signature").hint("merge"), "a")
        .where(alike).select("a", "b", (F.col("n_shingles_a") + F.col("n_shingles_b")).alias("total"))
    )
    both = likely.join(side("b", "shingles").hint("merge"), "b").join(side("a", "shingles").hint("merge"), "a")
    both = both.select("a", "b", "total", common("shingles_a", "shingles_b").alias("common"))
    return both.where(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent).select("a", "b")


def _spread_over(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """``rows`` joined to ``values`` on ``key``. One key may hold a large share of all texts, so each is
    spread over several tasks."""
    spread = values.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return rows.withColumn("share", F.pmod(F.hash("id"), F.lit(SPREAD))).join(spread.hint("merge"), [key, "share"]).drop("share")


def _apart(placed: DataFrame) -> DataFrame:
    """The rows (id, cluster, group) of clusters that hold more than one group, and into how many
    ``blocks`` each cluster is cut."""
    several = placed.groupBy("cluster").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks")
    ).where("low < high")
    return _spread_over(placed, several.select("cluster", "blocks"), "cluster")


def _shared_tasks(placed: DataFrame) -> int:
    """Over how many tasks the clusters of ``placed`` that fit one block are dealt."""
    return max(int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions")), placed.count() // TASK_TEXTS)


def _dealt(texts: DataFrame, shared_tasks: int) -> DataFrame:
    """``texts`` of clusters cut into ``blocks``, with the ``task`` in which they are compared. A cluster
    of several blocks has a task for every pair of blocks; clusters that fit one block share tasks."""
    own = F.pmod(F.hash("id"), "blocks").alias("block")
    dealt = texts.select("*", own).select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    task = F.when(
        F.col("blocks") > 1, F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other"))
    ).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(shared_tasks)))
    return dealt.withColumn("task", task).drop("blocks", "other")


def _colliding(lists: DataFrame, shared_tasks: int, percent: int, matches: int) -> DataFrame:
    """Connects (a, b) every two groups that have two texts in one list whose signatures agree in at
    least ``matches`` coordinates, directly or through other groups. ``prints`` holds two bytes of
    each coordinate, so texts seem to agree a little more often than they do, never less."""

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("cluster", kind="stable")
        ids, groups, sizes = rows["id"].to_numpy(), rows["group"].to_numpy(), rows["n_shingles"].to_numpy()
        clusters, blocks = rows["cluster"].to_numpy(), rows["block"].to_numpy()
        prints = np.stack(rows["prints"].to_numpy())
        first = np.flatnonzero(np.concatenate(([True], clusters[1:] != clusters[:-1])))
        across = np.repeat(np.minimum.reduceat(blocks, first) != np.maximum.reduceat(blocks, first), np.diff(np.append(first, len(ids))))
        left, right = [], []
        for step in range(1, len(ids)):
            # Every text is compared with the one so many places on, in all lists at once.
            a = np.flatnonzero(clusters[step:] == clusters[:-step])
            if not len(a):
                break
            a = a[(groups[a] != groups[a + step]) & (~across[a] | (blocks[a] != blocks[a + step]))]
            least, most = np.minimum(sizes[a], sizes[a + step]), np.maximum(sizes[a], sizes[a + step])
            a = a[least * 100 >= most * percent]
            a = a[(prints[a] == prints[a + step]).sum(axis=1) >= matches]
            left.append(a)
            right.append(a + step)
        names, at = np.unique(groups, return_inverse=True)
        left, right = (at[np.concatenate(x)] if x else at[:0] for x in (left, right))
        label, before = np.arange(len(names)), None
        while before is None or (label != before).any():
            before = label.copy()
            np.minimum.at(label, left, before[right])
            np.minimum.at(label, right, before[left])
            label = label[label]
        joined = np.flatnonzero(label != np.arange(len(names)))
        return pd.DataFrame({"a": names[joined], "b": names[label[joined]]})

    return _dealt(lists, shared_tasks).groupBy("task").applyInPandas(count, "a long, b long")


def _linked_in_blocks(texts: DataFrame, shared_tasks: int, percent: int, matches: int) -> DataFrame:
    """Links (a, b) between texts of one cluster that are in different groups."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, own in rows.groupby("cluster", sort=False):
            ids, groups, sizes = own["id"].to_numpy(), own["group"].to_numpy(), own["n_shingles"].to_numpy()
            blocks, shingles = own["block"].to_numpy(), own["shingles"].to_numpy()
            signatures = np.stack(own["signature"].to_numpy())
            across = blocks.min() != blocks.max()
            for i in range(len(ids) - 1):
                rest = slice(i + 1, None)
                open_ = groups[rest] != groups[i]
                if across:
                    open_ &= blocks[rest] != blocks[i]
                open_ &= np.minimum(sizes[rest], sizes[i]) * 100 >= np.maximum(sizes[rest], sizes[i]) * percent
                near = np.flatnonzero(open_) + i + 1
                near = near[(signatures[near] == signatures[i]).sum(axis=1) >= matches]
                for j in near:
                    if groups[j] != groups[i]:
                        common = _common(shingles[i], shingles[j])
                        if common * 100 >= (sizes[i] + sizes[j] - common) * percent:
                            found.append((ids[i], ids[j]))
                            groups[groups == groups[j]] = groups[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return _dealt(texts, shared_tasks).groupBy("task").applyInPandas(compare, "a long, b long")


def near_copy_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The group of near-identical texts that each document belongs to.

    Returns ``key``, n_shingles and component_id, one row per input row. Two texts are linked when
    the Jaccard similarity of their sets of ``width``-word shingles is at least ``percent`` %;
    component_id is the smallest key that links lead to, itself included. A-Z count as a-z. A text
    with fewer words than ``width`` has them all as its only shingle. Texts without words, null
    texts and rows with a null key are linked with nothing; a null key keeps a null component_id.
    """
    matches = least_matches(percent)
    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    signed = stored(_signatures(rows, width), "near_copies_signatures")
    texts = stored(
        signed.where("id is not null and digest is not null").groupBy("digest")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")),
        "near_copies_texts",
    )
    posts = stored(_postings(texts, matches), "near_copies_posts")

    posted = _sets(rows, posts.select("id").distinct(), width).dropDuplicates(["id"])
    full = stored(texts.join(posted.hint("merge"), "id"), "near_copies_sets")

    smallest = posts.groupBy("value").agg(F.min("id").alias("a"))
    met = posts.join(smallest.hint("merge"), "value").where("id <> a").select("a", F.col("id").alias("b"))
    # Dealt by b, repeated pairs lie together and so does what joins them next.
    met = met.repartition("b").distinct()
    links = stored(_linked(met, full, percent, matches), "near_copies_links")
    groups = components(links)

    lists = stored(
        posts.join(groups.hint("merge"), "id", "left").select("id", F.col("value").alias("cluster"), F.coalesce("component", "id").alias("group")),
        "near_copies_lists",
    )
    prints = F.transform("signature", lambda x: F.shiftright(x, 48).cast("short")).alias("prints")
    several = _apart(lists).join(texts.select("id", "n_shingles", prints).hint("merge"), "id")
    alike = _colliding(several, _shared_tasks(lists), percent, matches)
    clusters = components(stored(alike, "near_copies_alike")).select(F.col("id").alias("group"), F.col("component").alias("cluster"))
    placed = stored(_spread_over(lists.select("id", "group").distinct(), clusters, "group"), "near_copies_placed")
    left = full.join(_apart(placed).hint("merge"), "id")
    more = stored(_linked_in_blocks(left, _shared_tasks(placed), percent, matches), "near_copies_more")
    groups = components(groups.union(more).toDF("a", "b"))

    named = texts.join(groups.hint("merge"), "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    return signed.join(named.hint("merge"), "digest", "left").select(
        F.col("id").alias(key), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
    )
