"""Exact nearest vectors by inner product, in one pass over all pairs.

Vectors and queries are packed into blocks and every query block meets every vector block, so the
scores are matrix products. A task keeps only the k best candidates of each query it has met so far,
and those of all tasks are merged at the end. Products are taken in single precision first; pairs that
may still be among the k best are then scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 4096
COLUMNS = 1024
"""How many vectors a query block is multiplied with at once."""
STRIPES = 64
"""Into how many groups the vector blocks are dealt; each group meets one copy of the queries."""

_NO_SCORE, _NO_ID = -np.iinfo(np.int64).max, np.iinfo(np.int64).max


def _blocks(rows: DataFrame, key: str, vector: str, size: int) -> DataFrame:
    """Usable rows packed into about equal blocks, numbered from 0, each component as floor(SCALE * x)."""
    count = max(1, -(-rows.count() // size))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["vector"].str.len().to_numpy()
        packed = np.zeros((len(group), int(lengths.max())))
        if (lengths == packed.shape[1]).all():
            packed[:] = np.stack(group["vector"].to_numpy())
        else:
            for i, v in enumerate(group["vector"]):
                packed[i, : len(v)] = v
        usable = np.isfinite(packed).all(axis=1)
        ids, first = np.unique(group["id"].to_numpy(np.int64)[usable], return_index=True)
        packed = np.floor(packed[usable][first] * SCALE)
        # Most vectors have small components, which take a quarter of the room.
        small = (np.abs(packed) < 2**15).all()
        return pd.DataFrame({
            "block": group["block"].iloc[:1], "ids": [ids.tobytes()], "small": [small],
            "vectors": [packed.astype(np.int16 if small else np.float64).tobytes()],
        })[: len(ids)]

    given = rows.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    dealt = given.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
    return dealt.groupBy("block").applyInPandas(pack, "block int, ids binary, small boolean, vectors binary")


def _unpacked(ids: bytes, small: bool, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    keys = np.frombuffer(ids, np.int64)
    return keys, np.frombuffer(vectors, np.int16 if small else np.float64).reshape(len(keys), -1).astype(float)


def _improve(scores: np.ndarray, found: np.ndarray, own: np.ndarray, left: np.ndarray, ids: np.ndarray, right: np.ndarray) -> None:
    """Update each query's best ``scores`` and the ids ``found`` with them, best first, by more vectors."""
    k = scores.shape[1]
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    reach = np.sqrt((left**2).sum(axis=1)) * np.sqrt((right**2).sum(axis=1).max())
    kind = np.float32 if reach.max() < 1e30 else np.float64
    rough = left.astype(kind) @ right.astype(kind).T
    error = (width + 4) * float(np.finfo(kind).eps) * reach
    _, i, j = np.intersect1d(own, ids, assume_unique=True, return_indices=True)
    rough[i, j] = -np.inf

    least = scores[:, -1].astype(float)
    if len(ids) >= k and (found[:, -1] == _NO_ID).any():
        least = np.maximum(least, np.partition(rough, -k, axis=1)[:, -k] - error)
    least = np.nextafter((least - error).astype(kind), kind(-np.inf))
    i, j = np.divmod(np.flatnonzero(rough >= least[:, None]), len(ids))
    # Whole numbers: exact in double precision as long as the sums stay below 2^53.
    exact = np.empty(len(i), np.int64)
    for at in range(0, len(i), 1 << 16):
        part = slice(at, at + (1 << 16))
        exact[part] = np.einsum("ij,ij->i", left[i[part]], right[j[part]])
    last, last_id = scores[i, -1], found[i, -1]
    better = (exact > last) | ((exact == last) & (ids[j] < last_id))
    i, j, exact = i[better], j[better], exact[better]

    changed = np.unique(i)
    query = np.concatenate((np.repeat(changed, k), i))
    score = np.concatenate((scores[changed].ravel(), exact))
    candidate = np.concatenate((found[changed].ravel(), ids[j]))
    order = np.lexsort((candidate, -score, query))
    best = order[np.searchsorted(query[order], changed)[:, None] + np.arange(k)]
    scores[changed], found[changed] = score[best], candidate[best]


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Returns query_id, rank (from 1), ``key`` and score; ties go to the smaller ``key``. Components
    count as floor(1024 * x), so scores are whole numbers. A row is no candidate for its own key.
    Rows with a null key, a null vector, or null or non-finite components take no part; missing
    components of shorter vectors count as 0. Rows that share a key count as one.
    """
    candidates = _blocks(vectors, key, vector, BLOCK_VECTORS).select(
        (F.col("block") % STRIPES).alias("stripe"), *[F.col(c).alias(f"v_{c}") for c in ("ids", "small", "vectors")]
    )
    stripes = F.explode(F.sequence(F.lit(0), F.lit(STRIPES - 1))).alias("stripe")
    asked = _blocks(queries, key, vector, BLOCK_QUERIES).select("*", stripes)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {}
        for batch in batches:
            for row in batch.itertuples():
                own, left = _unpacked(row.ids, row.small, row.vectors)
                ids, right = _unpacked(row.v_ids, row.v_small, row.v_vectors)
                if row.block not in best:
                    best[row.block] = own, np.full((len(own), k), _NO_SCORE), np.full((len(own), k), _NO_ID)
                _, scores, found = best[row.block]
                for at in range(0, len(ids), COLUMNS):
                    _improve(scores, found, own, left, ids[at : at + COLUMNS], right[at : at + COLUMNS])
        for block, (own, scores, found) in best.items():
            yield pd.DataFrame({"block": [block], "ids": [own.tobytes()], "scores": [scores.tobytes()], "found": [found.tobytes()]})

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        own = np.frombuffer(parts["ids"].iloc[0], np.int64)
        scores, found = (
            np.concatenate([np.frombuffer(p, np.int64).reshape(len(own), k) for p in parts[c]], axis=1) for c in ("scores", "found")
        )
        order = np.lexsort((found, -scores))[:, :k]
        scores, found = np.take_along_axis(scores, order, axis=1), np.take_along_axis(found, order, axis=1)
        query, place = np.nonzero(scores > _NO_SCORE)
        return pd.DataFrame({"query_id": own[query], "rank": place + 1, key: found[query, place], "score": scores[query, place]})

    # The hint keeps the queries, which grow with the vectors, from being broadcast.
    met = candidates.join(asked.hint("shuffle_hash"), "stripe").drop("stripe")
    best = met.mapInPandas(search, "block int, ids binary, scores binary, found binary")
    return best.groupBy("block").applyInPandas(merge, f"query_id long, rank int, `{key}` long, score long")
