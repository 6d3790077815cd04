"""Remove passages that repeat, whether between documents or within one.

Every run of ``width`` consecutive words gets a Rabin-Karp hash. Tasks drop the repeats they see
themselves, so however common a passage is, each task passes on one copy. The remaining hashes are
packed into arrays and dealt to buckets by the smallest hash of a few words inside the window:
equal windows meet in one bucket, and neighbours mostly travel together. A bucket marks every
window that also starts earlier; neighbouring marks merge into one interval to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.word_hashes import hash_windows, hash_words, in_chunks, window_starts

ANCHOR_WORDS = 4
LEAST_BUCKETS = 1024
BUCKET_BYTES = 4_000_000
"""A bucket is loaded as a whole, so it gets the windows of about this many bytes of text."""

_PACKED = "bucket int, hashes binary, docs binary, starts binary, counts binary"
_RANGES = "key long, begin int, end int"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def _runs(docs: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first, number) of windows in every run of neighbours."""
    first = np.flatnonzero(np.concatenate(([True], (docs[1:] != docs[:-1]) | (at[1:] != at[:-1] + 1))))
    return first, np.diff(np.append(first, len(docs)))


def _repeats(hashes: np.ndarray, docs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which windows also start earlier; the order is that of (document, position)."""
    if not len(hashes):
        return np.zeros(0, dtype=bool)
    order = np.argsort(hashes)
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    shared = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
    found = np.zeros(len(hashes), dtype=bool)
    if len(shared):
        shared = shared[np.lexsort((at[shared], docs[shared], hashes[shared]))]
        first = np.concatenate(([True], hashes[shared][1:] != hashes[shared][:-1]))
        source = shared[np.flatnonzero(first)[np.cumsum(first) - 1]]
        found[shared] = (docs[shared] != docs[source]) | (at[shared] != at[source])
    return found


def _ranges(docs: np.ndarray, at: np.ndarray, width: int) -> pd.DataFrame:
    """Word ranges that the marked windows cover, neighbours merged."""
    if not len(docs):
        return pd.DataFrame({"key": [], "begin": [], "end": []}).astype("int64")
    order = np.lexsort((at, docs))
    docs, at = docs[order], at[order]
    first, counts = _runs(docs, at)
    return pd.DataFrame({"key": docs[first], "begin": at[first], "end": at[first] + counts - 1 + width})


def repeated_ranges(docs: DataFrame, width: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Word ranges (key, begin, end) of every window of ``width`` words whose words also start
    earlier: in a smaller key, or before it in the same document. Ranges of a document may overlap.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, -(-size // BUCKET_BYTES))
    anchor = min(ANCHOR_WORDS, width)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("key", kind="stable")
            keys = batch["key"].to_numpy(dtype=np.int64)
            for first, texts in in_chunks(batch["text"]):
                words, offsets = hash_words(texts)
                starts, owner = window_starts(offsets, width)
                if not len(starts):
                    continue
                hashes = hash_windows(words, width)[starts]
                anchors = _sliding_minimum(hash_windows(words, anchor), width - anchor + 1)[starts]
                owners, at = keys[first + owner], (starts - offsets[owner]).astype(np.int32)
                repeat = _repeats(hashes, owners, at)
                own = _ranges(owners[repeat], at[repeat], width)
                if len(own):
                    # Already decided: the empty list of hashes tells the bucket to pass them on.
                    yield pd.DataFrame({
                        "bucket": [int(own["key"].iloc[0]) % buckets], "hashes": [b""],
                        "docs": [own["key"].to_numpy(np.int64).tobytes()],
                        "starts": [own["begin"].to_numpy(np.int32).tobytes()],
                        "counts": [own["end"].to_numpy(np.int32).tobytes()],
                    })
                hashes, owners, at = hashes[~repeat], owners[~repeat], at[~repeat]
                bucket = (anchors[~repeat] % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                bucket, hashes, owners, at = bucket[order], hashes[order], owners[order], at[order]
                cuts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1], [True])))
                rows = []
                for a, b in zip(cuts[:-1], cuts[1:]):
                    run, counts = _runs(owners[a:b], at[a:b])
                    rows.append((
                        int(bucket[a]), hashes[a:b].tobytes(), owners[a:b][run].tobytes(),
                        at[a:b][run].tobytes(), counts.astype(np.int32).tobytes(),
                    ))
                yield pd.DataFrame(rows, columns=["bucket", "hashes", "docs", "starts", "counts"])

    def judge(group: pd.DataFrame) -> pd.DataFrame:
        decided = group["hashes"].str.len() == 0
        read = lambda rows, column, kind: np.frombuffer(b"".join(rows[column]), dtype=kind)
        done, rest = group[decided], group[~decided]
        passed = pd.DataFrame({
            "key": read(done, "docs", np.int64), "begin": read(done, "starts", np.int32), "end": read(done, "counts", np.int32),
        })
        counts = read(rest, "counts", np.int32)
        docs = np.repeat(read(rest, "docs", np.int64), counts)
        within = np.arange(len(docs)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(read(rest, "starts", np.int32), counts) + within
        repeat = _repeats(read(rest, "hashes", np.uint64), docs, at)
        return pd.concat([passed, _ranges(docs[repeat], at[repeat], width)])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key is not null")
    return rows.mapInPandas(pack, _PACKED).groupBy("bucket").applyInPandas(judge, _RANGES)


def without_repeats(docs: DataFrame, width: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without its repeated passages: ``key``, n_words, n_removed, kept.

    Every word goes that lies in a window of ``width`` words which also starts earlier; windows are
    judged on the input. ``kept`` joins the other words with single spaces. Null texts have no
    words. Documents with a null key are returned whole and never count as the earlier copy; rows
    that share a key count as one document.
    """
    ranges = (
        repeated_ranges(docs, width, key, text)
        .groupBy("key")
        .agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))
        .select("key", F.col("ranges.begin").alias("begins"), F.col("ranges.end").alias("ends"))
    )

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for whole, begins, ends in zip(batch["text"], batch["begins"], batch["ends"]):
                words = whole.encode().split()
                removed = 0
                if begins is not None:
                    gone = np.zeros(len(words) + 1, dtype=np.int32)
                    np.add.at(gone, np.minimum(begins, len(words)), 1)
                    np.add.at(gone, np.minimum(ends, len(words)), -1)
                    left = np.flatnonzero(np.cumsum(gone[:-1]) == 0)
                    removed = len(words) - len(left)
                    kept = b" ".join([words[i] for i in left])
                else:
                    kept = b" ".join(words)
                out.append((len(words), removed, kept.decode()))
            result = pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])
            result.insert(0, key, batch["key"].to_numpy())
            yield result

    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    joined = rows.join(ranges.hint("shuffle_hash"), "key", "left")
    return joined.mapInPandas(keep, f"`{key}` long, n_words long, n_removed long, kept string")
