"""Token ids of a corpus as compressed binary files, in key order.

Texts are dealt out by ranges of their key. Each task encodes its texts and writes one wavelet file
(see ``wavelet``) after another into a shared folder, under a name of its own attempt; only the
files that finished tasks report are read, so a lost or repeated task leaves nothing wrong behind.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from crease.llm.subwords import encode_ids
from crease.llm.wavelet import TokenFile, pack
from crease.llm.word_hashes import in_chunks

FILE_IDS = 8_000_000
"""A file is closed once it holds this many ids."""

NO_KEY = np.iinfo(np.int64).min
"""Stands for a null key in the files."""

_FILES = "part int, file int, path string, n_ids long"
_DOCUMENTS = "key long, before long, n_tokens long, ids_crc32 long"


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every whole text, append ``end_id`` to each, and write the files.

    Returns one row per file: part and file (their order is the key order), path and n_ids. Null texts count as empty; null keys come first. ``folder`` is a shared
    folder that pyarrow can write to.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, file = TaskContext.get().partitionId(), 0
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        keys, ids, size = [], [], 0

        def close() -> pd.DataFrame:
            path = f"{root}/{part:06d}-{file:04d}-{uuid.uuid4().hex}.wvm"
            lengths = np.array([len(x) for x in ids], dtype=np.int64)
            with store.open_output_stream(path) as out:
                out.write(pack(np.concatenate(ids), lengths, np.array(keys, dtype=np.int64)))
            return pd.DataFrame({"part": [part], "file": [file], "path": [path], "n_ids": [size]})

        for batch in batches:
            batch_keys = [NO_KEY if pd.isna(k) else int(k) for k in batch["key"]]
            for first, texts in in_chunks(batch["text"]):
                for i, own in enumerate(encode_ids(tokenizer, texts)):
                    keys.append(batch_keys[first + i])
                    ids.append(np.append(own, np.uint32(end_id)))
                    size += len(own) + 1
                if size >= FILE_IDS:
                    yield close()
                    keys, ids, size, file = [], [], 0, file + 1
        if keys:
            yield close()

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.repartitionByRange("key").sortWithinPartitions("key").mapInPandas(write, _FILES)


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row per document from the files themselves: key, start (ids of all documents before
    it), n_tokens (with the end id) and ids_crc32 (of the ids as little-endian unsigned 32-bit)."""
    in_part = Window.partitionBy("part").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part: ordering them all takes one small task however many documents there are.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = F.sum("part_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.join(parts.select("part", F.coalesce(before, F.lit(0)).alias("base")), "part").select(
        "path", (F.col("base") + F.coalesce(F.sum("n_ids").over(in_part), F.lit(0))).alias("base")
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, base in zip(batch["path"], batch["base"]):
                with store.open_input_stream(path) as data:
                    stored = TokenFile(data.read())
                ids, ends = stored.ids().astype("<u4"), np.cumsum(stored.lengths)
                starts = ends - stored.lengths
                yield pd.DataFrame({
                    "key": pd.Series(stored.keys, dtype="Int64").mask(stored.keys == NO_KEY),
                    "before": base + starts,
                    "n_tokens": stored.lengths,
                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)],
                })

    # A task per file: the rows here are too few and small for Spark to spread them by itself.
    return placed.repartitionByRange(max(1, files.count()), "path").mapInPandas(read, _DOCUMENTS)
