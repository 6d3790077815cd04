"""Sinks: saved tables, versioned tables for merges, and the shared work folder.

Everything is written to a shared filesystem location (the folder named by the session's
``spark.checkpoint.dir``, or a location the caller passes), never to a machine-local folder, so
that executors on any node can read what another node wrote and a lost executor loses nothing.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``, else the folder the caller gave to ``setCheckpointDir``.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None)
    if configured:
        context.setCheckpointDir(configured)
    else:
        configured = context.getCheckpointDir()
    if not configured:
        raise ValueError("this job needs a shared folder: start the session with spark.checkpoint.dir set")
    return configured.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_folder(spark)}/{job}/{uuid.uuid4().hex}"


def save_new_table(df: DataFrame, table_name: str, path: str) -> DataFrame:
    """Save ``df`` as a new named table stored at ``path`` and return the table as read back.

    Fails if the table already exists (or its location already holds data), the behaviour of a
    plain ``CREATE TABLE ... AS SELECT``.
    """
    df.write.mode("errorifexists").format("parquet").option("path", path).saveAsTable(table_name)
    return df.sparkSession.table(table_name)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


_VERSION = re.compile(r"^v(\d{9})\.([0-9a-f]{32})$")


class VersionedTable:
    """A Parquet table kept as numbered, immutable versions under one root folder.

    Merges never rewrite what they read: version ``n`` is written next to the others, into a
    fresh attempt folder ``v<n>.<id>``, and counts once Spark's ``_SUCCESS`` marker shows its
    write committed. The current state is the highest committed version. Writing a version that
    already committed returns the stored rows instead of writing again, so a retried merge (a
    restarted stream replaying a micro-batch, or a rerun step) changes nothing, and nothing is
    ever deleted or overwritten.
    """

    def __init__(self, spark: SparkSession, root: str, schema):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def committed(self) -> dict[int, str]:
        """Committed versions and, for each, its first committed attempt folder."""
        fs, root = _fs(self.spark, self.root)
        if not fs.exists(root):
            return {}
        path_cls = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        found: dict[int, str] = {}
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            m = _VERSION.match(name)
            if m and fs.exists(path_cls(status.getPath(), "_SUCCESS")):
                v = int(m.group(1))
                found[v] = min(found.get(v, name), name)
        return {v: f"{self.root}/{name}" for v, name in found.items()}

    def versions(self) -> list[int]:
        return sorted(self.committed())

    def _load(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, at_most: int | None = None) -> tuple[int, DataFrame]:
        """The latest committed version (not above ``at_most``) and its rows; version 0 is empty."""
        done = self.committed()
        eligible = [v for v in done if at_most is None or v <= at_most]
        if not eligible:
            return 0, self.spark.createDataFrame([], self.schema)
        v = max(eligible)
        return v, self._load([done[v]])

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Commit ``df`` as ``version`` (unless that version already committed) and return the
        version's rows read back from storage, which also cuts the lineage that produced them."""
        done = self.committed()
        if version not in done:
            target = f"{self.root}/v{version:09d}.{uuid.uuid4().hex}"
            df.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists").parquet(target)
            done[version] = target
        return self._load([done[version]])


class AppendLog(VersionedTable):
    """An append-only table kept as one immutable part per batch number.

    Part ``n`` holds only the rows batch ``n`` added; the table as of batch ``n`` is the union of
    the committed parts up to ``n``. Each batch writes only its own rows, never what is already
    stored, and writing part ``n`` again on a retry reuses the part that already committed.
    """

    def read(self, at_most: int | None = None) -> tuple[int, DataFrame]:
        done = self.committed()
        parts = sorted(v for v in done if at_most is None or v <= at_most)
        if not parts:
            return 0, self.spark.createDataFrame([], self.schema)
        return parts[-1], self._load([done[v] for v in parts])

    def part(self, version: int) -> DataFrame:
        """The rows that batch ``version`` added."""
        return self._load([self.committed()[version]])


MATCH_RANGES = 64
"""A merge tells apart at most this many ranges of match ids when it skips stored files."""


def near_matches(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows of ``stored`` that may share a match with ``batch``, by a filter that reaches the scan.

    The span of the batch's match ids is cut into equal ranges, and only those that hold one of its
    matches are read. So a batch of recent matches skips the files and row groups of older ones, also
    when a late row of one old match comes with it.
    """
    ids = batch.select("match_id").where("match_id is not null")
    span = ids.agg(F.min("match_id").alias("low"), F.max("match_id").alias("high")).first()
    if span.low is None:
        return stored.where(F.lit(False))
    width = (span.high - span.low) // MATCH_RANGES + 1
    held = ids.select(F.expr(f"(match_id - {span.low}) div {width}").alias("n")).distinct().collect()
    ranges: list[list[int]] = []
    for n in sorted(r.n for r in held):
        if ranges and ranges[-1][1] == n - 1:
            ranges[-1][1] = n
        else:
            ranges.append([n, n])
    near = F.lit(False)
    for first, last in ranges:
        near |= F.col("match_id").between(span.low + first * width, span.low + (last + 1) * width - 1)
    return stored.where(near)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and checkpointed to the shared checkpoint folder.

    Cuts the lineage (a lost executor recomputes from the checkpoint, not from the sources) and,
    because the rows are cached while the checkpoint is written, runs the plan only once.
    """
    shared_folder(df.sparkSession)
    cached = df.persist()
    done = cached.checkpoint()
    cached.unpersist()
    return done


@contextmanager
def bucketed(df: DataFrame, key: str) -> Iterator[DataFrame]:
    """``df`` stored in the shared folder in buckets of ``key``, for as long as the context lasts.

    Joins and groupings on ``key`` read the buckets as they lie, where a checkpoint would be shuffled
    anew by each of them. Results that outlast the context must be checkpointed within it.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"bucketed_{uuid.uuid4().hex}"
    writer = df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key)
    writer.option("path", run_folder(spark, "bucketed")).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
