"""Match sheets as they were known on any day: every published version with its period of validity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.sources.sinks import AppendLog, near_matches
from crease.sources.tables import SCHEMAS

_SHEET = [f.name for f in SCHEMAS["match_info"]]
HISTORY_SCHEMA = T.StructType(
    [*SCHEMAS["match_info"], T.StructField("version", T.IntegerType()), T.StructField("valid_to", T.TimestampType()),
     T.StructField("changed_columns", T.ArrayType(T.StringType()))]
)
_LOG_SCHEMA = T.StructType([*HISTORY_SCHEMA, T.StructField("load", T.IntegerType())])


def with_validity(versions: DataFrame) -> DataFrame:
    """Match sheet versions, each once, with their number, the moment the next one replaced them and
    the columns in which they differ from the one before (null equals null)."""
    sheets = Window.partitionBy("match_id").orderBy("updated_at")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.lag(c).over(sheets)), F.lit(c)) for c in _SHEET if c != "updated_at"
    ]))
    number = F.row_number().over(sheets)
    none = F.array().cast("array<string>")
    return versions.dropDuplicates(["match_id", "updated_at"]).select(
        *_SHEET, number.alias("version"), F.lead("updated_at").over(sheets).alias("valid_to"),
        F.when(number > 1, changed).otherwise(none).alias("changed_columns"),
    )


def valid_at(history: DataFrame, moment: Column) -> DataFrame:
    """The one version of every match that held at ``moment``; matches not yet published are left out."""
    return history.where((F.col("updated_at") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


class SheetHistory:
    """The history table under ``root``, kept as one immutable part per load.

    A load writes the whole history of the matches for which it brings a version not yet known, and
    nothing of any other match; a match's rows are those of its latest part. So an older version that
    arrives late corrects its neighbours, and loading known versions again writes no row.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.log = AppendLog(spark, root, _LOG_SCHEMA)

    def _current(self, log: DataFrame) -> DataFrame:
        latest = F.max("load").over(Window.partitionBy("match_id"))
        return log.withColumn("latest", latest).where("load = latest").drop("latest")

    def read(self) -> DataFrame:
        return self._current(self.log.read()[1]).select(*[f.name for f in HISTORY_SCHEMA])

    def merge(self, versions: DataFrame) -> None:
        """Add the versions of one load, in any order."""
        done, log = self.log.read()
        load = versions.select(*_SHEET).dropDuplicates(["match_id", "updated_at"])
        known = self._current(near_matches(log, load)).select(*_SHEET)
        fresh = load.join(known.select("match_id", "updated_at"), ["match_id", "updated_at"], "left_anti")
        touched = fresh.select("match_id").distinct()
        merged = with_validity(fresh.unionByName(known.join(touched, "match_id", "left_semi")))
        self.log.write(merged.withColumn("load", F.lit(done + 1)), done + 1)


MATCH_SHEET_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT * FROM match_info),
v AS (SELECT *, row_number() OVER o AS version, lead(updated_at) OVER o AS valid_to,
""" + ",\n".join(f"             lag({c}) OVER o AS old_{c}" for c in _SHEET if c != "updated_at") + """
      FROM s WINDOW o AS (PARTITION BY match_id ORDER BY updated_at))
SELECT """ + ", ".join(_SHEET) + """, CAST(version AS INTEGER) AS version, valid_to,
       CASE WHEN version = 1 THEN [] ELSE list_filter([
""" + ",\n".join(f"         CASE WHEN {c} IS DISTINCT FROM old_{c} THEN '{c}' END" for c in _SHEET if c != "updated_at") + """
       ], lambda x: x IS NOT NULL) END AS changed_columns
FROM v
"""
