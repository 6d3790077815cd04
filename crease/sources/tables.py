"""Input tables: declared schemas, the loader and the cleaned views every analysis starts from.

The raw logs arrive dirty: deliveries and dismissals repeat, match sheets are republished with
corrections. `Tables` hides that behind a few lazily built DataFrames so that each analysis reads
one consistent picture of the league:

* ``deliveries``  one row per delivery key K (exact repeats removed)
* ``dismissals``  one row per distinct dismissal row
* ``extras``      one row per distinct extras row
* ``matches``     the latest published version of each match sheet
* ``squads``      one row per distinct squad row

Nothing here triggers a Spark job; every property is a lazy plan, so Catalyst prunes the columns
and pushes the filters of each analysis down into the Parquet scans.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The delivery key: one ball of one over of one innings of one match.
DELIVERY_KEY = ["match_id", "innings_no", "over_id", "ball_id"]

_L, _I, _S, _D, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "ball_by_ball": _schema(
        ("match_id", _L), ("innings_no", _I), ("over_id", _I), ("ball_id", _I),
        ("team_batting", _L), ("team_bowling", _L), ("striker_batting_position", _I),
        ("striker", _L), ("non_striker", _L), ("bowler", _L), ("runs_scored", _I),
        ("ingested_at", _TS),
    ),
    "wicket_taken": _schema(
        ("match_id", _L), ("innings_no", _I), ("over_id", _I), ("ball_id", _I),
        ("player_out", _L), ("kind_out", _S), ("fielder", _L),
    ),
    "extra_runs": _schema(
        ("match_id", _L), ("innings_no", _I), ("over_id", _I), ("ball_id", _I),
        ("extra_type", _S), ("extra_runs", _I),
    ),
    "match_info": _schema(
        ("match_id", _L), ("team_1", _L), ("team_2", _L), ("match_date", _D),
        ("season_id", _L), ("venue_id", _L), ("toss_winner", _L), ("toss_decide", _S),
        ("win_type", _S), ("win_margin", _I), ("outcome_type", _I), ("match_winner", _L),
        ("man_of_the_match", _L), ("updated_at", _TS),
    ),
    "player_match": _schema(
        ("match_id", _L), ("player_id", _L), ("role_desc", _S), ("team_id", _L),
    ),
    "player": _schema(
        ("player_id", _L), ("player_name", _S), ("dob", _D), ("batting_hand", _S),
        ("bowling_skill", _L), ("country_name", _S),
    ),
    "team": _schema(("team_id", _L), ("team_name", _S), ("short_code", _S)),
    "season": _schema(
        ("season_id", _L), ("season_year", _I), ("start_date", _D), ("end_date", _D),
    ),
    "venue": _schema(
        ("venue_id", _L), ("venue_name", _S), ("city_name", _S), ("country_name", _S),
    ),
    "bowling_style": _schema(("bowling_id", _L), ("bowling_skill", _S)),
}

# Input tables in their documented order (the order `describe_tables` reports).
TABLE_NAMES = list(SCHEMAS)

# Auctions are an input of their own: leagues that hold none have all the tables above.
SCHEMAS["auction_lot"] = _schema(
    ("lot_id", _L), ("season_id", _L), ("player_id", _L), ("base_price", _I), ("sold_price", _I),
    ("team_id", _L), ("auctioned_at", _TS),
)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference, no footer sampling)."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{location.rstrip('/')}/{name}.parquet")


def latest_versions(match_info: DataFrame) -> DataFrame:
    """Keep each match's most recently published sheet.

    Versions of one match share its key, so a window partitioned by ``match_id`` keeps the work
    per match: the partitioning never concentrates more than one match's handful of versions.
    Exact repeats of the latest version collapse into one row as well.
    """
    newest_first = Window.partitionBy("match_id").orderBy(F.col("updated_at").desc())
    return (
        match_info.withColumn("_version_rank", F.row_number().over(newest_first))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def read_lots(spark: SparkSession, location: str) -> DataFrame:
    """Auction lots, each once: rows that share a ``lot_id`` are copies."""
    return read_table(spark, location, "auction_lot").dropDuplicates(["lot_id"])


@dataclass
class Tables:
    """The ten league tables, raw and cleaned.

    ``raw`` maps table name to the DataFrame as stored. Pass ``clean=True`` when the frames were
    already published by the ingest jobs (deduplicated, one version per match); the cleaned views
    then skip their repeat-removing shuffles.
    """

    raw: dict[str, DataFrame]
    clean: bool = False
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, location: str, clean: bool = False) -> "Tables":
        return cls({name: read_table(spark, location, name) for name in TABLE_NAMES}, clean)

    @property
    def spark(self) -> SparkSession:
        return self.raw["ball_by_ball"].sparkSession

    def _memo(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    # Cleaned views -------------------------------------------------------------------------

    @property
    def deliveries(self) -> DataFrame:
        """One row per delivery key. Rows sharing K are copies, so deduplicating on K alone is
        exact and hash-partitions the result on K, which later joins on K reuse."""
        raw = self.raw["ball_by_ball"]
        return self._memo("deliveries", lambda: raw if self.clean else raw.dropDuplicates(DELIVERY_KEY))

    @property
    def dismissals(self) -> DataFrame:
        raw = self.raw["wicket_taken"]
        return self._memo("dismissals", lambda: raw if self.clean else raw.distinct())

    @property
    def extras(self) -> DataFrame:
        raw = self.raw["extra_runs"]
        return self._memo("extras", lambda: raw if self.clean else raw.distinct())

    @property
    def matches(self) -> DataFrame:
        raw = self.raw["match_info"]
        return self._memo("matches", lambda: raw if self.clean else latest_versions(raw))

    @property
    def squads(self) -> DataFrame:
        raw = self.raw["player_match"]
        return self._memo("squads", lambda: raw if self.clean else raw.distinct())

    # Dimensions: keys are unique as stored ---------------------------------------------------

    @property
    def player(self) -> DataFrame:
        return self.raw["player"]

    @property
    def team(self) -> DataFrame:
        return self.raw["team"]

    @property
    def season(self) -> DataFrame:
        return self.raw["season"]

    @property
    def venue(self) -> DataFrame:
        return self.raw["venue"]

    @property
    def bowling_style(self) -> DataFrame:
        return self.raw["bowling_style"]


def required_columns(stored: DataFrame) -> set[str]:
    """Columns that a Parquet table's files declare as never null, by the footer of one file.

    Spark's reader reports every column of a file as nullable, so the stored schema is asked.
    """
    files = stored.inputFiles()
    if not files:
        return set()
    spark = stored.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(files[0]))
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
        jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, conf)
    )
    try:
        columns = reader.getFooter().getFileMetaData().getSchema().getFields()
        return {c.getName() for c in columns if c.getRepetition().name() == "REQUIRED"}
    finally:
        reader.close()


def describe_table(name: str, stored: DataFrame) -> list[tuple]:
    """Column listing of one table: (table, column, 1-based position, SQL type, nullable)."""
    required = required_columns(stored)
    return [
        (name, f.name, i, f.dataType.simpleString(), f.name not in required)
        for i, f in enumerate(stored.schema.fields, start=1)
    ]


DESCRIBE_SCHEMA = _schema(
    ("table_name", _S), ("column_name", _S), ("position", _I), ("data_type", _S), ("nullable", T.BooleanType()),
)


def describe_tables(spark: SparkSession, location: str) -> DataFrame:
    """Every input table's columns and types as stored in the Parquet files, in table order.

    Only file footers are read (schema resolution); no data is scanned.
    """
    rows = []
    for name in TABLE_NAMES:
        stored = spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")
        rows.extend(describe_table(name, stored))
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)
