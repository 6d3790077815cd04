"""Ingest and publish: validate the raw logs, quarantine bad rows, drop repeats, merge match sheet
versions and incremental delivery batches, and publish the wide delivery fact table.

Validation functions return two DataFrames (clean, quarantine); ``publish`` writes both as a
new version of the published tables, so rerunning a job replaces its output instead of appending
to it, without deleting anything.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions.measures import DISMISSAL_KINDS, EXTRA_TYPES, ILLEGAL_EXTRAS, norm_label
from crease.sources.sinks import AppendLog, VersionedTable, checkpointed, near_matches
from crease.sources.tables import DELIVERY_KEY, SCHEMAS, Tables, latest_versions


@dataclass
class Checked:
    """Rows that passed validation and rows set aside with the reason they failed."""

    clean: DataFrame
    quarantine: DataFrame


def _first_failure(rules: list[tuple[Column, str]]) -> Column:
    """The reason of the first rule a row breaks (a rule whose test is not true), else NULL."""
    reason = None
    for ok, why in reversed(rules):
        broken = ~F.coalesce(ok, F.lit(False))
        reason = F.when(broken, F.lit(why)) if reason is None else F.when(broken, F.lit(why)).otherwise(reason)
    return reason


def _split(df: DataFrame, rules: list[tuple[Column, str]], columns: list[str]) -> Checked:
    tagged = df.withColumn("reason", _first_failure(rules))
    return Checked(
        clean=tagged.where(F.col("reason").isNull()).select(*columns),
        quarantine=tagged.where(F.col("reason").isNotNull()).select(*columns, "reason"),
    )


def _known(keys: DataFrame, flag: str) -> DataFrame:
    """Distinct key rows tagged with a true ``flag``, for a one-to-one existence left join."""
    return keys.distinct().withColumn(flag, F.lit(True))


DELIVERY_COLUMNS = [f.name for f in SCHEMAS["ball_by_ball"].fields]


def ingest_deliveries(t: Tables) -> Checked:
    """Validate the raw delivery log and keep one row per delivery key: the latest arrival, ties
    broken by the row that is smallest in column order."""
    raw = t.raw["ball_by_ball"]
    matches = _known(t.raw["match_info"].select("match_id"), "_match_known")
    c = F.col
    rules = [
        (c("match_id").isNotNull() & c("innings_no").isNotNull() & c("over_id").isNotNull() & c("ball_id").isNotNull(),
         "missing delivery key"),
        (c("innings_no").between(1, 4), "innings_no not in 1-4"),
        (c("over_id").between(1, 20), "over_id not in 1-20"),
        (c("ball_id") >= 1, "ball_id below 1"),
        (c("runs_scored").isNull() | c("runs_scored").between(0, 6), "runs_scored not in 0-6"),
        (c("striker") != c("bowler"), "striker is the bowler"),
        (c("team_batting") != c("team_bowling"), "batting team is the bowling team"),
        (c("_match_known"), "unknown match_id"),
    ]
    checked = _split(raw.join(matches, "match_id", "left"), rules, DELIVERY_COLUMNS)
    non_key = [x for x in DELIVERY_COLUMNS if x not in DELIVERY_KEY and x != "ingested_at"]
    newest = Window.partitionBy(*DELIVERY_KEY).orderBy(
        F.col("ingested_at").desc_nulls_last(), *[F.col(x).asc_nulls_first() for x in non_key]
    )
    clean = (
        checked.clean.withColumn("_pick", F.row_number().over(newest)).where(F.col("_pick") == 1).drop("_pick")
    )
    return Checked(clean, checked.quarantine)


def _with_known_balls(rows: DataFrame, t: Tables) -> DataFrame:
    """``rows`` with ``_ball_known`` set where their delivery is in the log. Computed once, since both
    the clean and the quarantine table read it and the join meets the whole delivery log."""
    balls = _known(t.raw["ball_by_ball"].select(*DELIVERY_KEY), "_ball_known")
    return checkpointed(rows.join(balls, DELIVERY_KEY, "left"))


DISMISSAL_COLUMNS = [f.name for f in SCHEMAS["wicket_taken"].fields]


def ingest_dismissals(t: Tables) -> Checked:
    """Normalise dismissal kinds, quarantine unknown kinds and rows whose delivery does not
    exist, and drop rows repeated after normalising."""
    raw = t.raw["wicket_taken"].withColumn("kind_out", norm_label("kind_out"))
    rules = [
        (F.col("kind_out").isin(DISMISSAL_KINDS), "unknown kind_out"),
        (F.col("_ball_known"), "no such delivery"),
    ]
    checked = _split(_with_known_balls(raw, t), rules, DISMISSAL_COLUMNS)
    return Checked(checked.clean.distinct(), checked.quarantine)


EXTRAS_COLUMNS = [f.name for f in SCHEMAS["extra_runs"].fields]


def ingest_extras(t: Tables) -> Checked:
    """Normalise extras types, quarantine unknown types, runs outside 1-7 and rows whose
    delivery does not exist, and drop rows repeated after normalising."""
    raw = t.raw["extra_runs"].withColumn("extra_type", norm_label("extra_type"))
    rules = [
        (F.col("extra_type").isin(EXTRA_TYPES), "unknown extra_type"),
        (F.col("extra_runs").between(1, 7), "extra_runs not in 1-7"),
        (F.col("_ball_known"), "no such delivery"),
    ]
    checked = _split(_with_known_balls(raw, t), rules, EXTRAS_COLUMNS)
    return Checked(checked.clean.distinct(), checked.quarantine)


SQUAD_COLUMNS = [f.name for f in SCHEMAS["player_match"].fields]


def ingest_squads(t: Tables) -> Checked:
    """Keep squad rows of known matches whose team is one of that match's two sides (in any
    published version); drop repeats."""
    versions = t.raw["match_info"]
    sides = _known(
        versions.select("match_id", F.explode(F.array("team_1", "team_2")).alias("team_id")), "_side_known"
    )
    known_matches = _known(versions.select("match_id"), "_match_known")
    rules = [
        (F.col("_match_known"), "unknown match_id"),
        (F.col("_side_known"), "team_id is not a side of the match"),
    ]
    joined = t.raw["player_match"].join(known_matches, "match_id", "left").join(sides, ["match_id", "team_id"], "left")
    checked = _split(joined, rules, SQUAD_COLUMNS)
    return Checked(checked.clean.distinct(), checked.quarantine)


def publish(checked: Checked, root: str) -> DataFrame:
    """Publish the clean and quarantine tables as the next version under ``root`` and return the
    clean table read back. A rerun publishes a new version that replaces the previous one as the
    current table; earlier versions stay untouched."""
    spark = checked.clean.sparkSession
    clean = VersionedTable(spark, f"{root}/clean", checked.clean.schema)
    quarantine = VersionedTable(spark, f"{root}/quarantine", checked.quarantine.schema)
    version = max(clean.read()[0], quarantine.read()[0]) + 1
    quarantine.write(checked.quarantine, version)
    return clean.write(checked.clean, version)


# --------------------------------------------------------------------------------------------
# Match sheet upserts


MATCH_SCHEMA = SCHEMAS["match_info"]


class MatchTable:
    """The current sheet of every match, kept under ``root`` as one immutable part per merge.

    A merge writes only sheets that are newer than what is stored, so its cost follows the load and
    not the table. Older versions change nothing, and merging the same versions again writes no row.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.log = AppendLog(spark, root, MATCH_SCHEMA)

    def read(self) -> DataFrame:
        return latest_versions(self.log.read()[1])

    def merge(self, versions: DataFrame, number: int | None = None) -> None:
        """Merge ``versions`` as part ``number`` (the next one by default). A part that is already
        stored stays as it is."""
        done, stored = self.log.read(at_most=None if number is None else number - 1)
        known = near_matches(stored, versions).groupBy("match_id").agg(F.max("updated_at").alias("known"))
        newer = latest_versions(versions.select(*MATCH_SCHEMA.names)).join(known, "match_id", "left")
        self.log.write(newer.where("known is null or updated_at > known"), number or done + 1)


def upsert_match_results(spark: SparkSession, loads: list[DataFrame], target_root: str) -> DataFrame:
    """Merge each load of match sheet versions into the match table at ``target_root`` and return the
    table after the last merge."""
    table = MatchTable(spark, target_root)
    for versions in loads:
        table.merge(versions)
    return table.read()


# --------------------------------------------------------------------------------------------
# Career batting totals, merged batch by batch


SEEN_SCHEMA = T.StructType(
    [SCHEMAS["ball_by_ball"][c] for c in DELIVERY_KEY]
    + [SCHEMAS["ball_by_ball"]["striker"], SCHEMAS["ball_by_ball"]["runs_scored"]]
)
TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("runs", T.LongType()),
        T.StructField("balls", T.LongType()),
        T.StructField("innings", T.LongType()),
    ]
)


def uncounted_deliveries(seen: DataFrame, batch: DataFrame) -> DataFrame:
    """The batch's deliveries whose key is not in ``seen`` yet, each once."""
    return (
        batch.select(*DELIVERY_KEY, "striker", "runs_scored")
        .dropDuplicates(DELIVERY_KEY)
        .join(seen.select(*DELIVERY_KEY), DELIVERY_KEY, "left_anti")
    )


def add_to_batting_totals(totals: DataFrame, seen: DataFrame, fresh: DataFrame) -> DataFrame:
    """The career totals after adding ``fresh``, deliveries that ``seen`` does not hold. An innings
    counts for its striker only when ``seen`` has no delivery of theirs in it."""
    innings_cols = ["striker", "match_id", "innings_no"]
    new_innings = fresh.select(*innings_cols).distinct().join(seen.select(*innings_cols), innings_cols, "left_anti")
    delta = (
        fresh.groupBy("striker")
        .agg(F.sum("runs_scored").cast("long").alias("d_runs"), F.count(F.lit(1)).alias("d_balls"))
        .join(new_innings.groupBy("striker").agg(F.count(F.lit(1)).alias("d_innings")), "striker", "left")
        .withColumnRenamed("striker", "player_id")
    )
    return totals.join(delta, "player_id", "full").select(
        "player_id",
        # A NULL runs total stays NULL until some delivery adds a real value.
        F.when(F.col("runs").isNull() & F.col("d_runs").isNull(), F.lit(None).cast("long"))
        .otherwise(F.coalesce("runs", F.lit(0)) + F.coalesce("d_runs", F.lit(0)))
        .cast("long")
        .alias("runs"),
        (F.coalesce("balls", F.lit(0)) + F.coalesce("d_balls", F.lit(0))).cast("long").alias("balls"),
        (F.coalesce("innings", F.lit(0)) + F.coalesce("d_innings", F.lit(0))).cast("long").alias("innings"),
    )


def career_batting_totals_merge(spark: SparkSession, batches: list[DataFrame], state_root: str) -> DataFrame:
    """Merge delivery batches one by one into the career totals kept under ``state_root``: an
    append-only log of counted deliveries and a versioned totals table, both numbered by merge.
    Returns the final totals.

    A merge first logs the deliveries it adds and then computes the totals from that logged part.
    If it stops in between, the next call adds the logged part before it takes a new batch, so
    no delivery is lost whichever batch comes next.
    """
    seen_log = AppendLog(spark, f"{state_root}/seen", SEEN_SCHEMA)
    totals_table = VersionedTable(spark, f"{state_root}/totals", TOTALS_SCHEMA)
    version, totals = totals_table.read()

    def add_logged(part: DataFrame) -> DataFrame:
        seen = near_matches(seen_log.read(at_most=version - 1)[1], part)
        return totals_table.write(add_to_batting_totals(totals, seen, part), version)

    for logged in (v for v in seen_log.versions() if v > version):
        version = logged
        totals = add_logged(seen_log.part(version))
    for batch in batches:
        seen = near_matches(seen_log.read(at_most=version)[1], batch)
        version += 1
        totals = add_logged(seen_log.write(uncounted_deliveries(seen, batch), version))
    return totals


def batches_by_arrival(raw_deliveries: DataFrame, windows: int = 4) -> list[DataFrame]:
    """Split the delivery log into ``windows`` batches covering equal spans of arrival time, in
    arrival order (rows without an arrival time come last)."""
    bounds = raw_deliveries.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")).first()
    if bounds.lo is None:
        return [raw_deliveries]
    step = (bounds.hi - bounds.lo) / windows
    cuts = [bounds.lo + step * i for i in range(1, windows)]
    arrived = F.col("ingested_at")
    batches, previous = [], None
    for cut in cuts:
        upper = arrived < F.lit(cut)
        batches.append(raw_deliveries.where(upper if previous is None else upper & (arrived >= F.lit(previous))))
        previous = cut
    batches.append(raw_deliveries.where(arrived >= F.lit(previous)) if previous is not None else raw_deliveries.where(arrived.isNotNull()))
    batches.append(raw_deliveries.where(arrived.isNull()))
    return batches


# --------------------------------------------------------------------------------------------
# Wide delivery fact table


def delivery_fact_table(t: Tables) -> DataFrame:
    """One wide row per delivery: who, runs, its match's season and venue, its extras (total
    and sorted distinct types) and dismissal rows, and whether it was a legal ball."""
    extras = t.extras.groupBy(*DELIVERY_KEY).agg(
        F.sum("extra_runs").cast("long").alias("extras"),
        F.array_sort(F.collect_set(norm_label("extra_type"))).alias("extra_types"),
    )
    wickets = t.dismissals.groupBy(*DELIVERY_KEY).agg(F.count(F.lit(1)).alias("wickets"))
    return (
        t.deliveries.select(*DELIVERY_KEY, "striker", "bowler", "runs_scored")
        .join(extras, DELIVERY_KEY, "left")
        .join(wickets, DELIVERY_KEY, "left")
        .join(t.matches.select("match_id", "season_id", "venue_id"), "match_id", "left")
        .select(
            *DELIVERY_KEY, "striker", "bowler", "runs_scored", "season_id", "venue_id",
            F.coalesce("extras", F.lit(0)).cast("long").alias("extras"),
            F.coalesce("extra_types", F.array().cast("array<string>")).alias("extra_types"),
            F.coalesce("wickets", F.lit(0)).cast("long").alias("wickets"),
        )
        .withColumn(
            "legal", ~F.exists("extra_types", lambda x: x.isin(ILLEGAL_EXTRAS))
        )
    )


DELIVERY_FACT_TABLE_SQL = """
WITH d AS (SELECT DISTINCT * FROM ball_by_ball), w AS (SELECT DISTINCT * FROM wicket_taken),
e AS (SELECT DISTINCT * FROM extra_runs),
m AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn
      FROM match_info) WHERE rn = 1),
ex AS (SELECT match_id, innings_no, over_id, ball_id, sum(extra_runs) AS extras,
              list_sort(list(DISTINCT lower(trim(extra_type)))) AS extra_types FROM e GROUP BY ALL),
wk AS (SELECT match_id, innings_no, over_id, ball_id, count(*) AS wickets FROM w GROUP BY ALL)
SELECT d.match_id, d.innings_no, d.over_id, d.ball_id, d.striker, d.bowler, d.runs_scored, m.season_id, m.venue_id,
       coalesce(ex.extras, 0) AS extras, coalesce(ex.extra_types, []::VARCHAR[]) AS extra_types,
       coalesce(wk.wickets, 0) AS wickets,
       NOT (list_contains(coalesce(ex.extra_types, []), 'wides') OR list_contains(coalesce(ex.extra_types, []), 'noballs'))
         AS legal
FROM d LEFT JOIN ex USING (match_id, innings_no, over_id, ball_id)
LEFT JOIN wk USING (match_id, innings_no, over_id, ball_id)
LEFT JOIN m ON m.match_id = d.match_id
"""


def write_by_season(df: DataFrame, path: str, partition_column: str = "season_id") -> DataFrame:
    """Write ``df`` as a new table at ``path`` partitioned by ``partition_column`` (failing if
    ``path`` already holds data) and return it read back in its own column order.

    Rows are range-partitioned on (season, match) first, so each task writes a contiguous slice
    of few seasons: files stay large and few, and no season lands in a single task.
    """
    cols = df.columns
    (
        df.repartitionByRange(partition_column, "match_id")
        .sortWithinPartitions(partition_column)
        .write.mode("errorifexists")
        .partitionBy(partition_column)
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*cols)


# Cross-check SQL for the published tables ------------------------------------------------------

INGEST_DELIVERIES_SQL = """
WITH v AS (
  SELECT DISTINCT b.* FROM ball_by_ball b
  WHERE b.innings_no BETWEEN 1 AND 4 AND b.over_id BETWEEN 1 AND 20 AND b.ball_id >= 1
    AND (b.runs_scored IS NULL OR b.runs_scored BETWEEN 0 AND 6)
    AND b.striker <> b.bowler AND b.team_batting <> b.team_bowling
    AND b.match_id IN (SELECT match_id FROM match_info))
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY match_id, innings_no, over_id, ball_id
                               ORDER BY ingested_at DESC, team_batting, team_bowling, striker_batting_position,
                                        striker, non_striker, bowler, runs_scored NULLS FIRST) AS rn
  FROM v) WHERE rn = 1
"""

INGEST_DISMISSALS_SQL = """
SELECT DISTINCT w.match_id, w.innings_no, w.over_id, w.ball_id, w.player_out, lower(trim(w.kind_out)) AS kind_out, w.fielder
FROM wicket_taken w
WHERE lower(trim(w.kind_out)) IN ('caught', 'bowled', 'lbw', 'run out', 'stumped', 'caught and bowled',
                                  'hit wicket', 'retired hurt', 'obstructing the field')
  AND EXISTS (SELECT 1 FROM ball_by_ball b WHERE b.match_id = w.match_id AND b.innings_no = w.innings_no
              AND b.over_id = w.over_id AND b.ball_id = w.ball_id)
"""

INGEST_EXTRAS_SQL = """
SELECT DISTINCT e.match_id, e.innings_no, e.over_id, e.ball_id, lower(trim(e.extra_type)) AS extra_type, e.extra_runs
FROM extra_runs e
WHERE lower(trim(e.extra_type)) IN ('wides', 'legbyes', 'byes', 'noballs', 'penalty') AND e.extra_runs BETWEEN 1 AND 7
  AND EXISTS (SELECT 1 FROM ball_by_ball b WHERE b.match_id = e.match_id AND b.innings_no = e.innings_no
              AND b.over_id = e.over_id AND b.ball_id = e.ball_id)
"""

INGEST_SQUADS_SQL = """
SELECT DISTINCT pm.* FROM player_match pm
WHERE EXISTS (SELECT 1 FROM match_info m WHERE m.match_id = pm.match_id AND pm.team_id IN (m.team_1, m.team_2))
"""

UPSERT_MATCH_RESULTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM match_info) WHERE rn = 1
"""

CAREER_BATTING_TOTALS_MERGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM ball_by_ball)
SELECT striker AS player_id, sum(runs_scored) AS runs, count(*) AS balls,
       count(DISTINCT (match_id, innings_no)) AS innings
FROM d GROUP BY striker
"""
