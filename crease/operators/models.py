"""Learned analyses with Spark MLlib: the chance the side batting first wins, the chasing side's
chance after every ball, and playing roles found by clustering career profiles.

Features are built with DataFrame aggregations (one row per match or per player), and the
estimators (logistic regression, k-means) train with distributed tree aggregation, so neither the
training rows nor the model inputs pass through the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.joins import names, with_dismissals, with_extras, with_season_year
from crease.functions.measures import safe_ratio
from crease.sources.sinks import checkpointed
from crease.sources.tables import DELIVERY_KEY, Tables

# --------------------------------------------------------------------------------------------
# Win probability of the side batting first


def first_innings_features(t: Tables) -> DataFrame:
    """Per match: the first innings' total, wickets, powerplay (overs 1-6) runs and death
    (overs 16-20) runs, bat runs plus all extras."""
    d = with_dismissals(
        with_extras(t.deliveries.where(F.col("innings_no") == 1).select(*DELIVERY_KEY, "runs_scored"), t), t
    ).withColumn("runs", F.coalesce("runs_scored", F.lit(0)) + F.col("extra_total"))
    return d.groupBy("match_id").agg(
        F.sum("runs").cast("double").alias("first_total"),
        F.sum("dismissal_rows").cast("double").alias("first_wickets"),
        F.sum(F.when(F.col("over_id") <= 6, F.col("runs")).otherwise(0)).cast("double").alias("powerplay_runs"),
        F.sum(F.when(F.col("over_id") >= 16, F.col("runs")).otherwise(0)).cast("double").alias("death_runs"),
    )


def win_training_rows(t: Tables) -> DataFrame:
    """One row per decided current match with a first innings: the toss, venue, both sides,
    first-innings progress and whether ``team_1`` (the side batting first) won."""
    m = t.matches.where(F.col("match_winner").isNotNull() & F.col("match_winner").isin(F.col("team_1"), F.col("team_2")))
    return (
        with_season_year(m, t)
        .join(first_innings_features(t), "match_id")
        .select(
            "match_id", "season_year",
            F.col("team_1").cast("string").alias("batting_first"),
            F.col("team_2").cast("string").alias("chasing"),
            F.col("venue_id").cast("string").alias("venue"),
            (F.col("toss_winner") == F.col("team_1")).cast("double").alias("first_won_toss"),
            (F.col("toss_decide") == "field").cast("double").alias("toss_chose_field"),
            "first_total", "first_wickets", "powerplay_runs", "death_runs",
            (F.col("match_winner") == F.col("team_1")).cast("double").alias("label"),
        )
        .fillna(0.0, ["first_won_toss", "toss_chose_field"])
    )


def _win_pipeline() -> Pipeline:
    categorical = ["batting_first", "chasing", "venue"]
    numeric = ["first_won_toss", "toss_chose_field", "first_total", "first_wickets", "powerplay_runs", "death_runs"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_oh" for c in categorical])
    raw = VectorAssembler(inputCols=numeric, outputCol="numeric")
    scaled = StandardScaler(inputCol="numeric", outputCol="numeric_scaled", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=["numeric_scaled", *[f"{c}_oh" for c in categorical]], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, raw, scaled, features, model])


def win_probability_model(t: Tables, held_out_seasons: int = 3) -> DataFrame:
    """Train on all but the latest ``held_out_seasons`` season years and score the held-out
    matches: the predicted chance that the side batting first wins, next to what happened."""
    rows = checkpointed(win_training_rows(t))
    latest = (
        rows.select("season_year").distinct().orderBy(F.desc("season_year")).limit(held_out_seasons)
    )
    held_out = rows.join(latest, "season_year", "left_semi")
    training = rows.join(latest, "season_year", "left_anti")
    model = _win_pipeline().fit(training)
    scored = model.transform(held_out)
    return scored.select(
        "match_id", "season_year",
        F.col("batting_first").cast("long").alias("team_batting_first"),
        F.col("first_total").cast("long").alias("first_total"),
        vector_to_array("probability")[1].alias("p_batting_first_wins"),
        (F.col("label") == 1.0).alias("batting_first_won"),
    )


def held_out_scores(predictions: DataFrame) -> DataFrame:
    """Area under the ROC curve, log loss and accuracy of held-out predictions."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_batting_first_wins", labelCol="label")
    labelled = predictions.withColumn("label", F.col("batting_first_won").cast("double"))
    auc = evaluator.evaluate(labelled)
    p = F.least(F.greatest(F.col("p_batting_first_wins"), F.lit(1e-12)), F.lit(1 - 1e-12))
    return labelled.agg(
        F.lit(auc).alias("auc"),
        F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))).alias("log_loss"),
        F.avg(((p >= 0.5) == (F.col("label") == 1.0)).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("matches"),
    )


# --------------------------------------------------------------------------------------------
# Playing roles


def career_profiles(t: Tables) -> DataFrame:
    """Per player who batted or bowled: share of their deliveries spent batting, batting strike
    rate and runs per innings, bowling economy and wickets per innings bowled."""
    bat = t.deliveries.groupBy(F.col("striker").alias("player_id"), "match_id", "innings_no").agg(
        F.coalesce(F.sum("runs_scored"), F.lit(0)).alias("runs"), F.count(F.lit(1)).alias("balls")
    ).groupBy("player_id").agg(
        F.sum("runs").alias("bat_runs"), F.sum("balls").alias("faced"), F.count(F.lit(1)).alias("bat_innings")
    )
    bowled = with_dismissals(with_extras(t.deliveries.select(*DELIVERY_KEY, "bowler", "runs_scored"), t), t)
    bowl = bowled.groupBy(F.col("bowler").alias("player_id"), "match_id", "innings_no").agg(
        (F.coalesce(F.sum("runs_scored"), F.lit(0)) + F.sum("bowler_extras")).alias("conceded"),
        F.count(F.when(~F.col("is_illegal"), F.lit(1))).alias("legal"),
        F.sum("bowler_wickets").alias("wickets"),
        F.count(F.lit(1)).alias("bowled"),
    ).groupBy("player_id").agg(
        F.sum("conceded").alias("conceded"), F.sum("legal").alias("legal"), F.sum("wickets").alias("wickets"),
        F.sum("bowled").alias("bowled"), F.count(F.lit(1)).alias("bowl_innings"),
    )
    both = bat.join(bowl, "player_id", "full").fillna(0)
    return both.select(
        "player_id",
        safe_ratio("faced", F.col("faced") + F.col("bowled")).alias("bat_share"),
        F.coalesce(safe_ratio("bat_runs", "faced", 100.0), F.lit(0.0)).alias("strike_rate"),
        F.coalesce(safe_ratio("bat_runs", "bat_innings"), F.lit(0.0)).alias("runs_per_innings"),
        F.coalesce(safe_ratio("conceded", "legal", 6.0), F.lit(0.0)).alias("economy"),
        F.coalesce(safe_ratio("wickets", "bowl_innings"), F.lit(0.0)).alias("wickets_per_innings"),
    )


PROFILE_FEATURES = ["bat_share", "strike_rate", "runs_per_innings", "economy", "wickets_per_innings"]


def player_role_clusters(t: Tables, clusters: int = 4, seed: int = 7) -> DataFrame:
    """Players grouped by k-means on standardised career profiles. Each cluster is named from
    its mean batting share: 'batter' at 0.75 or more, 'bowler' at 0.25 or less, else
    'all-rounder'."""
    profiles = checkpointed(career_profiles(t))
    assembled = VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="raw").transform(profiles)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    features = scaler.transform(assembled)
    model = KMeans(k=clusters, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    assigned = model.transform(features).select("player_id", "cluster", *PROFILE_FEATURES)
    named = assigned.groupBy("cluster").agg(F.avg("bat_share").alias("_share")).select(
        "cluster",
        F.when(F.col("_share") >= 0.75, "batter").when(F.col("_share") <= 0.25, "bowler").otherwise("all-rounder").alias("role"),
    )
    return (
        assigned.join(named, "cluster")
        .join(names(t), "player_id", "left")
        .select("player_id", "player_name", F.col("cluster").cast("int").alias("cluster"), "role", *PROFILE_FEATURES)
    )


# --------------------------------------------------------------------------------------------
# Chase win probability, ball by ball

# Balls in a full innings and wickets a side can lose.
INNINGS_BALLS = 120
INNINGS_WICKETS = 10

CHASE_FEATURES = ["runs_needed", "balls_left", "wickets_left", "required_rate"]


def chase_states(deliveries: DataFrame, extras: DataFrame, dismissals: DataFrame) -> DataFrame:
    """The state of the chase after every second-innings delivery: runs still needed to pass
    the first-innings total, legal balls left, wickets left and the required rate.

    Running totals are windows over one innings (a group of about 120 deliveries), ordered by
    over and ball; extras and dismissals are reduced to one row per delivery first.
    """
    ext = extras.groupBy(*DELIVERY_KEY).agg(
        F.sum("extra_runs").alias("_ext"),
        F.bool_or(F.lower(F.trim("extra_type")).isin("wides", "noballs")).alias("_illegal"),
    )
    wk = dismissals.groupBy(*DELIVERY_KEY).agg(F.count(F.lit(1)).alias("_wk"))
    d = (
        deliveries.where(F.col("innings_no").isin(1, 2))
        .select(*DELIVERY_KEY, "team_batting", "runs_scored")
        .join(ext, DELIVERY_KEY, "left")
        .join(wk, DELIVERY_KEY, "left")
        .select(
            *DELIVERY_KEY, "team_batting",
            (F.coalesce("runs_scored", F.lit(0)) + F.coalesce("_ext", F.lit(0))).alias("_runs"),
            F.when(F.coalesce("_illegal", F.lit(False)), 0).otherwise(1).alias("_legal"),
            F.coalesce("_wk", F.lit(0)).alias("_wk"),
        )
    )
    target = d.where(F.col("innings_no") == 1).groupBy("match_id").agg((F.sum("_runs") + 1).alias("target"))
    so_far = Window.partitionBy("match_id", "innings_no").orderBy("over_id", "ball_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    chase = d.where(F.col("innings_no") == 2).join(target, "match_id")
    states = chase.select(
        *DELIVERY_KEY, F.col("team_batting").alias("chasing_team"), "target",
        (F.col("target") - F.sum("_runs").over(so_far)).alias("runs_needed"),
        F.greatest(F.lit(INNINGS_BALLS) - F.sum("_legal").over(so_far), F.lit(0)).alias("balls_left"),
        F.greatest(F.lit(INNINGS_WICKETS) - F.sum("_wk").over(so_far), F.lit(0)).alias("wickets_left"),
    )
    return states.withColumn(
        "required_rate", F.col("runs_needed") * 6.0 / F.greatest(F.col("balls_left"), F.lit(1))
    ).select(*DELIVERY_KEY, "chasing_team", "target", *[F.col(c).cast("double").alias(c) for c in CHASE_FEATURES])


def chase_training_rows(t: Tables) -> DataFrame:
    """Chase states of decided matches labelled with whether the chasing side won."""
    decided = t.matches.where(
        F.col("match_winner").isNotNull() & F.col("match_winner").isin(F.col("team_1"), F.col("team_2"))
    ).select("match_id", "match_winner", "season_id")
    return (
        chase_states(t.deliveries, t.extras, t.dismissals)
        .join(decided, "match_id")
        .withColumn("label", (F.col("match_winner") == F.col("chasing_team")).cast("double"))
    )


def train_chase_model(t: Tables, exclude_latest_seasons: int = 0):
    """Fit the chase model (standardised state features, logistic regression) on decided
    matches, leaving out the latest ``exclude_latest_seasons`` season years."""
    rows = with_season_year(chase_training_rows(t), t)
    if exclude_latest_seasons:
        latest = rows.select("season_year").distinct().orderBy(F.desc("season_year")).limit(exclude_latest_seasons)
        rows = rows.join(latest, "season_year", "left_anti")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CHASE_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01),
    ])
    # Every pass of the fit reads the rows, so they are computed once.
    return pipeline.fit(checkpointed(rows.select(*CHASE_FEATURES, "label")))


def score_chase(model, states: DataFrame) -> DataFrame:
    """Win chance of the chasing side after each delivery in ``states``."""
    return model.transform(states).select(
        *DELIVERY_KEY, "chasing_team", *CHASE_FEATURES,
        vector_to_array("probability")[1].alias("p_chasing_side_wins"),
    )
