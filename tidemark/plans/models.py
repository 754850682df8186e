"""Two predictive jobs on Spark MLlib: match outcome from team totals, user return from early activity.

Features are built with DataFrame aggregates and stored with the model as its
example table; the model is a pipeline of
``VectorAssembler``, ``StandardScaler`` and ``LogisticRegression`` fitted on the
training rows only, so no held-out label reaches the fit (the scaler's statistics
included). Each job stores the fitted pipeline and a one-row metrics table with the
held-out area under the ROC curve, and returns the held-out scores.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.hits import parse_hits
from tidemark.plans.matches import team_results
from tidemark.session import run_folder
from tidemark.sources.readers import read_table

log = logging.getLogger(__name__)

MATCH_TRAIN_BEFORE = dt.datetime(2016, 10, 1)
RETURN_FEATURE_START = dt.date(2023, 1, 1)
RETURN_FEATURE_END = dt.date(2023, 2, 14)
RETURN_LABEL_START = dt.date(2023, 2, 15)
RETURN_LABEL_END = dt.date(2023, 2, 28)


def fit_and_score(
    examples: DataFrame,
    features: list[str],
    label: str,
    is_train: F.Column,
    model_path: str,
) -> tuple[DataFrame, float]:
    """Fit on ``is_train`` rows, store the pipeline, and score the others.

    Returns the held-out rows with a ``probability_1`` column and their area under
    the ROC curve (NaN when the held-out rows hold a single class).
    """
    # The examples are stored once with the model: each pass of the fit then reads a
    # small table instead of recomputing the feature joins from the raw facts.
    spark = examples.sparkSession
    labelled = examples.withColumn("_train", is_train).withColumn("_label", F.col(label).cast("double"))
    labelled.write.mode("overwrite").parquet(f"{model_path}/examples")
    data = spark.read.parquet(f"{model_path}/examples")
    train = data.where("_train")
    held = data.where(~F.col("_train"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=100, regParam=0.001),
        ]
    )
    model = pipeline.fit(train)
    model.write().overwrite().save(f"{model_path}/model")
    scored = model.transform(held).withColumn(
        "probability_1", vector_to_array("probability")[1]
    )
    labels = held.agg(F.countDistinct("_label")).first()[0]
    auc = float("nan")
    if labels == 2:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="rawPrediction", labelCol="_label", metricName="areaUnderROC"
        ).evaluate(scored)
    counts = data.groupBy("_train").count().collect()
    n = {r["_train"]: r["count"] for r in counts}
    spark.createDataFrame(
        [(auc, n.get(True, 0), n.get(False, 0))], "held_out_auc double, train_rows long, held_out_rows long"
    ).write.mode("overwrite").parquet(f"{model_path}/metrics")
    log.info("model %s: held-out AUC %.4f over %d rows", model_path, auc, n.get(False, 0))
    return scored, auc


def match_examples(details: DataFrame, matches: DataFrame) -> DataFrame:
    """Per (match, team) of team matches: own totals, the opponents' totals and the outcome."""
    teams = team_results(details, matches)
    totals = teams.groupBy("match_id").agg(
        *[F.sum(c).alias(f"all_{c}") for c in ("players", "kills", "deaths", "assists")]
    )
    joined = teams.join(totals, "match_id").join(matches.select("match_id", "completion_date"), "match_id")
    cols = []
    for c in ("players", "kills", "deaths", "assists"):
        cols.append((F.col(f"all_{c}") - F.col(c)).cast("double").alias(f"opp_{c}"))
        cols.append((F.col(c) - (F.col(f"all_{c}") - F.col(c))).cast("double").alias(f"diff_{c}"))
    return joined.select(
        "match_id", "team_id", "completion_date", "won",
        *[F.col(c).cast("double").alias(c) for c in ("players", "kills", "deaths", "assists")],
        *cols,
    )


MATCH_FEATURES = [
    "players", "kills", "deaths", "assists",
    "opp_players", "opp_kills", "opp_deaths", "opp_assists",
    "diff_players", "diff_kills", "diff_deaths", "diff_assists",
]


def match_win_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a win model on early team matches and score the later ones."""
    examples = match_examples(read_table(spark, source_dir, "match_details"), read_table(spark, source_dir, "matches"))
    scored, _ = fit_and_score(
        examples,
        MATCH_FEATURES,
        "won",
        F.col("completion_date") < F.lit(MATCH_TRAIN_BEFORE),
        run_folder(spark, "match_win_model"),
    )
    return scored.select("match_id", "team_id", F.col("probability_1").alias("win_probability"))


def return_examples(
    events: DataFrame,
    feature_start: dt.date = RETURN_FEATURE_START,
    feature_end: dt.date = RETURN_FEATURE_END,
    label_start: dt.date = RETURN_LABEL_START,
    label_end: dt.date = RETURN_LABEL_END,
) -> DataFrame:
    """Per user with a hit in ``feature_start..feature_end``: activity features from those days
    only, and whether the user has a hit in ``label_start..label_end``."""
    hits = parse_hits(events).where(F.col("user_id").isNotNull())
    early = hits.where(F.col("day").between(F.lit(feature_start), F.lit(feature_end)))
    age = F.datediff(F.lit(feature_end), F.col("day"))
    per_day = early.groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("host").alias("hosts"),
    )
    feats = per_day.groupBy("user_id").agg(
        F.sum("n").cast("double").alias("hits"),
        F.count(F.lit(1)).cast("double").alias("active_days"),
        F.min(age).cast("double").alias("days_since_last"),
        F.max(age).cast("double").alias("days_since_first"),
        F.sum(F.when(age < 7, 1).otherwise(0)).cast("double").alias("active_days_last_week"),
        F.sum(F.when(age < 14, 1).otherwise(0)).cast("double").alias("active_days_last_two_weeks"),
        F.sum(F.when(age < 7, F.col("n")).otherwise(0)).cast("double").alias("hits_last_week"),
        F.max("hosts").cast("double").alias("max_hosts_per_day"),
    )
    returned = (
        hits.where(F.col("day").between(F.lit(label_start), F.lit(label_end)))
        .select("user_id")
        .distinct()
        .withColumn("returned", F.lit(True))
    )
    return feats.join(returned, "user_id", "left").withColumn(
        "returned", F.coalesce(F.col("returned"), F.lit(False))
    ).withColumn("log_hits", F.log1p("hits"))


RETURN_FEATURES = [
    "hits", "log_hits", "active_days", "days_since_last", "days_since_first",
    "active_days_last_week", "active_days_last_two_weeks", "hits_last_week", "max_hosts_per_day",
]


def user_return_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a return model on even user ids and score the odd ones."""
    examples = return_examples(read_table(spark, source_dir, "web_events"))
    scored, _ = fit_and_score(
        examples,
        RETURN_FEATURES,
        "returned",
        F.col("user_id") % 2 == 0,
        run_folder(spark, "user_return_model"),
    )
    return scored.select("user_id", F.col("probability_1").alias("return_probability"))
