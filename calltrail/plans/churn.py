"""Churn features, labelled examples, a churn model, and usage segments.

Churn detection is what the subscriber features are for. Feature rows join active
accounts with their usage profile; the model is a Spark ML pipeline (imputation,
one-hot account attributes, gradient-boosted trees), so training and scoring run as
distributed Spark jobs like the rest of the library.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calltrail.functions.time import START
from calltrail.operators.aggregates import profile_of, summary_columns
from calltrail.plans.accounts import active_accounts
from calltrail.schema import DIMENSIONS, MEASURES
from calltrail.storage import job_dir, read_table

# Contract tenure is measured up to the first day of the label month.
REFERENCE_DATE = "2024-04-01"

ATTRIBUTES = ["customer_segment", "tariff_plan", "payment_type"]
COUNT_COLUMNS = ["n_events", "n_calling_numbers", "n_location_areas", "n_cells", "n_active_days"]
STAT_COLUMNS = [f"{p}_{s}" for _, p in MEASURES for s in ("avg", "min", "max", "sum")]


def usage_profile(events: DataFrame) -> DataFrame:
    """Per exact imsi: rows, measure statistics and distinct counts, active days by date."""
    columns = ["imsi", *[c for c, _ in MEASURES + DIMENSIONS], F.to_date(F.col(START)).alias("_day")]
    aggs = [F.count(F.lit(1)).alias("n_events"), *summary_columns(MEASURES, [])]
    return profile_of(events.select(*columns), "imsi", aggs, DIMENSIONS + [("_day", "n_active_days")])


def churn_feature_set(
    events: DataFrame, accounts: DataFrame, reference_date: str = REFERENCE_DATE
) -> DataFrame:
    """One row per active account with a SIM: attributes, tenure and usage profile.

    Usage is aggregated per SIM before it meets the accounts, so the join is between
    two per-subscriber tables. Accounts without usage get zero counts and null stats.
    """
    acc = active_accounts(accounts).select(
        "account_id",
        "imsi",
        *ATTRIBUTES,
        F.datediff(F.lit(reference_date).cast("date"), F.col("activation_date"))
        .cast("int")
        .alias("tenure_days"),
    )
    joined = acc.join(usage_profile(events), "imsi", "left")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS]
    return joined.select(
        "account_id", "imsi", *ATTRIBUTES, "tenure_days", counts[0], *STAT_COLUMNS, *counts[1:]
    )


def churn_training_set(
    events: DataFrame, accounts: DataFrame, labels: DataFrame
) -> DataFrame:
    """Feature rows of labelled accounts, with ``label_month`` and ``churned``."""
    lab = labels.select("account_id", "label_month", "churned")
    return churn_feature_set(events, accounts).join(lab, "account_id")


def is_held_out(account_id: Column) -> Column:
    """Accounts kept out of training to measure the model (every fifth id)."""
    return F.pmod(account_id, F.lit(5)) == 0


def _numeric_features() -> list[str]:
    return ["tenure_days", *COUNT_COLUMNS, *STAT_COLUMNS]


def churn_estimator(seed: int = 7) -> Pipeline:
    """Imputation, one-hot account attributes and a gradient-boosted tree classifier."""
    numeric = _numeric_features()
    imputed = [f"{c}_f" for c in numeric]
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in ATTRIBUTES
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in ATTRIBUTES],
        outputCols=[f"{c}_vec" for c in ATTRIBUTES],
        handleInvalid="keep",
    )
    imputer = Imputer(inputCols=numeric, outputCols=imputed, strategy="median")
    assembler = VectorAssembler(
        inputCols=imputed + [f"{c}_vec" for c in ATTRIBUTES], outputCol="features"
    )
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=60, maxDepth=4, seed=seed)
    return Pipeline(stages=[*indexers, encoder, imputer, assembler, gbt])


def _model_input(features: DataFrame) -> DataFrame:
    cols = [F.col(c).cast("double").alias(c) for c in _numeric_features()]
    label = ["churned"] if "churned" in features.columns else []
    return features.select("account_id", *ATTRIBUTES, *cols, *label)


def train_churn_model(training_set: DataFrame) -> PipelineModel:
    """Fit the churn pipeline on the labelled rows that are not held out."""
    train = _model_input(training_set.filter(~is_held_out(F.col("account_id"))))
    return churn_estimator().fit(train.withColumn("label", F.col("churned").cast("double")))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``churn_score``: the model's probability of churn, in [0, 1]."""
    scored = model.transform(_model_input(features))
    return scored.withColumn("churn_score", F.get(vector_to_array("probability"), 1))


def churn_model_train(training_set: DataFrame, model_path: str) -> DataFrame:
    """Train on non-held-out examples, save the model, score the held-out ones."""
    model = train_churn_model(training_set)
    model.write().overwrite().save(model_path)
    held = training_set.filter(is_held_out(F.col("account_id")))
    return score(model, held).select("account_id", F.col("churned").cast("int"), "churn_score")


def churn_scoring(features: DataFrame, model: PipelineModel) -> DataFrame:
    return score(model, features).select("account_id", "churn_score")


SEGMENT_FEATURES = [
    "n_events",
    "duration_sum",
    "volume_in_sum",
    "volume_out_sum",
    "charge_sum",
    "n_calling_numbers",
    "n_cells",
    "n_active_days",
]


def _written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` from the shared folder, so that fitting a model doesn't compute them anew."""
    path = job_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def subscriber_segments(events: DataFrame, k: int = 6, seed: int = 11) -> DataFrame:
    """Usage segments: k-means over log-scaled, standardised profile features.

    One row per non-null imsi with its ``segment`` (0..k-1) and the features used.
    """
    # Written once: standardising and clustering read the rows many times.
    prof = usage_profile(events).select(
        F.col("imsi").alias("imsi_id"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in SEGMENT_FEATURES],
    )
    prof = _written(prof, "segment_features")
    logged = prof.select(
        "imsi_id",
        *SEGMENT_FEATURES,
        *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"_l_{c}") for c in SEGMENT_FEATURES],
    )
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"_l_{c}" for c in SEGMENT_FEATURES], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=seed),
        ]
    )
    model = pipe.fit(logged)
    return model.transform(logged).select("imsi_id", F.col("segment").cast("int"), *SEGMENT_FEATURES)


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def run_churn_feature_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_feature_set(*_tables(spark, tables_dir, "call_events", "accounts"))


def run_churn_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_training_set(*_tables(spark, tables_dir, "call_events", "accounts", "churn_labels"))


def run_churn_model_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    training = _written(run_churn_training_set(spark, tables_dir), "churn_training")
    return churn_model_train(training, job_dir(spark, "churn_model"))


def run_churn_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, accounts, labels = _tables(spark, tables_dir, "call_events", "accounts", "churn_labels")
    features = _written(churn_feature_set(events, accounts), "churn_features")
    model = train_churn_model(features.join(labels.select("account_id", "churned"), "account_id"))
    out = job_dir(spark, "churn_scores")
    churn_scoring(features, model).write.parquet(out)
    return spark.read.parquet(out)


def run_subscriber_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscriber_segments(read_table(spark, tables_dir, "call_events"))


# Reference SQL (DuckDB dialect) over the tables registered as views under their names.

_STATS_SQL = ", ".join(
    f"CAST(sum({c}) AS DOUBLE) / NULLIF(count({c}), 0) AS {p}_avg, min({c}) AS {p}_min, "
    f"max({c}) AS {p}_max, CAST(sum({c}) AS {'DECIMAL(28,4)' if p == 'charge' else 'BIGINT'}) AS {p}_sum"
    for c, p in MEASURES
)

CHURN_FEATURE_SET_SQL = f"""
WITH u AS (
  SELECT imsi, count(*) AS n_events, {_STATS_SQL},
    count(DISTINCT callingNumber) AS n_calling_numbers, count(DISTINCT locationArea) AS n_location_areas,
    count(DISTINCT cellId) AS n_cells, count(DISTINCT CAST(callEventStartTimeStamp AS DATE)) AS n_active_days
  FROM call_events WHERE imsi IS NOT NULL GROUP BY imsi)
SELECT a.account_id, a.imsi, a.customer_segment, a.tariff_plan, a.payment_type,
  CAST(DATE '2024-04-01' - a.activation_date AS INT) AS tenure_days,
  coalesce(u.n_events, 0) AS n_events,
  {", ".join(f"u.{c}" for c in STAT_COLUMNS)},
  coalesce(u.n_calling_numbers, 0) AS n_calling_numbers, coalesce(u.n_location_areas, 0) AS n_location_areas,
  coalesce(u.n_cells, 0) AS n_cells, coalesce(u.n_active_days, 0) AS n_active_days
FROM accounts a LEFT JOIN u ON u.imsi = a.imsi
WHERE a.status = 'active' AND a.imsi IS NOT NULL
"""

CHURN_TRAINING_SET_SQL = f"""
SELECT f.*, l.label_month, l.churned
FROM ({CHURN_FEATURE_SET_SQL}) f JOIN churn_labels l USING (account_id)
"""
