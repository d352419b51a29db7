"""How well notices to leave could have been foreseen, month by month.

Each month's subscribers are described by what was known when it began, and scored by a
model that learned from earlier months alone.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltrail.functions.time import START
from calltrail.storage import job_dir, read_table

#: Usage is summed over the last so many days before the month, so that months compare.
RECENT_DAYS = (7, 30)
ATTRIBUTES = ["customer_segment", "tariff_plan", "payment_type"]
NUMBERS = ["tenure_days", "monthly_fee"] + [f"{name}_{days}" for days in RECENT_DAYS for name in ("events", "duration", "charge", "active")]


def daily_knowledge(events: DataFrame) -> DataFrame:
    """Usage per imsi and day of start, told apart by ``known``, the day after which it was known.

    A late record is known only when it has arrived.
    """
    known = F.to_date(F.greatest(START, "received_at")).alias("known")
    told = events.where(F.col(START).isNotNull() & F.col("received_at").isNotNull() & F.col("imsi").isNotNull())
    return told.groupBy("imsi", F.to_date(START).alias("day"), known).agg(
        F.count("*").alias("events"), F.sum("callEventDuration").alias("duration"), F.sum("chargeAmount").cast("double").alias("charge"))


def monthly_examples(notices: DataFrame, accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Each notice row of an account with a SIM, with its attributes and its usage as known then."""
    held = accounts.where("imsi is not null").select("account_id", "imsi", "activation_date", F.col("monthly_fee").cast("double"), *[F.lower(F.trim(c)).alias(c) for c in ATTRIBUTES])
    examples = notices.select("account_id", "label_month", "gave_notice").join(held, "account_id")
    usage = examples.select("account_id", "imsi", "label_month").join(daily_knowledge(events), "imsi").where("known < label_month")
    recent = [
        aggregate(F.when(F.col("day") >= F.date_sub("label_month", days), F.col(column))).alias(f"{name}_{days}")
        for days in RECENT_DAYS for name, aggregate, column in (("events", F.sum, "events"), ("duration", F.sum, "duration"), ("charge", F.sum, "charge"), ("active", F.count_distinct, "day"))
    ]
    usage = usage.groupBy("account_id", "label_month").agg(F.sum("events").alias("n_events"), F.sum("duration").alias("duration_sum"), *recent)
    described = examples.withColumn("tenure_days", F.datediff("label_month", "activation_date")).join(usage, ["account_id", "label_month"], "left")
    # Usage spans several orders of magnitude; what is missing is none.
    numbers = [F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(c) for c in NUMBERS]
    return described.select("account_id", "label_month", "gave_notice", F.coalesce("n_events", F.lit(0)).alias("n_events"), "duration_sum", *ATTRIBUTES, *numbers)


def notice_estimator() -> Pipeline:
    """A logistic regression on usage and account attributes; values not seen before are allowed."""
    coded = [f"{c}_code" for c in ATTRIBUTES]
    return Pipeline(stages=[
        StringIndexer(inputCols=ATTRIBUTES, outputCols=coded, handleInvalid="keep"),
        OneHotEncoder(inputCols=coded, outputCols=[f"{c}_set" for c in ATTRIBUTES], handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMBERS, *(f"{c}_set" for c in ATTRIBUTES)], outputCol="features"),
        LogisticRegression(labelCol="gave_notice", regParam=0.01),
    ])


def backtest(examples: DataFrame, folder: str) -> DataFrame:
    """Score every month but the first; scores and each month's area under the ROC curve are
    written below ``folder`` (``scores``, ``quality``). Returns the scores.

    The area is null for a month in which all or none gave notice.
    """
    spark = examples.sparkSession
    examples.write.parquet(f"{folder}/examples")
    examples = spark.read.parquet(f"{folder}/examples")
    months = [row[0] for row in examples.select("label_month").distinct().orderBy("label_month").collect()]
    schema = "account_id long, label_month date, n_events long, duration_sum long, gave_notice int, churn_score double"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/scores")
    quality = []
    for month in months[1:]:
        model = notice_estimator().fit(examples.where(F.col("label_month") < F.lit(month)))
        scored = model.transform(examples.where(F.col("label_month") == F.lit(month))).withColumn("churn_score", F.get(vector_to_array("probability"), 1))
        scored.select("account_id", "label_month", "n_events", "duration_sum", F.col("gave_notice").cast("int"), "churn_score").write.mode("append").parquet(f"{folder}/scores")
        own = spark.read.schema(schema).parquet(f"{folder}/scores").where(F.col("label_month") == F.lit(month))
        rows, gave = own.agg(F.count("*"), F.sum("gave_notice")).first()
        area = BinaryClassificationEvaluator(labelCol="gave_notice", rawPredictionCol="churn_score").evaluate(own) if 0 < gave < rows else None
        quality.append((month, rows, gave, area))
    spark.createDataFrame(quality, "label_month date, examples long, notices long, area_under_roc double").coalesce(1).write.parquet(f"{folder}/quality")
    return spark.read.schema(schema).parquet(f"{folder}/scores")


def run_churn_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest over all months of the churn notices."""
    notices, accounts, events = (read_table(spark, tables_dir, name) for name in ("churn_notices", "accounts", "call_events"))
    return backtest(monthly_examples(notices, accounts, events), job_dir(spark, "churn_backtest"))
