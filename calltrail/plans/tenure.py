"""How long subscribers stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calltrail.functions.time import in_range
from calltrail.plans.accounts import ACCOUNT_HISTORY_SQL, account_history
from calltrail.storage import read_table

FIRST_DAY, LAST_DAY, END_DAY = "2024-01-01", "2024-03-31", "2024-04-01"


def leaving_dates(history: DataFrame) -> DataFrame:
    """``left_on``: the first date within the window on which an account was closed or deleted."""
    opens_next = F.lead("valid_from").over(Window.partitionBy("account_id").orderBy("valid_from"))
    deleted = F.when(opens_next.isNull() | (opens_next != F.col("valid_to")), F.col("valid_to"))
    closed = F.when(F.col("status") == "closed", F.col("valid_from"))
    ends = history.select("account_id", closed.alias("closed"), deleted.alias("deleted")).select("account_id", F.explode(F.array("closed", "deleted")).alias("at"))
    return ends.where(in_range("at", FIRST_DAY, END_DAY)).groupBy("account_id").agg(F.to_date(F.min("at")).alias("left_on"))


def tenure_survival(accounts: DataFrame, history: DataFrame) -> DataFrame:
    """The share of subscribers still there after each length of tenure, by payment type.

    The product-limit estimate of Kaplan and Meier (1958): an account counts only for the
    tenures at which it was watched, so those that joined before the window or have not left yet don't
    distort it. Accounts are reduced to one row for each type and day of tenure before anything is
    put in order.
    """
    known = accounts.where("status != 'closed'").select("account_id", "payment_type", "activation_date").join(leaving_dates(history), "account_id", "left")
    first = F.greatest("activation_date", F.lit(FIRST_DAY).cast("date"))
    last = F.coalesce("left_on", F.lit(LAST_DAY).cast("date"))
    watched = known.where(last >= first)
    came = F.struct(F.datediff(first, "activation_date").alias("tenure_days"), F.lit(1).alias("change"), F.lit(0).alias("left"))
    tenure = F.datediff(last, "activation_date")
    went = F.struct((tenure + 1).alias("tenure_days"), F.lit(-1).alias("change"), F.lit(0).alias("left"))
    left = F.struct(tenure.alias("tenure_days"), F.lit(0).alias("change"), F.col("left_on").isNotNull().cast("int").alias("left"))
    days = watched.select("payment_type", F.inline(F.array(came, went, left))).groupBy("payment_type", "tenure_days").agg(
        F.sum("change").alias("change"), F.sum("left").alias("leavers"))
    by_tenure = Window.partitionBy("payment_type").orderBy("tenure_days")
    at_risk = days.withColumn("at_risk", F.sum("change").over(by_tenure)).where("leavers > 0")
    survival = F.product(1 - F.col("leavers") / F.col("at_risk")).over(by_tenure)
    return at_risk.select("payment_type", "tenure_days", "at_risk", "leavers", survival.alias("survival"))


def run_tenure_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    accounts = read_table(spark, tables_dir, "accounts")
    return tenure_survival(accounts, account_history(accounts, read_table(spark, tables_dir, "account_changes")))


# Reference SQL (DuckDB dialect) over the tables registered as views under their names.

TENURE_SURVIVAL_SQL = f"""
WITH h AS MATERIALIZED ({ACCOUNT_HISTORY_SQL}),
x AS (
  SELECT account_id, valid_from AS ended FROM h WHERE status = 'closed'
  UNION ALL
  SELECT account_id, valid_to FROM h WHERE valid_to IS NOT NULL AND (account_id, valid_to) NOT IN (SELECT (account_id, valid_from) FROM h)),
l AS (SELECT account_id, CAST(min(ended) AS DATE) AS left_on FROM x WHERE ended >= TIMESTAMP '{FIRST_DAY}' AND ended < TIMESTAMP '{END_DAY}' GROUP BY 1),
w AS (
  SELECT payment_type, left_on, greatest(activation_date, DATE '{FIRST_DAY}') - activation_date AS a,
         coalesce(left_on, DATE '{LAST_DAY}') - activation_date AS b
  FROM accounts LEFT JOIN l USING (account_id) WHERE status <> 'closed'),
t AS (SELECT payment_type, b AS tenure_days, count(*) AS leavers FROM w WHERE left_on IS NOT NULL AND b >= a GROUP BY 1, 2),
r AS (
  SELECT t.payment_type, tenure_days, leavers, count(*) AS at_risk
  FROM t JOIN w ON w.payment_type = t.payment_type AND tenure_days BETWEEN a AND b GROUP BY 1, 2, 3)
SELECT payment_type, tenure_days, at_risk, leavers,
       product(1 - leavers / at_risk) OVER (PARTITION BY payment_type ORDER BY tenure_days) AS survival
FROM r
"""
