"""Churn propensity: the chance that a customer does not buy again.

A logistic regression (Spark ML, trained distributed) learns from history: the
staging rows up to a cutoff ``horizon_days`` before the latest invoice give
each customer's features, and the label is whether the customer bought
nothing after the cutoff. The fitted model then scores every customer on
features as of the latest invoice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import elapsed_days
from salesmart.session import scratch_path

HORIZON_DAYS = 90
FEATURES = ("recency_days", "frequency", "log_monetary", "tenure_days", "lines_per_order", "log_avg_order")
# Probability bands of the risk label.
HIGH_RISK = 0.7
MEDIUM_RISK = 0.4


def purchases(staged: DataFrame) -> DataFrame:
    """Staging rows summed per customer, invoice and time, with their number as
    ``lines``. The functions below give the same results for these far fewer rows."""
    return staged.groupBy("customer_id", "invoice_no", "invoice_date").agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"))


def customer_features(staged: DataFrame, as_of: Column) -> DataFrame:
    """Per-customer features from the staging rows at or before ``as_of``."""
    history = staged.where(F.col("invoice_date") <= as_of)
    lines = F.sum("lines") if "lines" in staged.columns else F.count(F.lit(1))
    per_customer = history.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_ts"),
        F.max("invoice_date").alias("last_ts"),
        F.count_distinct("invoice_no").alias("frequency"),
        lines.alias("lines"),
        F.sum("revenue").cast("double").alias("monetary"),
    )
    return per_customer.select(
        "customer_id",
        elapsed_days(F.col("last_ts"), as_of).cast("double").alias("recency_days"),
        F.col("frequency").cast("double").alias("frequency"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("log_monetary"),
        elapsed_days(F.col("first_ts"), as_of).cast("double").alias("tenure_days"),
        (F.col("lines") / F.col("frequency")).alias("lines_per_order"),
        F.log1p(F.greatest(F.col("monetary") / F.col("frequency"), F.lit(0.0))).alias("log_avg_order"),
        F.col("monetary"),
    )


def training_set(staged: DataFrame, horizon_days: int = HORIZON_DAYS, latest: Column | None = None) -> DataFrame:
    """Features ``horizon_days`` before ``latest``, the latest invoice time unless given,
    with ``churned`` = 1.0 when the customer has no staging row after that."""
    latest = staged.agg(F.max("invoice_date")).scalar() if latest is None else latest
    cutoff = latest - F.make_dt_interval(F.lit(horizon_days))
    features = customer_features(staged, cutoff)
    returned = staged.where(F.col("invoice_date") > cutoff).select("customer_id").distinct()
    return features.join(returned.withColumn("back", F.lit(1)), "customer_id", "left").withColumn(
        "churned", F.when(F.col("back").isNull(), 1.0).otherwise(0.0)
    ).drop("back")


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="churned", regParam=0.01, maxIter=50),
        ]
    )


def fit_churn_model(train: DataFrame) -> PipelineModel:
    """Fit the scaler and logistic regression on labelled customers. Both read them,
    so they are written once."""
    path = scratch_path(train.sparkSession, "churn-training")
    train.write.parquet(path)
    return _pipeline().fit(train.sparkSession.read.schema(train.schema).parquet(path))


def holdout_auc(staged: DataFrame, horizon_days: int = HORIZON_DAYS, test_share: float = 0.25) -> float:
    """Area under the ROC curve on customers held out from training (split by
    a hash of the customer id, so the split is stable)."""
    data = training_set(staged, horizon_days)
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(1000)) < int(test_share * 1000)
    model = fit_churn_model(data.where(~bucket))
    scored = model.transform(data.where(bucket))
    return BinaryClassificationEvaluator(labelCol="churned", rawPredictionCol="rawPrediction").evaluate(scored)


def churn_propensity(staged: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Every customer's churn probability from features as of the latest
    invoice, with a low / medium / high risk band."""
    model = fit_churn_model(training_set(staged, horizon_days))
    latest = staged.agg(F.max("invoice_date")).scalar()
    scored = model.transform(customer_features(staged, latest))
    p = vector_to_array("probability")[1]
    return scored.select(
        "customer_id",
        F.col("recency_days").cast("bigint").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary").cast("decimal(24,2)").alias("monetary"),
        p.alias("churn_probability"),
        F.when(p >= HIGH_RISK, "high").when(p >= MEDIUM_RISK, "medium").otherwise("low").alias("churn_risk"),
    )


def churn_labels(staged: DataFrame, cutoff: Column, until: Column) -> DataFrame:
    """Whether each customer who had bought by ``cutoff`` bought nothing after it, up to
    ``until``."""
    at = F.col("invoice_date")
    customers = staged.groupBy("customer_id").agg(F.min(at).alias("first"), F.bool_or((at > cutoff) & (at <= until)).alias("back"))
    return customers.where(F.col("first") <= cutoff).select("customer_id", (~F.col("back")).alias("churned"))


def recent_churn(staged: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """The labels of the last ``days`` days of sales."""
    latest = staged.agg(F.max("invoice_date")).scalar()
    return churn_labels(staged, latest - F.make_dt_interval(F.lit(days)), latest)


def area_under_curve(scored: DataFrame) -> float | None:
    """The chance that a churned customer has a higher ``churn_score`` than another,
    ties counting half; null unless there are customers of both kinds."""
    rows = scored.select(F.col("churned").cast("double").alias("label"), "churn_score")
    if rows.where(F.col("churn_score").isNotNull()).select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="churn_score", numBins=0).evaluate(rows)


def churn_backtest(sales: DataFrame, auc_path: str, cutoffs: int = 4, days: int = HORIZON_DAYS) -> DataFrame:
    """Scores of all customers known at each of ``cutoffs`` past moments, ``days`` apart,
    beside who then bought nothing for ``days`` days.

    Each moment has a model of its own, trained on the sales up to it; without sales
    over ``days`` days older there is none, and scores are null. A table at
    ``auc_path`` gets the area under the curve of every moment. ``sales`` are stored
    staging rows or :func:`purchases`, read several times."""
    spark, step = sales.sparkSession, dt.timedelta(days=days)
    earliest, latest = sales.agg(F.min("invoice_date"), F.max("invoice_date")).first()
    parts, areas = [], []
    for k in range(1, cutoffs + 1) if latest else ():
        moment = latest - k * step
        cutoff = F.lit(str(moment)).cast("timestamp_ntz")
        labels = churn_labels(sales, cutoff, F.lit(str(moment + step)).cast("timestamp_ntz"))
        if earliest < moment - step:
            known = sales.where(F.col("invoice_date") <= cutoff)
            model = fit_churn_model(training_set(known, days, cutoff))
            chance = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
            scores = model.transform(customer_features(known, cutoff)).select("customer_id", chance.alias("churn_score"))
            scored = labels.join(scores, "customer_id")
        else:
            scored = labels.withColumn("churn_score", F.lit(None).cast("double"))
        path = scratch_path(spark, "churn-scores")
        scored.select(cutoff.alias("cutoff"), "customer_id", "churned", "churn_score").write.parquet(path)
        parts.append(path)
        areas.append((moment, area_under_curve(spark.read.parquet(path))))
    spark.createDataFrame(areas, "cutoff timestamp_ntz, auc double").write.parquet(auc_path)
    if not parts:
        return spark.createDataFrame([], "cutoff timestamp_ntz, customer_id int, churned boolean, churn_score double")
    return spark.read.parquet(*parts)
