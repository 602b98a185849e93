"""The churn model ranks held-out customers better than chance."""

from pyspark.sql import functions as F

from salesmart import queries
from salesmart.operators import churn


def test_holdout_auc(spark, medium):
    assert churn.holdout_auc(queries._staged(spark, medium)) > 0.65


def test_scores_every_customer(spark, small):
    scored = queries.churn_propensity(spark, small)
    rows = scored.collect()
    assert len(rows) == queries.customer_rfm(spark, small).count()
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)
    assert {r.churn_risk for r in rows} <= {"low", "medium", "high"}


def test_staging_is_worked_out_once(spark, small, monkeypatch):
    staged = queries._staged(spark, small)
    seen = spark.sparkContext.accumulator(0)
    counted = F.udf(lambda x: seen.add(1) or x, "string").asNondeterministic()
    monkeypatch.setattr(queries, "_staged", lambda *_: staged.withColumn("invoice_no", counted("invoice_no")))
    queries.churn_propensity(spark, small).collect()
    assert seen.value == staged.count()


def test_purchases_give_the_same_features(spark, small):
    staged = queries._staged(spark, small)
    latest = staged.agg(F.max("invoice_date")).scalar()
    features = [churn.customer_features(x, latest) for x in (staged, churn.purchases(staged))]
    assert features[0].exceptAll(features[1]).isEmpty() and features[1].exceptAll(features[0]).isEmpty()
