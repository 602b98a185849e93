"""Plan checks: columns are pruned at the scan, deduplication reduces rows
before its shuffle, and no Python runs in the SQL operators."""

import pytest

from salesmart import queries


@pytest.fixture
def full_metadata(spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def read_schema(text):
    return text.split("ReadSchema: ")[1].split("\n")[0]


def test_dedup_limits_rows_before_the_shuffle(spark, small):
    text = plan(queries._staged(spark, small))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_report_plans_have_no_python(spark, small):
    for name in ("validate_and_stage", "customer_rfm", "dashboard_kpis", "top_products", "cohort_retention",
                 "duplicate_lines_report", "sales_monthly"):
        text = plan(getattr(queries, name)(spark, small))
        for slow in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert slow not in text, name


def test_scans_read_only_needed_columns(spark, small, full_metadata):
    monthly = read_schema(plan(queries.sales_monthly(spark, small)))
    assert "description" not in monthly and "loaded_at" not in monthly and "source_file" not in monthly
    classified = read_schema(plan(queries.classify_raw_rows(spark, small)))
    assert "loaded_at" not in classified
