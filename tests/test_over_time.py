"""Customer history, forecasts and churn labels against plain Python. Sales are made up
for the tests."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from salesmart.operators.churn import churn_backtest, recent_churn
from salesmart.operators.forecast import demand_forecast
from salesmart.operators.history import customer_history

SALES = "row_seq long, customer_id int, invoice_no string, invoice_date timestamp_ntz, stock_code string, country string, quantity int, revenue decimal(14,2)"
START = dt.datetime(2021, 1, 1)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    made = []
    for i in range(1500):
        customer = rng.choice([1, 1, 1, *range(2, 90)])
        at = START + dt.timedelta(hours=12 * rng.randrange(1200 if customer % 3 else 900))
        made.append((i, customer, f"{customer}-{rng.randrange(12)}", at, f"P{min(rng.randrange(40), rng.randrange(40))}", rng.choice("AAAB"), rng.randint(1, 30), Decimal(2)))
    return made + [(1500, 99, "99-1", dt.datetime(2022, 9, 1), "NEW", "A", 7, Decimal(1))]


def test_history_equals_plain_versions(spark, rows):
    expected = []
    for customer in {r[1] for r in rows}:
        own = sorted((r[3], r[0], r[5], r[2]) for r in rows if r[1] == customer)
        states, invoices = {}, set()
        for at, _, country, invoice in own:
            invoices.add(invoice)
            states[at] = (country, "One-time" if len(invoices) == 1 else "Repeat" if len(invoices) < 5 else "Loyal")
        starts = []
        for at, state in states.items():
            if not starts or starts[-1][1] != state:
                starts.append((at, state))
        ends = [at for at, _ in starts[1:]] + [None]
        expected += [(customer, at, end, *state) for (at, state), end in zip(starts, ends)]
    got = customer_history(spark.createDataFrame(rows, SALES)).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def test_forecast_equals_plain_smoothing(spark, rows):
    series = defaultdict(lambda: defaultdict(int))
    for r in rows:
        series[r[4]][r[3].year * 12 + r[3].month] += r[6]
    last = max(m for s in series.values() for m in s)
    got = {r.stock_code: r for r in demand_forecast(spark.createDataFrame(rows, SALES)).collect()}
    assert set(got) == set(series) and {r.forecast_month for r in got.values()} == {"2022-10"}
    for code, sold in series.items():
        units = [sold.get(m, 0) for m in range(min(sold), last + 1)]
        tried = []
        for w in range(1, 10):
            level, squares = units[0], 0
            for u in units[1:]:
                level, squares = level + w / 10 * (u - level), squares + (u - level) ** 2
            tried.append((squares, level))
        squares, level = next(t for t in tried if t[0] <= min(tried)[0] * (1 + 1e-6))
        assert got[code].forecast_units == pytest.approx(level)
        error = got[code].typical_error
        assert error is None if len(units) == 1 else error == pytest.approx((squares / (len(units) - 1)) ** 0.5, abs=6e-4)


def stopped(rows, cutoff, until):
    known = {r[1] for r in rows if r[3] <= cutoff}
    return {c: not any(r[1] == c and cutoff < r[3] <= until for r in rows) for c in known}


def test_labels_and_backtest(spark, rows, tmp_path):
    sales = spark.createDataFrame(rows, SALES)
    latest, step = max(r[3] for r in rows), dt.timedelta(days=90)
    assert {r.customer_id: r.churned for r in recent_churn(sales).collect()} == stopped(rows, latest - step, latest)
    got = churn_backtest(sales, f"{tmp_path}/auc", cutoffs=7).collect()
    moments = [latest - k * step for k in range(1, 8)]
    for moment in moments:
        own = [r for r in got if r.cutoff == moment]
        assert {r.customer_id: r.churned for r in own} == stopped(rows, moment, moment + step)
        trained = min(r[3] for r in rows) < moment - step
        assert all((r.churn_score is not None and 0 <= r.churn_score <= 1) == trained for r in own)
    areas = {r.cutoff: r.auc for r in spark.read.parquet(f"{tmp_path}/auc").collect()}
    assert set(areas) == set(moments)
    for moment in moments[:2]:
        own = [r for r in got if r.cutoff == moment]
        pairs = [(a.churn_score > b.churn_score) + (a.churn_score == b.churn_score) / 2 for a in own if a.churned for b in own if not b.churned]
        assert areas[moment] == pytest.approx(sum(pairs) / len(pairs))


def test_no_sales(spark, tmp_path):
    none = spark.createDataFrame([], SALES)
    assert [f(none).count() for f in (customer_history, demand_forecast, recent_churn)] == [0, 0, 0]
    assert churn_backtest(none, f"{tmp_path}/auc").count() == 0
