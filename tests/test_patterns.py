"""Baskets, cancellations and drift against brute-force versions. Sales lines are made
up for the tests."""

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from salesmart.operators.baskets import basket_rules
from salesmart.operators.cancellations import match_cancellations
from salesmart.operators.drift import customer_drift
from salesmart.operators.validation import classify, stage
from tests.rows import raw_frame


@pytest.mark.parametrize("n, one_in", [(60, 10), (107, 7), (700, 100)])
def test_rules_equal_brute_force(spark, n, one_in):
    rng = random.Random(n)
    invoices = {str(i): {c for c in "ABCDEF" if rng.random() < rng.choice([0.2, 0.8])} or {"A"} for i in range(n)}
    lines = [(i, c) for i, codes in invoices.items() for c in codes for _ in range(rng.choice([1, 2]))]
    rows = basket_rules(spark.createDataFrame(lines, "invoice_no string, stock_code string"), one_in).collect()
    count = lambda codes: sum(codes <= held for held in invoices.values())
    expected = {}
    for size in range(2, 7):
        for codes in combinations("ABCDEF", size):
            both = count(set(codes))
            for last in codes if both * one_in >= n else ():
                rest = tuple(c for c in codes if c != last)
                confidence = both / count(set(rest))
                expected[rest, last] = (both, confidence, confidence / (count({last}) / n))
    assert {(tuple(r.antecedent), r.consequent): r.baskets for r in rows} == {k: v[0] for k, v in expected.items()}
    for r in rows:
        assert (r.confidence, r.lift) == pytest.approx(expected[tuple(r.antecedent), r.consequent][1:])


def test_no_baskets(spark):
    assert basket_rules(spark.createDataFrame([], "invoice_no string, stock_code string")).count() == 0


def test_cancellations_equal_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(900):
        cancelled = rng.random() < 0.4
        at = dt.datetime(2021, 1, 1) + dt.timedelta(hours=rng.randrange(60) * 7)
        quantity = rng.choice([1, 2, 5, 12, 40]) * (-1 if cancelled and rng.random() < 0.9 else 1)
        customer = rng.choice(["1", "1", "1", "2", "x" if cancelled else "3"])
        rows.append((i, "f.csv", f"{'C' if cancelled else ''}{i}", rng.choice(["A", "B", None if cancelled else "A"]), "MUG", str(quantity), str(at), "1", customer, "UK"))
    raw = raw_frame(spark, rows)
    got = {r.row_seq: tuple(r)[3:] for r in match_cancellations(classify(raw), stage(raw)).collect()}
    bought = [r for r in rows if r[2][0] != "C"]
    expected = {}
    for r in rows:
        if r[2][0] != "C":
            continue
        at = dt.datetime.fromisoformat(r[6])
        fits = [p for p in bought if r[8] != "x" and (p[8], p[3]) == (r[8], r[3]) and dt.datetime.fromisoformat(p[6]) <= at and int(p[5]) >= -int(r[5]) > 0]
        best = max(fits, key=lambda p: (p[6], p[0]), default=None)
        expected[r[0]] = (best[0], best[2], (at - dt.datetime.fromisoformat(best[6])).days) if best else (None, None, None)
    assert got == expected and any(v[0] is None for v in got.values())


def brute_drift(sales, days):
    latest = max(s[2] for s in sales)
    shots = []
    for moment in (latest - dt.timedelta(days=days), latest):
        per = defaultdict(list)
        for customer, invoice, at, revenue in sales:
            if at <= moment:
                per[customer].append((invoice, at, revenue))
        shots.append([((moment - max(a for _, a, _ in p)).days, len({i for i, _, _ in p}), sum(r for _, _, r in p)) for p in per.values()])
    out = []
    for m in range(3):
        base, now = ([c[m] for c in shot] for shot in shots)
        cuts = [min(v for v in base if sum(x <= v for x in base) * 10 >= k * len(base)) for k in range(1, 10)]
        index = 0
        for b in range(10):
            old, new = (max(sum(sum(c < v for c in cuts) == b for v in side) / len(side), 0.0001) for side in (base, now))
            index += (new - old) * math.log(new / old)
        out.append((len(base), len(now), pytest.approx(index)))
    return out


def test_drift_equals_brute_force(spark):
    rng = random.Random(12)
    start = dt.datetime(2021, 1, 1)
    sales = [(int(rng.random() ** 2 * 90), str(i // 2), start + dt.timedelta(hours=rng.randrange(300 * 24)), rng.choice([1, 2, 30])) for i in range(900)]
    df = spark.createDataFrame(sales, "customer_id int, invoice_no string, invoice_date timestamp_ntz, revenue int").selectExpr("customer_id", "invoice_no", "invoice_date", "cast(revenue AS decimal(14,2)) AS revenue")
    got = {r.measure: tuple(r)[1:] for r in customer_drift(df, 90).collect()}
    assert [got[m] for m in ("recency_days", "frequency", "monetary")] == brute_drift(sales, 90)
    assert all(r.psi is None for r in customer_drift(df, 9000).collect())
