"""Forecast, approximate counts, clustering and purchase intervals, checked against brute force.

These results have no closed SQL form (a least-squares fit, sketches, an
iterative clustering) or rest on an identity (consecutive gaps telescope),
so each is checked against a direct computation in Python over the same
small tables, or against the properties it promises.
"""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import ODD, SMALL
from tillroll import jobs
from tillroll.operators import approx, clustering, customers, forecast, retention


@pytest.fixture(scope="module", params=[SMALL, ODD], ids=["sf0.001", "odd"])
def folder(request):
    return request.param


def test_forecast_matches_least_squares_with_zero_months(spark, folder):
    sales = jobs.sales_of(spark, folder)
    horizon = 3
    got = forecast.monthly_demand_forecast(sales, horizon).collect()
    units = defaultdict(float)
    for r in sales.filter(F.col("year").isNotNull()).select("stock_code", "year", "month",
                                                            "quantity").collect():
        units[(r.stock_code, r.year * 12 + r.month - 1)] += r.quantity
    end = sales.agg(F.max("invoice_ts")).first()[0]
    last = end.year * 12 + end.month - 1
    if (end + timedelta(days=1)).month == end.month:
        last -= 1  # the data ends within this month
    want = {}
    for code in {c for c, _ in units}:
        months = [t for c, t in units if c == code]
        ts = np.arange(min(*months, last), last + 1, dtype=float)
        ys = np.array([units.get((code, int(t)), 0.0) for t in ts])
        slope, level = (np.polyfit(ts - last, ys, 1) if len(ts) > 1 else (0.0, ys[0]))
        for h in range(1, horizon + 1):
            t = last + h
            want[(code, t // 12, t % 12 + 1, h)] = (
                round(max(level + slope * h, 0.0), 2), len(ts), round(slope, 4))
    assert len(got) == len(want)
    for r in got:
        units_, months, trend = want[(r.stock_code, r.year, r.month, r.horizon)]
        assert r.history_months == months
        assert math.isclose(r.forecast_units, units_, abs_tol=0.011)
        assert math.isclose(r.trend, trend, abs_tol=0.00011)


def test_approx_counts_are_close_to_exact(spark, folder):
    sales = jobs.sales_of(spark, folder)
    est = {r.country: r for r in approx.approx_country_reach(sales).collect()}
    exact = sales.groupBy("country").agg(
        F.count_distinct("customer_id").alias("c"), F.count_distinct("invoice").alias("i"),
        F.sum("amount").alias("revenue"),
    ).collect()
    assert len(est) == len(exact)
    for r in exact:
        e = est[r.country]
        assert e.revenue == r.revenue
        assert abs(e.customers_est - r.c) <= max(1, 0.03 * r.c)
        assert abs(e.invoices_est - r.i) <= max(1, 0.03 * r.i)
    monthly = approx.approx_monthly_active_customers(sales).collect()
    exact_m = {
        (r.year, r.month): r.c
        for r in sales.filter(F.col("year").isNotNull()).groupBy("year", "month")
        .agg(F.count_distinct("customer_id").alias("c")).collect()
    }
    assert {(r.year, r.month) for r in monthly} == set(exact_m)
    for r in monthly:
        assert abs(r.customers_est - exact_m[(r.year, r.month)]) <= max(1, 0.03 * exact_m[(r.year, r.month)])


def test_approx_quintile_boundaries_within_rank_error(spark, folder):
    rfm = customers.customer_rfm(jobs.sales_of(spark, folder))
    values = {m: sorted(float(getattr(r, m)) for r in rfm.collect())
              for m in ("recency", "frequency", "monetary")}
    n = len(values["recency"])
    slack = n / approx.QUANTILE_ACCURACY + 1
    for r in approx.approx_rfm_quintile_boundaries(rfm).collect():
        xs = values[r.metric]
        assert r.value in xs
        below = sum(1 for x in xs if x < r.value)
        at_or_below = sum(1 for x in xs if x <= r.value)
        assert below <= r.quantile * n + slack
        assert at_or_below >= r.quantile * n - slack


def test_kmeans_clusters_are_settled_and_ordered(spark, folder):
    rfm = customers.customer_rfm(jobs.sales_of(spark, folder))
    first = clustering.rfm_kmeans_clusters(rfm)
    feats = {r.customer_id: list(r.features)
             for r in clustering.standardized_rfm_features(rfm).collect()}
    rows = first.select("customer_id", "cluster", "monetary").collect()
    assert {r.customer_id for r in rows} == set(feats)
    clusters = sorted({r.cluster for r in rows})
    assert clusters == list(range(len(clusters))) and len(clusters) <= 4
    members = defaultdict(list)
    for r in rows:
        members[r.cluster].append(r)
    means = {c: np.mean([feats[m.customer_id] for m in ms], axis=0) for c, ms in members.items()}
    for r in rows:
        d = {c: float(np.sum((np.array(feats[r.customer_id]) - mu) ** 2)) for c, mu in means.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-9
    spend = [float(np.mean([float(m.monetary) for m in members[c]])) for c in clusters]
    assert spend == sorted(spend, reverse=True)
    again = {r.customer_id: r.cluster
             for r in clustering.rfm_kmeans_clusters(rfm).select("customer_id", "cluster").collect()}
    assert again == {r.customer_id: r.cluster for r in rows}


def test_mean_purchase_interval_equals_mean_of_consecutive_gaps(spark, folder):
    sales = jobs.sales_of(spark, folder)
    times = defaultdict(dict)
    for r in sales.filter(F.col("invoice_ts").isNotNull()).select("customer_id", "invoice",
                                                                   "invoice_ts").collect():
        seen = times[r.customer_id].get(r.invoice)
        times[r.customer_id][r.invoice] = r.invoice_ts if seen is None else min(seen, r.invoice_ts)
    got = {r.customer_id: r for r in retention.repeat_purchase_interval(sales).collect()}
    assert set(got) == set(times)
    for customer, invoices in times.items():
        ordered = sorted(invoices.values())
        gaps = [(b - a).total_seconds() / 86400 for a, b in zip(ordered, ordered[1:])]
        row = got[customer]
        assert row.invoices == len(ordered)
        if gaps:
            assert math.isclose(row.mean_days_between, sum(gaps) / len(gaps), abs_tol=0.0051)
        else:
            assert row.mean_days_between is None
