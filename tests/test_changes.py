"""Turning points in revenue and renamed products, against trying every month and every pair."""

from __future__ import annotations

import re
import statistics
from collections import defaultdict

import pytest

from conftest import ODD, SMALL
from tillroll import jobs
from tillroll.operators import renamed, turning_points

BOTH = pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.001", "odd"])


def plain_points(series, least):
    n = len(series)
    if n < 2 or statistics.stdev(series) == 0:
        return {}
    mean, scale = statistics.mean(series), statistics.stdev(series) * n**0.5
    sums = [abs(sum(series[:k]) - k * mean) / scale for k in range(1, n)]
    if max(sums) <= least:
        return {}
    k = next(i for i, c in enumerate(sums, 1) if c > max(sums) - 1e-9)
    return plain_points(series[:k], least) | {k: max(sums)} | {k + at: strength for at, strength in plain_points(series[k:], least).items()}


@BOTH
@pytest.mark.parametrize("least", [1.0, 0.6])
def test_turning_points_match_trying_every_month(spark, folder, least):
    sales = jobs.sales_of(spark, folder)
    revenue = defaultdict(float)
    for r in sales.collect():
        revenue[r.country, r.year * 12 + r.month - 1] += float(r.amount)
    months = range(min(t for _, t in revenue), max(t for _, t in revenue) + 1)
    want = {}
    for country in {c for c, _ in revenue}:
        series = [revenue.get((country, t), 0.0) for t in months]
        points = plain_points(series, least)
        edges = [0, *sorted(points), len(series)]
        for before, at, after in zip(edges, edges[1:], edges[2:]):
            t = months[0] + at
            want[country, t // 12, t % 12 + 1] = pytest.approx((points[at], statistics.mean(series[before:at]), statistics.mean(series[at:after])))
    got = {(r.country, r.year, r.month): (r.strength, r.level_before, r.level_after) for r in turning_points.revenue_turning_points(sales, least).collect()}
    assert got == want and (want or least == 1)


def plain_pairs(rows, least_percent):
    names = defaultdict(set)
    for r in rows:
        text = re.sub(" +", " ", (r.description or "").lower()).strip(" ")
        if text:
            names[r.stock_code].add(frozenset({text[i : i + 3] for i in range(len(text) - 2)} or {text}))
    found, codes = {}, sorted(names)
    for i, a in enumerate(codes):
        for b in codes[i + 1 :]:
            most = max(len(x & y) / len(x | y) for x in names[a] for y in names[b])
            if most * 100 >= least_percent - 1e-9:
                found[a, b] = pytest.approx(most)
    return found


@BOTH
def test_renamed_products_match_comparing_every_pair(spark, folder):
    sales = jobs.sales_of(spark, folder)
    rows = sales.select("stock_code", "description").distinct().collect()
    for least in (80, 30):
        assert {(r.product_a, r.product_b): r.similarity for r in renamed.renamed_products(sales, least).collect()} == plain_pairs(rows, least)


def test_names_that_count_as_equal(spark):
    # Made-up names for this test.
    rows = [("10", " RED  Tin "), ("10a", "red tin"), ("11", None), ("12", " "), ("13", "é"), ("14", "É"), ("15", "RED TIN BOX"), ("10", "other")]
    got = renamed.renamed_products(spark.createDataFrame(rows, "stock_code string, description string")).collect()
    assert sorted(map(tuple, got)) == [("10", "10a", 1.0), ("13", "14", 1.0)]
