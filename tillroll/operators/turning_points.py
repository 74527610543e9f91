"""Months in which a country's revenue moves to a lasting higher or lower level.

Cumulative sums show them: while revenue stays on one level, the sum of its
differences from the mean wanders near 0; after a lasting change it runs away and
comes back. The month with the largest sum splits the series, and both parts are
searched likewise. Spark reduces the lines to one amount per country and month;
a country's series is as short as the calendar.
"""

from __future__ import annotations

import math
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exact import to_units


def revenue_turning_points(sales: DataFrame, least_strength: float = 1.0) -> DataFrame:
    """Turning points per country, with their strength and the mean monthly revenue before and after.

    Months without sales in the country count as 0. `strength` is the largest cumulative
    sum by the sample standard deviation and the root of the number of months.
    """
    t = (F.year("invoice_ts") * 12 + F.month("invoice_ts") - 1).alias("t")
    monthly = sales.groupBy("country", t).agg(to_units(F.sum("amount"), 2).cast("bigint").alias("pennies"))
    calendar = Window.partitionBy()  # a row per country and month is few at any scale
    spanned = monthly.select("*", F.min("t").over(calendar).alias("first"), F.max("t").over(calendar).alias("last"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        first, last = int(rows["first"].iloc[0]), int(rows["last"].iloc[0])
        series = [0] * (last - first + 1)
        for at, pennies in zip(rows["t"], rows["pennies"], strict=True):
            series[at - first] = int(pennies)
        points = sorted(_turning_points(series, 0, len(series), least_strength))
        edges = [0, *[at for at, _ in points], len(series)]
        level = [sum(series[a:b]) / (b - a) / 100 for a, b in zip(edges, edges[1:])]
        found = [(rows["country"].iloc[0], (first + at) // 12, (first + at) % 12 + 1, strength, level[i], level[i + 1]) for i, (at, strength) in enumerate(points)]
        return pd.DataFrame(found, columns=["country", "year", "month", "strength", "level_before", "level_after"])

    return spanned.groupBy("country").applyInPandas(search, "country string, year int, month int, strength double, level_before double, level_after double")


def _turning_points(series: list[int], start: int, end: int, least_strength: float) -> list[tuple[int, float]]:
    part, n = series[start:end], end - start
    total, so_far, at, most = sum(part), 0, 0, 0
    for k, amount in enumerate(part[:-1], 1):
        so_far += amount
        # n times the cumulative sum is a whole number, so ties are exact and the first month wins.
        if abs(n * so_far - k * total) > most:
            at, most = k, abs(n * so_far - k * total)
    if not most:
        return []
    variance = Fraction(n * sum(x * x for x in part) - total * total, n * (n - 1))
    strength = most / n / math.sqrt(variance * n)
    if strength <= least_strength:
        return []
    middle = start + at
    return [(middle, strength), *_turning_points(series, start, middle, least_strength), *_turning_points(series, middle, end, least_strength)]
