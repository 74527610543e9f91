"""Approximate reach and quantiles for extracts where exact distinct counts cost too much.

HyperLogLog++ sketches (`approx_count_distinct`) merge map-side, so a
per-group distinct estimate shuffles one fixed-size sketch per group per task
instead of every (group, value) pair. Quantiles use Spark's mergeable
Greenwald-Khanna summaries (`percentile_approx`), whose answers are always
values held by some row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import MONEY_SUM

# Relative standard error of the distinct-count sketches (a 2% bound is asked for).
DISTINCT_RSD = 0.01
# Rank accuracy of quantile summaries: error at most 1 / QUANTILE_ACCURACY of N.
QUANTILE_ACCURACY = 10_000
QUINTILE_CUTS = (0.2, 0.4, 0.6, 0.8)


def approx_country_reach(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per country: exact revenue, estimated distinct customers and invoices."""
    return sales.groupBy("country").agg(
        F.sum("amount").cast(MONEY_SUM).alias("revenue"),
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers_est"),
        F.approx_count_distinct("invoice", rsd).cast("bigint").alias("invoices_est"),
    )


def approx_monthly_active_customers(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month: exact revenue, estimated distinct invoices and active customers."""
    return (
        sales.filter(F.col("year").isNotNull())
        .groupBy("year", "month")
        .agg(
            F.sum("amount").cast(MONEY_SUM).alias("revenue"),
            F.approx_count_distinct("invoice", rsd).cast("bigint").alias("invoices_est"),
            F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers_est"),
        )
    )


def approx_rfm_quintile_boundaries(rfm: DataFrame, cuts=QUINTILE_CUTS,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Cut points of recency, frequency and monetary in one pass over the customers."""
    metrics = ("recency", "frequency", "monetary")
    summary = rfm.agg(
        *[
            F.percentile_approx(F.col(m).cast("double"), list(cuts), accuracy).alias(m)
            for m in metrics
        ]
    )
    rows = [
        F.struct(F.lit(m).alias("metric"), F.lit(float(p)).alias("quantile"),
                 F.col(m)[i].alias("value"))
        for m in metrics
        for i, p in enumerate(cuts)
    ]
    return summary.select(F.inline(F.array(*rows)))
