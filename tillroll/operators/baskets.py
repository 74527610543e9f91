"""Products that are often bought together.

A pair can only be frequent if both of its products are. With a least support of
s, at most 1 / s times the mean invoice's number of products are frequent, so the
products left on an invoice are few, whatever the size of the extract. Pairs are
counted within each task before the shuffle.
"""

from __future__ import annotations

from decimal import Decimal
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import sqltext as q


def products_bought_together(sales: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Pairs of products on at least `min_support` of all invoices, product_a before product_b.

    Columns: product_a, product_b, invoices with both, support (their share of all
    invoices), confidence_ab (of the invoices with a, the share with b),
    confidence_ba and lift (confidence_ab by the share of all invoices with b).
    """
    # One row per invoice and product, stored once for the two countings.
    items = sales.select("invoice", "stock_code").distinct().checkpoint()
    invoices = items.select("invoice").distinct().count()
    least = ceil(Decimal(str(min_support)) * invoices)
    frequent = items.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
    baskets = (
        items.join(frequent, "stock_code")
        .groupBy("invoice")
        .agg(F.sort_array(F.collect_list(F.struct("stock_code", "n"))).alias("items"))
        .filter(F.size("items") > 1)
    )
    pairs = (
        baskets.select("items", F.posexplode("items").alias("i", "a"))
        .select("a", F.explode(F.slice("items", F.col("i") + 2, F.size("items"))).alias("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("invoices"))
        .filter(F.col("invoices") >= least)
    )
    both, n_a, n_b = F.col("invoices"), F.col("a.n"), F.col("b.n")
    return pairs.select(
        F.col("a.stock_code").alias("product_a"),
        F.col("b.stock_code").alias("product_b"),
        "invoices",
        (both / F.lit(invoices)).alias("support"),
        (both / n_a).alias("confidence_ab"),
        (both / n_b).alias("confidence_ba"),
        (both / n_a / (n_b / F.lit(invoices))).alias("lift"),
    )


# ---------------------------------------------------------------- reference SQL

PRODUCTS_BOUGHT_TOGETHER_SQL = q.with_sales("""
, i AS (SELECT DISTINCT invoice, stock_code FROM sales)
, n AS (SELECT COUNT(DISTINCT invoice) AS n FROM i)
, p AS (SELECT stock_code, COUNT(*) AS c FROM i GROUP BY stock_code)
, j AS (SELECT a.stock_code AS product_a, b.stock_code AS product_b, COUNT(*) AS invoices
        FROM i a JOIN i b ON a.invoice = b.invoice AND a.stock_code < b.stock_code GROUP BY ALL)
SELECT product_a, product_b, invoices, invoices / n AS support, invoices / pa.c AS confidence_ab,
       invoices / pb.c AS confidence_ba, invoices / pa.c / (pb.c / n) AS lift
FROM j JOIN p pa ON pa.stock_code = product_a JOIN p pb ON pb.stock_code = product_b, n
WHERE invoices * 100 >= n""")
