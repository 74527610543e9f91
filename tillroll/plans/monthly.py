"""The stored KPI tables kept up to date by month: after a delivery, only the months that gained lines are read again.

Beside the clean table lie sums per month, from which every KPI follows: one row
per product, per ticket and per month, far fewer than lines. `months` is written
last and holds how many lines each month's sums stand for. A month whose lines
were added to since then has more, so a refresh that was stopped, or a delivery
whose refresh never ran, is made good by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.exact import MONEY_SUM
from tillroll.functions.schema import PRODUCT_KEY
from tillroll.operators import inventory
from tillroll.operators import sales as kpis
from tillroll.plans.batch import in_months, read_sales, side_by_side, table_path
from tillroll.sources.tables import path_exists, write_table

SUMS = {
    "products": "stock_code string, description string, units bigint, revenue decimal(38,2), lines bigint, times bigint, squares decimal(38,0), year int, month int",
    "tickets": "country string, customer_id bigint, invoice string, revenue decimal(38,2), lines bigint, year int, month int",
    "months": "revenue decimal(38,2), invoices bigint, customers bigint, lines bigint, year int, month int",
}


def refresh_kpis(spark: SparkSession, root: str, lines_over: int = 20) -> list[tuple[int, int]]:
    """Bring top_products, countries, monthly_cash_flow and stockout_alerts under `root` up to date with the clean table.

    Returns the months that were computed again: all of them the first time, and none
    if no lines were added since. The tables equal those of a full run.
    """
    sales = read_sales(spark, root)
    # Counting lines reads no column of them.
    counted = sales.groupBy("year", "month").agg(F.count("*").alias("now"))
    known = _read(spark, root, "months").select("year", "month", "lines")
    same = counted["year"].eqNullSafe(known["year"]) & counted["month"].eqNullSafe(known["month"])
    months = [(r.year, r.month) for r in counted.join(known, same, "left").filter("lines IS NULL OR lines != now").select(counted["year"], counted["month"]).collect()]
    if months:
        changed = sales.filter(in_months(months))
        side_by_side(lambda: _write(_product_sums(changed), root, "products"), lambda: _write(_ticket_sums(changed), root, "tickets"))
        _write(_month_sums(_read(spark, root, "tickets").filter(in_months(months))), root, "months")
    results = _results(spark, root, lines_over)
    side_by_side(*[(lambda name=name, df=df: write_table(df, table_path(root, name))) for name, df in results.items()])
    return sorted(months, key=str)


def _path(root: str, name: str) -> str:
    return table_path(root, f"monthly/{name}")


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    if not path_exists(spark, _path(root, name)):
        return spark.createDataFrame([], SUMS[name])
    return spark.read.schema(SUMS[name]).parquet(_path(root, name))


def _write(sums: DataFrame, root: str, name: str) -> None:
    """Replace the months that `sums` has, and no others."""
    (sums.hint("rebalance", "year", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(_path(root, name)))


def _product_sums(sales: DataFrame) -> DataFrame:
    units = F.col("quantity").cast("decimal(10,0)")
    return sales.groupBy(*PRODUCT_KEY, "year", "month").agg(
        F.sum("quantity").alias("units"), F.sum("amount").cast(MONEY_SUM).alias("revenue"), F.count("*").alias("lines"),
        F.size(F.collect_set("invoice_ts")).cast("bigint").alias("times"), F.sum(units * units).cast("decimal(38,0)").alias("squares"))


def _ticket_sums(sales: DataFrame) -> DataFrame:
    return sales.groupBy("country", "customer_id", "invoice", "year", "month").agg(F.sum("amount").cast(MONEY_SUM).alias("revenue"), F.count("*").alias("lines"))


def _month_sums(tickets: DataFrame) -> DataFrame:
    return tickets.groupBy("year", "month").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.count_distinct("invoice").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"), F.sum("lines").alias("lines"))


def _results(spark: SparkSession, root: str, lines_over: int) -> dict[str, DataFrame]:
    # A sale time lies in one month, so the months' distinct times add up; customers and invoices of a country don't.
    products = _read(spark, root, "products").groupBy(*PRODUCT_KEY).agg(
        *[F.sum(c).alias(c) for c in ("units", "lines", "times", "squares")], F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    countries = _read(spark, root, "tickets").groupBy("country").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice").alias("invoices"), F.sum("lines").alias("lines"))
    months = _read(spark, root, "months").filter("year IS NOT NULL")
    total = months.agg(F.sum("revenue").cast(MONEY_SUM).alias("all_revenue"))
    n, units = F.col("lines").cast("decimal(18,0)"), F.col("units").cast("decimal(19,0)")
    variance = (n * F.col("squares") - units * units).cast("double") / (n * (n - 1)).cast("double")
    spread = products.filter(F.col("lines") > max(lines_over, 1)).select(
        *PRODUCT_KEY, F.col("lines").alias("order_lines"), F.col("units").alias("_units"),
        F.sqrt(variance).alias("_sd"))
    product = kpis.product_order_tiebreak()
    return {
        "top_products": kpis.top_k(kpis.product_measures(products, total), 10, F.desc("units"), *product),
        "countries": kpis.country_measures(countries),
        "monthly_cash_flow": kpis.growth_and_seasonality(months.drop("lines")).select("year", "month", "revenue", "invoices", "customers", "growth_pct", "seasonality_index"),
        "stockout_alerts": kpis.top_k(inventory.risk_measures(spread), 10, F.desc("risk_score"), *product),
    }


def kpi_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every number of the four stored KPI tables as a row: result, position, item, metric and value."""
    product = kpis.product_order_tiebreak()
    shown = {
        "top_products": ([F.desc("units"), *product], F.col("stock_code")),
        "countries": ([F.desc("revenue"), F.col("country").asc_nulls_last()], F.col("country")),
        "monthly_cash_flow": ([F.col("year"), F.col("month")], F.format_string("%04d-%02d", "year", "month")),
        "stockout_alerts": ([F.desc("risk_score"), *product], F.col("stock_code")),
    }
    every = None
    for name, (order, item) in shown.items():
        table = spark.read.parquet(table_path(root, name))
        numbers = [c for c, kind in table.dtypes if kind.startswith(("bigint", "double", "decimal", "int")) and c not in ("year", "month")]
        # Each of these tables is short at any scale.
        rows = table.withColumns({"position": F.row_number().over(Window.partitionBy().orderBy(*order)), "item": item})
        rows = rows.select(F.lit(name).alias("result"), "position", "item", *[F.col(c).cast("double").alias(c) for c in numbers])
        long = rows.unpivot(["result", "position", "item"], numbers, "metric", "value")
        every = long if every is None else every.unionByName(long)
    return every
