"""SQL over the clean sales table, and ordered previews.

Teams that prefer SQL can state a KPI as text over the sales table. The text
is planned by Catalyst exactly like the DataFrame operators, so filters and
column pruning still reach the Parquet scan and aggregates still combine
map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.schema import RAW_COLUMNS
from tillroll.operators import customers
from tillroll.operators import sales as kpis


def sales_sql(sales: DataFrame, text: str, view: str = "sales") -> DataFrame:
    """Run Spark SQL `text` with the sales table registered as the temporary view `view`.

    The view lives in the session only. CTEs, derived tables, HAVING and
    window functions over aggregates are all plain Spark SQL.
    """
    sales.createOrReplaceTempView(view)
    return sales.sparkSession.sql(text)


def preview(df: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """The first `n` rows in the given order, for a quick look at a table.

    An order is required so the same rows come back on every run; Spark plans
    it as a top-n per task followed by one merge, with no full sort.
    """
    if not order:
        raise ValueError("preview needs an order so that its rows are repeatable")
    return df.orderBy(*order).limit(n)


def extract_preview(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first `n` raw lines by time, then by the other columns, nulls last."""
    order = ("invoice_ts", "invoice", "stock_code", "description", "quantity", "price", "customer_id", "country")
    return preview(raw.select(*RAW_COLUMNS), n, *[F.col(c).asc_nulls_last() for c in order])


#: num / den of whole numbers, rounded half away from zero to some places; null if den is 0.
RATIO_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION rounded_ratio(num DECIMAL(38,0), den DECIMAL(38,0), scale INT) RETURNS DOUBLE
RETURN CASE WHEN den <> 0 THEN
  sign(num) * ((2 * abs(num) * CAST(power(10, scale) AS DECIMAL(10,0)) + den) DIV (2 * den)) / power(10, scale) END"""

TICKET_KPI = """
WITH tickets AS (SELECT invoice, SUM(amount) AS ticket FROM sales GROUP BY invoice)
SELECT 'all' AS label,
       rounded_ratio(SUM(ticket) * 100, COUNT(ticket) * 100, 2) AS avg_ticket,
       MIN(ticket) AS min_ticket, MAX(ticket) AS max_ticket,
       ROUND(STDDEV_SAMP(CAST(ticket AS DOUBLE)), 2) AS stddev_ticket,
       ROUND(STDDEV_SAMP(CAST(ticket AS DOUBLE)) / (CAST(SUM(ticket) AS DOUBLE) / COUNT(ticket)), 4) AS cv_ticket
FROM tickets"""

MONTHLY_KPI = """
WITH months AS (
  SELECT year, month, SUM(amount) AS revenue, COUNT(DISTINCT invoice) AS invoices, COUNT(DISTINCT customer_id) AS customers
  FROM sales WHERE year IS NOT NULL GROUP BY year, month),
flow AS (SELECT *, LAG(revenue) OVER (ORDER BY year, month) AS before, SUM(revenue) OVER () AS total, COUNT(*) OVER () AS n FROM months)
SELECT CONCAT(year, '-', LPAD(month, 2, '0')) AS label, revenue, invoices, customers,
       rounded_ratio((revenue - before) * 10000, before * 100, 2) AS growth_pct,
       rounded_ratio(revenue * 10000 * n, total * 100, 2) AS seasonality_index
FROM flow"""

SEGMENT_KPI = """
WITH spend AS (SELECT customer_id, SUM(amount) AS spend, COUNT(DISTINCT invoice) AS invoices FROM sales GROUP BY customer_id),
segments AS (
  SELECT IF(spend > 5000, 'B2B', 'B2C') AS label, COUNT(*) AS customers, SUM(spend) AS revenue, SUM(invoices) AS invoices
  FROM spend GROUP BY 1)
SELECT label, customers, rounded_ratio(revenue * 100, customers * 100, 2) AS avg_spend,
       rounded_ratio(invoices, customers, 1) AS avg_invoices, revenue,
       rounded_ratio(revenue * 10000, SUM(revenue) OVER () * 100, 2) AS revenue_pct,
       rounded_ratio(revenue * 100, customers * 100, 2) AS revenue_per_customer,
       rounded_ratio(customers * 100, SUM(customers) OVER (), 1) AS customer_pct
FROM segments"""


def _metrics(df: DataFrame, kpi: str, value: str) -> DataFrame:
    """(kpi, label, metric, value): a row for each column of `df` but its label."""
    columns = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias(value)) for c in df.columns if c != "label"]
    return df.select(F.lit(kpi).alias("kpi"), "label", F.inline(F.array(*columns)))


def sales_sql_kpis(sales: DataFrame) -> DataFrame:
    """The ticket, monthly and segment KPIs stated in SQL, each value compared with the library's operator.

    Columns: kpi, label (all, the month or the segment), metric, value by SQL, and
    whether the operator's value matches. A value that only one side has doesn't.
    """
    sales.sparkSession.sql(RATIO_FUNCTION)
    period = kpis.period_label()
    pairs = [
        ("ticket", TICKET_KPI, kpis.ticket_stats(sales).withColumn("label", F.lit("all"))),
        ("monthly", MONTHLY_KPI, kpis.monthly_cash_flow(sales).withColumn("label", period).drop("year", "month")),
        ("segment", SEGMENT_KPI, customers.segment_summary(sales).withColumnRenamed("segment", "label")),
    ]
    by_sql = reduce(DataFrame.unionByName, [_metrics(sales_sql(sales, text), kpi, "value") for kpi, text, _ in pairs])
    by_operator = reduce(DataFrame.unionByName, [_metrics(df, kpi, "expected") for kpi, _, df in pairs])
    both = by_sql.withColumn("left", F.lit(True)).join(by_operator.withColumn("right", F.lit(True)), ["kpi", "label", "metric"], "full")
    found = F.col("left").isNotNull() & F.col("right").isNotNull()
    return both.select("kpi", "label", "metric", "value", (found & F.col("value").eqNullSafe(F.col("expected"))).alias("matches"))
