"""Cross-checks and report shapes built from the KPIs.

* `revenue_consistency_check`: clean revenue must add up to the same total by
  invoice, product, country, month, customer and segment;
* `late_batch_revenue_restatement`: what a later delivery does to monthly revenue;
* `dashboard_series`: the numbers behind the dashboard charts, long format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.exact import MONEY_SUM, line_amount
from tillroll.functions import sqltext as q
from tillroll.operators import cleaning, customers, inventory
from tillroll.operators import sales as kpis
from tillroll.functions.schema import PRODUCT_KEY, RAW_COLUMNS


def revenue_consistency_check(sales: DataFrame) -> DataFrame:
    """One row per breakdown: groups, summed revenue, and whether it equals the total.

    All breakdowns are grouping sets of one pass over the lines.
    """
    sets = {
        "invoice": ["invoice"], "product": [*PRODUCT_KEY], "country": ["country"],
        "month": ["year", "month"], "customer": ["customer_id"], "total": [],
    }
    keys = [k for names in sets.values() for k in names]
    # Bit i of the grouping id, from the right, is set for a key that a set leaves out.
    ids = {name: sum(1 << i for i, k in enumerate(reversed(keys)) if k not in names) for name, names in sets.items()}
    grouped = sales.groupingSets([[F.col(k) for k in names] for names in sets.values()], *keys).agg(
        F.grouping_id().alias("_set"), F.sum("amount").alias("_revenue"))
    # Customers count twice: as customers, and by segment.
    names = F.array(*[F.when(F.col("_set") == i, F.lit(n)) for n, i in [*ids.items(), ("segment", ids["customer"])]])
    parts = grouped.filter((F.col("_set") != ids["month"]) | F.col("year").isNotNull()).select(
        F.explode(F.array_compact(names)).alias("breakdown"), "_revenue")
    segment = F.when(F.col("breakdown") == "segment", customers.business_segment(F.col("_revenue")))
    summed = parts.groupBy("breakdown").agg(
        F.count(F.lit(1)).alias("_rows"), F.size(F.collect_set(segment)).alias("_segments"), F.sum("_revenue").cast(MONEY_SUM).alias("revenue"))
    total = F.max(F.when(F.col("breakdown") == "total", F.col("revenue"))).over(Window.partitionBy())
    return summed.select(
        "breakdown",
        F.when(F.col("breakdown") == "segment", F.col("_segments")).otherwise(F.col("_rows")).cast("bigint").alias("groups"),
        "revenue",
        F.col("revenue").eqNullSafe(total).alias("matches"),
    ).filter(F.col("breakdown") != "total")


def late_batch_revenue_restatement(main: DataFrame, late: DataFrame) -> DataFrame:
    """Monthly clean revenue and lines before and after appending the later delivery.

    After = main + late, appended with copies kept, so the after side is the
    before side plus the late rows' own clean lines. Both extracts are read
    once, tagged, cleaned together and aggregated in a single pass.
    """
    tagged = main.select(*RAW_COLUMNS, F.lit(False).alias("_late")).unionByName(
        late.select(*RAW_COLUMNS, F.lit(True).alias("_late"))
    )
    clean = cleaning.keep_clean(tagged).select(
        F.col("_late"), F.year("invoice_ts").alias("year"), F.month("invoice_ts").alias("month"),
        line_amount("quantity", "price").alias("amount"),
    )
    zero = F.lit(0).cast("decimal(18,2)")
    monthly = (
        clean.filter(F.col("year").isNotNull())
        .groupBy("year", "month")
        .agg(
            F.sum(F.when(~F.col("_late"), F.col("amount")).otherwise(zero)).alias("_before"),
            F.sum("amount").alias("_after"),
            F.count_if(~F.col("_late")).alias("lines_before"),
            F.count(F.lit(1)).alias("lines_after"),
        )
    )
    return monthly.select(
        "year",
        "month",
        F.col("_before").cast(MONEY_SUM).alias("revenue_before"),
        F.col("_after").cast(MONEY_SUM).alias("revenue_after"),
        (F.col("_after") - F.col("_before")).cast(MONEY_SUM).alias("revenue_change"),
        F.col("lines_before").cast("bigint"),
        F.col("lines_after").cast("bigint"),
    )


def _positioned(df: DataFrame, order: list[Column]) -> DataFrame:
    """1-based position in `order`; only used on short, already ranked tables."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _long(df: DataFrame, panel: str, label: Column, metrics: list[str]) -> DataFrame:
    rows = [
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
    ]
    return df.select(
        F.lit(panel).alias("panel"), "position", label.cast("string").alias("label"),
        F.inline(F.array(*rows)),
    )


def dashboard_series(sales: DataFrame, typed: DataFrame) -> DataFrame:
    """The six dashboard panels as (panel, position, label, metric, value) rows."""
    ym = [F.col("year"), F.col("month")]
    flow = _positioned(kpis.monthly_sales(sales), ym)
    seg = customers.segment_summary(sales)
    seg = _positioned(seg, [F.when(F.col("segment") == customers.B2C, 0).otherwise(1)])
    tie = kpis.product_order_tiebreak()
    top_p = _positioned(kpis.top_products(sales), [F.col("units").desc(), *tie])
    top_c = _positioned(kpis.top_countries(sales), [F.col("revenue").desc(), F.col("country")])
    types = _positioned(customers.customer_type_distribution(typed),
                        [F.col("customers").desc(), F.col("customer_type")])
    alerts = _positioned(inventory.top_stockout_risk(sales), [F.col("risk_score").desc(), *tie])
    panels = [
        _long(flow, "monthly_revenue", kpis.period_label(), ["revenue"]),
        _long(seg, "segments", F.col("segment"), ["customers"]),
        _long(top_p, "top_products", F.col("description"), ["units", "revenue"]),
        _long(top_c, "top_countries", F.col("country"), ["revenue"]),
        _long(types, "customer_types", F.col("customer_type"), ["customers"]),
        _long(alerts, "stock_alerts", F.col("description"), ["cv", "order_lines"]),
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out


def inventory_stage_summary(spark: SparkSession, stage) -> DataFrame:
    """(result, value) of the inventory stage: stored row counts and reported counts."""
    counts = stage.reported["segment_counts"].first()
    rows = [
        ("top_rotation", spark.read.parquet(stage.stored["top_rotation"]).count()),
        ("top_variability", spark.read.parquet(stage.stored["top_variability"]).count()),
        ("b2b_customer_countries", int(counts["b2b"])),
        ("b2c_customer_countries", int(counts["b2c"])),
        ("discontinued_products", stage.reported["discontinued_products"].count()),
    ]
    schema = T.StructType([T.StructField("result", T.StringType()),
                           T.StructField("value", T.LongType())])
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- reference SQL

REVENUE_CONSISTENCY_CHECK_SQL = q.with_sales("""
, t AS (SELECT SUM(amount) AS total FROM sales)
, c AS (SELECT customer_id, SUM(amount) AS spend FROM sales GROUP BY customer_id)
, b AS (
  SELECT 'invoice' AS breakdown, COUNT(*) AS groups, SUM(r) AS revenue
    FROM (SELECT SUM(amount) AS r FROM sales GROUP BY invoice)
  UNION ALL SELECT 'product', COUNT(*), SUM(r)
    FROM (SELECT SUM(amount) AS r FROM sales GROUP BY stock_code, description)
  UNION ALL SELECT 'country', COUNT(*), SUM(r) FROM (SELECT SUM(amount) AS r FROM sales GROUP BY country)
  UNION ALL SELECT 'month', COUNT(*), SUM(r)
    FROM (SELECT SUM(amount) AS r FROM sales WHERE year IS NOT NULL GROUP BY year, month)
  UNION ALL SELECT 'customer', COUNT(*), SUM(spend) FROM c
  UNION ALL SELECT 'segment', COUNT(*), SUM(r)
    FROM (SELECT SUM(spend) AS r FROM c GROUP BY spend > 5000))
SELECT breakdown, groups, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       coalesce(revenue = total, revenue IS NULL AND total IS NULL) AS matches
FROM b, t""")

LATE_BATCH_REVENUE_RESTATEMENT_SQL = """
WITH before AS (""" + q.CLEAN_SALES_SQL + """),
after AS (""" + q.CLEAN_SALES_SQL.replace(
    "FROM invoice_lines",
    "FROM (SELECT * FROM invoice_lines UNION ALL BY NAME SELECT * FROM late_invoice_lines)",
) + """),
b AS (SELECT year, month, SUM(amount) AS r, COUNT(*) AS n FROM before WHERE year IS NOT NULL
      GROUP BY year, month),
a AS (SELECT year, month, SUM(amount) AS r, COUNT(*) AS n FROM after WHERE year IS NOT NULL
      GROUP BY year, month)
SELECT a.year, a.month, CAST(coalesce(b.r, 0) AS DECIMAL(38,2)) AS revenue_before,
       CAST(a.r AS DECIMAL(38,2)) AS revenue_after,
       CAST(a.r - coalesce(b.r, 0) AS DECIMAL(38,2)) AS revenue_change,
       coalesce(b.n, 0) AS lines_before, a.n AS lines_after
FROM a LEFT JOIN b ON a.year = b.year AND a.month = b.month"""
