"""Stock on hand: how long it lasts, and when products were sold out.

Both start from daily counts per warehouse. A day can have several counts and a
count can lack its number; the count with the greatest id stands, among those
with a number. What is left is at most one count per product, warehouse and day,
so a window over one product's days stays short however many rows come in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import sqltext as q
from tillroll.functions.exact import div_half_up
from tillroll.operators.customers import reference_date

PLACE = ("warehouse_id", "stock_code")


def stockout_episodes(counts: DataFrame) -> DataFrame:
    """Each unbroken run of counts without stock, per warehouse and product.

    Columns: warehouse_id, stock_code, first_day, last_day, counts, and
    restocked_on, the day of the next count, or null while still sold out. Days
    without a count neither end nor lengthen a run.
    """
    daily = (
        counts.filter(F.col("on_hand").isNotNull())
        .groupBy(*PLACE, "counted_on")
        .agg((F.max(F.struct("count_id", "on_hand"))["on_hand"] <= 0).alias("out"))
    )
    days = Window.partitionBy(*PLACE).orderBy("counted_on")
    # Runs are numbered by the in-stock days before them.
    runs = daily.select(
        *PLACE, "counted_on", "out",
        F.lead("counted_on").over(days).alias("next_day"),
        F.count_if(~F.col("out")).over(days).alias("run"),
    ).filter("out")
    return runs.groupBy(*PLACE, "run").agg(
        F.min("counted_on").alias("first_day"),
        F.max("counted_on").alias("last_day"),
        F.count(F.lit(1)).alias("counts"),
        F.max_by("next_day", "counted_on").alias("restocked_on"),
    ).drop("run")


def stock_cover_days(counts: DataFrame, sales: DataFrame, days: int = 90) -> DataFrame:
    """Days that each product's stock lasts at its mean daily sales of the last `days` days.

    Columns: stock_code, on_hand (latest counts of all warehouses), daily_units
    (half up to 2 places) and cover_days (half up to 1; null without recent sales).
    The last day is that of the latest sale. It is fetched first, so that the
    recent lines are a date range that the scan can skip to.
    """
    current = (
        counts.filter(F.col("on_hand").isNotNull())
        .groupBy(*PLACE)
        .agg(F.max(F.struct("counted_on", "count_id", "on_hand"))["on_hand"].alias("on_hand"))
        .groupBy("stock_code")
        .agg(F.sum("on_hand").alias("on_hand"))
    )
    as_of = reference_date(sales).first()["as_of"] or dt.datetime.max
    since = dt.datetime.combine(as_of.date() - dt.timedelta(days - 1), dt.time())
    sold = (
        sales.filter(F.col("invoice_ts") >= F.lit(since.isoformat(" ")).cast("timestamp_ntz"))
        .groupBy("stock_code")
        .agg(F.sum("quantity").alias("units"))
    )
    units = F.coalesce("units", F.lit(0))
    return current.join(sold, "stock_code", "left").select(
        "stock_code",
        "on_hand",
        div_half_up(units, F.lit(days), 2).alias("daily_units"),
        div_half_up(F.col("on_hand") * days, units, 1).alias("cover_days"),
    )


# ---------------------------------------------------------------- reference SQL

STOCKOUT_EPISODES_SQL = """
WITH d AS (
  SELECT warehouse_id, stock_code, counted_on, arg_max(on_hand, count_id) <= 0 AS sold_out
  FROM stock_counts WHERE on_hand IS NOT NULL GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY warehouse_id, stock_code, sold_out ORDER BY counted_on) AS run
  FROM d WINDOW w AS (PARTITION BY warehouse_id, stock_code ORDER BY counted_on)),
e AS (
  SELECT warehouse_id, stock_code, MIN(counted_on) AS first_day, MAX(counted_on) AS last_day, COUNT(*) AS counts
  FROM r WHERE sold_out GROUP BY warehouse_id, stock_code, run)
SELECT e.*, (SELECT MIN(counted_on) FROM d WHERE d.warehouse_id = e.warehouse_id AND d.stock_code = e.stock_code
             AND d.counted_on > e.last_day) AS restocked_on
FROM e"""

STOCK_COVER_DAYS_SQL = q.with_sales(f"""
, c AS (
  SELECT stock_code, on_hand FROM stock_counts WHERE on_hand IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stock_code, warehouse_id ORDER BY counted_on DESC, count_id DESC) = 1)
, h AS (SELECT stock_code, CAST(SUM(on_hand) AS BIGINT) AS on_hand FROM c GROUP BY stock_code)
, s AS (
  SELECT stock_code, SUM(quantity) AS units FROM sales
  WHERE CAST(invoice_ts AS DATE) > (SELECT CAST(MAX(invoice_ts) AS DATE) - 90 FROM sales) GROUP BY stock_code)
SELECT stock_code, on_hand, {q.div_half_up("coalesce(units, 0)", "90", 2)} AS daily_units,
       {q.div_half_up("on_hand * 90", "coalesce(units, 0)", 1)} AS cover_days
FROM h LEFT JOIN s USING (stock_code)""")
