"""Purchases in time order: waits until the next one, spells without a long pause, and products bought one after another.

A customer's purchases are the calendar dates with clean lines. Lines are reduced
to them first, so the windows per customer hold at most one row a day, also for a
customer with a large share of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import sqltext as q
from tillroll.functions.exact import MONEY_SUM
from tillroll.functions.frames import with_one_row
from tillroll.operators.customers import business_segment
from tillroll.sources.tables import read_table, scratch_path, write_table


def _day():
    return F.to_date("invoice_ts").alias("day")


def time_to_next_purchase(sales: DataFrame) -> DataFrame:
    """Per segment and number of days: the share of customers' waits for their next purchase that last longer.

    Customers who haven't returned count as waiting up to the last day with sales
    (the Kaplan-Meier estimate), which a plain mean of the finished waits would leave out.
    Columns: segment, days, waiting (waits of at least so many days), returned (those
    that ended then) and absent_share. Days on which no wait ended have no row.
    """
    customer = Window.partitionBy("customer_id")
    days = sales.groupBy("customer_id", _day()).agg(F.sum("amount").alias("amount"))
    waits = days.select("day", business_segment(F.sum("amount").over(customer)).alias("segment"), F.lead("day").over(customer.orderBy("day")).alias("next"))
    as_of = sales.agg(F.max(F.to_date("invoice_ts")).alias("as_of"))
    # One row per segment and length, however many customers there are.
    lengths = with_one_row(waits, as_of).groupBy("segment", F.datediff(F.coalesce("next", "as_of"), "day").alias("days")).agg(
        F.count("*").alias("waits"), F.count("next").alias("returned"))
    segment = Window.partitionBy("segment").orderBy("days")
    still = lengths.withColumn("waiting", F.sum("waits").over(segment.rowsBetween(0, Window.unboundedFollowing))).filter("returned > 0")
    stay = F.product(1 - F.col("returned") / F.col("waiting")).over(segment.rowsBetween(Window.unboundedPreceding, 0))
    return still.select("segment", "days", "waiting", "returned", stay.alias("absent_share"))


def buying_spells(sales: DataFrame, pause: int = 90) -> DataFrame:
    """Each customer's spells of buying: runs of purchase days less than `pause` days apart.

    Columns: customer_id, first_day, last_day, days between them, invoices and spend.
    """
    tickets = sales.groupBy("customer_id", _day(), "invoice").agg(F.sum("amount").alias("amount"))
    order = Window.partitionBy("customer_id").orderBy("day")
    days = tickets.select("customer_id", "day").distinct()
    begins = F.when(F.coalesce(F.datediff("day", F.lag("day").over(order)) >= pause, F.lit(True)), F.col("day"))
    spells = days.withColumn("begins", begins).select("customer_id", "day", F.last("begins", ignorenulls=True).over(order).alias("first_day"))
    return tickets.join(spells, ["customer_id", "day"]).groupBy("customer_id", "first_day").agg(
        F.max("day").alias("last_day"), F.count_distinct("invoice").alias("invoices"), F.sum("amount").cast(MONEY_SUM).alias("spend"),
    ).select("customer_id", "first_day", "last_day", F.datediff("last_day", "first_day").alias("days"), "invoices", "spend")


def purchase_sequences(sales: DataFrame, min_support: float = 0.1) -> DataFrame:
    """Products bought one after another on successive purchases, by at least `min_support` of all customers.

    Columns: sequence (stock codes joined by " > "), length, customers and support.
    Any length counts. A sequence can't be more common than its parts, so two
    common sequences that overlap in all but their first and last code make the next
    longer one, until none is common. Common sequences are numbered, and the
    customers' rows hold these numbers instead of codes.
    """
    spark = sales.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = sales.agg(F.count_distinct("customer_id")).first()[0]
    at = F.dense_rank().over(Window.partitionBy("customer_id").orderBy("day"))
    days = sales.select("customer_id", _day()).distinct().withColumn("at", at)
    single = _stored(_common(sales, n, min_support, "stock_code").select("number", F.array("stock_code").alias("codes"), "customers"), "sequences-1")
    code = F.broadcast(single.select("number", F.col("codes")[0].alias("code")))
    bought = sales.join(code, F.col("stock_code").eqNullSafe(F.col("code"))).select("customer_id", _day(), "number").distinct()
    # `start` numbers the sequence without its last code, `end` the one without its first.
    followed = bought.join(days, ["customer_id", "day"]).select("customer_id", "at", "number", F.lit(0).alias("start"), F.lit(0).alias("end"))
    every, listed, length = single, single, 1
    while not listed.isEmpty():
        followed = _stored(followed, f"followed-{length}")
        heads = followed.select("customer_id", "at", F.col("end").alias("middle"), F.col("number").alias("start"))
        tails = followed.select("customer_id", (F.col("at") - 1).alias("at"), F.col("start").alias("middle"), F.col("number").alias("end"))
        # This join makes many rows of few. Spark merges small partitions beforehand, but not if their number is given.
        by = ["customer_id", "at", "middle"]
        longer = heads.repartition(partitions, *by).join(tails.repartition(partitions, *by), by).select("customer_id", "at", "start", "end")
        first, last = listed.select(F.col("number").alias("start"), "codes"), listed.select(F.col("number").alias("end"), F.element_at("codes", -1).alias("code"))
        length += 1
        listed = _stored(_common(longer, n, min_support, "start", "end").join(first, "start").join(last, "end").select(
            "number", F.array_append("codes", F.col("code")).alias("codes"), "customers", "start", "end"), f"sequences-{length}")
        every = every.unionByName(listed.select("number", "codes", "customers"))
        followed = longer.join(F.broadcast(listed.select("number", "start", "end")), ["start", "end"])
    return every.filter(F.size("codes") > 1).select(
        F.array_join("codes", " > ").alias("sequence"), F.size("codes").alias("length"), "customers", (F.col("customers") / F.lit(n)).alias("support"))


def _common(followed: DataFrame, n: int, min_support: float, *key: str) -> DataFrame:
    """The keys that at least `min_support` of the n customers have, with a `number` and how many `customers` have them.

    There are few at any scale: at most 1 / `min_support` times as many as a customer has on average.
    """
    counts = followed.select(*key, "customer_id").distinct().groupBy(*key).agg(F.count("*").alias("customers"))
    return counts.filter(F.col("customers") / n >= min_support).withColumn("number", F.row_number().over(Window.orderBy(*key)))


def _stored(df: DataFrame, name: str) -> DataFrame:
    return read_table(df.sparkSession, write_table(df, scratch_path(df.sparkSession, name)))


# ---------------------------------------------------------------- reference SQL

TIME_TO_NEXT_PURCHASE_SQL = q.with_sales("""
, d AS (SELECT customer_id, CAST(invoice_ts AS DATE) AS day FROM sales GROUP BY ALL)
, s AS (SELECT customer_id, CASE WHEN SUM(amount) > 5000 THEN 'B2B' ELSE 'B2C' END AS segment FROM sales GROUP BY 1)
, w AS (SELECT segment, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next,
               coalesce(next, (SELECT max(day) FROM d)) - day AS days
        FROM d JOIN s USING (customer_id))
, r AS (SELECT a.segment, a.days, (SELECT COUNT(*) FROM w b WHERE b.segment = a.segment AND b.days >= a.days) AS waiting,
               COUNT(*) AS returned
        FROM w a WHERE next IS NOT NULL GROUP BY 1, 2)
SELECT segment, CAST(days AS INTEGER) AS days, waiting, returned,
       product(1 - returned / waiting) OVER (PARTITION BY segment ORDER BY days) AS absent_share
FROM r""")

BUYING_SPELLS_SQL = q.with_sales("""
, d AS (SELECT DISTINCT customer_id, CAST(invoice_ts AS DATE) AS day FROM sales)
, f AS (SELECT customer_id, day AS first_day,
               lead(day, 1, DATE '9999-12-31') OVER (PARTITION BY customer_id ORDER BY day) AS until
        FROM d a WHERE NOT EXISTS (SELECT 1 FROM d b WHERE b.customer_id = a.customer_id AND b.day < a.day AND a.day - b.day < 90))
SELECT f.customer_id, first_day, CAST(max(invoice_ts) AS DATE) AS last_day,
       CAST(CAST(max(invoice_ts) AS DATE) - first_day AS INTEGER) AS days,
       COUNT(DISTINCT invoice) AS invoices, CAST(SUM(amount) AS DECIMAL(38,2)) AS spend
FROM f JOIN sales s ON s.customer_id = f.customer_id AND CAST(invoice_ts AS DATE) >= first_day AND CAST(invoice_ts AS DATE) < until
GROUP BY f.customer_id, first_day""")
