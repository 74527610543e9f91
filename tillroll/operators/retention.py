"""Customer return behaviour: monthly cohort retention and the interval between purchases.

Cohort retention: of the customers who first bought in a month, how many buy again later.

A customer's cohort is the calendar month of their first clean purchase.
For every cohort and every later month with such a customer, the result counts the cohort's
customers who bought in that month and their share of the cohort.

Plan: the lines are first reduced to distinct (customer, active month) pairs
(a map-side de-duplication, then one shuffle of the pairs). The first month
of each customer comes from a window per customer over those pairs, which
holds at most one row per calendar month, so even a customer with a large
share of all lines is a small group there. The final counts are one small
aggregate per (cohort, month offset), whose number is bounded by the
calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import sqltext as q
from tillroll.functions.exact import MONEY_SUM, count_share_pct, div_half_up
from tillroll.functions.frames import with_one_row
from tillroll.operators.customers import customer_type


def _month_index(year, month):
    return (year * 12 + month - 1).cast("int")


def active_months(sales: DataFrame) -> DataFrame:
    """Distinct (customer_id, t) pairs, t = year * 12 + month - 1 of a dated sale."""
    dated = sales.filter(F.col("year").isNotNull() & F.col("customer_id").isNotNull())
    return dated.select("customer_id", _month_index(F.col("year"), F.col("month")).alias("t")).distinct()


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Per (cohort month, months since it): active customers and their share of the cohort.

    Columns: cohort_year, cohort_month, months_since (0 is the cohort month
    itself, where every customer is active), customers, cohort_customers,
    retention_pct (100 × customers / cohort_customers, half up to 1 place).
    """
    active = active_months(sales)
    tagged = active.withColumn("cohort", F.min("t").over(Window.partitionBy("customer_id")))
    cells = tagged.groupBy("cohort", (F.col("t") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    # One row per (cohort, offset): at most months² / 2 rows, so this window is small.
    sized = cells.withColumn(
        "cohort_customers",
        F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort")),
    )
    return sized.select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.pmod(F.col("cohort"), F.lit(12)) + 1).cast("int").alias("cohort_month"),
        F.col("months_since").cast("int"),
        F.col("customers").cast("bigint"),
        F.col("cohort_customers").cast("bigint"),
        count_share_pct(F.col("customers"), F.col("cohort_customers"), 1).alias("retention_pct"),
    )


def repeat_purchase_interval(sales: DataFrame) -> DataFrame:
    """Per customer: invoices, first and last purchase, and mean days between invoices.

    An invoice's time is the earliest time on its lines; lines without a time
    are left out. The gaps between consecutive invoices sum to last − first,
    so their mean is (last − first) / (invoices − 1): two aggregates and no
    ordering of a customer's invoices, which keeps a customer with a large
    share of all invoices from becoming one long sorted task. The mean is in
    days, exact from whole seconds and rounded half up to 2 places; null for
    a customer with a single invoice.
    """
    timed = sales.filter(F.col("invoice_ts").isNotNull() & F.col("customer_id").isNotNull())
    invoices = timed.groupBy("customer_id", "invoice").agg(F.min("invoice_ts").alias("ts"))
    per_customer = invoices.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.min("ts").alias("first_purchase"),
        F.max("ts").alias("last_purchase"),
    )
    seconds = F.timestamp_diff("SECOND", F.col("first_purchase"), F.col("last_purchase"))
    gaps = F.col("invoices") - 1
    return per_customer.select(
        "customer_id",
        F.col("invoices").cast("bigint"),
        "first_purchase",
        "last_purchase",
        div_half_up(seconds, F.when(gaps > 0, gaps * F.lit(86400)), 2).alias("mean_days_between"),
    )


def median_purchase_interval(sales: DataFrame) -> DataFrame:
    """Per customer: invoices, and the exact median of the days between consecutive ones.

    An invoice counts on the date of its earliest line. The invoices of a customer
    are reduced to a count per date, so a window over them holds at most one row a
    calendar day, also for a customer with a large share of all invoices: further
    invoices on one date are gaps of 0 days, counted and not listed. With an even
    number of gaps, the median is the mean of the middle two; null for one invoice.
    """
    invoices = sales.groupBy("customer_id", "invoice").agg(F.to_date(F.min("invoice_ts")).alias("day"))
    days = invoices.groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("n"))
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    gaps = days.withColumn("gap", F.datediff(following, "day")).select(
        "customer_id", "n",
        F.posexplode(F.array(F.struct(F.lit(0).alias("days"), (F.col("n") - 1).alias("times")),
                             F.struct(F.col("gap").alias("days"), F.lit(1).cast("bigint").alias("times")))).alias("part", "gap"))
    return gaps.groupBy("customer_id").agg(
        F.sum(F.when(F.col("part") == 0, F.col("n"))).alias("invoices"),
        F.percentile("gap.days", F.lit(0.5), F.col("gap.times")).alias("median_days"),
    )


def customer_type_migration(sales: DataFrame) -> DataFrame:
    """How many customers move between vip, active, at_risk and lost from one month end to the next.

    Columns: year, month, from_type (null for a customer's first month), to_type,
    customers and spend, their total up to then. The last month ends on the day of the
    latest sale. A customer has one row per month from the first purchase on, made from
    the months with purchases, so no line is read twice.
    """
    t = _month_index(F.year("invoice_ts"), F.month("invoice_ts"))
    bought = sales.groupBy("customer_id", t.alias("t")).agg(F.sum("amount").alias("amount"), F.to_date(F.max("invoice_ts")).alias("last"))
    order = Window.partitionBy("customer_id").orderBy("t")
    as_of = sales.agg(F.to_date(F.max("invoice_ts")).alias("as_of"))
    running = with_one_row(bought.select("*", F.sum("amount").over(order).alias("monetary"), (F.lead("t").over(order) - 1).alias("until")), as_of)
    final = _month_index(F.year("as_of"), F.month("as_of"))
    monthly = running.withColumn("final", final).withColumn("t", F.explode(F.sequence("t", F.coalesce("until", "final"))))
    year, month = F.floor(F.col("t") / 12).cast("int"), (F.col("t") % 12 + 1).cast("int")
    ends = monthly.withColumn("end", F.when(F.col("t") == F.col("final"), F.col("as_of")).otherwise(F.last_day(F.make_date(year, month, F.lit(1)))))
    typed = ends.withColumn("recency", F.datediff("end", "last")).withColumn("to_type", customer_type())
    moves = typed.select(year.alias("year"), month.alias("month"), F.lag("to_type").over(order).alias("from_type"), "to_type", "monetary")
    return moves.groupBy("year", "month", "from_type", "to_type").agg(F.count("*").alias("customers"), F.sum("monetary").cast(MONEY_SUM).alias("spend"))


# Reference SQL (DuckDB): the same counts written directly over the sales table.
CUSTOMER_TYPE_MIGRATION_SQL = q.with_sales("""
, a AS (SELECT CAST(max(invoice_ts) AS DATE) AS as_of, CAST(min(invoice_ts) AS DATE) AS first FROM sales)
, e AS (SELECT least(last_day(CAST(m AS DATE)), as_of) AS day
        FROM (SELECT as_of, unnest(generate_series(date_trunc('month', first), date_trunc('month', as_of), INTERVAL 1 MONTH)) AS m FROM a))
, c AS (SELECT e.day, customer_id, SUM(amount) AS spend, e.day - CAST(max(invoice_ts) AS DATE) AS recency
        FROM e JOIN sales ON CAST(invoice_ts AS DATE) <= e.day GROUP BY 1, 2)
, t AS (SELECT *, CASE WHEN spend > 10000 THEN 'vip' WHEN recency < 30 THEN 'active' WHEN recency < 90 THEN 'at_risk' ELSE 'lost' END AS kind FROM c)
, m AS (SELECT *, lag(kind) OVER (PARTITION BY customer_id ORDER BY day) AS before FROM t)
SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, before AS from_type, kind AS to_type,
       COUNT(*) AS customers, CAST(SUM(spend) AS DECIMAL(38,2)) AS spend
FROM m GROUP BY ALL""")

MEDIAN_PURCHASE_INTERVAL_SQL = q.with_sales("""
, i AS (SELECT customer_id, invoice, CAST(MIN(invoice_ts) AS DATE) AS day FROM sales GROUP BY customer_id, invoice)
, g AS (SELECT customer_id, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM i)
SELECT customer_id, COUNT(*) AS invoices, quantile_cont(CAST(gap AS DOUBLE), 0.5) AS median_days FROM g GROUP BY customer_id""")

CUSTOMER_COHORT_RETENTION_SQL = q.with_sales(f"""
, a AS (SELECT DISTINCT customer_id, year * 12 + month - 1 AS t FROM sales
        WHERE year IS NOT NULL AND customer_id IS NOT NULL),
c AS (SELECT customer_id, t, MIN(t) OVER (PARTITION BY customer_id) AS cohort FROM a),
g AS (SELECT cohort, t - cohort AS months_since, COUNT(*) AS customers FROM c GROUP BY cohort, t - cohort),
z AS (SELECT cohort, customers AS cohort_customers FROM g WHERE months_since = 0)
SELECT CAST(g.cohort // 12 AS INTEGER) AS cohort_year, CAST(g.cohort % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(months_since AS INTEGER) AS months_since, customers, cohort_customers,
       {q.count_share_pct('customers', 'cohort_customers', 1)} AS retention_pct
FROM g JOIN z ON g.cohort = z.cohort""")

REPEAT_PURCHASE_INTERVAL_SQL = q.with_sales(f"""
, i AS (SELECT customer_id, invoice, MIN(invoice_ts) AS ts FROM sales
        WHERE invoice_ts IS NOT NULL AND customer_id IS NOT NULL GROUP BY customer_id, invoice),
c AS (SELECT customer_id, COUNT(*) AS invoices, MIN(ts) AS first_purchase, MAX(ts) AS last_purchase
      FROM i GROUP BY customer_id)
SELECT customer_id, invoices, first_purchase, last_purchase,
       CASE WHEN invoices > 1 THEN
         {q.div_half_up("date_diff('second', first_purchase, last_purchase)", '(invoices - 1) * 86400', 2)}
       END AS mean_days_between
FROM c""")
