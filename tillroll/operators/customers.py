"""Customer analytics: totals, B2B/B2C segments, RFM, quintile scores, types.

The wholesale customer that holds a tenth of all lines is a hot key for every
per-customer aggregate; partial aggregation collapses its lines inside each
map task, and distinct invoice counts shuffle on (customer, invoice) first,
which spreads that customer over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exact import (
    MONEY_SUM,
    count_share_pct,
    div_half_up,
    money_ratio,
    money_share_pct,
    to_units,
)
from tillroll.functions import sqltext as q
from tillroll.operators.ranking import equal_count_tiles
from tillroll.operators.sales import TICKET_STATS_SQL, top_k, with_total
from tillroll.functions.frames import with_one_row

B2B = "B2B"
B2C = "B2C"
VIP, ACTIVE, AT_RISK, LOST = "vip", "active", "at_risk", "lost"
RFM_COLUMNS = ("customer_id", "recency", "frequency", "monetary")
SCORED_COLUMNS = (*RFM_COLUMNS, "r_score", "f_score", "m_score", "rfm_score")
TYPED_COLUMNS = (*SCORED_COLUMNS, "customer_type")


# ---------------------------------------------------------------- totals and segments


def customer_totals(sales: DataFrame) -> DataFrame:
    """Per customer: total spend and distinct invoices."""
    return sales.groupBy("customer_id").agg(
        F.sum("amount").cast(MONEY_SUM).alias("spend"),
        F.count_distinct("invoice").alias("invoices"),
    )


def business_segment(spend: Column, threshold: float = 5000) -> Column:
    """B2B when spend exceeds the threshold; exactly the threshold is B2C."""
    return F.when(spend > F.lit(threshold), F.lit(B2B)).otherwise(F.lit(B2C))


def customer_business_segment(sales: DataFrame, threshold: float = 5000) -> DataFrame:
    totals = customer_totals(sales)
    return totals.withColumn("segment", business_segment(F.col("spend"), threshold))


def segment_summary(sales: DataFrame, threshold: float = 5000) -> DataFrame:
    """B2B against B2C: size, mean spend and invoices, revenue and shares."""
    seg = customer_business_segment(sales, threshold)
    grouped = seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("spend").cast(MONEY_SUM).alias("revenue"),
        F.sum("invoices").alias("all_invoices"),
    )
    every = Window.partitionBy()  # two rows
    joined = grouped.select(
        "*", F.sum("revenue").over(every).alias("all_revenue"), F.sum("customers").over(every).alias("all_customers")
    )
    return joined.select(
        "segment",
        "customers",
        money_ratio(F.col("revenue"), F.col("customers"), 2).alias("avg_spend"),
        div_half_up(F.col("all_invoices"), F.col("customers"), 1).alias("avg_invoices"),
        "revenue",
        money_share_pct(F.col("revenue"), F.col("all_revenue"), 2).alias("revenue_pct"),
        money_ratio(F.col("revenue"), F.col("customers"), 2).alias("revenue_per_customer"),
        count_share_pct(F.col("customers"), F.col("all_customers"), 1).alias("customer_pct"),
    )


def segment_value_multiple(sales: DataFrame, threshold: float = 5000) -> DataFrame:
    """B2B revenue per customer as a multiple of B2C's, rounded once on exact values."""
    summary = segment_summary(sales, threshold)
    retail = F.col("segment") == B2C
    joined = summary.select(
        "*", *[F.max(F.when(retail, F.col(c))).over(Window.partitionBy()).alias(f"b_{c}") for c in ("revenue", "customers")]
    )
    multiple = div_half_up(
        to_units(F.col("revenue"), 2) * F.col("b_customers"),
        to_units(F.col("b_revenue"), 2) * F.col("customers"),
        1,
    )
    return joined.select("segment", "revenue_per_customer", multiple.alias("multiple"))


def customer_country_spend(sales: DataFrame) -> DataFrame:
    """Per (customer, country): spend, mean line amount, distinct invoices, units."""
    grouped = sales.groupBy("customer_id", "country").agg(
        F.sum("amount").cast(MONEY_SUM).alias("spend"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice").alias("invoices"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
    return grouped.select(
        "customer_id",
        "country",
        "spend",
        money_ratio(F.col("spend"), F.col("lines"), 2).alias("avg_line_amount"),
        "invoices",
        "units",
    )


def segment_counts(sales: DataFrame, threshold: float = 5000) -> DataFrame:
    """B2B and B2C customer-country pairs, judged per pair."""
    pairs = customer_country_spend(sales)
    return pairs.agg(
        F.count_if(F.col("spend") > F.lit(threshold)).cast("bigint").alias("b2b"),
        F.count_if(F.col("spend") <= F.lit(threshold)).cast("bigint").alias("b2c"),
    )


def top_b2b_customers(sales: DataFrame, n: int = 10, threshold: float = 5000) -> DataFrame:
    pairs = customer_country_spend(sales).filter(F.col("spend") > F.lit(threshold))
    return top_k(
        pairs, n, F.col("spend").desc(), F.col("customer_id").asc_nulls_last(),
        F.col("country").asc_nulls_last(),
    )


def customers_in_several_countries(sales: DataFrame) -> DataFrame:
    """Customers whose clean lines name at least two countries."""
    grouped = sales.groupBy("customer_id").agg(
        F.count_distinct("country").alias("countries"),
        F.sum("amount").cast(MONEY_SUM).alias("spend"),
        F.count_distinct("invoice").alias("invoices"),
    )
    return grouped.filter(F.col("countries") >= 2)


# ---------------------------------------------------------------- RFM


def reference_date(sales: DataFrame) -> DataFrame:
    """The as-of time for recency: the latest clean sale time (never today)."""
    return sales.agg(F.max("invoice_ts").alias("as_of"))


def customer_rfm(sales: DataFrame) -> DataFrame:
    """Recency (days), frequency (distinct invoices) and monetary value per customer.

    The as-of time is the latest clean sale time (`reference_date`): a global
    max over the lines, one partial value per task, rather than a second run
    of the per-customer grouping and its shuffle.
    """
    per_customer = sales.groupBy("customer_id").agg(
        F.max("invoice_ts").alias("last_ts"),
        F.count_distinct("invoice").alias("frequency"),
        F.sum("amount").cast(MONEY_SUM).alias("monetary"),
    )
    as_of = reference_date(sales)
    joined = with_one_row(per_customer, as_of)
    recency = F.datediff(F.to_date("as_of"), F.to_date("last_ts")).cast("int")
    return joined.select("customer_id", recency.alias("recency"), "frequency", "monetary")


def rfm_quintile_scores(rfm: DataFrame, tiles: int = 5) -> DataFrame:
    """Equal-count 1..5 scores on recency (descending), frequency and monetary.

    Every ordering ends with customer_id, so equal values never make the
    scores depend on the physical layout.
    """
    cid = F.col("customer_id").asc_nulls_last()
    scored = equal_count_tiles(rfm, [F.col("recency").desc_nulls_last(), cid], "r_score", tiles)
    scored = equal_count_tiles(scored, [F.col("frequency").asc_nulls_first(), cid], "f_score", tiles)
    scored = equal_count_tiles(scored, [F.col("monetary").asc_nulls_first(), cid], "m_score", tiles)
    rfm_score = F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")
    return scored.select(*RFM_COLUMNS, "r_score", "f_score", "m_score",
                         rfm_score.cast("int").alias("rfm_score"))


def customer_type(vip: float = 10000, active: int = 30, lost: int = 90) -> Column:
    """First match wins: vip on monetary, then active / at_risk / lost on recency."""
    return (
        F.when(F.col("monetary") > F.lit(vip), F.lit(VIP))
        .when(F.col("recency") < F.lit(active), F.lit(ACTIVE))
        .when(F.col("recency") < F.lit(lost), F.lit(AT_RISK))
        .otherwise(F.lit(LOST))
    )


def customer_types(scored: DataFrame, vip: float = 10000, active: int = 30,
                   lost: int = 90) -> DataFrame:
    return scored.withColumn("customer_type", customer_type(vip, active, lost)).select(
        *TYPED_COLUMNS
    )


def customer_type_distribution(typed: DataFrame) -> DataFrame:
    """Customers per type with their share, largest first."""
    counts = typed.groupBy("customer_type").agg(F.count(F.lit(1)).alias("customers"))
    shared = with_total(counts, "customers", "all_customers")
    out = shared.select(
        "customer_type",
        "customers",
        count_share_pct(F.col("customers"), F.col("all_customers"), 1).alias("customer_pct"),
    )
    return out.orderBy(F.col("customers").desc(), F.col("customer_type").asc())


def top_vip_customers(typed: DataFrame, n: int = 10) -> DataFrame:
    vips = typed.filter(F.col("customer_type") == VIP).select(
        "customer_id", "recency", "frequency", "monetary", "customer_type"
    )
    return top_k(vips, n, F.col("monetary").desc(), F.col("customer_id").asc())


def top_rfm_customers(typed: DataFrame, n: int = 10) -> DataFrame:
    return top_k(typed.select(*TYPED_COLUMNS), n, F.col("rfm_score").desc(),
                 F.col("customer_id").asc())


def reactivation_targets(typed: DataFrame, threshold: float = 5000, include_vip: bool = False,
                         n: int | None = None, lost_after: int = 90) -> DataFrame:
    """Lost customers who spent over the threshold; optionally dormant vips too."""
    wanted = (F.col("customer_type") == LOST) & (F.col("monetary") > F.lit(threshold))
    if include_vip:
        wanted = wanted | ((F.col("customer_type") == VIP) & (F.col("recency") >= lost_after))
    return top_k(typed.filter(wanted).select(*TYPED_COLUMNS), n,
                 F.col("rfm_score").desc(), F.col("customer_id").asc())


def headline_metrics(sales: DataFrame, threshold: float = 5000) -> DataFrame:
    """The dashboard header in one row: lines, average ticket, B2B and lost customers, countries.

    The lines are read once, into one row per customer, invoice and country, from
    which every figure follows.
    """
    cells = sales.groupBy("customer_id", "invoice", "country").agg(
        F.sum("amount").cast(MONEY_SUM).alias("amount"), F.count("*").alias("lines"), F.max("invoice_ts").alias("last")).checkpoint()
    every = cells.agg(
        F.sum("lines").alias("lines"), F.sum("amount").cast(MONEY_SUM).alias("revenue"), F.count_distinct("invoice").alias("invoices"),
        F.count_distinct("country").alias("countries"), F.to_date(F.max("last")).alias("as_of"))
    buyers = with_one_row(cells.groupBy("customer_id").agg(F.sum("amount").alias("monetary"), F.max("last").alias("last")), every.select("as_of"))
    typed = buyers.withColumn("recency", F.datediff("as_of", F.to_date("last"))).withColumn("customer_type", customer_type())
    kinds = typed.agg(
        F.count("*").alias("customers"), F.count_if(F.col("monetary") > threshold).alias("b2b"), F.count_if(F.col("customer_type") == LOST).alias("lost"))
    return with_one_row(every, kinds).select(
        F.coalesce("lines", F.lit(0)).alias("clean_rows"), money_ratio(F.col("revenue"), F.col("invoices"), 2).alias("avg_ticket"),
        F.col("b2b").alias("b2b_customers"), count_share_pct(F.col("b2b"), F.col("customers"), 1).alias("b2b_pct"),
        F.col("lost").alias("lost_customers"), count_share_pct(F.col("lost"), F.col("customers"), 1).alias("lost_pct"), "countries")


# ---------------------------------------------------------------- reference SQL

CUSTOMER_TOTALS_SQL = q.with_sales("""
SELECT customer_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS spend, COUNT(DISTINCT invoice) AS invoices
FROM sales GROUP BY customer_id""")

CUSTOMER_BUSINESS_SEGMENT_SQL = f"""
SELECT *, CASE WHEN spend > 5000 THEN 'B2B' ELSE 'B2C' END AS segment
FROM ({CUSTOMER_TOTALS_SQL}) t"""

SEGMENT_SUMMARY_SQL = f"""
WITH s AS ({CUSTOMER_BUSINESS_SEGMENT_SQL}),
g AS (SELECT segment, COUNT(*) AS customers, SUM(spend) AS revenue, SUM(invoices) AS inv
      FROM s GROUP BY segment),
t AS (SELECT SUM(revenue) AS all_revenue, SUM(customers) AS all_customers FROM g)
SELECT segment, customers, {q.money_ratio('revenue', 'customers', 2)} AS avg_spend,
       {q.div_half_up('inv', 'customers', 1)} AS avg_invoices,
       CAST(revenue AS DECIMAL(38,2)) AS revenue,
       {q.money_share_pct('revenue', 'all_revenue', 2)} AS revenue_pct,
       {q.money_ratio('revenue', 'customers', 2)} AS revenue_per_customer,
       {q.count_share_pct('customers', 'all_customers', 1)} AS customer_pct
FROM g, t"""

SEGMENT_VALUE_MULTIPLE_SQL = f"""
WITH s AS ({SEGMENT_SUMMARY_SQL}),
b AS (SELECT revenue AS b_revenue, customers AS b_customers FROM s WHERE segment = 'B2C')
SELECT segment, revenue_per_customer,
       {q.div_half_up(q.units('revenue') + ' * b_customers', q.units('b_revenue') + ' * customers', 1)}
         AS multiple
FROM s LEFT JOIN b ON TRUE"""

CUSTOMER_COUNTRY_SPEND_SQL = q.with_sales(f"""
, g AS (SELECT customer_id, country, SUM(amount) AS spend, COUNT(*) AS lines,
               COUNT(DISTINCT invoice) AS invoices, CAST(SUM(quantity) AS BIGINT) AS units
        FROM sales GROUP BY customer_id, country)
SELECT customer_id, country, CAST(spend AS DECIMAL(38,2)) AS spend,
       {q.money_ratio('spend', 'lines', 2)} AS avg_line_amount, invoices, units
FROM g""")

SEGMENT_COUNTS_SQL = f"""
SELECT CAST(count_if(spend > 5000) AS BIGINT) AS b2b, CAST(count_if(spend <= 5000) AS BIGINT) AS b2c
FROM ({CUSTOMER_COUNTRY_SPEND_SQL}) p"""

TOP_B2B_CUSTOMERS_SQL = f"""
SELECT * FROM ({CUSTOMER_COUNTRY_SPEND_SQL}) p WHERE spend > 5000
ORDER BY spend DESC, customer_id, country LIMIT 10"""

CUSTOMERS_IN_SEVERAL_COUNTRIES_SQL = q.with_sales("""
SELECT customer_id, COUNT(DISTINCT country) AS countries,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS spend, COUNT(DISTINCT invoice) AS invoices
FROM sales GROUP BY customer_id HAVING COUNT(DISTINCT country) >= 2""")

REFERENCE_DATE_SQL = q.with_sales("SELECT MAX(invoice_ts) AS as_of FROM sales")

CUSTOMER_RFM_SQL = q.with_sales("""
, a AS (SELECT MAX(invoice_ts) AS as_of FROM sales)
SELECT customer_id,
       CAST(date_diff('day', CAST(MAX(invoice_ts) AS DATE), CAST(ANY_VALUE(a.as_of) AS DATE)) AS INTEGER)
         AS recency,
       COUNT(DISTINCT invoice) AS frequency, CAST(SUM(amount) AS DECIMAL(38,2)) AS monetary
FROM sales, a GROUP BY customer_id""")

RFM_QUINTILE_SCORES_SQL = f"""
WITH r AS ({CUSTOMER_RFM_SQL}),
s AS (SELECT *, CAST(ntile(5) OVER (ORDER BY recency DESC, customer_id) AS INTEGER) AS r_score,
             CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
             CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score FROM r)
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score,
       CAST(100 * r_score + 10 * f_score + m_score AS INTEGER) AS rfm_score FROM s"""

CUSTOMER_TYPES_SQL = f"""
SELECT *, CASE WHEN monetary > 10000 THEN 'vip' WHEN recency < 30 THEN 'active'
               WHEN recency < 90 THEN 'at_risk' ELSE 'lost' END AS customer_type
FROM ({RFM_QUINTILE_SCORES_SQL}) s"""

CUSTOMER_TYPE_DISTRIBUTION_SQL = f"""
WITH t AS ({CUSTOMER_TYPES_SQL}),
g AS (SELECT customer_type, COUNT(*) AS customers FROM t GROUP BY customer_type)
SELECT customer_type, customers,
       {q.count_share_pct('customers', '(SELECT SUM(customers) FROM g)', 1)} AS customer_pct
FROM g ORDER BY customers DESC, customer_type"""

TOP_VIP_CUSTOMERS_SQL = f"""
SELECT customer_id, recency, frequency, monetary, customer_type
FROM ({CUSTOMER_TYPES_SQL}) t WHERE customer_type = 'vip'
ORDER BY monetary DESC, customer_id LIMIT 10"""

TOP_RFM_CUSTOMERS_SQL = f"""
SELECT * FROM ({CUSTOMER_TYPES_SQL}) t ORDER BY rfm_score DESC, customer_id LIMIT 10"""

REACTIVATION_TARGETS_SQL = f"""
SELECT * FROM ({CUSTOMER_TYPES_SQL}) t WHERE customer_type = 'lost' AND monetary > 5000
ORDER BY rfm_score DESC, customer_id"""

REACTIVATION_TARGETS_WITH_VIP_SQL = f"""
SELECT * FROM ({CUSTOMER_TYPES_SQL}) t
WHERE (customer_type = 'lost' AND monetary > 5000) OR (customer_type = 'vip' AND recency >= 90)
ORDER BY rfm_score DESC, customer_id"""

HEADLINE_METRICS_SQL = f"""
WITH t AS ({CUSTOMER_TYPES_SQL}),
l AS ({q.with_sales("SELECT COUNT(*) AS clean_rows, COUNT(DISTINCT country) AS countries FROM sales")}),
k AS (SELECT avg_ticket FROM ({TICKET_STATS_SQL}) x),
c AS (SELECT COUNT(*) AS n, count_if(monetary > 5000) AS b2b, count_if(customer_type = 'lost') AS lost FROM t)
SELECT clean_rows, avg_ticket, CAST(b2b AS BIGINT) AS b2b_customers,
       {q.count_share_pct('b2b', 'n', 1)} AS b2b_pct,
       CAST(lost AS BIGINT) AS lost_customers, {q.count_share_pct('lost', 'n', 1)} AS lost_pct,
       countries
FROM l, k, c"""
