"""Sales KPIs over the clean sales table: tickets, products, countries, months.

Every KPI is a hash aggregate with map-side partial aggregation, so hot keys
(one country or one wholesale customer holding a large share of the lines)
are collapsed inside each task before the shuffle. Shares of the grand total
take the total from the grouped result itself (a one-row aggregate joined by
broadcast), not from a window over all rows, which Spark would run in a
single task.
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
    round_double,
    safe_div,
    to_units,
)
from tillroll.functions.schema import PRODUCT_KEY
from tillroll.functions import sqltext as q
from tillroll.functions.frames import with_one_row

# ---------------------------------------------------------------- helpers


def with_total(df: DataFrame, value: str, total: str = "total",
               of: DataFrame | None = None) -> DataFrame:
    """Attach the column total of `value` to every row.

    The total is a one-row aggregate, so broadcasting it is bounded by
    construction; the join is a broadcast nested loop with a single build row.
    `of` may give that one-row total directly: summing the sales lines costs
    one partial sum per task, where totalling df would run df's grouping (and
    its keyed shuffle) a second time.
    """
    totals = of if of is not None else df.agg(F.sum(value).alias(total))
    return with_one_row(df, totals)


def total_of_few(value: str) -> Column:
    """The column total over all rows of a table that is short at any scale, such as one row per country."""
    return F.sum(value).over(Window.partitionBy())


def revenue_total(lines: DataFrame, name: str = "all_revenue") -> DataFrame:
    """The sum of the lines' amounts as a one-row table named `name`."""
    return lines.agg(F.sum("amount").cast(MONEY_SUM).alias(name))


def top_k(df: DataFrame, n: int | None, *order: Column) -> DataFrame:
    """The first n rows in the given order (TakeOrderedAndProject, no full sort)."""
    ordered = df.orderBy(*order)
    return ordered if n is None else ordered.limit(n)


def product_order_tiebreak() -> list[Column]:
    return [F.col("stock_code").asc_nulls_last(), F.col("description").asc_nulls_last()]


# ---------------------------------------------------------------- tickets


def invoice_totals(sales: DataFrame) -> DataFrame:
    """Per invoice: ticket = sum of its line amounts."""
    return sales.groupBy("invoice").agg(F.sum("amount").cast(MONEY_SUM).alias("ticket"))


def ticket_stats(sales: DataFrame) -> DataFrame:
    """Mean, min, max, sample sd and cv of the invoice tickets, in one row."""
    tickets = invoice_totals(sales)
    agg = tickets.agg(
        F.sum("ticket").alias("s"),
        F.count("ticket").alias("n"),
        F.min("ticket").alias("lo"),
        F.max("ticket").alias("hi"),
        F.stddev_samp(F.col("ticket").cast("double")).alias("sd"),
    )
    mean = safe_div(F.col("s"), F.col("n"))
    return agg.select(
        money_ratio(F.col("s"), F.col("n"), 2).alias("avg_ticket"),
        F.col("lo").cast("double").alias("min_ticket"),
        F.col("hi").cast("double").alias("max_ticket"),
        round_double(F.col("sd"), 2).alias("stddev_ticket"),
        round_double(safe_div(F.col("sd"), mean), 4).alias("cv_ticket"),
    )


def total_revenue(sales: DataFrame) -> DataFrame:
    """The grand total of clean revenue (null when there are no clean lines)."""
    return sales.agg(F.sum("amount").cast(MONEY_SUM).alias("revenue"))


# ---------------------------------------------------------------- products


def product_sales(sales: DataFrame, sums: DataFrame | None = None) -> DataFrame:
    """Per (stock_code, description): units, revenue, velocity and share.

    `sums` may give the `product_sums` of these sales, if they are stored already.
    """
    return product_measures(product_sums(sales) if sums is None else sums, revenue_total(sales))


def product_sums(sales: DataFrame, period: Column | None = None, lines: Column | None = None) -> DataFrame:
    """Per (stock_code, description): units, revenue, lines and `times`, the number of distinct sale times.

    The times of a product and month are gathered as a set, so its code and
    description are shuffled once a month and task, not with every sale time. A month
    bounds the sets, also of a product that is in most lines. `period` may give
    something coarser than the sale time within a month, `lines` the number of lines
    that a row stands for.
    """
    times = F.col("invoice_ts") if period is None else period
    monthly = sales.groupBy(*PRODUCT_KEY, F.year("invoice_ts").alias("_year"), F.month("invoice_ts").alias("_month")).agg(
        F.sum("quantity").alias("units"), F.sum("amount").alias("revenue"),
        F.sum(F.lit(1) if lines is None else lines).alias("lines"), F.size(F.collect_set(times)).cast("bigint").alias("times"))
    return monthly.groupBy(*PRODUCT_KEY).agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("lines").alias("lines"), F.sum("times").alias("times"))


def product_measures(grouped: DataFrame, total: DataFrame | None = None) -> DataFrame:
    """Product rows from per-product units, revenue, lines and distinct sale times.

    Shared by the batch aggregate and by views that roll up partial
    aggregates kept elsewhere (such as a streaming state). `total` is the
    one-row revenue total (`all_revenue`); by default the products' own sum.
    """
    shared = with_total(grouped, "revenue", "all_revenue", of=total)
    return shared.select(
        *PRODUCT_KEY,
        "units",
        "revenue",
        div_half_up(F.col("units"), F.col("lines"), 1).alias("avg_units"),
        div_half_up(F.col("units"), F.col("times"), 2).alias("velocity"),
        money_ratio(F.col("revenue"), F.col("units"), 2).alias("revenue_per_unit"),
        money_share_pct(F.col("revenue"), F.col("all_revenue"), 4).alias("revenue_pct"),
    )


def top_products(sales: DataFrame, n: int = 10, sums: DataFrame | None = None) -> DataFrame:
    """The n products with the most units; shares stay shares of all revenue."""
    return top_k(product_sales(sales, sums), n, F.col("units").desc(), *product_order_tiebreak())


# ---------------------------------------------------------------- countries


def country_sales(sales: DataFrame) -> DataFrame:
    """Per country: revenue, distinct customers and invoices, ratios and share."""
    grouped = sales.groupBy("country").agg(
        F.sum("amount").cast(MONEY_SUM).alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
    )
    return country_measures(grouped)


def country_measures(grouped: DataFrame) -> DataFrame:
    """Country rows from each country's revenue, customers, invoices and lines."""
    shared = grouped.withColumn("all_revenue", total_of_few("revenue"))
    return shared.select(
        "country",
        "revenue",
        "customers",
        "invoices",
        money_ratio(F.col("revenue"), F.col("lines"), 2).alias("avg_line_amount"),
        money_share_pct(F.col("revenue"), F.col("all_revenue"), 2).alias("revenue_pct"),
        money_ratio(F.col("revenue"), F.col("customers"), 2).alias("revenue_per_customer"),
        div_half_up(F.col("invoices"), F.col("customers"), 2).alias("invoices_per_customer"),
    )


def top_countries(sales: DataFrame, n: int | None = 10) -> DataFrame:
    """The n countries with the highest revenue (all of them, sorted, for None)."""
    return top_k(country_sales(sales), n, F.col("revenue").desc(), F.col("country").asc_nulls_last())


def country_value_multiple(sales: DataFrame, baseline: str = "United Kingdom") -> DataFrame:
    """Each country's revenue per customer as a multiple of the baseline country's.

    Multiple = (rev_c / cust_c) / (rev_b / cust_b), rounded once, on exact
    integers. Null everywhere when the baseline has no clean lines.
    """
    cs = country_sales(sales).select("country", "revenue", "customers", "revenue_per_customer")
    home = F.col("country") == baseline
    joined = cs.select(
        "*",
        *[F.max(F.when(home, F.col(c))).over(Window.partitionBy()).alias(f"b_{c}") for c in ("revenue", "customers")],
    )
    multiple = div_half_up(
        to_units(F.col("revenue"), 2) * F.col("b_customers"),
        to_units(F.col("b_revenue"), 2) * F.col("customers"),
        1,
    )
    return joined.select("country", "revenue_per_customer", multiple.alias("multiple"))


# ---------------------------------------------------------------- months


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Per calendar month present: revenue, distinct invoices and customers."""
    return (
        sales.filter(F.col("year").isNotNull())
        .groupBy("year", "month")
        .agg(
            F.sum("amount").cast(MONEY_SUM).alias("revenue"),
            F.count_distinct("invoice").alias("invoices"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def category_monthly_sales(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Units and revenue per product category and month, with the share of the month and a seasonality index.

    Products without a category together form the category null. The lines are
    reduced to one row per product and month before the categories are joined, so a
    product that sells a lot is one row a month there. revenue_pct is of the
    month's revenue, seasonality_index of the category's mean month (100).
    """
    monthly = sales.groupBy("stock_code", "year", "month").agg(F.sum("quantity").alias("units"), F.sum("amount").alias("revenue"))
    grouped = monthly.join(categories.select("stock_code", "category"), "stock_code", "left").groupBy("category", "year", "month").agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    month, category = Window.partitionBy("year", "month"), Window.partitionBy("category")
    totals = grouped.select("*", F.sum("revenue").over(month).alias("_month"), F.sum("revenue").over(category).alias("_all"),
                            F.count(F.lit(1)).over(category).alias("_months"))
    return totals.select(
        "category", "year", "month", "units", "revenue",
        money_share_pct(F.col("revenue"), F.col("_month"), 2).alias("revenue_pct"),
        div_half_up(to_units(F.col("revenue"), 2) * F.lit(100) * F.col("_months"), to_units(F.col("_all"), 2), 2).alias("seasonality_index"),
    )


def growth_and_seasonality(monthly: DataFrame, *partition: str) -> DataFrame:
    """Add growth over the nearest earlier month present, and a seasonality index.

    The window is partitioned by `partition` (nothing for the whole business,
    country for per-country flows). Its rows are months, so even the
    unpartitioned window holds a few dozen rows per year of data.
    """
    order = Window.partitionBy(*partition).orderBy("year", "month")
    every = Window.partitionBy(*partition)
    prev = F.lag("revenue").over(order)
    months = F.count(F.lit(1)).over(every)
    total = F.sum("revenue").over(every)
    out = monthly.withColumns(
        {
            "_prev": prev,
            "_months": months,
            "_total": total,
        }
    )
    growth = div_half_up(
        to_units(F.col("revenue") - F.col("_prev"), 2) * F.lit(100),
        to_units(F.col("_prev"), 2),
        2,
    )
    season = div_half_up(
        to_units(F.col("revenue"), 2) * F.lit(100) * F.col("_months"),
        to_units(F.col("_total"), 2),
        2,
    )
    return out.withColumns({"growth_pct": growth, "seasonality_index": season}).drop(
        "_prev", "_months", "_total"
    )


def monthly_cash_flow(sales: DataFrame) -> DataFrame:
    """Monthly revenue, invoices and customers with growth and seasonality, in date order."""
    flow = growth_and_seasonality(monthly_sales(sales))
    return flow.select(
        "year", "month", "revenue", "invoices", "customers", "growth_pct", "seasonality_index"
    ).orderBy("year", "month")


def monthly_cash_flow_by_country(sales: DataFrame) -> DataFrame:
    """The monthly cash flow of each country, growth and index within the country."""
    monthly = (
        sales.filter(F.col("year").isNotNull())
        .groupBy("country", "year", "month")
        .agg(
            F.sum("amount").cast(MONEY_SUM).alias("revenue"),
            F.count_distinct("invoice").alias("invoices"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    flow = growth_and_seasonality(monthly, "country")
    return flow.select(
        "country", "year", "month", "revenue", "invoices", "customers",
        "growth_pct", "seasonality_index",
    )


def country_month_mix(sales: DataFrame) -> DataFrame:
    """Each country's share of every month's revenue, and its rank within the month.

    One aggregate per (year, month, country), combined map-side; the month
    total and the rank are windows over those aggregated rows, which hold at
    most one row per country per month. Ties in revenue rank by country name.
    """
    cells = (
        sales.filter(F.col("year").isNotNull())
        .groupBy("year", "month", "country")
        .agg(F.sum("amount").cast(MONEY_SUM).alias("revenue"))
    )
    month = Window.partitionBy("year", "month")
    ranked = cells.withColumns(
        {
            "month_revenue": F.sum("revenue").over(month).cast(MONEY_SUM),
            "rank_in_month": F.row_number().over(
                month.orderBy(F.col("revenue").desc(), F.col("country").asc_nulls_last())
            ),
        }
    )
    return ranked.select(
        "year", "month", "country", "revenue", "month_revenue",
        money_share_pct(F.col("revenue"), F.col("month_revenue"), 2).alias("revenue_pct"),
        F.col("rank_in_month").cast("int"),
    )


def seasonal_extremes(cash_flow: DataFrame) -> DataFrame:
    """Peak, trough and fastest-growth months; ties go to the earlier month."""
    ym = [F.col("year").asc(), F.col("month").asc()]
    ranked = cash_flow.withColumns(
        {
            "_peak": F.row_number().over(
                Window.orderBy(F.col("seasonality_index").desc_nulls_last(), *ym)
            ),
            "_trough": F.row_number().over(
                Window.orderBy(F.col("seasonality_index").asc_nulls_last(), *ym)
            ),
            "_ramp": F.row_number().over(
                Window.orderBy(F.col("growth_pct").desc_nulls_last(), *ym)
            ),
        }
    )
    cols = ["year", "month", "revenue", "growth_pct", "seasonality_index"]
    picks = [
        ranked.filter((F.col("_peak") == 1) & F.col("seasonality_index").isNotNull())
        .select(F.lit("peak").alias("extreme"), *cols),
        ranked.filter((F.col("_trough") == 1) & F.col("seasonality_index").isNotNull())
        .select(F.lit("trough").alias("extreme"), *cols),
        ranked.filter((F.col("_ramp") == 1) & F.col("growth_pct").isNotNull())
        .select(F.lit("ramp").alias("extreme"), *cols),
    ]
    out = picks[0]
    for p in picks[1:]:
        out = out.unionByName(p)
    return out


def period_label() -> Column:
    """YYYY-MM of the year and month columns."""
    return F.concat(
        F.col("year").cast("string"), F.lit("-"), F.lpad(F.col("month").cast("string"), 2, "0")
    )


def weekday_hour_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, lines and invoices by weekday (1 = Sunday) and hour of day."""
    dated = sales.filter(F.col("day_of_week").isNotNull())
    grouped = dated.groupBy("day_of_week", "hour").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice").alias("invoices"),
        F.sum("amount").cast(MONEY_SUM).alias("revenue"),
    )
    shared = grouped.withColumn("all_revenue", total_of_few("revenue"))
    return shared.select(
        "day_of_week",
        "hour",
        "lines",
        "invoices",
        "revenue",
        money_share_pct(F.col("revenue"), F.col("all_revenue"), 2).alias("revenue_pct"),
    )


# ---------------------------------------------------------------- reference SQL

CATEGORY_MONTHLY_SALES_SQL = q.with_sales(f"""
, g AS (SELECT category, year, month, CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue
        FROM sales LEFT JOIN product_categories USING (stock_code) GROUP BY category, year, month)
, t AS (SELECT *, SUM(revenue) OVER (PARTITION BY year, month) AS of_month, SUM(revenue) OVER (PARTITION BY category) AS of_category,
               COUNT(*) OVER (PARTITION BY category) AS months FROM g)
SELECT category, year, month, units, revenue, {q.money_share_pct("revenue", "of_month", 2)} AS revenue_pct,
       {q.div_half_up(q.units("revenue") + " * 100 * months", q.units("of_category"), 2)} AS seasonality_index
FROM t""")

INVOICE_TOTALS_SQL = q.with_sales(
    "SELECT invoice, CAST(SUM(amount) AS DECIMAL(38,2)) AS ticket FROM sales GROUP BY invoice"
)

TICKET_STATS_SQL = q.with_sales(f"""
, t AS (SELECT invoice, SUM(amount) AS ticket FROM sales GROUP BY invoice)
, a AS (SELECT SUM(ticket) AS s, COUNT(ticket) AS n, MIN(ticket) AS lo, MAX(ticket) AS hi,
               stddev_samp(CAST(ticket AS DOUBLE)) AS sd FROM t)
SELECT {q.money_ratio('s', 'n', 2)} AS avg_ticket,
       CAST(lo AS DOUBLE) AS min_ticket, CAST(hi AS DOUBLE) AS max_ticket,
       {q.round_double('sd', 2)} AS stddev_ticket,
       {q.round_double('sd / NULLIF(CAST(s AS DOUBLE) / n, 0)', 4)} AS cv_ticket
FROM a""")

TOTAL_REVENUE_SQL = q.with_sales("SELECT CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue FROM sales")

PRODUCT_SALES_SQL = q.with_sales(f"""
, g AS (SELECT stock_code, description, CAST(SUM(quantity) AS BIGINT) AS units,
               SUM(amount) AS revenue, COUNT(*) AS lines, COUNT(DISTINCT invoice_ts) AS times
        FROM sales GROUP BY stock_code, description)
SELECT stock_code, description, units, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       {q.div_half_up('units', 'lines', 1)} AS avg_units,
       {q.div_half_up('units', 'times', 2)} AS velocity,
       {q.money_ratio('revenue', 'units', 2)} AS revenue_per_unit,
       {q.money_share_pct('revenue', '(SELECT SUM(revenue) FROM g)', 4)} AS revenue_pct
FROM g""")

TOP_PRODUCTS_SQL = (
    f"SELECT * FROM ({PRODUCT_SALES_SQL}) p "
    "ORDER BY units DESC, stock_code ASC NULLS LAST, description ASC NULLS LAST LIMIT 10"
)

COUNTRY_SALES_SQL = q.with_sales(f"""
, g AS (SELECT country, SUM(amount) AS revenue, COUNT(DISTINCT customer_id) AS customers,
               COUNT(DISTINCT invoice) AS invoices, COUNT(*) AS lines
        FROM sales GROUP BY country)
SELECT country, CAST(revenue AS DECIMAL(38,2)) AS revenue, customers, invoices,
       {q.money_ratio('revenue', 'lines', 2)} AS avg_line_amount,
       {q.money_share_pct('revenue', '(SELECT SUM(revenue) FROM g)', 2)} AS revenue_pct,
       {q.money_ratio('revenue', 'customers', 2)} AS revenue_per_customer,
       {q.div_half_up('invoices', 'customers', 2)} AS invoices_per_customer
FROM g""")

TOP_COUNTRIES_SQL = (
    f"SELECT * FROM ({COUNTRY_SALES_SQL}) c ORDER BY revenue DESC, country ASC NULLS LAST LIMIT 10"
)

COUNTRY_VALUE_MULTIPLE_SQL = f"""
WITH c AS ({COUNTRY_SALES_SQL}),
b AS (SELECT revenue AS b_revenue, customers AS b_customers FROM c WHERE country = 'United Kingdom')
SELECT country, revenue_per_customer,
       {q.div_half_up(q.units('revenue') + ' * b_customers', q.units('b_revenue') + ' * customers', 1)}
         AS multiple
FROM c LEFT JOIN b ON TRUE"""

MONTHLY_SALES_SQL = q.with_sales("""
SELECT year, month, CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue,
       COUNT(DISTINCT invoice) AS invoices, COUNT(DISTINCT customer_id) AS customers
FROM sales WHERE year IS NOT NULL GROUP BY year, month""")


def _cash_flow_sql(monthly_sql: str, *partition: str) -> str:
    part = f"PARTITION BY {', '.join(partition)}" if partition else ""
    keys = ", ".join((*partition, "year", "month"))
    growth = q.div_half_up(f"{q.units('revenue - prev')} * 100", q.units("prev"), 2)
    season = q.div_half_up(f"{q.units('revenue')} * 100 * n_months", q.units("total"), 2)
    return f"""
WITH m AS ({monthly_sql}),
w AS (SELECT *, lag(revenue) OVER ({part} ORDER BY year, month) AS prev,
             COUNT(*) OVER ({part}) AS n_months, SUM(revenue) OVER ({part}) AS total FROM m)
SELECT {keys}, revenue, invoices, customers,
       {growth} AS growth_pct, {season} AS seasonality_index
FROM w ORDER BY {keys}"""


MONTHLY_CASH_FLOW_SQL = _cash_flow_sql(MONTHLY_SALES_SQL)

MONTHLY_CASH_FLOW_BY_COUNTRY_SQL = _cash_flow_sql(
    q.with_sales("""
SELECT country, year, month, CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue,
       COUNT(DISTINCT invoice) AS invoices, COUNT(DISTINCT customer_id) AS customers
FROM sales WHERE year IS NOT NULL GROUP BY country, year, month"""),
    "country",
)

SEASONAL_EXTREMES_SQL = f"""
WITH f AS ({MONTHLY_CASH_FLOW_SQL})
SELECT * FROM (SELECT 'peak' AS extreme, year, month, revenue, growth_pct, seasonality_index
               FROM f WHERE seasonality_index IS NOT NULL
               ORDER BY seasonality_index DESC, year, month LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'trough', year, month, revenue, growth_pct, seasonality_index
               FROM f WHERE seasonality_index IS NOT NULL
               ORDER BY seasonality_index ASC, year, month LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'ramp', year, month, revenue, growth_pct, seasonality_index
               FROM f WHERE growth_pct IS NOT NULL
               ORDER BY growth_pct DESC, year, month LIMIT 1)"""

WEEKDAY_HOUR_REVENUE_SQL = q.with_sales(f"""
, g AS (SELECT day_of_week, hour, COUNT(*) AS lines, COUNT(DISTINCT invoice) AS invoices,
               SUM(amount) AS revenue FROM sales WHERE day_of_week IS NOT NULL
        GROUP BY day_of_week, hour)
SELECT day_of_week, hour, lines, invoices, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       {q.money_share_pct('revenue', '(SELECT SUM(revenue) FROM g)', 2)} AS revenue_pct
FROM g""")

COUNTRY_MONTH_MIX_SQL = q.with_sales(f"""
, g AS (SELECT year, month, country, SUM(amount) AS revenue
        FROM sales WHERE year IS NOT NULL GROUP BY year, month, country),
w AS (SELECT *, SUM(revenue) OVER (PARTITION BY year, month) AS month_revenue,
             ROW_NUMBER() OVER (PARTITION BY year, month
                                ORDER BY revenue DESC, country ASC NULLS LAST) AS rank_in_month
      FROM g)
SELECT year, month, country, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(month_revenue AS DECIMAL(38,2)) AS month_revenue,
       {q.money_share_pct('revenue', 'month_revenue', 2)} AS revenue_pct,
       CAST(rank_in_month AS INTEGER) AS rank_in_month
FROM w""")
