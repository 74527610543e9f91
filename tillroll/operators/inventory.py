"""Inventory analytics: stock-out risk, demand variability, rotation, lapsed lines.

A product is a (stock_code, description) pair compared exactly; a renamed
product therefore forms a second row. Only the lapsed-line analysis keys on
the code alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import div_half_up, round_double, safe_div, to_units
from tillroll.functions import sqltext as q
from tillroll.functions.schema import PRODUCT_KEY
from tillroll.operators.sales import product_order_tiebreak, product_sums, top_k

CRITICAL, HIGH, MEDIUM, LOW = "critical", "high", "medium", "low"
RISK_COLUMNS = (*PRODUCT_KEY, "stddev_units", "avg_units", "order_lines", "cv", "risk_score",
                "risk_level")
ROTATION_COLUMNS = (*PRODUCT_KEY, "units", "revenue", "active_periods", "avg_units", "velocity")


def risk_level(cv: Column, bands: tuple[float, float, float] = (2, 5, 8)) -> Column:
    """First match wins: > 8 critical, >= 5 high, >= 2 medium, otherwise low."""
    medium, high, critical = bands
    return (
        F.when(cv > F.lit(critical), F.lit(CRITICAL))
        .when(cv >= F.lit(high), F.lit(HIGH))
        .when(cv >= F.lit(medium), F.lit(MEDIUM))
        .otherwise(F.lit(LOW))
    )


def _quantity_spread(sales: DataFrame, lines_over: int) -> DataFrame:
    """Per product with more than `lines_over` lines and a defined sample sd."""
    grouped = sales.groupBy(*PRODUCT_KEY).agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("quantity").alias("_units"),
        F.stddev_samp(F.col("quantity").cast("double")).alias("_sd"),
    )
    return grouped.filter((F.col("order_lines") > lines_over) & F.col("_sd").isNotNull())


def stockout_risk(sales: DataFrame, lines_over: int = 20) -> DataFrame:
    """Risk from the unrounded coefficient of variation of ordered quantities."""
    return risk_measures(_quantity_spread(sales, lines_over))


def risk_measures(spread: DataFrame) -> DataFrame:
    """Risk rows from each product's order_lines, _units and sample standard deviation _sd."""
    mean = safe_div(F.col("_units"), F.col("order_lines"))
    c = safe_div(F.col("_sd"), mean)
    return spread.select(
        *PRODUCT_KEY,
        round_double(F.col("_sd"), 2).alias("stddev_units"),
        div_half_up(F.col("_units"), F.col("order_lines"), 2).alias("avg_units"),
        "order_lines",
        round_double(c, 2).alias("cv"),
        round_double(c * F.log(F.col("order_lines").cast("double")), 2).alias("risk_score"),
        risk_level(c).alias("risk_level"),
    )


def demand_variability(sales: DataFrame, lines_over: int = 20) -> DataFrame:
    """The same measures rounded step by step: cv from the rounded sd and mean."""
    g = _quantity_spread(sales, lines_over)
    sd_r = round_double(F.col("_sd"), 2)
    avg_r = div_half_up(F.col("_units"), F.col("order_lines"), 2)
    staged = g.select(*PRODUCT_KEY, "order_lines", sd_r.alias("stddev_units"),
                      avg_r.alias("avg_units"))
    # Both inputs have two decimals, so their ratio is exact in hundredths.
    cv = div_half_up(to_units(F.col("stddev_units"), 2), to_units(F.col("avg_units"), 2), 2)
    staged = staged.withColumn("cv", cv)
    score = round_double(F.col("cv") * F.log(F.col("order_lines").cast("double")), 2)
    return staged.select(
        *PRODUCT_KEY, "stddev_units", "avg_units", "order_lines", "cv",
        score.alias("risk_score"), risk_level(F.col("cv")).alias("risk_level"),
    )


def top_stockout_risk(sales: DataFrame, n: int = 10, by: str = "risk_score") -> DataFrame:
    """The stock-out alerts table: highest rounded score (or cv) first."""
    return top_k(stockout_risk(sales), n, F.col(by).desc(), *product_order_tiebreak())


def stockout_alerts_by_cv(sales: DataFrame, n: int = 10) -> DataFrame:
    """Alerts ranked by cv alone, without score or level."""
    ranked = top_stockout_risk(sales, n, by="cv")
    return ranked.select(*PRODUCT_KEY, "stddev_units", "avg_units", "order_lines", "cv")


def top_variability(sales: DataFrame, n: int = 10) -> DataFrame:
    return top_k(demand_variability(sales), n, F.col("risk_score").desc(),
                 *product_order_tiebreak())


def product_rotation(sales: DataFrame, grain: str = "timestamp", sums: DataFrame | None = None) -> DataFrame:
    """Units, revenue and units per active period (sale time, or calendar day).

    `sums` may give the `product_sums` of these sales at this grain, if they are stored already.
    """
    period = F.col("invoice_ts") if grain == "timestamp" else F.to_date("invoice_ts")
    sums = product_sums(sales, period) if sums is None else sums
    grouped = sums.withColumnsRenamed({"times": "active_periods", "lines": "_lines"})
    return grouped.select(
        *PRODUCT_KEY, "units", "revenue", "active_periods",
        div_half_up(F.col("units"), F.col("_lines"), 2).alias("avg_units"),
        div_half_up(F.col("units"), F.col("active_periods"), 2).alias("velocity"),
    )


def product_rotation_daily(sales: DataFrame) -> DataFrame:
    return product_rotation(sales, grain="day")


def top_rotation(sales: DataFrame, n: int = 10, sums: DataFrame | None = None) -> DataFrame:
    return top_k(product_rotation(sales, sums=sums), n, F.col("velocity").desc(), *product_order_tiebreak())


def product_risk_and_rotation(sales: DataFrame, lines_over: int = 20) -> DataFrame:
    """Risk beside rotation for each flagged product.

    Both come from one aggregate per product, so there is no join between two
    product tables (and no null-description matching to get wrong).
    """
    g = sales.groupBy(*PRODUCT_KEY).agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.stddev_samp(F.col("quantity").cast("double")).alias("_sd"),
        F.count_distinct("invoice_ts").alias("active_periods"),
    )
    g = g.filter((F.col("order_lines") > lines_over) & F.col("_sd").isNotNull())
    c = safe_div(F.col("_sd"), safe_div(F.col("units"), F.col("order_lines")))
    return g.select(
        *PRODUCT_KEY,
        round_double(c, 2).alias("cv"),
        round_double(c * F.log(F.col("order_lines").cast("double")), 2).alias("risk_score"),
        risk_level(c).alias("risk_level"),
        "order_lines",
        "units",
        "active_periods",
        div_half_up(F.col("units"), F.col("active_periods"), 2).alias("velocity"),
    )


def _sold_in(first: int, last: int) -> Column:
    """Sales of these years, as a range of times that the scan can skip to."""
    start, stop = (F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz") for year in (first, last + 1))
    return (F.col("invoice_ts") >= start) & (F.col("invoice_ts") < stop)


def products_sold_in_year(sales: DataFrame, year: int = 2010) -> DataFrame:
    """Distinct stock codes with a clean line in the year."""
    return sales.filter(_sold_in(year, year) & (F.col("year") == year)).select("stock_code").distinct()


def discontinued_products(sales: DataFrame, before: int = 2010, after: int = 2011) -> DataFrame:
    """Codes sold in `before` and not at all in `after`, in one aggregate.

    Instead of two scans and an anti join, each code's lines of the two
    years are reduced to two flags (partial aggregation per task).
    """
    flags = (
        sales.filter(_sold_in(min(before, after), max(before, after)) & F.col("year").isin(before, after))
        .groupBy("stock_code")
        .agg(
            F.max((F.col("year") == before).cast("int")).alias("_before"),
            F.max((F.col("year") == after).cast("int")).alias("_after"),
        )
    )
    return flags.filter((F.col("_before") == 1) & (F.col("_after") == 0)).select("stock_code")


def multi_description_products(sales: DataFrame) -> DataFrame:
    """Codes sold under two or more descriptions (a null description counts as one)."""
    grouped = sales.groupBy("stock_code").agg(
        (
            F.count_distinct("description")
            + F.max(F.col("description").isNull().cast("int"))
        ).cast("bigint").alias("descriptions"),
        F.count(F.lit(1)).alias("lines"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )
    return grouped.filter(F.col("descriptions") >= 2)


# ---------------------------------------------------------------- reference SQL

_SPREAD_SQL = """
, g AS (SELECT stock_code, description, COUNT(*) AS order_lines, SUM(quantity) AS u,
               stddev_samp(CAST(quantity AS DOUBLE)) AS sd
        FROM sales GROUP BY stock_code, description
        HAVING COUNT(*) > 20 AND stddev_samp(CAST(quantity AS DOUBLE)) IS NOT NULL)
, c AS (SELECT *, sd / (CAST(u AS DOUBLE) / order_lines) AS cv_raw FROM g)"""


def _level_sql(cv: str) -> str:
    return (f"CASE WHEN {cv} > 8 THEN 'critical' WHEN {cv} >= 5 THEN 'high' "
            f"WHEN {cv} >= 2 THEN 'medium' ELSE 'low' END")


STOCKOUT_RISK_SQL = q.with_sales(f"""{_SPREAD_SQL}
SELECT stock_code, description, {q.round_double('sd', 2)} AS stddev_units,
       {q.div_half_up('u', 'order_lines', 2)} AS avg_units, order_lines,
       {q.round_double('cv_raw', 2)} AS cv,
       {q.round_double('cv_raw * ln(order_lines)', 2)} AS risk_score,
       {_level_sql('cv_raw')} AS risk_level
FROM c""")

DEMAND_VARIABILITY_SQL = q.with_sales(f"""{_SPREAD_SQL}
, r AS (SELECT stock_code, description, order_lines, {q.round_double('sd', 2)} AS stddev_units,
               {q.div_half_up('u', 'order_lines', 2)} AS avg_units FROM c)
, v AS (SELECT *, {q.div_half_up(q.units('CAST(stddev_units AS DECIMAL(38,2))'),
                                  q.units('CAST(avg_units AS DECIMAL(38,2))'), 2)} AS cv FROM r)
SELECT stock_code, description, stddev_units, avg_units, order_lines, cv,
       {q.round_double('cv * ln(order_lines)', 2)} AS risk_score, {_level_sql('cv')} AS risk_level
FROM v""")

_TIE = "stock_code ASC NULLS LAST, description ASC NULLS LAST"

TOP_STOCKOUT_RISK_SQL = f"SELECT * FROM ({STOCKOUT_RISK_SQL}) s ORDER BY risk_score DESC, {_TIE} LIMIT 10"

STOCKOUT_ALERTS_BY_CV_SQL = (
    f"SELECT stock_code, description, stddev_units, avg_units, order_lines, cv "
    f"FROM ({STOCKOUT_RISK_SQL}) s ORDER BY cv DESC, {_TIE} LIMIT 10"
)

TOP_VARIABILITY_SQL = (
    f"SELECT * FROM ({DEMAND_VARIABILITY_SQL}) s ORDER BY risk_score DESC, {_TIE} LIMIT 10"
)


def _rotation_sql(period: str) -> str:
    return q.with_sales(f"""
, g AS (SELECT stock_code, description, CAST(SUM(quantity) AS BIGINT) AS units,
               CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue,
               COUNT(DISTINCT {period}) AS active_periods, COUNT(*) AS lines
        FROM sales GROUP BY stock_code, description)
SELECT stock_code, description, units, revenue, active_periods,
       {q.div_half_up('units', 'lines', 2)} AS avg_units,
       {q.div_half_up('units', 'active_periods', 2)} AS velocity
FROM g""")


PRODUCT_ROTATION_SQL = _rotation_sql("invoice_ts")
PRODUCT_ROTATION_DAILY_SQL = _rotation_sql("CAST(invoice_ts AS DATE)")
TOP_ROTATION_SQL = f"SELECT * FROM ({PRODUCT_ROTATION_SQL}) s ORDER BY velocity DESC, {_TIE} LIMIT 10"

PRODUCT_RISK_AND_ROTATION_SQL = f"""
SELECT r.stock_code, r.description, r.cv, r.risk_score, r.risk_level, r.order_lines,
       p.units, p.active_periods, p.velocity
FROM ({STOCKOUT_RISK_SQL}) r JOIN ({PRODUCT_ROTATION_SQL}) p
  ON r.stock_code IS NOT DISTINCT FROM p.stock_code
 AND r.description IS NOT DISTINCT FROM p.description"""

PRODUCTS_SOLD_IN_YEAR_SQL = q.with_sales("SELECT DISTINCT stock_code FROM sales WHERE year = 2010")

DISCONTINUED_PRODUCTS_SQL = q.with_sales("""
SELECT DISTINCT stock_code FROM sales WHERE year = 2010
EXCEPT
SELECT DISTINCT stock_code FROM sales WHERE year = 2011""")

MULTI_DESCRIPTION_PRODUCTS_SQL = q.with_sales("""
SELECT stock_code, CAST(COUNT(DISTINCT coalesce(description, chr(0) || 'null')) AS BIGINT) AS descriptions,
       COUNT(*) AS lines, MIN(invoice_ts) AS first_ts, MAX(invoice_ts) AS last_ts
FROM sales GROUP BY stock_code
HAVING COUNT(DISTINCT coalesce(description, chr(0) || 'null')) >= 2""")
