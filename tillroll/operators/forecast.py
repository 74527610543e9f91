"""Monthly demand forecast per product from a linear trend over its history.

For each stock code, monthly units form a series over the months from its
first sale to the last complete month of the data; a month without sales
counts as zero units. A least-squares line over that series is extended
`horizon` months ahead, floored at zero. A month that the data ends in is not a
full month of demand: it is left out of the fit and forecast as well.

The months without sales are never materialised: with the month index t and
units y, the slope and intercept need only n, Σt, Σt², Σy and Σty, and the
zero months add nothing to Σy and Σty while n, Σt and Σt² over a run of
consecutive months have closed forms. So the whole fit is one aggregate per
product over the months that did sell, whatever the number of products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tillroll.functions.frames import with_one_row


def _month_index(year: Column, month: Column) -> Column:
    return (year * 12 + month - 1).cast("bigint")


def _sum_range(a: Column, b: Column) -> Column:
    """Σ t for t = a..b."""
    return (b * (b + 1) - (a - 1) * a) / 2


def _sum_squares_range(a: Column, b: Column) -> Column:
    """Σ t² for t = a..b."""
    def upto(n: Column) -> Column:
        return n * (n + 1) * (2 * n + 1) / 6

    return upto(b) - upto(a - 1)


def _monthly_units(sales: DataFrame) -> DataFrame:
    return (
        sales.filter(F.col("year").isNotNull())
        .withColumn("t", _month_index(F.col("year"), F.col("month")))
        .groupBy("stock_code", "t")
        .agg(F.sum("quantity").cast("double").alias("y"))
    )


def _fit(monthly: DataFrame, last: DataFrame, **more: Column) -> DataFrame:
    """Each product's line through its monthly units up to the month `last_t` of the one-row table `last`.

    Gives stock_code, last_t, history_months, trend and level (the line's value at
    last_t). `more` are further aggregates per product over `y` and the
    month `s`, counted from last_t.
    """
    # Months relative to the last one keep the sums small.
    indexed = with_one_row(monthly, last).withColumn("s", (F.col("t") - F.col("last_t")).cast("double"))
    fitted_units = F.when(F.col("s") <= 0, F.col("y")).otherwise(0.0)
    per_code = indexed.groupBy("stock_code").agg(
        F.least(F.min("s"), F.lit(0.0)).alias("a"),
        F.first("last_t").alias("last_t"),
        F.sum(fitted_units).alias("sy"),
        F.sum(F.col("s") * fitted_units).alias("sty"),
        *[c.alias(name) for name, c in more.items()],
    )
    a, b = F.col("a"), F.lit(0.0)
    n = b - a + 1
    st = _sum_range(a, b)
    stt = _sum_squares_range(a, b)
    denom = n * stt - st * st
    slope = F.when(denom != 0, (n * F.col("sty") - st * F.col("sy")) / denom).otherwise(F.lit(0.0))
    return per_code.select(
        "stock_code", "last_t", n.cast("int").alias("history_months"),
        slope.alias("trend"), ((F.col("sy") - slope * st) / n).alias("level"), *more,
    )


def _ahead(months: Column) -> Column:
    """Units forecast so many months after the last one of the fit."""
    return F.round(F.greatest(F.col("level") + F.col("trend") * months, F.lit(0.0)), 2)


def monthly_demand_forecast(sales: DataFrame, horizon: int = 3) -> DataFrame:
    """Units forecast per stock code for each of the `horizon` months after the last complete one.

    Every product sold has a forecast; one first sold in the unfinished last
    month has no history yet and is forecast at zero. If the data holds only
    that month, it counts as complete.

    Columns: stock_code, year, month (the forecast month), horizon (1..h),
    forecast_units, history_months (months in the fit), trend (units per month).
    """
    month = _month_index(F.year("invoice_ts"), F.month("invoice_ts"))
    ends = sales.agg(F.min(month).alias("first_t"), F.max(month).alias("end_t"), F.max("invoice_ts").alias("end"))
    complete = F.to_date("end") == F.last_day("end")
    last = ends.select(F.greatest("first_t", F.col("end_t") - F.when(complete, 0).otherwise(1)).alias("last_t"))
    fitted = _fit(_monthly_units(sales), last)
    steps = fitted.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    target = F.col("last_t") + F.col("horizon")
    return steps.select(
        "stock_code",
        F.floor(target / 12).cast("int").alias("year"),
        (F.pmod(target, F.lit(12)) + 1).cast("int").alias("month"),
        F.col("horizon").cast("int"),
        _ahead(F.col("horizon")).alias("forecast_units"),
        "history_months",
        F.round(F.col("trend"), 4).alias("trend"),
    )


def demand_forecast_backtest(sales: DataFrame) -> DataFrame:
    """The forecast of the month before that of the latest sale, made from the lines before it, against what was sold.

    A row per product sold before that month: stock_code, actual_units, naive_units
    (the same month a year earlier), forecast_units, and the absolute errors
    abs_error and naive_abs_error. Lines of the tested month and later ones touch no forecast.
    """
    history = sales.agg((F.max(_month_index(F.year("invoice_ts"), F.month("invoice_ts"))) - 2).alias("last_t"))

    def units_at(s: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("s") == s, F.col("y"))), F.lit(0.0)).cast("bigint")

    fitted = _fit(_monthly_units(sales), history, actual_units=units_at(1), naive_units=units_at(-11), first_s=F.min("s"))
    return fitted.filter("first_s <= 0").select(
        "stock_code", "actual_units", "naive_units", _ahead(F.lit(1)).alias("forecast_units"),
    ).withColumns({
        "abs_error": F.abs(F.col("forecast_units") - F.col("actual_units")),
        "naive_abs_error": F.abs(F.col("naive_units") - F.col("actual_units")),
    })
