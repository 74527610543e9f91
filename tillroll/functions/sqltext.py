"""Fragments for writing reference SQL (DuckDB dialect) of the queries.

The reference SQL states what a query returns, independently of the Spark
code, and the tests compare the two. Rounded ratios are written with integer
arithmetic so that they are exact, like `tillroll.functions.exact`.
"""

from __future__ import annotations

# The clean sales table over the raw view `invoice_lines`.
CLEAN_SALES_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_ts, price,
       CAST(customer_id AS BIGINT) AS customer_id, country,
       CAST(ROUND(CAST(quantity AS DECIMAL(10,0))
                  * TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(27,12)), 2) AS DECIMAL(18,2)) AS amount,
       CAST(year(invoice_ts) AS INTEGER) AS year,
       CAST(month(invoice_ts) AS INTEGER) AS month,
       CAST(day(invoice_ts) AS INTEGER) AS day,
       CAST(hour(invoice_ts) AS INTEGER) AS hour,
       CAST(dayofweek(invoice_ts) + 1 AS INTEGER) AS day_of_week
FROM invoice_lines
WHERE NOT starts_with(invoice, 'C') AND customer_id IS NOT NULL
  AND quantity > 0 AND price > 0 AND (isfinite(price) OR isinf(price))
"""


def with_sales(body: str) -> str:
    """Prefix a query with the `sales` CTE."""
    return f"WITH sales AS ({CLEAN_SALES_SQL})\n{body}"


def units(expr: str, places: int = 2) -> str:
    """An exact decimal as a whole number of 10^-places units."""
    return f"CAST(({expr}) * {10**places} AS HUGEINT)"


def div_half_up(num: str, den: str, scale: int) -> str:
    """num / den of whole numbers, rounded half away from zero, as a double."""
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    q = f"((2 * abs({n}) * {10**scale} + abs({d})) // (2 * abs({d})))"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL "
        f"ELSE CAST(sign({n}) * sign({d}) * {q} AS DOUBLE) / {float(10**scale)} END)"
    )


def money_ratio(money: str, count: str, scale: int) -> str:
    return div_half_up(units(money), f"({count}) * 100", scale)


def money_share_pct(part: str, whole: str, scale: int) -> str:
    return div_half_up(f"{units(part)} * 100", units(whole), scale)


def count_share_pct(part: str, whole: str, scale: int) -> str:
    return div_half_up(f"({part}) * 100", whole, scale)


def round_double(expr: str, scale: int) -> str:
    """Half-up rounding of a double through its shortest decimal form, as Spark does."""
    return (
        f"CAST(ROUND(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,12)), {scale}) AS DOUBLE)"
    )
