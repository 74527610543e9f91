"""Credit notes against sales: return rates per product, and the sale that each credit takes back.

Return rate: units credited back on credit notes against units sold.

Read next to stock-out risk: a product whose demand looks volatile may simply
be sent back often. Both sides come from the raw lines in one aggregate per
stock code (conditional sums, combined map-side), so there is no join and
the raw extract is scanned once:

* sold: lines that pass every cleaning rule (`cleaning.failed_rule` is null);
* credited: credit-note lines (invoice starting with upper-case ``C``) with a
  negative quantity; their units count as positive returns.

The product is the stock code alone, since a credit note may carry a
different description from the sale it reverses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import sqltext as q
from tillroll.functions.exact import MONEY_SUM, PRICE_EXACT, count_share_pct, line_amount
from tillroll.functions.frames import keep_likely
from tillroll.functions.schema import RAW_COLUMNS, require_columns
from tillroll.operators.cleaning import failed_rule, keep_clean


def product_return_rate(raw: DataFrame, prefix: str = "C") -> DataFrame:
    """Per stock code: units sold, units credited, credit lines and return rate.

    return_rate_pct = 100 × units_returned / units_sold, half up to 2 places;
    null when nothing was sold. Codes with neither sales nor credits are left out.
    """
    require_columns(raw, RAW_COLUMNS)
    sold = failed_rule(prefix).isNull()
    credited = F.coalesce(F.col("invoice").startswith(prefix) & (F.col("quantity") < 0), F.lit(False))
    grouped = raw.groupBy("stock_code").agg(
        F.sum(F.when(sold, F.col("quantity"))).cast("bigint").alias("units_sold"),
        F.sum(F.when(credited, -F.col("quantity"))).cast("bigint").alias("units_returned"),
        F.count_if(credited).cast("bigint").alias("credit_lines"),
    )
    kept = grouped.filter(F.col("units_sold").isNotNull() | F.col("units_returned").isNotNull())
    return kept.select(
        "stock_code",
        "units_sold",
        "units_returned",
        "credit_lines",
        count_share_pct(F.col("units_returned"), F.col("units_sold"), 2).alias("return_rate_pct"),
    )


def credit_note_matching(raw: DataFrame, prefix: str = "C") -> DataFrame:
    """The latest sale that each credit line can take back: same customer, product and price, enough units, not later.

    Columns: credit_invoice, stock_code, customer_id, units_returned, credit_ts,
    sale_invoice, sale_ts and days_to_return, the last three null if no sale fits.
    Of several sales at that time, the invoice first in code-point order counts.
    Repeated credit lines stay repeated.

    Only sales whose customer, product and price a credit may have are shuffled.
    Credits and sales are never paired. All quantities above a number make up at
    most 31 ranges whose sizes are powers of two: one for each 0 in its binary
    form. A sale stands in the ranges that its own 1s name, and a credit looks in
    each of its ranges for the latest sale before it, with one running window.
    """
    same = ("customer_id", "stock_code", "price")
    customer = F.col("customer_id").cast("bigint").alias("customer_id")
    bits = F.sequence(F.lit(0), F.lit(30))

    def ranges(number, bit: int, step: int):
        """(size, place) of the ranges for each binary digit of `number` that equals `bit`."""
        found = F.filter(bits, lambda b: F.getbit(number, b) == bit)
        return F.transform(found, lambda b: F.struct(b.alias("size"), (F.call_function("shiftright", number, b) + step).alias("place")))

    returned = raw.filter(F.col("invoice").startswith(prefix) & (F.col("quantity") < 0))
    article = F.xxhash64(F.col("customer_id").cast("bigint"), "stock_code", "price")
    credits = (
        returned.groupBy(F.col("invoice").alias("credit_invoice"), "stock_code", customer, "price",
                 (-F.col("quantity").cast("bigint")).alias("units_returned"), F.col("invoice_ts").alias("credit_ts"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    sold = keep_likely(keep_clean(raw, prefix), article, returned.select(article)).groupBy(customer, "stock_code", "price", F.col("quantity").cast("bigint").alias("quantity"),
                                           F.col("invoice_ts").alias("ts")).agg(F.min("invoice").alias("invoice"))
    credit = F.struct("credit_invoice", "units_returned", "copies")
    rows = sold.select(*same, "ts", F.lit(None).cast(credits.select(credit).schema[0].dataType).alias("credit"),
                       F.struct("ts", "invoice").alias("sale"), F.explode(ranges(F.col("quantity"), 1, 0)).alias("range")).unionByName(
        credits.select(*same, F.col("credit_ts").alias("ts"), credit.alias("credit"),
                       F.lit(None).cast("struct<ts:timestamp_ntz,invoice:string>").alias("sale"),
                       F.explode_outer(ranges(F.col("units_returned") - 1, 0, 1)).alias("range")))
    # At one time, sales come before credits, and the first invoice comes last.
    earlier = Window.partitionBy(*same, "range").orderBy("ts", F.col("credit").isNotNull(), F.desc("sale.invoice"))
    latest = rows.withColumn("sale", F.last("sale", ignorenulls=True).over(earlier)).filter("credit IS NOT NULL")
    age = F.col("ts") - F.col("sale.ts")
    matched = latest.groupBy(*same, "ts", "credit").agg(
        F.min(F.when(F.col("sale").isNotNull(), F.struct(age.alias("age"), F.col("sale.invoice").alias("invoice"), F.col("sale.ts").alias("ts")))).alias("sale"))
    return matched.select(
        F.col("credit.credit_invoice").alias("credit_invoice"), "stock_code", "customer_id",
        F.col("credit.units_returned").alias("units_returned"), F.col("ts").alias("credit_ts"),
        F.col("sale.invoice").alias("sale_invoice"), F.col("sale.ts").alias("sale_ts"),
        F.datediff(F.to_date("ts"), F.to_date("sale.ts")).alias("days_to_return"),
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("credit.copies"))).alias("copy"),
    ).drop("copy")


def net_sales_after_credits(raw: DataFrame, prefix: str = "C") -> DataFrame:
    """Monthly revenue before and after credit notes, each sold unit taken back at most once.

    A credit line takes back units of its own customer, product and price: the oldest
    sold by then that are still there. What it can't take back is lost.

    Credits and sales are never paired. The units taken back are always the oldest
    ones, so their number says which they are. With c units returned and s sold up to
    each time, that number is the final c, less the most by which c was ever ahead of
    s. One running window finds it, over one row for each time that a customer bought
    or returned a product.
    """
    require_columns(raw, RAW_COLUMNS)
    sold = failed_rule(prefix).isNull()
    returned = F.coalesce(F.col("invoice").startswith(prefix) & (F.col("quantity") < 0), F.lit(False)) & F.col("customer_id").isNotNull()
    units = F.col("quantity").cast("bigint")
    same = ("customer_id", "stock_code", "price")
    times = raw.filter(sold | returned).groupBy(*same, "invoice_ts").agg(
        F.sum(F.when(sold, units).otherwise(0)).alias("sold"), F.sum(F.when(returned, -units).otherwise(0)).alias("returned"),
        F.sum(F.when(sold, line_amount("quantity", "price"))).alias("amount"))
    product = Window.partitionBy(*same)
    so_far = product.orderBy("invoice_ts").rowsBetween(Window.unboundedPreceding, 0)
    running = times.withColumns({"all_sold": F.sum("sold").over(so_far), "all_returned": F.sum("returned").over(so_far)})
    ahead = F.greatest(F.lit(0), F.max(F.col("all_returned") - F.col("all_sold")).over(product))
    taken = running.withColumn("taken", F.sum("returned").over(product) - ahead).filter("sold > 0")
    back = F.greatest(F.lit(0), F.least("sold", F.col("taken") - F.col("all_sold") + F.col("sold")))
    monthly = taken.withColumn("back", back).groupBy(F.year("invoice_ts").alias("year"), F.month("invoice_ts").alias("month")).agg(
        F.sum("amount").cast(MONEY_SUM).alias("revenue"), F.sum("sold").alias("units"), F.sum("back").alias("units_returned"),
        F.round(F.sum(F.col("back").cast("decimal(10,0)") * F.col("price").cast(PRICE_EXACT)), 2).cast(MONEY_SUM).alias("returned_revenue"))
    return monthly.withColumn("net_revenue", (F.col("revenue") - F.col("returned_revenue")).cast(MONEY_SUM))


# ---------------------------------------------------------------- reference SQL

CREDIT_NOTE_MATCHING_SQL = q.with_sales("""
, c AS (SELECT row_number() OVER () AS id, * FROM invoice_lines WHERE starts_with(invoice, 'C') AND quantity < 0)
, m AS (SELECT id, s.invoice AS sale_invoice, s.invoice_ts AS sale_ts
        FROM c JOIN sales s ON s.customer_id = c.customer_id AND s.stock_code = c.stock_code AND s.price = c.price
          AND s.quantity >= -c.quantity AND s.invoice_ts <= c.invoice_ts
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY s.invoice_ts DESC, s.invoice) = 1)
SELECT invoice AS credit_invoice, stock_code, CAST(customer_id AS BIGINT) AS customer_id,
       -CAST(quantity AS BIGINT) AS units_returned, invoice_ts AS credit_ts, sale_invoice, sale_ts,
       CAST(invoice_ts AS DATE) - CAST(sale_ts AS DATE) AS days_to_return
FROM c LEFT JOIN m USING (id)""")

PRODUCT_RETURN_RATE_SQL = f"""
WITH r AS (
  SELECT stock_code, quantity,
         (NOT starts_with(invoice, 'C') AND customer_id IS NOT NULL AND quantity > 0
          AND price > 0 AND (isfinite(price) OR isinf(price))) IS TRUE AS sold,
         (starts_with(invoice, 'C') AND quantity < 0) IS TRUE AS credited
  FROM invoice_lines),
g AS (
  SELECT stock_code,
         CAST(SUM(CASE WHEN sold THEN quantity END) AS BIGINT) AS units_sold,
         CAST(SUM(CASE WHEN credited THEN -quantity END) AS BIGINT) AS units_returned,
         CAST(COUNT(*) FILTER (WHERE credited) AS BIGINT) AS credit_lines
  FROM r GROUP BY stock_code)
SELECT stock_code, units_sold, units_returned, credit_lines,
       {q.count_share_pct('units_returned', 'units_sold', 2)} AS return_rate_pct
FROM g WHERE units_sold IS NOT NULL OR units_returned IS NOT NULL"""
