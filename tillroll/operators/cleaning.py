"""Cleaning of raw invoice lines into the sales table, and its audit trail.

Three rules decide whether a raw line is a sale, in this order:

* cancelled: the invoice starts with an upper-case ``C`` (credit note). A
  lower-case ``c`` is not a cancellation;
* anonymous: no customer id;
* non_positive: quantity <= 0, or price not > 0 (NaN is not > 0).

Every line that passes all three is kept, repeats included. Cleaning is a
narrow transformation (filter + project), so it never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import count_share_pct, line_amount
from tillroll.functions.frames import keep_likely
from tillroll.functions.schema import RAW_COLUMNS, SALES_COLUMNS, require_columns
from tillroll.functions.sqltext import CLEAN_SALES_SQL
from tillroll.functions.sqltext import count_share_pct as count_share_pct_sql

CANCELLED = "cancelled"
ANONYMOUS = "anonymous"
NON_POSITIVE = "non_positive"
RULES = (CANCELLED, ANONYMOUS, NON_POSITIVE)


def is_cancelled(prefix: str = "C") -> Column:
    # A null invoice cannot be shown to be a sale, so it fails this rule too.
    return F.coalesce(F.col("invoice").startswith(prefix), F.lit(True))


def is_anonymous() -> Column:
    return F.col("customer_id").isNull()


def is_non_positive() -> Column:
    price_ok = (F.col("price") > 0) & ~F.isnan(F.col("price"))
    return ~F.coalesce((F.col("quantity") > 0) & price_ok, F.lit(False))


def failed_rule(prefix: str = "C") -> Column:
    """Name of the first rule a raw line fails, or null for a clean line."""
    return (
        F.when(is_cancelled(prefix), F.lit(CANCELLED))
        .when(is_anonymous(), F.lit(ANONYMOUS))
        .when(is_non_positive(), F.lit(NON_POSITIVE))
    )


def keep_clean(raw: DataFrame, prefix: str = "C") -> DataFrame:
    """Raw lines that pass every rule, with the raw columns unchanged.

    Written as plain comparisons so that Parquet gets the pushed filters
    (IsNotNull, GreaterThan) and skips row groups.
    """
    return raw.filter(
        ~F.col("invoice").startswith(prefix)
        & F.col("customer_id").isNotNull()
        & (F.col("quantity") > 0)
        & (F.col("price") > 0)
        & ~F.isnan(F.col("price"))
    )


def add_sales_columns(lines: DataFrame) -> DataFrame:
    """Whole-number customer id, exact line amount and calendar columns.

    A year and month that the lines have already stay, and with them an order by these.
    """
    ts = F.col("invoice_ts")
    added = {
        "amount": line_amount("quantity", "price"),
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "day_of_week": F.dayofweek(ts),
    }
    added = {name: column for name, column in added.items() if name not in lines.columns}
    return lines.withColumns({"customer_id": F.col("customer_id").cast("bigint"), **added}).select(*SALES_COLUMNS)


def clean_sales(raw: DataFrame, prefix: str = "C", by_month: bool = False) -> DataFrame:
    """The 14-column sales table every analysis reads.

    `by_month` deals the lines to tasks by month and sorts them by it, for storing them,
    before the other columns are added, so that these are neither shuffled nor sorted.
    """
    require_columns(raw, RAW_COLUMNS)
    lines = keep_clean(raw.select(*RAW_COLUMNS), prefix)
    if by_month:
        lines = lines.withColumns({"year": F.year("invoice_ts"), "month": F.month("invoice_ts")}).hint("rebalance", "year", "month").sortWithinPartitions("year", "month")
    return add_sales_columns(lines)


def rejected_lines(raw: DataFrame, prefix: str = "C") -> DataFrame:
    """Raw lines that cleaning removes, tagged with the first rule each fails."""
    require_columns(raw, RAW_COLUMNS)
    tagged = raw.select(*RAW_COLUMNS, failed_rule(prefix).alias("reason"))
    return tagged.filter(F.col("reason").isNotNull())


def cleaning_funnel(raw: DataFrame, prefix: str = "C") -> DataFrame:
    """Rows removed by each rule in order, and in total, in one scan.

    One global aggregate of conditional counts (partial counts per task, one
    row shuffled per task), then a four-row unpivot.
    """
    reason = failed_rule(prefix)
    counts = raw.select(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("reason") == CANCELLED).alias("c1"),
        F.count_if(F.col("reason") == ANONYMOUS).alias("c2"),
        F.count_if(F.col("reason") == NON_POSITIVE).alias("c3"),
    )
    def step(order: int, name: str, rows_in: Column, removed: Column) -> Column:
        return F.struct(
            F.lit(order).alias("step_order"),
            F.lit(name).alias("step"),
            rows_in.alias("rows_in"),
            removed.alias("rows_removed"),
        )

    n, c1, c2, c3 = (F.col(c) for c in ("raw_rows", "c1", "c2", "c3"))
    steps = counts.select(
        "raw_rows",
        F.inline(
            F.array(
                step(1, CANCELLED, n, c1),
                step(2, ANONYMOUS, n - c1, c2),
                step(3, NON_POSITIVE, n - c1 - c2, c3),
                step(4, "total", n, c1 + c2 + c3),
            )
        ),
    )
    return steps.select(
        F.col("step_order").cast("int"),
        "step",
        F.col("rows_in").cast("bigint"),
        F.col("rows_removed").cast("bigint"),
        (F.col("rows_in") - F.col("rows_removed")).cast("bigint").alias("rows_out"),
        count_share_pct(F.col("rows_removed"), F.col("raw_rows"), 1).alias("removed_pct"),
    )


def dataset_overview(raw: DataFrame, prefix: str = "C") -> DataFrame:
    """One row: raw and clean counts, share kept, clean time span and countries."""
    clean = failed_rule(prefix).isNull()
    agg = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(clean).alias("clean_rows"),
        F.min(F.when(clean, F.col("invoice_ts"))).alias("first_ts"),
        F.max(F.when(clean, F.col("invoice_ts"))).alias("last_ts"),
        F.count_distinct(F.when(clean, F.col("country"))).alias("countries"),
    )
    return agg.select(
        F.col("raw_rows").cast("bigint"),
        F.col("clean_rows").cast("bigint"),
        count_share_pct(F.col("clean_rows"), F.col("raw_rows"), 1).alias("kept_pct"),
        "first_ts",
        "last_ts",
        F.col("countries").cast("bigint"),
    )


def raw_extract_profile(raw: DataFrame) -> DataFrame:
    """One row per column: position, name and simple type, with the table's size.

    The column list comes from the schema (metadata, not data); only the row
    count runs on the executors.
    """
    fields = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("type"),
        )
        for i, f in enumerate(raw.schema.fields)
    ]
    rows = raw.agg(F.count(F.lit(1)).alias("rows"))
    return rows.select(F.inline(F.array(*fields)), "rows").select(
        F.col("position").cast("int"),
        "column",
        "type",
        F.col("rows").cast("bigint"),
        F.lit(len(fields)).cast("bigint").alias("columns"),
    )


def repeated_line_audit(raw: DataFrame) -> DataFrame:
    """Raw lines occurring more than once, with their number of copies.

    Grouping treats null as equal to null. NaN prices are normalised by Spark's
    grouping, so NaN equals NaN as well. Most lines occur once. So hashes of the
    lines are counted first, and only lines whose hash recurs are grouped whole:
    tasks hold a number for each line, not its text. Map-side partial counts
    collapse a hot line before the shuffle.
    """
    require_columns(raw, RAW_COLUMNS)
    line = F.xxhash64(*RAW_COLUMNS)
    recurring = raw.groupBy(line.alias("line")).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1").select("line")
    return (
        keep_likely(raw, line, recurring).groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


# ---------------------------------------------------------------- reference SQL

_REASON_SQL = """CASE WHEN coalesce(starts_with(invoice, 'C'), TRUE) THEN 'cancelled'
            WHEN customer_id IS NULL THEN 'anonymous'
            WHEN NOT coalesce(quantity > 0 AND price > 0 AND (isfinite(price) OR isinf(price)), FALSE)
              THEN 'non_positive' END"""

CLEAN_SALES_TABLE_SQL = CLEAN_SALES_SQL

REJECTED_LINES_SQL = f"""
SELECT * FROM (SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id,
                      country, {_REASON_SQL} AS reason FROM invoice_lines) r
WHERE reason IS NOT NULL"""

CLEANING_FUNNEL_SQL = f"""
WITH r AS (SELECT {_REASON_SQL} AS reason FROM invoice_lines),
c AS (SELECT COUNT(*) AS n, count_if(reason = 'cancelled') AS c1,
             count_if(reason = 'anonymous') AS c2, count_if(reason = 'non_positive') AS c3 FROM r),
s AS (SELECT 1 AS step_order, 'cancelled' AS step, n AS rows_in, c1 AS rows_removed, n FROM c
      UNION ALL SELECT 2, 'anonymous', n - c1, c2, n FROM c
      UNION ALL SELECT 3, 'non_positive', n - c1 - c2, c3, n FROM c
      UNION ALL SELECT 4, 'total', n, c1 + c2 + c3, n FROM c)
SELECT CAST(step_order AS INTEGER) AS step_order, step, CAST(rows_in AS BIGINT) AS rows_in,
       CAST(rows_removed AS BIGINT) AS rows_removed,
       CAST(rows_in - rows_removed AS BIGINT) AS rows_out,
       {count_share_pct_sql('rows_removed', 'n', 1)} AS removed_pct
FROM s"""

DATASET_OVERVIEW_SQL = f"""
WITH r AS (SELECT *, {_REASON_SQL} IS NULL AS clean FROM invoice_lines)
SELECT COUNT(*) AS raw_rows, count_if(clean) AS clean_rows,
       {count_share_pct_sql('count_if(clean)', 'COUNT(*)', 1)} AS kept_pct,
       MIN(CASE WHEN clean THEN invoice_ts END) AS first_ts,
       MAX(CASE WHEN clean THEN invoice_ts END) AS last_ts,
       COUNT(DISTINCT CASE WHEN clean THEN country END) AS countries
FROM r"""

REPEATED_LINE_AUDIT_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country,
       COUNT(*) AS copies
FROM invoice_lines
GROUP BY invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country
HAVING COUNT(*) > 1"""
