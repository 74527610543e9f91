"""Cleaning rules, exact money and CSV parsing on small rows built here.

All rows below are made up for the tests; they cover the odd cases the
rules must handle (lower-case credit prefix, NaN and zero prices, missing
ids, exact repeats, half-penny amounts, broken CSV quoting).
"""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import SMALL
from tillroll import jobs
from tillroll.functions.exact import div_half_up
from tillroll.functions.schema import RAW_SCHEMA
from tillroll.operators import cleaning
from tillroll.operators import sales as kpis
from tillroll.operators.sql import preview, sales_sql
from tillroll.sources import csv_text
from tillroll.sources.tables import scratch_path

NAN = float("nan")
TS = datetime(2011, 12, 4, 9, 30, 0)  # a Sunday

# (invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country)
RAW = [
    ("536365", "85123A", "WHITE HANGING HEART", 6, TS, 2.55, 17850.0, "United Kingdom"),
    ("536365", "85123A", "WHITE HANGING HEART", 6, TS, 2.55, 17850.0, "United Kingdom"),
    ("c536366", "22633", "hand warmer", 1, TS, 1.005, 17851.0, "France"),
    ("C536367", "22633", "credit", -1, TS, 1.85, 17850.0, "United Kingdom"),
    (None, "22633", "no invoice", 1, TS, 1.85, 17850.0, "United Kingdom"),
    ("536368", "22634", "anonymous", 2, TS, 1.85, None, "EIRE"),
    ("536369", "22635", "zero price", 2, TS, 0.0, 12345.0, "EIRE"),
    ("536370", "22636", "nan price", 2, TS, NAN, 12345.0, "EIRE"),
    ("536371", "22637", "negative qty", -3, TS, 0.5, 12345.0, "EIRE"),
    ("536372", "22638", "half pennies", 3, TS, 0.285, 12346.0, "Spain"),
    ("536373", None, None, 1, None, 4.0, 12347.0, None),
]


def raw_frame(spark):
    return spark.createDataFrame(RAW, RAW_SCHEMA)


def test_clean_sales_keeps_repeats_and_rounds_half_up(spark):
    rows = cleaning.clean_sales(raw_frame(spark)).orderBy("invoice").collect()
    assert [r.invoice for r in rows] == ["536365", "536365", "536372", "536373", "c536366"]
    by_invoice = {r.invoice: r for r in rows}
    assert by_invoice["c536366"].amount == Decimal("1.01")
    assert by_invoice["536372"].amount == Decimal("0.86")
    assert by_invoice["536365"].amount == Decimal("15.30")
    first = by_invoice["536365"]
    assert (first.year, first.month, first.day, first.hour, first.day_of_week) == (2011, 12, 4, 9, 1)
    assert first.customer_id == 17850 and isinstance(first.customer_id, int)
    assert by_invoice["536373"].year is None


def test_rejected_lines_take_the_first_failed_rule(spark):
    rows = cleaning.rejected_lines(raw_frame(spark)).collect()
    reasons = sorted((r.description, r.reason) for r in rows)
    assert reasons == [
        ("anonymous", "anonymous"),
        ("credit", "cancelled"),
        ("nan price", "non_positive"),
        ("negative qty", "non_positive"),
        ("no invoice", "cancelled"),
        ("zero price", "non_positive"),
    ]


def test_cleaning_funnel_counts_each_rule_in_order(spark):
    rows = cleaning.cleaning_funnel(raw_frame(spark)).orderBy("step_order").collect()
    got = [(r.step, r.rows_in, r.rows_removed, r.rows_out) for r in rows]
    assert got == [
        ("cancelled", 11, 2, 9),
        ("anonymous", 9, 1, 8),
        ("non_positive", 8, 3, 5),
        ("total", 11, 6, 5),
    ]
    assert rows[3].removed_pct == 54.5


def test_div_half_up_matches_decimal_rounding(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10**9, 10**9), rng.choice([1, 2, 3, 7, 8, 40, 1000, -3, 0]))
             for _ in range(2000)]
    pairs += [(5, 10), (-5, 10), (15, 10), (25, 100), (1, 3), (2, 3), (None, 3), (4, None)]
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("d", T.LongType())])
    df = spark.createDataFrame(pairs, schema)
    for scale in (0, 1, 2):
        got = df.select("n", "d", div_half_up(F.col("n"), F.col("d"), scale).alias("q")).collect()
        for r in got:
            if r.n is None or r.d is None or r.d == 0:
                assert r.q is None
                continue
            want = (Decimal(r.n) / Decimal(r.d)).quantize(Decimal(1).scaleb(-scale),
                                                          rounding=ROUND_HALF_UP)
            assert r.q == float(want), (r.n, r.d, scale)


# Lines of a made-up CSV export: quoted commas, doubled quotes, blanks and broken lines.
GOOD = [
    ("536365", "85123A", 'WHITE "HEART", LARGE', "6", "2010-12-01 08:26:00", "2.55", "17850.0",
     "United Kingdom"),
    ("C536379", "D", "Discount", "-1", "2010-12-01 09:41:00", "27.5", "14527.0", "United Kingdom"),
    ("536414", "22139", "", "56", "2010-12-01 11:52:00", "0", "", "United Kingdom"),
    ("536415", "22952", "60 CAKE CASES", "10", "2011-02-28 23:59:59", "", "12583", "France"),
]
BAD = [
    '536416,22953,"unclosed quote,1,2010-12-01 11:52:00,1.0,12583.0,France',
    "536417,22954,too few fields,1,2010-12-01 11:52:00",
    "536418,22955,bad quantity,1.5,2010-12-01 11:52:00,1.0,12583.0,France",
    "536419,22956,bad date,1,2010-13-45 25:00:00,1.0,12583.0,France",
    "536420,22957,bad price,1,2010-12-01 11:52:00,1;0,12583.0,France",
    ",22958,no invoice,1,2010-12-01 11:52:00,1.0,12583.0,France",
]


def _csv_line(fields) -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(fields)
    return out.getvalue()


def test_csv_lines_round_trip_and_quarantine(spark):
    header = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
    text = [header, *[_csv_line(g) for g in GOOD[:2]], "", *BAD, *[_csv_line(g) for g in GOOD[2:]]]
    lines = spark.createDataFrame(list(enumerate(text)), "line_no long, line string")
    root = scratch_path(spark, "csv-test")
    parsed = csv_text.ingest_csv_lines(spark, lines, f"{root}/parsed", f"{root}/quarantine")
    got = sorted(tuple(r) for r in parsed.drop("line_no").collect())
    want = sorted(
        (
            g[0], g[1], g[2] or None, int(g[3]), datetime.strptime(g[4], "%Y-%m-%d %H:%M:%S"),
            float(g[5]) if g[5] else None, int(float(g[6])) if g[6] else None, g[7],
        )
        for g in GOOD
    )
    assert got == want
    quarantined = spark.read.parquet(f"{root}/quarantine").orderBy("line_no").collect()
    assert [r.line for r in quarantined] == BAD


def test_sales_sql_plans_like_the_dataframe_operators(spark):
    sales = jobs.sales_of(spark, SMALL)
    by_sql = sales_sql(sales, """
        WITH months AS (
          SELECT year, month, SUM(amount) AS revenue,
                 COUNT(DISTINCT invoice) AS invoices, COUNT(DISTINCT customer_id) AS customers
          FROM sales WHERE year IS NOT NULL GROUP BY year, month)
        SELECT * FROM months ORDER BY year, month""")
    by_api = kpis.monthly_sales(sales).orderBy("year", "month")
    got = [(r.year, r.month, r.revenue, r.invoices, r.customers) for r in by_sql.collect()]
    want = [(r.year, r.month, r.revenue, r.invoices, r.customers) for r in by_api.collect()]
    assert got == want
    first = preview(sales, 3, "invoice_ts", "invoice", "stock_code").collect()
    assert len(first) == 3
    assert first[0].invoice_ts == sales.agg({"invoice_ts": "min"}).first()[0]
