"""What the larger jobs shuffle: few columns, and few of the rows that can't matter."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from conftest import ODD, SMALL
from tillroll import jobs
from tillroll.functions.frames import keep_likely
from tillroll.functions.schema import RAW_SCHEMA
from tillroll.operators import cleaning, inventory, purchases, returns
from tillroll.plans import monthly


def exchanges(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_likely_rows_lose_no_match_and_keep_few_others(spark):
    numbers = spark.range(100_000)
    key = F.xxhash64("id")
    kept = {r.id for r in keep_likely(numbers, key, numbers.filter("id % 100 = 0").select(key)).collect()}
    assert kept >= set(range(0, 100_000, 100)) and len(kept) < 1_100
    assert keep_likely(numbers, key, numbers.filter("id < 0").select(key)).count() == 0


def test_monthly_product_sums_are_shuffled_once_and_not_by_sale_time(spark):
    (found,) = exchanges(monthly._product_sums(jobs.sales_of(spark, SMALL)))
    assert "invoice_ts" not in found


def test_repeated_lines_are_first_counted_by_hash(spark):
    at = datetime.datetime(2010, 1, 2, 10)
    line = ("1", "A", None, 1, at, float("nan"), None, "France")
    zero = ("2", "A", "CUP", 1, at, 0.0, 7.0, "France")
    lines = [line, line, zero, (*zero[:5], -0.0, *zero[6:]), (*zero[:3], 2, *zero[4:])]
    audit = cleaning.repeated_line_audit(spark.createDataFrame(lines, RAW_SCHEMA))
    assert sorted((r.invoice, r.copies) for r in audit.collect()) == [("1", 2), ("2", 2)]
    assert any("description" not in x for x in exchanges(audit))


def test_only_sales_that_a_credit_may_take_back_are_shuffled(spark):
    matched = returns.credit_note_matching(jobs.raw_lines(spark, SMALL))
    assert "LeftSemi" in matched._jdf.queryExecution().executedPlan().toString()


def test_product_rotation_is_not_shuffled_by_sale_time(spark):
    found = exchanges(inventory.product_rotation(jobs.sales_of(spark, SMALL)))
    assert found and not any("invoice_ts" in x for x in found)


def test_common_sequences_are_listed_apart_from_the_customers_who_follow_them(spark):
    found = purchases.purchase_sequences(jobs.sales_of(spark, SMALL), 0.15)
    assert found.count() > 0 and not exchanges(found)


def test_lines_are_sorted_for_storing_before_columns_are_added(spark):
    raw = jobs.raw_lines(spark, ODD)
    dealt = cleaning.clean_sales(raw, by_month=True)
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.find(" AS amount") < plan.find("Sort [year")
    assert sorted(map(repr, dealt.collect())) == sorted(map(repr, cleaning.clean_sales(raw).collect()))
