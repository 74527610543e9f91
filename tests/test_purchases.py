"""Waits, spells, sequences, typical tickets and sales after credits, against plain Python over the same lines."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from conftest import ODD, SMALL
from tillroll import jobs
from tillroll.functions.schema import RAW_SCHEMA
from tillroll.operators import cleaning, purchases, returns

BOTH = pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.001", "odd"])
DAY = datetime(2010, 3, 1, 9)


def lines(spark, *rows):
    """Made-up lines of (customer, days after 1 March 2010, invoice, stock code, quantity, price)."""
    made = [(invoice, code, None, units, DAY + timedelta(days=day), float(price), customer and float(customer), "France") for customer, day, invoice, code, units, price in rows]
    return spark.createDataFrame(made, RAW_SCHEMA)


def plain_net_sales(rows):
    """Each unit is a slot that credits take one by one."""
    sold, credits, months = defaultdict(list), defaultdict(list), defaultdict(lambda: [Decimal(0), 0, 0, Decimal(0)])
    for r in rows:
        key = (r.customer_id, r.stock_code, r.price)
        if r.invoice.startswith("C"):
            if r.quantity < 0 and r.customer_id is not None:
                credits[key].append((r.invoice_ts, -r.quantity))
        elif r.customer_id is not None and r.quantity > 0 and r.price > 0:
            sold[key].append([r.invoice_ts, r.quantity])
            month = months[r.invoice_ts.year, r.invoice_ts.month]
            month[0] += (r.quantity * Decimal(repr(r.price))).quantize(Decimal("0.01"), ROUND_HALF_UP)
            month[1] += r.quantity
    for key, asked in credits.items():
        for ts, units in sorted(asked):
            for sale in sorted(sold[key], key=lambda s: s[0]):
                back = min(units, sale[1]) if sale[0] <= ts else 0
                sale[1] -= back
                units -= back
                months[sale[0].year, sale[0].month][2] += back
                months[sale[0].year, sale[0].month][3] += back * Decimal(repr(key[2]))
    cents = lambda x: x.quantize(Decimal("0.01"), ROUND_HALF_UP)
    return {(*month, revenue, units, back, cents(value), revenue - cents(value)) for month, (revenue, units, back, value) in months.items()}


@BOTH
def test_net_sales_match_units_taken_one_by_one(spark, folder):
    raw = jobs.raw_lines(spark, folder)
    got = returns.net_sales_after_credits(raw)
    assert got.columns == ["year", "month", "revenue", "units", "units_returned", "returned_revenue", "net_revenue"]
    want = plain_net_sales(raw.collect())
    assert {tuple(r) for r in got.collect()} == want and sum(r[4] for r in want) > 0


def test_credits_take_back_the_oldest_units_and_lose_the_rest(spark):
    raw = lines(spark, (1, 0, "10", "A", 5, 1.005), (1, 31, "11", "A", 5, 1.005), (1, 40, "C1", "A", -7, 1.005),
                (1, 10, "C0", "A", -1, 1.005), (1, 62, "12", "A", 2, 1.005), (2, 0, "C2", "B", -9, 1), (2, 1, "13", "B", 3, 1), (None, 2, "C3", "B", -1, 1))
    got = {r.month: (r.units_returned, str(r.returned_revenue)) for r in returns.net_sales_after_credits(raw).collect()}
    assert got == {3: (5, "5.03"), 4: (3, "3.02"), 5: (0, "0.00")}


def test_waits_that_have_not_ended_count_as_waiting(spark):
    raw = lines(spark, (1, 0, "1", "A", 1, 1), (1, 10, "2", "A", 1, 1), (2, 0, "3", "A", 1, 1), (2, 4, "4", "A", 1, 1), (2, 4, "5", "A", 1, 1), (3, 0, "6", "A", 1, 6000), (1, 20, "7", "A", 1, 1))
    got = [tuple(r) for r in purchases.time_to_next_purchase(cleaning.clean_sales(raw)).orderBy("days").collect()]
    # Customer 2 is still away on the last day, 16 days later; customer 3 never returned.
    assert got == [("B2C", 4, 4, 1, 0.75), ("B2C", 10, 3, 2, pytest.approx(0.25))]


def test_a_pause_of_90_days_begins_a_spell(spark):
    raw = lines(spark, (1, 0, "1", "A", 1, 1), (1, 89, "2", "A", 1, 2), (1, 89, "2", "B", 1, 2), (1, 179, "3", "A", 1, 4))
    got = [(r.first_day.isoformat(), r.days, r.invoices, int(r.spend)) for r in purchases.buying_spells(cleaning.clean_sales(raw)).orderBy("first_day").collect()]
    assert got == [("2010-03-01", 89, 2, 5), ("2010-08-27", 0, 1, 4)]


def plain_sequences(rows, min_support):
    baskets = defaultdict(lambda: defaultdict(set))
    for r in rows:
        baskets[r.customer_id][r.invoice_ts.date()].add(r.stock_code)
    visits = [[codes for _, codes in sorted(days.items())] for days in baskets.values()]
    found, common = {}, [()]
    codes = sorted({r.stock_code for r in rows})
    while common:
        longer = []
        for sequence in (s + (c,) for s in common for c in codes):
            n = sum(any(all(c in v[i + j] for j, c in enumerate(sequence)) for i in range(len(v) - len(sequence) + 1)) for v in visits)
            if n / len(visits) >= min_support:
                longer.append(sequence)
                if len(sequence) > 1:
                    found[" > ".join(sequence)] = (len(sequence), n, n / len(visits))
        common = longer
    return found


def test_sequences_match_trying_every_one(spark):
    raw = jobs.raw_lines(spark, SMALL)
    sales = cleaning.clean_sales(raw).filter("stock_code < '4'")
    got = {r.sequence: tuple(r)[1:] for r in purchases.purchase_sequences(sales, 0.15).collect()}
    want = plain_sequences(sales.collect(), 0.15)
    assert got == want and max(length for length, _, _ in want.values()) > 2


def test_sequences_leave_no_purchase_out(spark):
    raw = lines(spark, (1, 0, "1", "A", 1, 1), (1, 1, "2", "B", 1, 1), (1, 2, "3", "A", 1, 1), (2, 0, "4", "A", 1, 1), (2, 5, "5", "C", 1, 1), (2, 6, "6", "A", 1, 1), (3, 0, "7", "A", 1, 1), (3, 1, "8", "B", 1, 1))
    got = {r.sequence: r.customers for r in purchases.purchase_sequences(cleaning.clean_sales(raw), 0.5).collect()}
    assert got == {"A > B": 2}
    assert purchases.purchase_sequences(cleaning.clean_sales(raw.limit(0))).count() == 0


def test_sequences_hold_missing_codes_and_count_repeats_once(spark):
    twice = [(1, 0, "1", None, 1, 1), (1, 1, "2", "A", 1, 1)] * 2
    raw = lines(spark, *twice, (1, 2, "3", None, 1, 1), (1, 3, "4", "A", 1, 1), (2, 0, "5", "A", 1, 1), (2, 1, "6", "A", 1, 1), (2, 2, "7", "A", 1, 1))
    got = purchases.purchase_sequences(cleaning.clean_sales(raw), 0.5).collect()
    # A missing code has no text, but takes its place in the sequence.
    want = [("A", 2), ("A", 2), ("A", 3), ("A > A", 2), ("A > A", 3), ("A > A", 4), ("A > A > A", 3)]
    assert sorted(tuple(r) for r in got) == [(*x, 1, 0.5) for x in want]
