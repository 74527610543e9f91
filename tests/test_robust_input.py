"""Unusual deliveries: no clean line at all, missing or retyped columns, and odd CSV text."""

from __future__ import annotations

from datetime import datetime

import pytest

from tillroll.functions.schema import RAW_SCHEMA
from tillroll.operators import cleaning, forecast
from tillroll.plans import batch
from tillroll.sources import csv_text
from tillroll.sources.tables import read_raw_extract


def test_flow_runs_when_no_line_is_clean(spark, tmp_path):
    credit = [("C1", "22720", "TIN", -1, datetime(2011, 5, 2, 10), 2.0, 12345.0, "France")]
    spark.createDataFrame(credit, RAW_SCHEMA).write.parquet(str(tmp_path / "raw"))
    rows = batch.full_batch_run(spark, str(tmp_path / "raw"), str(tmp_path / "out")).collect()
    found = {r["result"]: r["rows"] for r in rows}
    assert found["sales"] == 0 and found["top_products"] == 0
    again = {r["result"]: r["rows"] for r in batch.resume_after_stop(spark, str(tmp_path / "out")).collect()}
    assert again == {k: v for k, v in found.items() if k != "sales"}


def test_missing_column_is_named_and_whole_customer_numbers_are_read(spark, tmp_path):
    rows = spark.createDataFrame([("1", "A", "X", 1, datetime(2011, 5, 2, 10), 2.0, 7.0, "France")], RAW_SCHEMA)
    rows.drop("country").write.parquet(str(tmp_path / "gap"))
    with pytest.raises(ValueError, match="country"):
        read_raw_extract(spark, str(tmp_path / "gap"))
    rows.withColumn("customer_id", rows.customer_id.cast("bigint")).write.parquet(str(tmp_path / "whole"))
    assert read_raw_extract(spark, str(tmp_path / "whole")).first().customer_id == 7.0


def test_odd_csv_fields(spark):
    line = "1,A,{},2,2011-05-02 10:00:00,1.5,{},France"
    lines = [line.format('"' + "x" * 100_000 + '"', "7.0"), line.format('5" NAIL', "7.0"), line.format("TIN", "9" * 30), line.format('"a, ""b""', "7")]
    parsed = {r.line_no: r for r in csv_text.parse_lines(spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string")).collect()}
    assert [parsed[i].well_formed for i in (1, 2, 3, 4)] == [True, True, False, False]
    assert len(parsed[1].description) == 100_000 and parsed[2].description == '5" NAIL'


def test_every_product_is_forecast_without_the_unfinished_month(spark):
    sold = [("old", datetime(2009, 1, 5)), ("steady", datetime(2011, 1, 5)), ("steady", datetime(2011, 2, 5)), ("new", datetime(2011, 3, 2))]
    raw = spark.createDataFrame([("1", code, "X", 10, at, 1.0, 7.0, "France") for code, at in sold], RAW_SCHEMA)
    got = {(r.stock_code, r.month): r for r in forecast.monthly_demand_forecast(cleaning.clean_sales(raw), horizon=2).collect()}
    assert {code for code, _ in got} == {"old", "steady", "new"} and {month for _, month in got} == {3, 4}
    assert got["steady", 3].forecast_units == 10 and got["old", 3].history_months == 26
