"""Files and deliveries as they arrive: a CSV file, a later delivery, a first look, SQL text and a forecast's test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import ODD, SMALL
from rows import as_multiset, assert_same_rows, duck
from tillroll import jobs
from tillroll.functions.sqltext import CLEAN_SALES_SQL
from tillroll.operators import cleaning, forecast
from tillroll.plans import batch, monthly

REFRESHED_SALES_SQL = f"""
WITH s AS ({CLEAN_SALES_SQL}), d AS ({CLEAN_SALES_SQL.replace("FROM invoice_lines", "FROM late_invoice_lines")}),
k AS (SELECT DISTINCT s AS known FROM s)
SELECT * FROM s UNION ALL SELECT d.* FROM d WHERE NOT EXISTS (SELECT 1 FROM k WHERE known IS NOT DISTINCT FROM d)"""

EXTRACT_PREVIEW_SQL = """
SELECT * FROM invoice_lines ORDER BY invoice_ts NULLS LAST, invoice NULLS LAST, stock_code NULLS LAST,
  description NULLS LAST, quantity NULLS LAST, price NULLS LAST, customer_id NULLS LAST, country NULLS LAST LIMIT 5"""


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_a_delivery_adds_only_new_lines_and_only_once(spark, folder, tmp_path):
    root = str(tmp_path)
    batch.clean_stage(jobs.raw_lines(spark, folder), root)
    late = jobs.read_raw_extract(spark, f"{folder}/{jobs.LATE}")
    assert_same_rows(batch.refresh_sales(spark, root, late), duck(folder), REFRESHED_SALES_SQL)
    assert_same_rows(batch.refresh_sales(spark, root, late), duck(folder), REFRESHED_SALES_SQL)


def stored_kpis(spark, root):
    tables = {name: spark.read.parquet(f"{root}/{name}") for name in ("top_products", "countries", "monthly_cash_flow", "stockout_alerts")}
    return {name: as_multiset([r.asDict() for r in df.collect()], df.columns) for name, df in tables.items()}


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_refreshed_kpis_equal_those_of_a_full_run(spark, folder, tmp_path):
    root, full = str(tmp_path / "refreshed"), str(tmp_path / "full")
    batch.clean_stage(jobs.raw_lines(spark, folder), root)
    every = monthly.refresh_kpis(spark, root)
    assert len(every) == batch.read_sales(spark, root).select("year", "month").distinct().count()
    late = jobs.read_raw_extract(spark, f"{folder}/{jobs.LATE}").filter("month(invoice_ts) = 11")
    before = {r.month: r["count"] for r in batch.read_sales(spark, root).groupBy("month").count().collect()}
    after = {r.month: r["count"] for r in batch.refresh_sales(spark, root, late).groupBy("month").count().collect()}
    months = monthly.refresh_kpis(spark, root)
    assert {m for _, m in months} == {m for m in after if after[m] != before.get(m)} == {11}
    batch.read_sales(spark, root).write.partitionBy("year", "month").parquet(f"{full}/{batch.SALES}")
    batch.kpi_stage(spark, full)
    assert stored_kpis(spark, root) == stored_kpis(spark, full)
    batch.refresh_sales(spark, root, late)
    assert monthly.refresh_kpis(spark, root) == [] and stored_kpis(spark, root) == stored_kpis(spark, full)
    numbers = monthly.kpi_numbers(spark, root).collect()
    assert len({(r.result, r.position, r.metric) for r in numbers}) == len(numbers)
    first = next(r for r in spark.read.parquet(f"{root}/monthly_cash_flow").orderBy("year", "month").collect())
    assert {(r.item, r.metric): r.value for r in numbers if r.result == "monthly_cash_flow"}[f"{first.year}-{first.month:02d}", "revenue"] == float(first.revenue)


def test_a_stopped_refresh_is_made_good_by_the_next(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    batch.clean_stage(jobs.raw_lines(spark, SMALL), root)
    monthly.refresh_kpis(spark, root)
    batch.refresh_sales(spark, root, jobs.read_raw_extract(spark, f"{SMALL}/{jobs.LATE}"))
    with monkeypatch.context() as stop, pytest.raises(InterruptedError):
        stop.setattr(monthly, "_month_sums", lambda tickets: (_ for _ in ()).throw(InterruptedError()))
        monthly.refresh_kpis(spark, root)
    assert monthly.refresh_kpis(spark, root) != []
    refreshed = stored_kpis(spark, root)
    batch.kpi_stage(spark, root)
    assert refreshed == stored_kpis(spark, root)


@pytest.mark.parametrize("step", ["cleaning_funnel", batch.SALES])
def test_no_resuming_from_a_half_finished_clean_stage(spark, tmp_path, monkeypatch, step):
    root = str(tmp_path)
    raw = jobs.raw_lines(spark, SMALL)
    with pytest.raises(FileNotFoundError, match="cleaning was not finished"):
        batch.resume_after_stop(spark, root)
    batch.clean_stage(raw, root)
    assert batch.is_clean_finished(spark, root)
    store = batch.store

    def stopped(df, root, name, *rest, **options):
        if name == step:
            raise InterruptedError
        store(df, root, name, *rest, **options)

    monkeypatch.setattr(batch, "store", stopped)
    with pytest.raises(InterruptedError):
        batch.clean_stage(raw, root)
    with pytest.raises(FileNotFoundError, match="cleaning was not finished"):
        batch.resume_after_stop(spark, root)


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_preview_shows_the_first_lines(spark, folder):
    assert_same_rows(jobs.extract_preview(spark, folder), duck(folder), EXTRACT_PREVIEW_SQL)


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_kpis_in_sql_match_the_operators(spark, folder):
    rows = jobs.sales_sql_kpis(spark, folder).collect()
    assert {r.kpi for r in rows} == {"ticket", "monthly", "segment"}
    assert len({(r.kpi, r.label, r.metric) for r in rows}) == len(rows)
    assert [r for r in rows if not r.matches] == []


def test_csv_file_with_its_own_column_order(spark, tmp_path):
    # Made-up lines for this test.
    (tmp_path / "export.csv").write_text(
        "Country,Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID\n"
        'France,500,A1,"TIN, ""RED"" \\ ",2,2010-01-02 10:00:00,1.005,77.0\n'
        "France,500,A1,CUP ,2,2010-01-02 10:00:00,,77.0\n"
        "France,C501,A1,CUP,-2,2010-01-02 10:00:00,1.0,77.0\n"
        "\n"
        "France,502,A1,CUP,2 pcs,2010-01-02 10:00:00,1.0,77.0\n", encoding="utf-8")
    root = str(tmp_path / "out")
    batch.sales_from_csv(spark, str(tmp_path / "export.csv"), root)
    (sale,) = batch.read_sales(spark, root).collect()
    assert (sale.invoice, sale.country, sale.description, sale.customer_id) == ("500", "France", 'TIN, "RED" \\ ', 77)
    assert str(sale.amount) == "2.01"
    assert [r.line for r in spark.read.parquet(f"{root}/quarantine").collect()] == ["France,502,A1,CUP,2 pcs,2010-01-02 10:00:00,1.0,77.0"]
    funnel = spark.read.parquet(f"{root}/cleaning_funnel")
    assert funnel.count() > 0


def test_csv_file_without_a_needed_column(spark, tmp_path):
    (tmp_path / "export.csv").write_text("Invoice,StockCode\n1,2\n", encoding="utf-8")
    with pytest.raises(ValueError, match="Quantity"):
        batch.sales_from_csv(spark, str(tmp_path / "export.csv"), str(tmp_path / "out"))


def test_csv_parts_give_the_same_sales_as_the_table_of_lines(spark, tmp_path):
    lines = spark.read.parquet(f"{SMALL}/{jobs.CSV_TEXT}")
    lines.repartitionByRange(3, "line_no").sortWithinPartitions("line_no").select("line").write.text(str(tmp_path / "export"))
    batch.sales_from_csv(spark, str(tmp_path / "export"), str(tmp_path / "out"))
    got = batch.read_sales(spark, str(tmp_path / "out"))
    want = cleaning.clean_sales(jobs.ingest_invoice_csv(spark, SMALL))
    assert got.count() > 0
    assert as_multiset([r.asDict() for r in got.collect()], got.columns) == as_multiset([r.asDict() for r in want.collect()], got.columns)


def test_backtest_sees_only_the_history(spark):
    sales = jobs.sales_of(spark, SMALL)
    rows = {r.stock_code: r for r in forecast.demand_forecast_backtest(sales).collect()}
    units: dict[tuple[str, int], int] = {}
    for r in sales.select("stock_code", "quantity", (F.col("year") * 12 + F.col("month")).alias("t")).collect():
        units[r.stock_code, r.t] = units.get((r.stock_code, r.t), 0) + r.quantity
    tested = max(t for _, t in units) - 1
    assert set(rows) == {code for code, t in units if t < tested}
    for code, r in rows.items():
        assert r.actual_units == units.get((code, tested), 0)
        assert r.naive_units == units.get((code, tested - 12), 0)
        assert r.abs_error == abs(r.forecast_units - r.actual_units)
    # Other sales in the tested month change no forecast.
    t = F.col("year") * 12 + F.col("month")
    changed = sales.withColumn("quantity", F.when(t >= tested, F.col("quantity") * 50).otherwise(F.col("quantity")))
    again = {r.stock_code: r.forecast_units for r in forecast.demand_forecast_backtest(changed).collect()}
    assert again == {code: r.forecast_units for code, r in rows.items()}


@pytest.mark.parametrize("job", ["country_sales", "country_value_multiple", "weekday_hour_revenue", "revenue_consistency_check", "segment_summary"])
def test_reads_the_extract_once(spark, job):
    plan = getattr(jobs, job)(spark, SMALL)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
