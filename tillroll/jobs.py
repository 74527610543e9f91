"""Ready-to-run jobs: each reads the extract from a data folder and returns a DataFrame.

`data_dir` is a folder (any Hadoop-compatible URI) holding the raw extract as
`invoice_lines.parquet`, the later delivery as `late_invoice_lines.parquet`,
the CSV export as `invoice_csv_text.parquet`, stock counts as
`stock_counts.parquet` and categories as `product_categories.parquet`. Jobs
that store tables write under a fresh folder inside the session's
`spark.checkpoint.dir` (the cluster's shared folder) and return what they
stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import approx, cleaning, clustering, customers, inventory, reporting
from tillroll.operators import baskets, forecast, purchases, renamed, retention, returns, sql, stock, tickets, turning_points
from tillroll.operators import sales as kpis
from tillroll.plans import batch, monthly
from tillroll.sources import batches, csv_text
from tillroll.sources.tables import read_raw_extract, read_table, scratch_path, write_table
from tillroll.streaming import aggregates as live
from tillroll.streaming.clean import read_clean_table, run_to_end, start_clean_sales_stream

RAW = "invoice_lines.parquet"
LATE = "late_invoice_lines.parquet"
CSV_TEXT = "invoice_csv_text.parquet"
STOCK = "stock_counts.parquet"
CATEGORIES = "product_categories.parquet"


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}"


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_extract(spark, _path(data_dir, RAW))


def sales_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_sales(raw_lines(spark, data_dir))


def typed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    rfm = customers.customer_rfm(sales_of(spark, data_dir))
    return customers.customer_types(customers.rfm_quintile_scores(rfm))


def segments_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segmented customer table, laid out once (checkpoint) for its readers."""
    return batch.segment_customers(sales_of(spark, data_dir)).checkpoint(eager=True)


# ---------------------------------------------------------------- raw extract and cleaning


def raw_extract_profile(spark, data_dir):
    return cleaning.raw_extract_profile(read_table(spark, _path(data_dir, RAW)))


def clean_sales_table(spark, data_dir):
    root = scratch_path(spark, "clean")
    batch.clean_stage(raw_lines(spark, data_dir), root)
    return batch.read_sales(spark, root)


def rejected_lines(spark, data_dir):
    path = scratch_path(spark, "rejected")
    write_table(cleaning.rejected_lines(raw_lines(spark, data_dir)), path)
    return read_table(spark, path)


def cleaning_funnel(spark, data_dir):
    return cleaning.cleaning_funnel(raw_lines(spark, data_dir))


def dataset_overview(spark, data_dir):
    return cleaning.dataset_overview(raw_lines(spark, data_dir))


def repeated_line_audit(spark, data_dir):
    return cleaning.repeated_line_audit(raw_lines(spark, data_dir))


def combine_extract_batches(spark, data_dir):
    path = scratch_path(spark, "combined")
    combined = batches.combine_extract_batches(
        read_raw_extract(spark, _path(data_dir, RAW)), read_raw_extract(spark, _path(data_dir, LATE))
    )
    write_table(combined, path)
    return read_table(spark, path)


def ingest_invoice_csv(spark, data_dir):
    root = scratch_path(spark, "csv-ingest")
    lines = read_table(spark, _path(data_dir, CSV_TEXT))
    return csv_text.ingest_csv_lines(spark, lines, f"{root}/parsed", f"{root}/quarantine")


def refresh_sales_with_late_delivery(spark, data_dir):
    """The stored clean sales, brought up to date from the later delivery."""
    root = _staged_root(spark, data_dir, "refresh")
    return batch.refresh_sales(spark, root, read_raw_extract(spark, _path(data_dir, LATE)))


def kpi_refresh_after_delivery(spark, data_dir):
    """Every number of the stored KPI tables after the later delivery, whose months alone were computed again."""
    root = _staged_root(spark, data_dir, "kpi-refresh")
    monthly.refresh_kpis(spark, root)
    batch.refresh_sales(spark, root, read_raw_extract(spark, _path(data_dir, LATE)))
    monthly.refresh_kpis(spark, root)
    return monthly.kpi_numbers(spark, root)


def extract_preview(spark, data_dir):
    return sql.extract_preview(raw_lines(spark, data_dir))


def late_batch_revenue_restatement(spark, data_dir):
    return reporting.late_batch_revenue_restatement(
        read_raw_extract(spark, _path(data_dir, RAW)), read_raw_extract(spark, _path(data_dir, LATE))
    )


# ---------------------------------------------------------------- sales


def invoice_totals(spark, data_dir):
    return kpis.invoice_totals(sales_of(spark, data_dir))


def ticket_stats(spark, data_dir):
    return kpis.ticket_stats(sales_of(spark, data_dir))


def sales_sql_kpis(spark, data_dir):
    """KPIs in SQL against the operators, both over the stored clean table."""
    return sql.sales_sql_kpis(batch.read_sales(spark, _staged_root(spark, data_dir, "sql")))


def category_monthly_sales(spark, data_dir):
    return kpis.category_monthly_sales(sales_of(spark, data_dir), read_table(spark, _path(data_dir, CATEGORIES)))


def products_bought_together(spark, data_dir):
    return baskets.products_bought_together(sales_of(spark, data_dir))


def total_revenue(spark, data_dir):
    return kpis.total_revenue(sales_of(spark, data_dir))


def product_sales(spark, data_dir):
    return kpis.product_sales(sales_of(spark, data_dir))


def top_products(spark, data_dir):
    return kpis.top_products(sales_of(spark, data_dir))


def country_sales(spark, data_dir):
    return kpis.country_sales(sales_of(spark, data_dir))


def top_countries(spark, data_dir):
    return kpis.top_countries(sales_of(spark, data_dir))


def country_value_multiple(spark, data_dir):
    return kpis.country_value_multiple(sales_of(spark, data_dir))


def monthly_sales(spark, data_dir):
    return kpis.monthly_sales(sales_of(spark, data_dir))


def monthly_cash_flow(spark, data_dir):
    return kpis.monthly_cash_flow(sales_of(spark, data_dir))


def monthly_cash_flow_by_country(spark, data_dir):
    return kpis.monthly_cash_flow_by_country(sales_of(spark, data_dir))


def country_month_mix(spark, data_dir):
    return kpis.country_month_mix(sales_of(spark, data_dir))


def seasonal_extremes(spark, data_dir):
    return kpis.seasonal_extremes(kpis.monthly_cash_flow(sales_of(spark, data_dir)))


def weekday_hour_revenue(spark, data_dir):
    return kpis.weekday_hour_revenue(sales_of(spark, data_dir))


def revenue_consistency_check(spark, data_dir):
    return reporting.revenue_consistency_check(sales_of(spark, data_dir))


def monthly_demand_forecast(spark, data_dir):
    return forecast.monthly_demand_forecast(sales_of(spark, data_dir))


def approx_country_reach(spark, data_dir):
    return approx.approx_country_reach(sales_of(spark, data_dir))


def approx_monthly_active_customers(spark, data_dir):
    return approx.approx_monthly_active_customers(sales_of(spark, data_dir))


# ---------------------------------------------------------------- inventory


def stockout_risk(spark, data_dir):
    return inventory.stockout_risk(sales_of(spark, data_dir))


def demand_variability(spark, data_dir):
    return inventory.demand_variability(sales_of(spark, data_dir))


def top_stockout_risk(spark, data_dir):
    return inventory.top_stockout_risk(sales_of(spark, data_dir))


def stockout_alerts_by_cv(spark, data_dir):
    return inventory.stockout_alerts_by_cv(sales_of(spark, data_dir))


def top_variability(spark, data_dir):
    return inventory.top_variability(sales_of(spark, data_dir))


def product_rotation(spark, data_dir):
    return inventory.product_rotation(sales_of(spark, data_dir))


def product_rotation_daily(spark, data_dir):
    return inventory.product_rotation_daily(sales_of(spark, data_dir))


def top_rotation(spark, data_dir):
    return inventory.top_rotation(sales_of(spark, data_dir))


def product_risk_and_rotation(spark, data_dir):
    return inventory.product_risk_and_rotation(sales_of(spark, data_dir))


def products_sold_in_year(spark, data_dir):
    return inventory.products_sold_in_year(sales_of(spark, data_dir), 2010)


def discontinued_products(spark, data_dir):
    return inventory.discontinued_products(sales_of(spark, data_dir), 2010, 2011)


def multi_description_products(spark, data_dir):
    return inventory.multi_description_products(sales_of(spark, data_dir))


def product_return_rate(spark, data_dir):
    return returns.product_return_rate(raw_lines(spark, data_dir))


# ---------------------------------------------------------------- customers


def customer_totals(spark, data_dir):
    return customers.customer_totals(sales_of(spark, data_dir))


def customer_business_segment(spark, data_dir):
    return customers.customer_business_segment(sales_of(spark, data_dir))


def segment_summary(spark, data_dir):
    return customers.segment_summary(sales_of(spark, data_dir))


def segment_value_multiple(spark, data_dir):
    return customers.segment_value_multiple(sales_of(spark, data_dir))


def customer_country_spend(spark, data_dir):
    return customers.customer_country_spend(sales_of(spark, data_dir))


def segment_counts(spark, data_dir):
    return customers.segment_counts(sales_of(spark, data_dir))


def top_b2b_customers(spark, data_dir):
    return customers.top_b2b_customers(sales_of(spark, data_dir))


def customers_in_several_countries(spark, data_dir):
    return customers.customers_in_several_countries(sales_of(spark, data_dir))


def reference_date(spark, data_dir):
    return customers.reference_date(sales_of(spark, data_dir))


def customer_rfm(spark, data_dir):
    return customers.customer_rfm(sales_of(spark, data_dir))


def rfm_quintile_scores(spark, data_dir):
    return customers.rfm_quintile_scores(customers.customer_rfm(sales_of(spark, data_dir)))


def customer_types(spark, data_dir):
    return typed_customers(spark, data_dir)


def customer_type_distribution(spark, data_dir):
    return customers.customer_type_distribution(typed_customers(spark, data_dir))


def top_vip_customers(spark, data_dir):
    return customers.top_vip_customers(typed_customers(spark, data_dir))


def top_rfm_customers(spark, data_dir):
    return customers.top_rfm_customers(typed_customers(spark, data_dir))


def reactivation_targets(spark, data_dir):
    return customers.reactivation_targets(typed_customers(spark, data_dir))


def reactivation_targets_with_vip(spark, data_dir):
    return customers.reactivation_targets(typed_customers(spark, data_dir), include_vip=True)


def customer_cohort_retention(spark, data_dir):
    return retention.customer_cohort_retention(sales_of(spark, data_dir))


def repeat_purchase_interval(spark, data_dir):
    return retention.repeat_purchase_interval(sales_of(spark, data_dir))


def headline_metrics(spark, data_dir):
    return customers.headline_metrics(sales_of(spark, data_dir))


def customer_type_migration(spark, data_dir):
    return retention.customer_type_migration(sales_of(spark, data_dir))


def revenue_turning_points(spark, data_dir):
    return turning_points.revenue_turning_points(sales_of(spark, data_dir))


def renamed_products(spark, data_dir):
    return renamed.renamed_products(sales_of(spark, data_dir))


def approx_rfm_quintile_boundaries(spark, data_dir):
    return approx.approx_rfm_quintile_boundaries(customers.customer_rfm(sales_of(spark, data_dir)))


def median_purchase_interval(spark, data_dir):
    return retention.median_purchase_interval(sales_of(spark, data_dir))


def credit_note_matching(spark, data_dir):
    return returns.credit_note_matching(raw_lines(spark, data_dir))


def net_sales_after_credits(spark, data_dir):
    return returns.net_sales_after_credits(raw_lines(spark, data_dir))


def time_to_next_purchase(spark, data_dir):
    return purchases.time_to_next_purchase(sales_of(spark, data_dir))


def buying_spells(spark, data_dir):
    return purchases.buying_spells(sales_of(spark, data_dir))


def purchase_sequences(spark, data_dir):
    return purchases.purchase_sequences(sales_of(spark, data_dir))


def typical_tickets_by_segment(spark, data_dir):
    """Quartiles of the tickets of every twelve months, from stored monthly summaries."""
    path = scratch_path(spark, "ticket-summaries")
    write_table(tickets.monthly_ticket_summaries(sales_of(spark, data_dir)), path)
    return tickets.typical_tickets_by_segment(read_table(spark, path))


# ---------------------------------------------------------------- stock and demand


def stock_cover_days(spark, data_dir):
    return stock.stock_cover_days(read_table(spark, _path(data_dir, STOCK)), sales_of(spark, data_dir))


def stockout_episodes(spark, data_dir):
    return stock.stockout_episodes(read_table(spark, _path(data_dir, STOCK)))


def demand_forecast_backtest(spark, data_dir):
    return forecast.demand_forecast_backtest(sales_of(spark, data_dir))


# ---------------------------------------------------------------- clustering


def standardized_rfm_features(spark, data_dir):
    rfm = customers.customer_rfm(sales_of(spark, data_dir))
    return clustering.standardized_rfm_features(rfm).select("customer_id", "features")


def rfm_kmeans_clusters(spark, data_dir):
    rfm = customers.customer_rfm(sales_of(spark, data_dir))
    return clustering.rfm_kmeans_clusters(rfm).select("customer_id", "cluster")


def cluster_profile(spark, data_dir):
    return clustering.cluster_profile(segments_of(spark, data_dir))


def named_cluster_profile(spark, data_dir):
    return clustering.named_cluster_profile(clustering.cluster_profile(segments_of(spark, data_dir)))


def cluster_type_crosstab(spark, data_dir):
    return clustering.cluster_type_crosstab(segments_of(spark, data_dir))


# ---------------------------------------------------------------- stages and reports


def _staged_root(spark, data_dir, name):
    root = scratch_path(spark, name)
    batch.clean_stage(raw_lines(spark, data_dir), root)
    return root


def kpi_stage(spark, data_dir):
    root = _staged_root(spark, data_dir, "kpi")
    return batch.manifest(spark, batch.kpi_stage(spark, root).stored)


def inventory_stage(spark, data_dir):
    root = _staged_root(spark, data_dir, "inventory")
    return reporting.inventory_stage_summary(spark, batch.inventory_stage(spark, root))


def segmentation_stage(spark, data_dir):
    root = _staged_root(spark, data_dir, "segmentation")
    result = batch.segmentation_stage(spark, root)
    return read_table(spark, result.stored[batch.SEGMENT_TABLE])


def full_batch_run(spark, data_dir):
    root = scratch_path(spark, "full-run")
    return batch.full_batch_run(spark, _path(data_dir, RAW), root)


def resume_after_stop(spark, data_dir):
    """A stopped run picked up again: stages after cleaning rerun from the stored clean table.

    The stop is real: a first attempt stores the clean table and then only
    part of the downstream results, one of them from different input, so
    that stale and partial outputs sit where the rerun writes.
    """
    root = _staged_root(spark, data_dir, "resume")
    batch.kpi_stage(spark, root)
    stale = batch.read_sales(spark, root).filter("month = 12")
    write_table(kpis.top_countries(stale, None), batch.table_path(root, "top_countries"))
    return batch.resume_after_stop(spark, root)


def dashboard_csv_export(spark, data_dir):
    root = _staged_root(spark, data_dir, "dashboard")
    return batch.export_dashboard(spark, root, f"{root}/dashboard", batch.store_dashboard_inputs(spark, root))


def dashboard_series(spark, data_dir):
    """The dashboard's numbers; its panels share the stored clean table, of which each reads a few columns."""
    sales = batch.read_sales(spark, _staged_root(spark, data_dir, "series"))
    typed = customers.customer_types(customers.rfm_quintile_scores(customers.customer_rfm(sales)))
    return reporting.dashboard_series(sales, typed)


# ---------------------------------------------------------------- streaming


def _stream_root(spark, name):
    return scratch_path(spark, f"stream-{name}")


def streaming_clean_sales(spark, data_dir):
    root = _stream_root(spark, "clean")
    run_to_end(start_clean_sales_stream(spark, _path(data_dir, RAW), f"{root}/sales",
                                        f"{root}/checkpoints/main"))
    return read_clean_table(spark, f"{root}/sales")


def streaming_late_batch_append(spark, data_dir):
    root = _stream_root(spark, "late-append")
    for feed, name in (("main", RAW), ("late", LATE)):
        run_to_end(start_clean_sales_stream(spark, _path(data_dir, name), f"{root}/sales",
                                            f"{root}/checkpoints/{feed}", feed=feed))
    return read_clean_table(spark, f"{root}/sales")


def _state_stream(spark, data_dir, spec):
    root = _stream_root(spark, spec.name)
    run_to_end(live.start_state_stream(spark, spec, _path(data_dir, RAW), f"{root}/state",
                                       f"{root}/checkpoint"))
    return f"{root}/state"


def streaming_monthly_cash_flow(spark, data_dir):
    return live.monthly_cash_flow_view(spark, _state_stream(spark, data_dir, live.MONTHLY))


def streaming_customer_rfm(spark, data_dir):
    return live.customer_rfm_view(spark, _state_stream(spark, data_dir, live.CUSTOMER))


def streaming_product_sales(spark, data_dir):
    return live.product_sales_view(spark, _state_stream(spark, data_dir, live.PRODUCT))
