"""Every job that has a SQL statement of its result matches DuckDB running that SQL.

Run over the smallest sample and over the odd copy, whose nulls, repeated
rows and repeated keys reach every branch of the cleaning and tie rules.
"""

from __future__ import annotations

import pytest

from conftest import ODD, SMALL
from rows import assert_same_rows, duck
from tillroll import jobs
from tillroll.operators import baskets, cleaning, customers, inventory, purchases, reporting, retention, returns, sales, stock
from tillroll.streaming import clean as streaming_clean

CASES = {
    "clean_sales_table": cleaning.CLEAN_SALES_TABLE_SQL,
    "rejected_lines": cleaning.REJECTED_LINES_SQL,
    "cleaning_funnel": cleaning.CLEANING_FUNNEL_SQL,
    "dataset_overview": cleaning.DATASET_OVERVIEW_SQL,
    "repeated_line_audit": cleaning.REPEATED_LINE_AUDIT_SQL,
    "late_batch_revenue_restatement": reporting.LATE_BATCH_REVENUE_RESTATEMENT_SQL,
    "revenue_consistency_check": reporting.REVENUE_CONSISTENCY_CHECK_SQL,
    "invoice_totals": sales.INVOICE_TOTALS_SQL,
    "ticket_stats": sales.TICKET_STATS_SQL,
    "total_revenue": sales.TOTAL_REVENUE_SQL,
    "product_sales": sales.PRODUCT_SALES_SQL,
    "top_products": sales.TOP_PRODUCTS_SQL,
    "country_sales": sales.COUNTRY_SALES_SQL,
    "top_countries": sales.TOP_COUNTRIES_SQL,
    "country_value_multiple": sales.COUNTRY_VALUE_MULTIPLE_SQL,
    "monthly_sales": sales.MONTHLY_SALES_SQL,
    "monthly_cash_flow": sales.MONTHLY_CASH_FLOW_SQL,
    "monthly_cash_flow_by_country": sales.MONTHLY_CASH_FLOW_BY_COUNTRY_SQL,
    "country_month_mix": sales.COUNTRY_MONTH_MIX_SQL,
    "seasonal_extremes": sales.SEASONAL_EXTREMES_SQL,
    "weekday_hour_revenue": sales.WEEKDAY_HOUR_REVENUE_SQL,
    "stockout_risk": inventory.STOCKOUT_RISK_SQL,
    "demand_variability": inventory.DEMAND_VARIABILITY_SQL,
    "top_stockout_risk": inventory.TOP_STOCKOUT_RISK_SQL,
    "stockout_alerts_by_cv": inventory.STOCKOUT_ALERTS_BY_CV_SQL,
    "top_variability": inventory.TOP_VARIABILITY_SQL,
    "product_rotation": inventory.PRODUCT_ROTATION_SQL,
    "product_rotation_daily": inventory.PRODUCT_ROTATION_DAILY_SQL,
    "top_rotation": inventory.TOP_ROTATION_SQL,
    "product_risk_and_rotation": inventory.PRODUCT_RISK_AND_ROTATION_SQL,
    "products_sold_in_year": inventory.PRODUCTS_SOLD_IN_YEAR_SQL,
    "discontinued_products": inventory.DISCONTINUED_PRODUCTS_SQL,
    "multi_description_products": inventory.MULTI_DESCRIPTION_PRODUCTS_SQL,
    "customer_type_migration": retention.CUSTOMER_TYPE_MIGRATION_SQL,
    "time_to_next_purchase": purchases.TIME_TO_NEXT_PURCHASE_SQL,
    "buying_spells": purchases.BUYING_SPELLS_SQL,
    "product_return_rate": returns.PRODUCT_RETURN_RATE_SQL,
    "customer_totals": customers.CUSTOMER_TOTALS_SQL,
    "customer_business_segment": customers.CUSTOMER_BUSINESS_SEGMENT_SQL,
    "segment_summary": customers.SEGMENT_SUMMARY_SQL,
    "segment_value_multiple": customers.SEGMENT_VALUE_MULTIPLE_SQL,
    "customer_country_spend": customers.CUSTOMER_COUNTRY_SPEND_SQL,
    "segment_counts": customers.SEGMENT_COUNTS_SQL,
    "top_b2b_customers": customers.TOP_B2B_CUSTOMERS_SQL,
    "customers_in_several_countries": customers.CUSTOMERS_IN_SEVERAL_COUNTRIES_SQL,
    "reference_date": customers.REFERENCE_DATE_SQL,
    "customer_rfm": customers.CUSTOMER_RFM_SQL,
    "rfm_quintile_scores": customers.RFM_QUINTILE_SCORES_SQL,
    "customer_types": customers.CUSTOMER_TYPES_SQL,
    "customer_type_distribution": customers.CUSTOMER_TYPE_DISTRIBUTION_SQL,
    "top_vip_customers": customers.TOP_VIP_CUSTOMERS_SQL,
    "top_rfm_customers": customers.TOP_RFM_CUSTOMERS_SQL,
    "reactivation_targets": customers.REACTIVATION_TARGETS_SQL,
    "reactivation_targets_with_vip": customers.REACTIVATION_TARGETS_WITH_VIP_SQL,
    "headline_metrics": customers.HEADLINE_METRICS_SQL,
    "customer_cohort_retention": retention.CUSTOMER_COHORT_RETENTION_SQL,
    "repeat_purchase_interval": retention.REPEAT_PURCHASE_INTERVAL_SQL,
    "category_monthly_sales": sales.CATEGORY_MONTHLY_SALES_SQL,
    "products_bought_together": baskets.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "median_purchase_interval": retention.MEDIAN_PURCHASE_INTERVAL_SQL,
    "credit_note_matching": returns.CREDIT_NOTE_MATCHING_SQL,
    "stock_cover_days": stock.STOCK_COVER_DAYS_SQL,
    "stockout_episodes": stock.STOCKOUT_EPISODES_SQL,
    "streaming_clean_sales": cleaning.CLEAN_SALES_TABLE_SQL,
    "streaming_late_batch_append": streaming_clean.LATE_APPEND_CLEAN_SALES_SQL,
    "streaming_monthly_cash_flow": sales.MONTHLY_CASH_FLOW_SQL,
    "streaming_customer_rfm": customers.CUSTOMER_RFM_SQL,
    "streaming_product_sales": sales.PRODUCT_SALES_SQL,
}


@pytest.fixture(scope="module", params=[SMALL, ODD], ids=["sf0.001", "odd"])
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def con(folder):
    connection = duck(folder)
    yield connection
    connection.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, con, name):
    assert_same_rows(getattr(jobs, name)(spark, folder), con, CASES[name])
