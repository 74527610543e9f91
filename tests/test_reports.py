"""Contents of the profile, the combined extract, cluster reports, the dashboard's numbers and the stages' tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from conftest import ODD, SMALL
from tillroll import jobs
from tillroll.operators import clustering, customers, inventory, reporting
from tillroll.operators import sales as kpis
from tillroll.plans import batch

BOTH = pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.001", "odd"])


def rounded(total, n, places):
    return float((Decimal(total) / n).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


@BOTH
def test_profile_names_every_column_and_counts_all_rows(spark, folder):
    file = pq.ParquetFile(f"{folder}/{jobs.RAW}")
    got = jobs.raw_extract_profile(spark, folder).orderBy("position").collect()
    assert [(r.position, r.column) for r in got] == list(enumerate(file.schema_arrow.names, 1))
    assert {(r.rows, r.columns) for r in got} == {(file.metadata.num_rows, len(got))}
    assert {r.column: r.type for r in got}["price"] == "double"


@BOTH
def test_combined_extract_keeps_every_row(spark, folder):
    def rows(name):
        table = pq.read_table(f"{folder}/{name}")
        return Counter(map(repr, zip(*[table[c].to_pylist() for c in sorted(table.column_names)])))
    combined = jobs.combine_extract_batches(spark, folder)
    got = Counter(repr(tuple(r[c] for c in sorted(combined.columns))) for r in combined.collect())
    assert got == rows(jobs.RAW) + rows(jobs.LATE)


# Made-up customers: cluster, recency, frequency, monetary, rfm_score, type.
MADE = [(0, 1, 3, "900.10", 555, "vip"), (0, 2, 4, "800.05", 554, "active"), (1, 40, 1, "10.00", 211, "at_risk"), (1, 95, 2, "10.01", 111, "lost"), (1, 100, 1, "9.99", 111, "lost"),
        (2, 10, 1, "400.00", 333, "active"), (3, 5, 1, "10.00", 222, "active")]


@pytest.fixture()
def segments(spark):
    rows = [(i, c, r, f, Decimal(m), s, t) for i, (c, r, f, m, s, t) in enumerate(MADE)]
    return spark.createDataFrame(rows, "customer_id long, cluster int, recency int, frequency long, monetary decimal(38,2), rfm_score int, customer_type string")


def test_cluster_reports(segments):
    members = defaultdict(list)
    for row in MADE:
        members[row[0]].append(row[1:])
    want = []
    for cluster, rows in members.items():
        mean = lambda i, places: rounded(sum(Decimal(r[i]) for r in rows), len(rows), places)
        want.append((cluster, len(rows), mean(0, 0), mean(1, 1), mean(2, 2), mean(3, 1)))
    profile = clustering.cluster_profile(segments)
    assert sorted(map(tuple, profile.collect())) == sorted(want)
    # Clusters 1 and 3 spend the same on average, so the lower number goes first.
    named = {r.name: r.cluster for r in clustering.named_cluster_profile(profile).collect()}
    assert named == {"mega_vip": 0, "active_vip": 2, "regular": 1, "inactive": 3}
    cells = Counter((c, t) for c, *_, t in MADE)
    table = {(r.cluster, r.customer_type): (r.customers, r.share_of_cluster_pct) for r in clustering.cluster_type_crosstab(segments).collect()}
    assert table == {key: (n, rounded(100 * n, len(members[key[0]]), 1)) for key, n in cells.items()}


@BOTH
def test_dashboard_numbers_are_those_of_the_reports(spark, folder):
    sales = jobs.sales_of(spark, folder)
    typed = jobs.typed_customers(spark, folder)
    got = defaultdict(dict)
    for r in reporting.dashboard_series(sales, typed).collect():
        assert got[r.panel].setdefault((r.position, r.metric), (r.label, r.value)) == (r.label, r.value)

    def panel(rows, label, *metrics):
        return {(i, m): (label(r), float(r[m])) for i, r in enumerate(rows, 1) for m in metrics}
    segment = {r.segment: r for r in customers.segment_summary(sales).collect()}
    assert got == {
        "monthly_revenue": panel(kpis.monthly_cash_flow(sales).collect(), lambda r: f"{r.year}-{r.month:02d}", "revenue"),
        "segments": panel([segment[s] for s in ("B2C", "B2B") if s in segment], lambda r: r.segment, "customers"),
        "top_products": panel(kpis.top_products(sales).collect(), lambda r: r.description, "units", "revenue"),
        "top_countries": panel(kpis.top_countries(sales).collect(), lambda r: r.country, "revenue"),
        "customer_types": panel(customers.customer_type_distribution(typed).collect(), lambda r: r.customer_type, "customers"),
        "stock_alerts": panel(inventory.top_stockout_risk(sales).collect(), lambda r: r.description, "cv", "order_lines"),
    }


def test_stages_store_what_their_operators_give(spark, tmp_path):
    root = str(tmp_path)
    batch.clean_stage(jobs.raw_lines(spark, SMALL), root)
    sales = batch.read_sales(spark, root)
    kpi, stock, segment = batch.kpi_stage(spark, root), batch.inventory_stage(spark, root), batch.segmentation_stage(spark, root)
    same = lambda path, df: sorted(map(repr, spark.read.parquet(path).collect())) == sorted(map(repr, df.collect()))
    assert same(kpi.stored["countries"], kpis.country_sales(sales)) and same(kpi.stored["top_products"], kpis.top_products(sales))
    assert same(kpi.stored["monthly_cash_flow"], kpis.monthly_cash_flow(sales)) and same(kpi.stored["stockout_alerts"], inventory.top_stockout_risk(sales))
    assert same(f"{root}/reports/ticket_stats", kpis.ticket_stats(sales)) and same(f"{root}/reports/segment_summary", customers.segment_summary(sales))
    assert same(stock.stored["top_rotation"], inventory.top_rotation(sales)) and same(stock.stored["top_variability"], inventory.top_variability(sales))
    assert same(f"{root}/reports/discontinued_products", inventory.discontinued_products(sales, 2010, 2011))
    table = spark.read.parquet(segment.stored[batch.SEGMENT_TABLE])
    typed = customers.customer_types(customers.rfm_quintile_scores(customers.customer_rfm(sales)))
    assert sorted(map(repr, table.select(typed.columns).collect())) == sorted(map(repr, typed.collect()))
    assert same(f"{root}/reports/cluster_profile", clustering.cluster_profile(table)) and {r.cluster for r in table.collect()} == {0, 1, 2, 3}
