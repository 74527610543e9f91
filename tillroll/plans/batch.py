"""The batch flow: clean and store sales, then KPI, inventory and segmentation stages.

Every stage reads the stored clean table, never the raw extract, so any stage
can be rerun alone after a stop. Every output is written with overwrite
semantics at a fixed path under the output root, so a rerun replaces partial
or stale files instead of appending to them. Stages return a manifest of what
they stored (result name, row count) and the reported, unstored tables.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.frames import keep_likely
from tillroll.functions.schema import RAW_COLUMNS, SALES_COLUMNS, SALES_SCHEMA
from tillroll.operators import cleaning, clustering, customers, inventory, sales as kpis
from tillroll.sources.csv_text import ingest_csv_lines, read_csv_lines
from tillroll.sources.tables import export_csv, path_exists, read_raw_extract, write_table

SALES = "sales"
CLEAN_MARK = "clean_stage"
SEGMENT_TABLE = "customer_segments"
SEGMENT_COLUMNS = (
    "customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
    "rfm_score", "cluster", "customer_type",
)


@dataclass
class StageResult:
    """What a stage stored (name -> path) and what it only reports."""

    stored: dict[str, str] = field(default_factory=dict)
    reported: dict[str, DataFrame] = field(default_factory=dict)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def read_sales(spark: SparkSession, root: str) -> DataFrame:
    """The stored clean table, columns in their usual order; empty if no line was clean."""
    return spark.read.schema(SALES_SCHEMA).parquet(table_path(root, SALES)).select(*SALES_COLUMNS)


def store(df: DataFrame, root: str, name: str, result: StageResult,
          partition_by: tuple[str, ...] = ()) -> None:
    result.stored[name] = write_table(df, table_path(root, name), partition_by)


def report(outputs: dict[str, DataFrame], root: str, result: StageResult) -> None:
    """Store tables that a stage reports but doesn't count among its results, under `reports`."""
    def one(name: str, df: DataFrame) -> None:
        result.reported[name] = df.sparkSession.read.parquet(write_table(df, table_path(root, f"reports/{name}")))

    side_by_side(*[(lambda name=name, df=df: one(name, df)) for name, df in outputs.items()])


def manifest(spark: SparkSession, stored: dict[str, str], names=None) -> DataFrame:
    """(result, rows) for stored tables, counted from what was written."""
    wanted = [(name, path) for name, path in stored.items() if names is None or name in names]
    rows = side_by_side(*[
        (lambda n=n, p=p: (n, (spark.read.schema(SALES_SCHEMA) if n == SALES else spark.read).parquet(p).count())) for n, p in wanted
    ])
    schema = T.StructType([T.StructField("result", T.StringType()),
                           T.StructField("rows", T.LongType())])
    return spark.createDataFrame(rows, schema)


def side_by_side(*calls: Callable[[], object]) -> list:
    """Run independent calls at the same time and return their results in order.

    Each call submits its own Spark jobs from its own thread; the scheduler
    interleaves their tasks, so a stage whose jobs are small or have few
    tasks leaves no cores idle while another stage waits on a straggler. A
    failure in any call is raised here.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(calls))) as pool:
        futures = [pool.submit(call) for call in calls]
        return [f.result() for f in futures]


# ---------------------------------------------------------------- stages


def clean_stage(raw: DataFrame, root: str) -> StageResult:
    """Clean the raw lines and store them, partitioned by year and month.

    The year/month layout lets later readers prune whole months (lapsed
    products by year, incremental restatement of a month). Rows are dealt by
    month first, so that each month has files of a good size, not one per task.
    A mark says whether both tables are finished. It is taken back before the first
    is replaced, so a flow never goes on from half a table or from two runs' tables.
    """
    result = StageResult()
    _mark_clean(raw.sparkSession, root, finished=False)
    store(cleaning.cleaning_funnel(raw), root, "cleaning_funnel", result)
    store(cleaning.clean_sales(raw, by_month=True), root, SALES, result, partition_by=("year", "month"))
    _mark_clean(raw.sparkSession, root, finished=True)
    return result


def _mark_clean(spark: SparkSession, root: str, finished: bool) -> None:
    write_table(spark.createDataFrame([(finished,)], "finished boolean").coalesce(1), table_path(root, CLEAN_MARK))


def is_clean_finished(spark: SparkSession, root: str) -> bool:
    """Whether the clean table and its funnel are stored whole and are of one run."""
    path = table_path(root, CLEAN_MARK)
    return path_exists(spark, path) and spark.read.schema("finished boolean").parquet(path).filter("finished").count() == 1


def in_months(months: list[tuple[int | None, int | None]]) -> Column:
    """Whether a row's year and month are among `months`, so that only their folders are read."""
    return reduce(or_, [F.col("year").eqNullSafe(F.lit(y)) & F.col("month").eqNullSafe(F.lit(m)) for y, m in months], F.lit(False))


def refresh_sales(spark: SparkSession, root: str, delivery: DataFrame) -> DataFrame:
    """Add the clean lines of a later delivery to the stored clean table, but for those it already has.

    A line is known if all its columns equal those of a stored one. New lines are
    added as often as the delivery holds them, as further files of their months;
    what is stored isn't rewritten, and of it only the delivery's months are read.
    The same delivery again adds nothing.
    """
    new = cleaning.clean_sales(delivery)
    months = [tuple(r) for r in new.select("year", "month").distinct().collect()]
    # The other columns follow from these.
    known = read_sales(spark, root).filter(in_months(months)).select(*RAW_COLUMNS, "year", "month")
    same = [new[c].eqNullSafe(known[c]) for c in (*RAW_COLUMNS, "year", "month")]
    line = F.xxhash64(*RAW_COLUMNS)
    added = new.join(keep_likely(known, line, new.select(line)), reduce(and_, same), "left_anti")
    added.hint("rebalance", "year", "month").write.mode("append").partitionBy("year", "month").parquet(table_path(root, SALES))
    return read_sales(spark, root)


def sales_from_csv(spark: SparkSession, path: str, root: str) -> StageResult:
    """From a CSV file with a header, or a folder of its parts, to the stored clean table.

    Malformed lines are kept with their text in the table `quarantine`.
    """
    lines, fields = read_csv_lines(spark, path)
    parsed = ingest_csv_lines(spark, lines, table_path(root, "parsed"), table_path(root, "quarantine"), fields)
    return clean_stage(parsed, root)


def store_product_sums(spark: SparkSession, root: str) -> DataFrame:
    """Store the sums of every product, from which both its sales and its rotation follow, and read them back."""
    return spark.read.parquet(write_table(kpis.product_sums(read_sales(spark, root)), table_path(root, "product_sums")))


def kpi_stage(spark: SparkSession, root: str, products: DataFrame | None = None) -> StageResult:
    """`products` may give the stored product sums, which are otherwise formed from the clean table."""
    result = StageResult()
    sales = read_sales(spark, root)
    outputs = {
        "top_products": kpis.top_products(sales, sums=products),
        "countries": kpis.country_sales(sales),
        "monthly_cash_flow": kpis.monthly_cash_flow(sales),
        "stockout_alerts": inventory.top_stockout_risk(sales),
    }
    side_by_side(*[(lambda df=df, name=name: store(df, root, name, result))
                   for name, df in outputs.items()])
    report({"ticket_stats": kpis.ticket_stats(sales), "segment_summary": customers.segment_summary(sales)}, root, result)
    return result


def inventory_stage(spark: SparkSession, root: str, before: int = 2010,
                    after: int = 2011, products: DataFrame | None = None) -> StageResult:
    """`products` as for `kpi_stage`."""
    result = StageResult()
    sales = read_sales(spark, root)
    side_by_side(
        lambda: store(inventory.top_rotation(sales, sums=products), root, "top_rotation", result),
        lambda: store(inventory.top_variability(sales), root, "top_variability", result),
    )
    report({
        "segment_counts": customers.segment_counts(sales),
        "top_b2b_customers": customers.top_b2b_customers(sales),
        "discontinued_products": inventory.discontinued_products(sales, before, after),
    }, root, result)
    return result


def segment_customers(sales: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """The customer table: RFM, quintile scores, rule-based type and k-means cluster."""
    typed = customers.customer_types(
        customers.rfm_quintile_scores(customers.customer_rfm(sales))
    )
    return clustering.rfm_kmeans_clusters(typed, k=k, seed=seed).select(*SEGMENT_COLUMNS)


def segmentation_stage(spark: SparkSession, root: str, k: int = 4, seed: int = 42) -> StageResult:
    result = StageResult()
    sales = read_sales(spark, root)
    store(segment_customers(sales, k, seed), root, SEGMENT_TABLE, result)
    table = spark.read.parquet(result.stored[SEGMENT_TABLE])
    report({
        "cluster_profile": clustering.cluster_profile(table),
        "customer_type_distribution": customers.customer_type_distribution(table),
        "top_vip_customers": customers.top_vip_customers(table),
        "top_rfm_customers": customers.top_rfm_customers(table),
    }, root, result)
    return result


DASHBOARD_EXPORTS = {
    "products": "top_products",
    "countries": "top_countries",
    "monthly": "monthly_cash_flow",
    "rfm": SEGMENT_TABLE,
    "alerts": "stockout_alerts",
}


def store_dashboard_inputs(spark: SparkSession, root: str) -> dict[str, str]:
    """Compute and store the five dashboard inputs alone, from the stored clean table. Returns export -> path."""
    sales, result = read_sales(spark, root), StageResult()
    outputs = {
        "top_products": kpis.top_products(sales),
        "top_countries": kpis.top_countries(sales),
        "monthly_cash_flow": kpis.monthly_cash_flow(sales),
        SEGMENT_TABLE: segment_customers(sales),
        "stockout_alerts": inventory.top_stockout_risk(sales),
    }
    side_by_side(*[(lambda df=df, name=name: store(df, root, name, result)) for name, df in outputs.items()])
    return {export: result.stored[name] for export, name in DASHBOARD_EXPORTS.items()}


def export_dashboard(spark: SparkSession, root: str, export_root: str,
                     sources: dict[str, str]) -> DataFrame:
    """Write the five dashboard inputs as CSV folders, side by side; return (export, rows)."""
    def export_one(export: str, path: str) -> tuple[str, int]:
        df = spark.read.parquet(path)
        export_csv(df, table_path(export_root, export))
        return export, df.count()

    rows = side_by_side(*[(lambda e=e, p=p: export_one(e, p)) for e, p in sources.items()])
    schema = T.StructType([T.StructField("export", T.StringType()),
                           T.StructField("rows", T.LongType())])
    return spark.createDataFrame(rows, schema)


def downstream_stages(spark: SparkSession, root: str, export_root: str | None = None,
                      before: int = 2010, after: int = 2011) -> dict[str, str]:
    """Every stage after cleaning, from the stored clean table. Returns stored paths."""
    stored: dict[str, str] = {}
    sales = read_sales(spark, root)
    extra = StageResult()
    # Counting each product's sale times is the largest grouping of the flow, so two stages share it.
    products = store_product_sums(spark, root)
    # The three stages read only stored tables, so they run side by side.
    kpi, inv, seg = side_by_side(
        lambda: kpi_stage(spark, root, products),
        lambda: inventory_stage(spark, root, before, after, products),
        lambda: segmentation_stage(spark, root),
    )
    extras = {
        "ticket_stats": kpi.reported["ticket_stats"],
        "segment_summary": kpi.reported["segment_summary"],
        "top_countries": kpis.top_countries(sales),
        "discontinued_products": inv.reported["discontinued_products"],
    }
    side_by_side(*[
        (lambda df=df, name=name: store(df, root, name, extra)) for name, df in extras.items()
    ])
    stored.update(kpi.stored)
    stored.update(inv.stored)
    stored.update(seg.stored)
    stored.update(extra.stored)
    if export_root is not None:
        export_dashboard(spark, root, export_root,
                         {e: stored[name] for e, name in DASHBOARD_EXPORTS.items()})
    return stored


FULL_RUN_RESULTS = (
    "sales", "cleaning_funnel", "ticket_stats", "top_products", "top_countries",
    "monthly_cash_flow", "segment_summary", "stockout_alerts", "top_rotation",
    "top_variability", "discontinued_products", "customer_segments",
)


def full_batch_run(spark: SparkSession, raw_path: str, root: str,
                   export_root: str | None = None) -> DataFrame:
    """Raw extract -> clean table -> every stage -> dashboard CSVs; returns the manifest."""
    raw = read_raw_extract(spark, raw_path)
    stored = dict(clean_stage(raw, root).stored)
    stored.update(downstream_stages(spark, root, export_root or table_path(root, "dashboard")))
    return manifest(spark, stored, FULL_RUN_RESULTS)


def resume_after_stop(spark: SparkSession, root: str, export_root: str | None = None) -> DataFrame:
    """Rerun every stage after cleaning from the stored clean table alone.

    Outputs are replaced in full, so partial or stale tables of an earlier
    attempt disappear. If cleaning itself was stopped, an error says so.
    """
    if not is_clean_finished(spark, root):
        raise FileNotFoundError(f"cleaning was not finished at {root}: run the flow from the raw extract")
    stored = downstream_stages(spark, root, export_root or table_path(root, "dashboard"))
    stored["cleaning_funnel"] = table_path(root, "cleaning_funnel")
    names = [n for n in FULL_RUN_RESULTS if n != SALES]
    return manifest(spark, stored, names)
