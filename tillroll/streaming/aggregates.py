"""Streaming KPIs kept current while invoice lines arrive: monthly cash flow, RFM, products.

Each KPI needs distinct counts (invoices per month, invoices per customer,
sale times per product), which a streaming aggregation cannot keep
directly. So each stream logs exact partial sums at the grain where the
distinct key is part of the group key:

* monthly cash flow: (year, month, invoice, customer_id) -> amount
* customer RFM: (customer_id, invoice) -> amount, latest invoice time
* product sales: (stock_code, description, invoice_ts) -> units, amount, lines

Each micro-batch logs the sums of its own lines, idempotently per batch (see
`sinks`). The current value of a group is the sum over the log, rolled up by
the same operators the batch jobs use, so a late line restates its month (and
the growth and seasonality of the others) or its customer whenever it arrives.

Nothing is kept in memory between micro-batches: a stream needs no state store,
however many groups there are, and a large micro-batch runs like a batch job. A
log and checkpoint of a version that kept state can't be continued; start anew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.schema import PRODUCT_KEY, SALES_SCHEMA
from tillroll.operators import cleaning, customers
from tillroll.operators import sales as kpis
from tillroll.sources.tables import path_exists
from tillroll.streaming.clean import AVAILABLE_NOW, read_raw_stream
from tillroll.streaming.sinks import BATCH, batch_partition_writer


@dataclass(frozen=True)
class StateSpec:
    """Group key and exact partial aggregates one KPI stream keeps."""

    name: str
    keys: tuple[str, ...]
    # (output column, aggregate function name, input column)
    aggregates: tuple[tuple[str, str, str], ...]

    def columns(self) -> list[Column]:
        return [getattr(F, fn)(F.col(src)).alias(name) for name, fn, src in self.aggregates]

    def merged(self, parts: DataFrame) -> DataFrame:
        """One row per group from partial sums, in the same types."""
        kinds = {f.name: f.dataType for f in parts.schema}
        together = {name: F.max(name) if fn == "max" else F.sum(name) for name, fn, _ in self.aggregates}
        return parts.groupBy(*self.keys).agg(*[c.cast(kinds[name]).alias(name) for name, c in together.items()])


MONTHLY = StateSpec(
    "monthly_cash_flow",
    ("year", "month", "invoice", "customer_id"),
    (("amount", "sum", "amount"),),
)
CUSTOMER = StateSpec(
    "customer_rfm",
    ("customer_id", "invoice"),
    (("amount", "sum", "amount"), ("invoice_ts", "max", "invoice_ts")),
)
PRODUCT = StateSpec(
    "product_sales",
    (*PRODUCT_KEY, "invoice_ts"),
    (("units", "sum", "quantity"), ("revenue", "sum", "amount"), ("lines", "count", "invoice_ts")),
)


def start_state_stream(spark: SparkSession, spec: StateSpec, source: str, log: str,
                       checkpoint: str, max_files_per_trigger: int | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Clean the lines landing in `source` and keep `spec`'s partial sums current in `log`."""
    clean = cleaning.clean_sales(read_raw_stream(spark, source, max_files_per_trigger))
    write = batch_partition_writer(log, spec.name, dealt=True)

    def add(lines: DataFrame, batch_id: int) -> None:
        write(lines.groupBy(*spec.keys).agg(*spec.columns()), batch_id)

    return (
        clean.writeStream.queryName(f"{spec.name}_state")
        .foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def _merged(log: str) -> str:
    return f"{log}_merged"


def _updates(spark: SparkSession, spec: StateSpec, log: str) -> DataFrame:
    """The last merge of the log, and the updates of the batches after it."""
    sums = spark.createDataFrame([], SALES_SCHEMA).groupBy(*spec.keys).agg(*spec.columns()).schema
    schema = T.StructType([*sums.fields, T.StructField(BATCH, T.LongType())])
    updates = spark.read.schema(schema).parquet(log)
    if not path_exists(spark, _merged(log)):
        return updates
    merges = spark.read.schema(schema).parquet(_merged(log))
    until = merges.agg(F.max(BATCH)).first()[0]
    return updates if until is None else updates.filter(F.col(BATCH) > until).unionByName(merges.filter(F.col(BATCH) == until))


def current_state(spark: SparkSession, spec: StateSpec, log: str) -> DataFrame:
    """The current partial sums of every group; none if no clean line has arrived."""
    return spec.merged(_updates(spark, spec, log))


def merge_state(spark: SparkSession, spec: StateSpec, log: str) -> None:
    """Merge the update log, so that reading it doesn't take longer with every micro-batch.

    Run it from time to time, also while the stream runs. The merge holds each group
    once. Readers then take it and the batches after it; folders of earlier batches and
    merges are no longer read. The newest batch is left out, as a stop can replay it.
    """
    updates = _updates(spark, spec, log)
    *settled, newest = sorted(r[0] for r in updates.select(BATCH).distinct().collect()) or [None]
    if len(settled) > 1:
        state = spec.merged(updates.filter(F.col(BATCH) < newest))
        batch_partition_writer(_merged(log), spec.name, dealt=True)(state, settled[-1])


def monthly_cash_flow_view(spark: SparkSession, log: str) -> DataFrame:
    """Monthly cash flow over everything that has arrived.

    Summing per-invoice partial amounts gives the month's revenue exactly,
    and each invoice and customer of a month is a distinct group key.
    """
    return kpis.monthly_cash_flow(current_state(spark, MONTHLY, log))


def customer_rfm_view(spark: SparkSession, log: str) -> DataFrame:
    """Recency, frequency and monetary value per customer over everything that has arrived.

    The as-of time is the latest clean sale so far, so every customer's
    recency moves when a newer line arrives.
    """
    return customers.customer_rfm(current_state(spark, CUSTOMER, log))


def product_sales_view(spark: SparkSession, log: str) -> DataFrame:
    """Product units, revenue and velocity over everything that has arrived.

    Logged sums count like lines, so they needn't be merged first; shares use
    the current total revenue.
    """
    parts = _updates(spark, PRODUCT, log).withColumnsRenamed({"units": "quantity", "revenue": "amount"})
    return kpis.product_measures(kpis.product_sums(parts, lines=F.col("lines")), kpis.revenue_total(parts))
