"""The batch flow and the streams survive stops, reruns and replays.

The batch manifest must agree with the standalone jobs, a rerun must replace
rather than add, and a stream stopped part-way (or whose last commit was
lost) must end with exactly the rows of one batch run over the same input.
"""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from conftest import SMALL
from rows import as_multiset
from tillroll import jobs
from tillroll.operators import inventory
from tillroll.operators import sales as kpis
from tillroll.plans import batch
from tillroll.sources.tables import path_exists, read_csv_export, scratch_path
from tillroll.streaming import aggregates as live
from tillroll.streaming.clean import read_clean_table, run_to_end, start_clean_sales_stream

RAW = os.path.join(SMALL, "invoice_lines.parquet")


def _manifest(df):
    return {r.result: r.rows for r in df.collect()}


def test_full_batch_run_agrees_with_the_standalone_jobs(spark):
    root = scratch_path(spark, "flow-test")
    first = _manifest(batch.full_batch_run(spark, RAW, root))
    expected = {
        "sales": jobs.sales_of(spark, SMALL).count(),
        "cleaning_funnel": 4,
        "ticket_stats": jobs.ticket_stats(spark, SMALL).count(),
        "top_products": jobs.top_products(spark, SMALL).count(),
        "top_countries": jobs.top_countries(spark, SMALL).count(),
        "monthly_cash_flow": jobs.monthly_cash_flow(spark, SMALL).count(),
        "segment_summary": jobs.segment_summary(spark, SMALL).count(),
        "stockout_alerts": jobs.top_stockout_risk(spark, SMALL).count(),
        "top_rotation": jobs.top_rotation(spark, SMALL).count(),
        "top_variability": jobs.top_variability(spark, SMALL).count(),
        "discontinued_products": jobs.discontinued_products(spark, SMALL).count(),
        "customer_segments": jobs.customer_rfm(spark, SMALL).count(),
    }
    assert first == expected
    # Running again over the same folder replaces every output.
    assert _manifest(batch.full_batch_run(spark, RAW, root)) == expected
    assert batch.read_sales(spark, root).count() == expected["sales"]
    resumed = _manifest(batch.resume_after_stop(spark, root))
    assert resumed == {k: v for k, v in expected.items() if k != "sales"}
    # The dashboard CSVs read back to the stored Parquet tables.
    for export, name in batch.DASHBOARD_EXPORTS.items():
        stored = spark.read.parquet(batch.table_path(root, name))
        back = read_csv_export(spark, batch.table_path(root, f"dashboard/{export}"), stored.schema)
        assert as_multiset([r.asDict() for r in back.collect()], stored.columns) == \
            as_multiset([r.asDict() for r in stored.collect()], stored.columns)


def test_resume_job_replaces_stale_and_partial_outputs(spark):
    resumed = _manifest(jobs.resume_after_stop(spark, SMALL))
    assert resumed["top_countries"] == jobs.top_countries(spark, SMALL).count()
    assert resumed["customer_segments"] == jobs.customer_rfm(spark, SMALL).count()


def test_a_run_forms_the_product_sums_once(spark, monkeypatch):
    root, form, formed = scratch_path(spark, "sums-test"), kpis.product_sums, []
    batch.clean_stage(jobs.raw_lines(spark, SMALL), root)
    for module in (kpis, inventory):
        monkeypatch.setattr(module, "product_sums", lambda *given: formed.append(given) or form(*given))
    batch.downstream_stages(spark, root)
    assert len(formed) == 1
    sales = batch.read_sales(spark, root)
    for name, want in (("top_products", kpis.top_products(sales)), ("top_rotation", inventory.top_rotation(sales))):
        assert spark.read.parquet(batch.table_path(root, name)).collect() == want.collect()


def _staged_parts(spark, parts=4):
    """The small extract split into Parquet part files, and an empty landing folder."""
    staging = scratch_path(spark, "staging")
    spark.read.parquet(RAW).repartition(parts).write.parquet(staging)
    files = sorted(f for f in os.listdir(staging.removeprefix("file:")) if f.endswith(".parquet"))
    landing = scratch_path(spark, "landing").removeprefix("file:")
    os.makedirs(landing)
    return staging.removeprefix("file:"), files, landing


def _land(staging: str, files, landing: str) -> None:
    for name in files:
        shutil.copy(os.path.join(staging, name), os.path.join(landing, name))


def _drop_last_commit(checkpoint: str) -> None:
    commits = os.path.join(checkpoint.removeprefix("file:"), "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    # The local file system keeps a checksum file beside each commit; a lost
    # commit loses it too.
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_clean_stream_stop_restart_and_replay_give_one_copy(spark):
    staging, files, landing = _staged_parts(spark)
    root = scratch_path(spark, "stream-test")
    table, checkpoint = f"{root}/sales", f"{root}/checkpoint"

    def run():
        run_to_end(start_clean_sales_stream(spark, landing, table, checkpoint,
                                            max_files_per_trigger=1))

    _land(staging, files[:2], landing)
    run()
    partial = read_clean_table(spark, table).count()
    want = jobs.sales_of(spark, SMALL)
    assert 0 < partial < want.count()
    # The stream stopped; more files land and it starts again from its checkpoint.
    _land(staging, files[2:], landing)
    run()
    # A lost commit makes the last batch run again; it must overwrite itself.
    _drop_last_commit(checkpoint)
    run()
    got = read_clean_table(spark, table)
    assert as_multiset([r.asDict() for r in got.collect()], got.columns) == \
        as_multiset([r.asDict() for r in want.collect()], want.columns)


def test_state_stream_restart_matches_batch_monthly_cash_flow(spark):
    staging, files, landing = _staged_parts(spark, parts=3)
    root = scratch_path(spark, "state-test")
    log, checkpoint = f"{root}/state", f"{root}/checkpoint"

    def run():
        run_to_end(live.start_state_stream(spark, live.MONTHLY, landing, log, checkpoint,
                                           max_files_per_trigger=1))

    _land(staging, files[:1], landing)
    run()
    live.merge_state(spark, live.MONTHLY, log)  # a single batch can still be replayed
    assert not path_exists(spark, f"{log}_merged")
    _land(staging, files[1:], landing)
    run()
    live.merge_state(spark, live.MONTHLY, log)
    assert path_exists(spark, f"{log}_merged")
    _drop_last_commit(checkpoint)
    run()
    updates = live._updates(spark, live.MONTHLY, log)
    assert {r.batch_id for r in updates.select("batch_id").distinct().collect()} == {1, 2}
    live.merge_state(spark, live.MONTHLY, log)
    got = live.monthly_cash_flow_view(spark, log)
    want = jobs.monthly_cash_flow(spark, SMALL)
    assert got.columns == want.columns
    assert as_multiset([r.asDict() for r in got.collect()], got.columns) == \
        as_multiset([r.asDict() for r in want.collect()], want.columns)
    assert got.filter(F.col("year").isNull()).count() == 0


def test_product_stream_keeps_no_state_between_batches(spark):
    staging, files, landing = _staged_parts(spark, parts=2)
    root = scratch_path(spark, "product-test")
    log, checkpoint = f"{root}/state", f"{root}/checkpoint"
    _land(staging, files, landing)
    run_to_end(live.start_state_stream(spark, live.PRODUCT, landing, log, checkpoint, max_files_per_trigger=1))
    assert path_exists(spark, f"{checkpoint}/commits/1")
    assert not path_exists(spark, f"{checkpoint}/state")
    got, want = live.product_sales_view(spark, log), jobs.product_sales(spark, SMALL)
    assert as_multiset([r.asDict() for r in got.collect()], got.columns) == \
        as_multiset([r.asDict() for r in want.collect()], want.columns)
