"""Check that streaming jobs process each file exactly once, even after failing just before a commit."""

from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lapsewise.models.storage import read_model
from lapsewise.plans.streams import stream_export_ingest
from lapsewise.plans.streams_sql import STREAM_PROFILES, STREAM_RISK_SCORES
from lapsewise.sources.export_files import write_export_files
from lapsewise.sources.tables import TABLES, read_table
from lapsewise.streaming.customers import ProfileStream, RiskScoreStream
from lapsewise.streaming.exports import ExportIngest
from tests import brute_force
from tests.odd_exports import HEADER, RECORD, generate_edge_case_exports
from tests.support import (
    as_dicts,
    assert_same_rows,
    get_data_dir,
    connect_duckdb,
    make_df,
    index_by_key,
)


def inject_failure_before_commit(job):
    """Run the job and fail it after a micro-batch is processed but before Spark commits it."""
    original_process = job.process

    def process_and_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "process", process_and_fail)
        with pytest.raises(StreamingQueryException, match="stopped"):
            job.run()


def append_to_inbox(spark, data_dir, table_name, job):
    read_table(spark, data_dir, table_name).write.mode("append").parquet(job.inbox)


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "inbox"), str(tmp_path / "home")


def test_profile_stream_is_idempotent_on_micro_batch_replay(spark, odd_dir, folders):
    job = ProfileStream(spark, *folders)
    append_to_inbox(spark, odd_dir, "new_card_sales", job)
    inject_failure_before_commit(job)

    restarted = ProfileStream(spark, *folders)
    append_to_inbox(spark, odd_dir, "card_sales", restarted)
    restarted.run()

    expected = connect_duckdb(odd_dir).sql(STREAM_PROFILES).to_arrow_table()
    assert_same_rows(restarted.profile(), expected)


def test_risk_scores_preserve_initial_band_after_restart(spark, odd_dir, folders):
    model = read_model(spark, odd_dir, "boosted")
    history_df = read_table(spark, odd_dir, "card_sales")
    job = RiskScoreStream(spark, *folders, model)
    append_to_inbox(spark, odd_dir, "new_card_sales", job)
    with pytest.raises(StreamingQueryException, match="Load the sales history"):
        job.run()
    job.start_from(history_df)
    inject_failure_before_commit(job)

    restarted = RiskScoreStream(spark, *folders, model)
    restarted.start_from(history_df)
    restarted.run()

    expected = connect_duckdb(odd_dir).sql(STREAM_RISK_SCORES).to_arrow_table()
    assert_same_rows(restarted.predictions(), expected)


def test_exports_are_appended_once_and_invalid_files_do_not_fail_stream(spark, folders):
    files = generate_edge_case_exports()
    job = ExportIngest(spark, *folders)
    assert job.sales().isEmpty()
    write_export_files(make_df(spark, files[10:], TABLES["export_files"]), job.inbox)
    inject_failure_before_commit(job)

    write_export_files(make_df(spark, files[:12], TABLES["export_files"]), job.inbox)
    job.run()

    reports, sales_per_file = zip(*map(brute_force.load_export, files))
    assert_same_rows(job.sales(), [row for rows in sales_per_file for row in rows])
    rejected_ids = {
        report["file_id"] for report in reports if report["status"] != "accepted"
    }
    assert set(index_by_key(job.rejected_files(), "file_id")) == rejected_ids


def test_ingest_run_quarantines_each_rejected_file_once(spark, folders):
    def read_quarantined_ids():
        tables = map(pq.read_table, Path(job.home).glob("quarantine/*/rejected_files"))
        return sorted(
            file_id for table in tables for file_id in table["file_id"].to_pylist()
        )

    job = ExportIngest(spark, *folders)
    files_df = read_table(spark, get_data_dir("sf0.01"), "export_files")
    reports = [brute_force.load_export(file)[0] for file in as_dicts(files_df)]
    rejected_ids = sorted(
        row["file_id"] for row in reports if row["status"] != "accepted"
    )
    write_export_files(files_df, job.inbox)
    job.run()
    assert read_quarantined_ids() == rejected_ids and len(rejected_ids) == 13

    Path(job.inbox, "late").mkdir()
    for name in ("late/nested.csv", "_hidden.csv"):
        Path(job.inbox, name).write_text(f"{HEADER}\n{RECORD}", "utf-8")
    ExportIngest(spark, *folders).run()

    assert read_quarantined_ids() == rejected_ids
    assert job.sales().count() == sum(row["loaded_records"] for row in reports) + 2


def test_ingested_sales_are_aggregated_by_month_and_region(spark, exported_sales):
    groups = defaultdict(list)
    for row in exported_sales:
        groups[row["sale_ts"].date().replace(day=1), row["region"]].append(row)
    expected = [
        {
            "sale_month": month,
            "region": region,
            "sale_rows": len(rows),
            "files": len({row["file_id"] for row in rows}),
            "customers": len({row["customer_id"] for row in rows}),
            "net_total": float(sum(row["net_amount"] or 0 for row in rows)),
        }
        for (month, region), rows in groups.items()
    ]
    assert_same_rows(stream_export_ingest(spark, get_data_dir("sf0.01")), expected)
