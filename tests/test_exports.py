"""Tests for CSV export ingestion: encodings, header validation, strict loading and quarantine."""

import random
from collections import defaultdict
from datetime import datetime
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lapsewise.jobs.load import LoadRules, load_exports
from lapsewise.operators.export_records import REQUIRED_HEADERS, detect_encodings
from lapsewise.plans import ingest
from lapsewise.plans.customers_sql import CUSTOMER_PROFILE
from lapsewise.plans.datasets import prepare_datasets, prepare_guarded_runs
from lapsewise.sources.export_files import spool_exports
from lapsewise.sources.export_pieces import read_chunks
from lapsewise.sources.tables import TABLES, table_path
from tests import brute_force
from tests.odd_exports import (
    HEADER,
    RECORD,
    generate_edge_case_exports,
    generate_random_export,
)
from tests.odd_tables import write_parquet_tables
from tests.support import (
    as_dicts,
    assert_same_rows,
    get_data_dir,
    make_df,
    index_by_key,
)

EXPORT_FILES_SCHEMA = TABLES["export_files"]


@pytest.fixture(scope="module", params=["odd", "sample"])
def folder(request, spark, tmp_path_factory):
    if request.param == "sample":
        return get_data_dir("sf0.01")
    return write_parquet_tables(
        tmp_path_factory.mktemp("exports"),
        {"export_files": generate_edge_case_exports()},
    )


@pytest.fixture
def files(folder):
    return pq.read_table(table_path(folder, "export_files")).to_pylist()


def test_decodes_files_and_rewrites_as_utf8(spark, folder, files, tmp_path):
    expected = []
    for file in files:
        encoding, had_bom, text = brute_force.decode(file["content"])
        sizes = {"byte_count": len(file["content"]), "char_count": len(text)}
        encoding_info = {
            "file_id": file["file_id"],
            "encoding": encoding,
            "had_bom": had_bom,
        }
        expected.append({**encoding_info, **sizes, "text": text})

    assert_same_rows(
        ingest.export_encoding_detect(spark, folder, str(tmp_path)), expected
    )
    written = {path.name: path.read_bytes() for path in (tmp_path / "utf8").iterdir()}
    assert written == {
        f"file-id-{row['file_id']}.csv": row["text"].encode() for row in expected
    }


def test_overlong_surrogate_and_truncated_sequences_are_invalid_utf8(spark):
    rng = random.Random(3)
    boundary_bytes = b"\x00a\x7f\x80\x8f\x90\x9f\xa0\xbb\xbf\xc0\xc1\xc2\xdf\xe0\xed\xef\xf0\xf4\xf5\xff"
    contents = [
        bytes(rng.choices(boundary_bytes, k=rng.randint(1, 4))) for _ in range(20_000)
    ]
    rows = (
        {"file_id": file_id, "content": content}
        for file_id, content in enumerate(contents)
    )

    for row in as_dicts(detect_encodings(make_df(spark, rows, EXPORT_FILES_SCHEMA))):
        actual = row["encoding"], row["had_bom"], row["text"]
        assert actual == brute_force.decode(contents[row["file_id"]])


def test_validates_headers(spark, folder, files):
    expected = []
    for file in files:
        header = (brute_force.parse_csv_records(file["content"]) or [[]])[0]
        names = [name.strip().upper() for name in header]
        missing = [name for name in REQUIRED_HEADERS if name not in names]
        expected.append(
            {
                "file_id": file["file_id"],
                "column_count": len(header),
                "tidied_count": sum(
                    normalized != raw for normalized, raw in zip(names, header)
                ),
                "ignored_count": sum(
                    name not in REQUIRED_HEADERS or name in names[:index]
                    for index, name in enumerate(names)
                ),
                "missing_columns": ",".join(missing),
                "header_ok": not missing,
            }
        )
    assert_same_rows(ingest.export_header_check(spark, folder), expected)


def test_load_report_covers_every_file(spark, folder, files):
    expected = [brute_force.load_export(file)[0] for file in files]
    assert_same_rows(ingest.export_load_report(spark, folder), expected)


def test_loads_accepted_files_and_quarantines_rejected_files(
    spark, folder, files, tmp_path
):
    expected_loads = [brute_force.load_export(file) for file in files]

    sales_df = ingest.load_clean_exports(spark, folder, str(tmp_path))

    assert_same_rows(sales_df, [row for _, rows in expected_loads for row in rows])
    rejected = pq.read_table(tmp_path / "quarantine" / "rejected_files").to_pylist()
    assert {row["file_id"]: row["status"] for row in rejected} == {
        report["file_id"]: report["status"]
        for report, _ in expected_loads
        if report["status"] != "accepted"
    }


def test_quarantine_records_rejection_reasons(spark, tmp_path):
    inbox = tmp_path / "in"
    inbox.mkdir()
    bad_record = RECORD.replace("100.5", '"12,5"')
    (inbox / "día 1+2.csv").write_text(f"{HEADER}\n{RECORD}\n{bad_record}\n", "utf-8")
    (inbox / "narrow.csv").write_text(HEADER.replace("EDAD,SEXO,", ""))

    assert load_exports(spark, str(inbox), str(tmp_path)).sales.isEmpty()

    rejected = index_by_key(pq.read_table(tmp_path / "rejected_files"), "file_name")
    assert rejected["narrow.csv"]["reason"] == "Missing columns: EDAD,SEXO"
    assert rejected["día 1+2.csv"]["reason"] == "Bad records: 1"
    (bad_row,) = pq.read_table(tmp_path / "bad_values").to_pylist()
    assert (bad_row["record"], bad_row["column_name"], bad_row["raw_value"]) == (
        bad_record,
        "net_amount",
        "12,5",
    )


def test_same_file_name_in_different_directories_loads_separately(spark, tmp_path):
    for store, content in enumerate(
        [f"{HEADER}\n{RECORD}", f"{HEADER}\n{RECORD}x", ""]
    ):
        (tmp_path / f"store {store}").mkdir()
        (tmp_path / f"store {store}" / "100%.csv").write_text(content, "utf-8")

    result = load_exports(spark, f"{tmp_path}/store*/*.csv", str(tmp_path))

    statuses = sorted(row["status"] for row in as_dicts(result.report))
    assert (statuses, result.sales.count()) == (
        ["accepted", "bad_values", "missing_columns"],
        1,
    )


def test_lenient_load_of_single_file_with_custom_date_format(spark, tmp_path):
    path = tmp_path / "sales.csv"
    rules = LoadRules(date_formats=["dd.MM.yyyy"], lenient=True)
    path.write_text(
        f"{HEADER}\n{RECORD.replace('2024-01-15', '02.03.2024')}x\n", "latin-1"
    )

    (row,) = as_dicts(load_exports(spark, str(path), str(tmp_path), rules).sales)

    assert (row["sale_ts"].isoformat(), row["region"]) == (
        "2024-03-02T00:00:00",
        "Ñuble",
    )
    assert row["tickets"] is None
    assert pq.read_table(tmp_path / "bad_values")["raw_value"].to_pylist() == ["1x"]


def assert_load_matches_reference(result, files):
    reports, sales = zip(*map(brute_force.load_export, files))
    assert_same_rows(result.report, list(reports))
    assert_same_rows(result.sales, [row for rows in sales for row in rows])


def make_file_rows(contents):
    return [
        {"file_id": file_id, "file_name": f"file-id-{file_id}.csv", "content": content}
        for file_id, content in enumerate(contents)
    ]


@pytest.mark.parametrize("range_bytes", [1, 2, 61])
def test_results_are_independent_of_byte_range_size(spark, tmp_path, range_bytes):
    contents = (file["content"] for file in generate_edge_case_exports())
    files = make_file_rows(
        content for content in contents if len(content) < 10_000 * range_bytes
    )
    (tmp_path / "in").mkdir()
    for file in files:
        (tmp_path / "in" / file["file_name"]).write_bytes(file["content"])

    result = load_exports(
        spark, f"{tmp_path}/in", str(tmp_path), LoadRules(range_bytes=range_bytes)
    )

    assert_load_matches_reference(result, files)


def test_loads_empty_unordered_and_arbitrarily_split_blocks(
    spark, like_a_cluster, tmp_path
):
    rng = random.Random(6)
    files = make_file_rows(f["content"] for f in generate_edge_case_exports())
    blocks = []
    for file in files:
        size = len(file["content"])
        split_offsets = sorted(
            [0, 0, 1, 2, size, *(rng.randint(0, size) for _ in range(40))]
        )
        for index, (start, end) in enumerate(pairwise(split_offsets)):
            block_keys = {"block_no": index // 2 * 7, "block_id": len(blocks)}
            blocks.append({**file, **block_keys, "content": file["content"][start:end]})
    blocks_df = make_df(
        spark, rng.sample(blocks, len(blocks)), TABLES["large_export_blocks"]
    )

    result = load_exports(spark, blocks_df, str(tmp_path), LoadRules(range_bytes=500))

    assert_load_matches_reference(result, files)


def test_loading_sample_blocks_matches_loading_whole_files(spark):
    blocks = pq.read_table(table_path(get_data_dir("sf0.01"), "large_export_blocks"))
    contents = defaultdict(bytes)
    for block in blocks.sort_by("block_no").to_pylist():
        contents[block["file_id"]] += block["content"]
    files = [
        {"file_id": file_id, "file_name": "", "content": content}
        for file_id, content in contents.items()
    ]

    expected = [row for file in files for row in brute_force.load_export(file)[1]]
    assert_same_rows(ingest.load_large_export(spark, get_data_dir("sf0.01")), expected)


def test_large_files_are_split_across_partitions(spark):
    records = f"{RECORD}\n" * 3000
    contents = [f'{HEADER}\n"{records}'.encode(), f'{HEADER}\n"{records}"\n'.encode()]
    files = make_file_rows([*contents, generate_random_export(random.Random(4), 3000)])

    chunks_df = read_chunks(
        spool_exports(make_df(spark, files, EXPORT_FILES_SCHEMA)), 5000, 100_000
    )

    rows = as_dicts(chunks_df.withColumn("task", F.spark_partition_id()))
    errors_by_file = {row["file_id"]: row["fault"] for row in rows}
    assert errors_by_file == {0: "unclosed_quote", 1: "oversized_record", 2: None}
    assert max(len(row["content"]) for row in rows) < 6000
    assert len({row["task"] for row in rows if row["file_id"] == 2}) > 5


def test_loads_hidden_and_nested_exports(spark, tmp_path):
    export_files = ["_hidden.csv", "sub/deeper/nested.txt"]
    metadata_files = ["_SUCCESS", "sub/.nested.txt.crc"]
    (tmp_path / "in" / "sub" / "deeper").mkdir(parents=True)
    for name in export_files + metadata_files:
        (tmp_path / "in" / name).write_text(f"{HEADER}\n{RECORD}", "utf-8")

    report = as_dicts(load_exports(spark, f"{tmp_path}/in", str(tmp_path)).report)

    loaded_counts = {row["file_name"]: row["loaded_records"] for row in report}
    assert loaded_counts == {"_hidden.csv": 1, "nested.txt": 1}
    with pytest.raises(FileNotFoundError):
        load_exports(spark, f"{tmp_path}/absent", str(tmp_path))


def test_failed_run_preserves_previous_profile(spark, tmp_path):
    times = ["15 10:30", "15 10:30:00", "15T10:30:00.000", "16 10:30:00.000001"]
    valid_csv = "\n".join(
        [HEADER, *(RECORD.replace("15,", f"{time},") for time in times)]
    )
    missing_card_csv = f"{HEADER}\n{RECORD.replace('007', '')}"
    files = make_file_rows(
        text.encode()
        for text in ["", valid_csv, '"', f"{valid_csv}x", missing_card_csv]
    )
    blocks = [{**file, "block_id": file["file_id"], "block_no": 0} for file in files]

    runs_df = prepare_guarded_runs(
        spark, write_parquet_tables(tmp_path, {"large_export_blocks": blocks})
    )

    published_stats = (1, 1, 0, 2, 402.0, datetime(2024, 1, 16, 10, 30, 0, 1))
    assert runs_df.collect() == [
        (0, "missing_columns", *[None] * 6),
        (1, "published", *published_stats),
        (2, "unclosed_quote", *published_stats),
        (3, "bad_values", *published_stats),
        (4, "no_valid_rows", *published_stats),
    ]
