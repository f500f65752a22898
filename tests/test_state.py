"""Check that state is independent of batching and order, and tolerates replays and failures."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lapsewise.plans.incremental_sql import (
    CUSTOMER_STATE_UPSERT,
    LATEST_PREDICTIONS_UPSERT,
    PROFILE_REFRESH,
)
from lapsewise.plans.streams_sql import STREAM_LAPSE_ALERTS, STREAM_PROFILES
from lapsewise.sources.filesystem import SharedPath
from lapsewise.sources.tables import read_table
from lapsewise.sources.versions import RETAINED_VERSIONS, VersionedDirectory
from lapsewise.state.alerts import LapseAlerts
from lapsewise.state.customers import (
    HISTORY,
    CustomerTotals,
    FullProfiles,
    LastSeenProfiles,
)
from lapsewise.state.scores import CurrentScores
from lapsewise.state.store import StateStore
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    NOW,
    as_dicts,
    assert_same_rows,
    connect_duckdb,
    make_sale,
    make_sales_df,
)


def add_up(rows):
    return rows.agg(F.sum("id").alias("id"))


def split_into_uneven_batches(rows):
    """Return an empty batch, two chronological batches, and late arrivals including the oldest sales."""
    sorted_rows = sorted(rows, key=lambda row: row["sale_ts"] or NOW)
    late_indices = set(random.Random(8).sample(range(len(rows)), 80)) | set(range(100))
    on_time_rows = [row for i, row in enumerate(sorted_rows) if i not in late_indices]
    return [
        [],
        on_time_rows[:300],
        on_time_rows[300:],
        [sorted_rows[i] for i in late_indices],
    ]


def test_store_merges_parts_and_ignores_replayed_batches(spark, tmp_path):
    store = StateStore(spark, str(tmp_path), {"total": add_up}, max_parts=2)
    batch = {"total": add_up(spark.range(3)), "log": spark.range(1)}

    applied = [store.commit(batch_id, **batch) for batch_id in "abcad"]

    assert applied == [True, True, True, False, True]
    assert as_dicts(store.read("total")) == [{"id": 12}]
    assert store.read_unmerged("total").count() == 2
    assert store.read("log").count() == 4


def test_failed_batch_leaves_state_unchanged_and_can_be_retried(spark, tmp_path):
    store = StateStore(spark, str(tmp_path), {"total": add_up})
    store.commit("first", total=add_up(spark.range(3)))
    failing_df = spark.range(1).select(
        F.raise_error("executor lost").cast("bigint").alias("id")
    )

    with pytest.raises(Exception, match="executor lost"):
        store.commit("second", total=add_up(spark.range(3)), log=failing_df)

    restarted = StateStore(spark, str(tmp_path), {"total": add_up})
    assert restarted.has_applied("first") and not restarted.has_applied("second")
    assert (restarted.batch_count(), restarted.read("total").first().id) == (1, 3)
    assert restarted.commit("second", total=add_up(spark.range(3)))
    assert restarted.read("total").first().id == 6


def test_staged_rows_are_written_once_and_visible_only_after_commit(spark, tmp_path):
    store = StateStore(spark, str(tmp_path), {})
    store.commit("first", log=spark.range(1))
    store.stage("log", spark.range(100))
    staged_df = store.stage("log", spark.range(10))
    store.compact()
    assert store.read("log").count() == 1

    store.commit("second", log=staged_df, total=add_up(staged_df))

    assert (store.read("log").count(), store.read("total").first().id) == (11, 45)
    assert set(staged_df.inputFiles()) < set(store.read("log").inputFiles())
    store.compact()
    assert len(list((tmp_path / "log").iterdir())) == 2


def test_manifests_and_parts_stay_bounded_over_many_batches(spark, tmp_path):
    store = StateStore(spark, str(tmp_path), {"total": add_up}, max_parts=3)
    store.commit("history", log=spark.range(100_000))
    (history_part,) = (tmp_path / "log").iterdir()

    for batch_no in range(20):
        store.commit(
            f"batch-{batch_no}",
            total=add_up(spark.range(2)),
            log=spark.range(0, 1, 1, 1),
        )

    assert max(path.stat().st_size for path in (tmp_path / "manifests").iterdir()) < 900
    assert all(
        len(list((tmp_path / table).iterdir())) <= 8 for table in ("total", "log")
    )
    assert history_part.exists()
    restarted = StateStore(spark, str(tmp_path), {"total": add_up})
    assert not restarted.commit("batch-3", log=spark.range(1))
    assert (restarted.read("total").first().id, restarted.read("log").count()) == (
        20,
        100_020,
    )


def test_failed_publish_leaves_previous_version_readable(spark, tmp_path):
    versioned_dir = VersionedDirectory(spark, str(tmp_path))
    for row_count in range(1, 7):
        versioned_dir.write_table(spark.range(row_count))
    assert len(list((tmp_path / "versions").iterdir())) == RETAINED_VERSIONS

    with pytest.raises(Exception, match="executor lost"):
        versioned_dir.write_table(
            spark.range(1).select(F.raise_error("executor lost").cast("int"))
        )

    assert VersionedDirectory(spark, str(tmp_path)).read_table().count() == 6


def test_recent_spend_updates_incrementally_without_scanning_old_days(
    spark, tmp_path, capsys
):
    state = LastSeenProfiles(spark, str(tmp_path))
    state.apply(
        "1",
        make_sales_df(spark, [make_sale("a", 90, 1)] * 3 + [make_sale("a", 89, 20)]),
    )
    state.apply(
        "2", make_sales_df(spark, [make_sale("b", 0, 300), make_sale("a", 91, 4000)])
    )

    recent_spend = {
        row.customer_id: row.recent_spend
        for row in state.store.read("recent").collect()
    }
    assert recent_spend == {"a": 20, "b": 300}
    assert state.store.read_unmerged("spend").count() == 3
    state.reduce(make_sales_df(spark, [make_sale("b", -1)]))["recent"].explain(
        mode="formatted"
    )
    pushed_filters = (
        "GreaterThanOrEqual(sale_day,2024-04-01), LessThanOrEqual(sale_day,2024-04-02)"
    )
    assert pushed_filters in capsys.readouterr().out


def test_batch_is_scanned_only_for_summaries_and_dated_spend(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    sales_df = make_sales_df(
        spark, [make_sale("a", days_ago) for days_ago in range(100)]
    )

    LastSeenProfiles(spark, str(tmp_path)).apply(
        "1", sales_df.mapInArrow(count_rows, sales_df.schema)
    )

    assert rows_read.value == 2 * 100


def test_recent_spend_handles_duplicates_nulls_and_invalid_batches(spark, tmp_path):
    duplicate_sale = make_sale("twice", 10, 15, seq=7)
    batches = [
        [make_sale(None, -50), make_sale("undated", None)],
        [
            make_sale("twice", 95, 10),
            duplicate_sale,
            duplicate_sale,
            make_sale("blank", 20, None),
        ],
        [],
        [
            make_sale("refunded", 0, 8),
            make_sale("refunded", 0, -8),
            duplicate_sale,
            make_sale(None, -50),
        ],
        [make_sale("late", 90, 4), make_sale("late", 89, 6)],
    ]
    for batch_no, batch in enumerate(batches):
        state = LastSeenProfiles(spark, str(tmp_path))
        state.apply(str(batch_no), make_sales_df(spark, batch))

    profile_rows = state.profile().collect()

    assert {
        row.customer_id: (row.recency_days, round(row.spend_change, 4))
        for row in profile_rows
    } == {
        "twice": (10, 3.5),
        "blank": (20, 0),
        "refunded": (0, 0),
        "late": (89, 0.5),
    }


def test_profile_scans_each_table_once(spark, tmp_path, capsys):
    for batch_no, batch in enumerate(
        [[make_sale("a", 0)], [make_sale("b", 100)], [make_sale(None, -5)]]
    ):
        LastSeenProfiles(spark, str(tmp_path)).apply(
            str(batch_no), make_sales_df(spark, batch)
        )
    restarted = LastSeenProfiles(spark, str(tmp_path))
    restarted.store.compact()

    profile_df = restarted.profile()

    profile_df.explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 2
    assert {row.customer_id: row.recency_days for row in profile_df.collect()} == {
        "a": 0,
        "b": 100,
    }


def test_latest_sale_timestamp_preserves_microseconds_in_dst_gap(spark, tmp_path):
    latest_ts = datetime(2024, 9, 8, 0, 30, 0, 5)
    state = LastSeenProfiles(spark, str(tmp_path))
    offsets = {
        "now": timedelta(0),
        "almost": timedelta(91, microseconds=-1),
        "just": timedelta(91),
    }
    rows = [
        make_sale(customer_id, None, sale_ts=latest_ts - offset)
        for customer_id, offset in offsets.items()
    ]

    state.apply("1", make_sales_df(spark, rows))

    recency_by_customer = {
        row.customer_id: row.recency_days for row in state.profile().collect()
    }
    assert recency_by_customer == {"now": 0, "almost": 90, "just": 91}


def test_state_without_saved_timestamp_falls_back_to_summaries(spark, tmp_path):
    state = LastSeenProfiles(spark, str(tmp_path))
    batch_tables = state.reduce(
        make_sales_df(spark, [make_sale("a", 95), make_sale("a", 10, 30)])
    )
    state.store.commit("1", **{table: batch_tables[table] for table in state.merges})
    assert state.profile().first().recency_days == 0

    state.apply("2", make_sales_df(spark, [make_sale("b", 0)]))

    row = state.profile().where("customer_id = 'a'").first()
    assert (row.recency_days, row.spend_change) == (10, pytest.approx(2))


def test_second_writer_cannot_overwrite_published_file(spark, tmp_path):
    path = SharedPath(spark, str(tmp_path / "1.json"))
    path.publish_text("first")

    with pytest.raises(FileExistsError):
        path.publish_text("second")
    assert path.read_text() == "first"


@pytest.mark.parametrize(
    ("state_type", "sql"),
    [(FullProfiles, PROFILE_REFRESH), (LastSeenProfiles, STREAM_PROFILES)],
    ids=["full", "last_seen"],
)
def test_profile_is_independent_of_batching(spark, odd_dir, tmp_path, state_type, sql):
    tables = generate_edge_case_tables()
    batches = split_into_uneven_batches(tables["card_sales"] + tables["new_card_sales"])

    for batch_no in (0, 1, 2, 1, 3):
        state = state_type(spark, str(tmp_path))
        state.apply(str(batch_no), make_sales_df(spark, batches[batch_no]))
        if batch_no == 2:
            state.store.compact()

    assert_same_rows(state.profile(), connect_duckdb(odd_dir).sql(sql).to_arrow_table())


def test_delivery_upserts_are_idempotent_and_order_independent(
    spark, odd_dir, tmp_path
):
    state = CustomerTotals(spark, str(tmp_path))
    deliveries_df = read_table(spark, odd_dir, "new_card_sales")

    assert state.apply_deliveries(deliveries_df.where("batch_no = 9")) == [9]
    assert state.apply(HISTORY, read_table(spark, odd_dir, "card_sales"))
    assert state.apply_deliveries(deliveries_df) == [-4, 2, 3]
    assert state.apply_deliveries(deliveries_df) == []

    expected = connect_duckdb(odd_dir).sql(CUSTOMER_STATE_UPSERT).to_arrow_table()
    assert_same_rows(state.totals(), expected)


def test_score_upserts_are_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    state = CurrentScores(spark, str(tmp_path))

    for run_id in (30, 6, 8, 30, 7, 5):
        state.apply(run_id, read_table(spark, odd_dir, "outside_scores"))

    expected = connect_duckdb(odd_dir).sql(LATEST_PREDICTIONS_UPSERT).to_arrow_table()
    assert_same_rows(state.scores(), expected)


def test_alert_is_raised_closed_split_and_retracted(spark, tmp_path):
    state = LapseAlerts(spark, str(tmp_path))
    steps = [
        ([make_sale("a", 300), make_sale("b", 210)], set()),
        ([make_sale("b", 209)], {(300, None)}),
        ([make_sale("a", 0)], {(300, 0)}),
        ([make_sale("a", 150)], {(300, 150), (150, 0)}),
        ([make_sale("a", 220), make_sale("a", 149)], {(149, 0)}),
    ]
    for batch_no, (batch, expected_gaps) in enumerate(steps):
        state.apply(str(batch_no), make_sales_df(spark, batch))

        alerts = as_dicts(state.alerts().where("customer_id = 'a'"))
        gaps = [(row["last_sale_ts"], row["returned_ts"]) for row in alerts]
        assert {
            tuple(ts and (NOW - ts).days for ts in gap) for gap in gaps
        } == expected_gaps

    with pytest.raises(ValueError, match="was built with"):
        LapseAlerts(spark, str(tmp_path), churn_days=120).alerts()


def test_alerts_are_independent_of_batching(spark, odd_dir, tmp_path):
    state = LapseAlerts(spark, str(tmp_path))
    batches = split_into_uneven_batches(generate_edge_case_tables()["card_sales"])

    for batch_no in (0, 1, 2, 1, 3):
        state.apply(str(batch_no), make_sales_df(spark, batches[batch_no]))
        if batch_no == 2:
            state.store.compact()

    assert_same_rows(
        state.alerts(),
        connect_duckdb(odd_dir).sql(STREAM_LAPSE_ALERTS).to_arrow_table(),
    )
