"""Check reports against hand-calculated results on small tables."""

import math
from datetime import date, timedelta

import pytest

from lapsewise.operators.feature_checks import MIN_BIN_SHARE
from lapsewise.plans import incremental, ingest, reports, scores
from tests.odd_tables import write_parquet_tables
from tests.support import NOW, index_by_key, make_sale


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        tables_with_seq = {
            name: [{"seq": seq, **row} for seq, row in enumerate(rows)]
            for name, rows in tables.items()
        }
        return query(spark, write_parquet_tables(tmp_path, tables_with_seq))

    return run_query


def days_before_now(days):
    return NOW - timedelta(days=days)


def score(run_id, customer_id, value, days_ago=0):
    return {
        "run_id": run_id,
        "customer_id": customer_id,
        "score": value,
        "scored_at": days_before_now(days_ago),
    }


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_resent_exports_reference_original_file(run):
    contents = [b"a", b"b", b"a", b"", b"", b"a"]
    files = [
        {"file_id": file_id, "file_name": "x", "content": data}
        for file_id, data in enumerate(contents)
    ]

    resent_df = run(ingest.resent_exports, export_files=files)

    assert collect_sorted_rows(resent_df) == [(2, "x", 0, 3), (5, "x", 0, 3)]


def test_backtest_evaluates_only_the_horizon_after_each_score(run):
    sales = [make_sale(customer_id, 300) for customer_id in "abcd"]
    sales += [
        make_sale("a", 110),
        make_sale("b", 109),
        make_sale("d", 150),
        make_sale("newcomer", 0),
    ]
    score_rows = [
        score(1, customer_id, value, 200)
        for customer_id, value in zip("abcd", (0.5, 0.4, 0.9, 0.1))
    ]
    score_rows += [score(1, "newcomer", 0.7, 200), score(1, "c", 0.7, 89)]

    backtest_df = run(
        scores.forward_backtest, card_sales=sales, outside_scores=score_rows
    )

    # b and c churn. The ranking c, a, b, d orders three of the four churned/retained pairs correctly.
    assert collect_sorted_rows(backtest_df) == [
        pytest.approx((1, 2, 2, 3 / 4, (1 + 2 / 3) / 2))
    ]


def test_drift_compares_distributions_using_baseline_bins(run):
    history = [make_sale("a", 0, age=20.0), make_sale("b", 0, age=60.0)]
    new_sales = [
        make_sale(customer_id, 0, age=60.0, batch_no=1) for customer_id in "cd"
    ]
    new_sales.append(make_sale("a", 0, tickets=5.0, batch_no=1))

    drift_df = run(
        incremental.feature_drift, card_sales=history, new_card_sales=new_sales
    )

    metrics = {
        feature: list(row.values())[1:]
        for feature, row in index_by_key(drift_df, "feature").items()
    }
    assert metrics["age"] == pytest.approx(
        [40, 50, math.log(2) / 4 + math.log(1.5) / 4]
    )
    overflow_bin_psi = (1 / 4 - MIN_BIN_SHARE) * math.log(1 / 4 / MIN_BIN_SHARE)
    assert metrics["total_tickets"] == pytest.approx(
        [0, 5 / 4, math.log(4 / 3) / 4 + overflow_bin_psi]
    )
    assert metrics["recency_days"] == [0, 0, 0]


def test_return_curve_right_censors_open_purchase_gaps(run):
    sales = [
        make_sale("a", 50),
        make_sale("a", 40),
        make_sale("a", 0),
        make_sale("b", 20),
    ]

    curve_df = run(reports.return_curve, card_sales=sales)

    # Two purchase gaps end after 10 and 40 days; two are censored at 0 and 20 days.
    assert collect_sorted_rows(curve_df) == [
        pytest.approx(row)
        for row in [(0, 4, 0, 1), (10, 3, 1, 2 / 3), (20, 2, 0, 2 / 3), (40, 1, 1, 0)]
    ]


def test_backfill_tracks_churn_and_reactivation(run):
    sales = [
        make_sale("a", 160),
        make_sale("b", 159),
        make_sale("c", 69),
        make_sale("a", 0),
    ]

    monthly_churn_df = run(reports.monthly_churn_backfill, card_sales=sales)

    # In April, a has been inactive for 91 days and b for 90. By June, a has reactivated and b has churned.
    assert collect_sorted_rows(monthly_churn_df) == [
        (date(2024, 1, 1), days_before_now(159), 2, 0, 2, 0, 0, 0),
        (date(2024, 4, 1), days_before_now(69), 3, 1, 1, 1, 0, 1 / 3),
        (date(2024, 6, 1), days_before_now(0), 3, 1, 0, 1, 1, 1 / 3),
    ]


def test_late_arriving_sale_can_reactivate_customer(run):
    history = [make_sale("a", 100), make_sale("b", 20)]
    new_sales = [
        make_sale("c", 0, batch_no=1),
        make_sale(None, 0, batch_no=2),
        make_sale("a", 50, batch_no=3),
    ]

    batch_churn_df = run(
        incremental.churn_after_each_batch, card_sales=history, new_card_sales=new_sales
    )

    assert collect_sorted_rows(batch_churn_df) == [
        (1, 1, 0, 0, NOW, 3, 1, 1, 1 / 3),
        (2, 0, 1, 0, NOW, 3, 0, 1, 1 / 3),
        (3, 1, 0, 1, NOW, 3, 0, 0, 0),
    ]


def test_lift_breaks_score_ties_by_customer_id(run):
    sales = [
        make_sale("a", 91),
        make_sale("b", 0),
        make_sale("c", 200),
        make_sale("d", 90),
    ]
    score_rows = [
        score(1, customer_id, value)
        for customer_id, value in zip("acbd", (0.9, 0.5, 0.5, 0.1))
    ]

    deciles_df = run(scores.lift_by_decile, card_sales=sales, outside_scores=score_rows)

    assert collect_sorted_rows(deciles_df) == [
        (1, 1, 1, 1, 0.9, 0.9, 2, 0.5),
        (1, 3, 1, 0, 0.5, 0.5, 0, 0.5),
        (1, 6, 1, 1, 0.5, 0.5, 2, 1),
        (1, 8, 1, 0, 0.1, 0.1, 0, 1),
    ]


def test_risk_band_migration_uses_latest_score_per_run(run):
    earlier_scores = [
        score(1, "a", 0.9, days_ago=1),
        score(1, "a", 0.1),
        score(1, "b", 0.19),
    ]
    later_scores = [score(2, "a", -1.0), score(3, "a", 0.2), score(3, "c", 0.6)]

    migration_df = run(
        scores.risk_band_migration, outside_scores=earlier_scores + later_scores
    )

    assert collect_sorted_rows(migration_df) == [
        (1, 3, "Bajo", "Medio", 1, 0.5),
        (1, 3, "Bajo", "unscored", 1, 0.5),
        (1, 3, "unscored", "Critico", 1, 1),
    ]
