"""Tests that queries with no SQL equivalent also handle tables without valid rows."""

import pytest

from lapsewise.plans import datasets, ingest, reports, saved_models, scores, streams


@pytest.mark.parametrize(
    "query",
    [
        ingest.export_encoding_detect,
        ingest.export_header_check,
        ingest.export_load_report,
        ingest.load_clean_exports,
        ingest.load_large_export,
        datasets.prepare_guarded_runs,
        datasets.prepare_datasets,
        datasets.stratified_split,
        datasets.approx_feature_quantiles,
        saved_models.shap_values,
        saved_models.shap_importance,
        saved_models.sampled_shap_importance,
        saved_models.top_churn_reasons,
        scores.approx_ranking_metrics,
        scores.probability_recalibration,
        streams.stream_export_ingest,
        reports.approx_active_customers,
    ],
)
def test_returns_no_rows_without_valid_input(spark, unusable_dir, query):
    assert query(spark, unusable_dir).collect() == []
