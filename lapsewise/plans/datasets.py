"""Queries that prepare, encode, split and validate model training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.parsing import TIME_FORMATS
from lapsewise.jobs import prepare
from lapsewise.jobs.load import LoadRules, UnusableInputError
from lapsewise.models.storage import read_features
from lapsewise.operators import encoding, sampling
from lapsewise.operators.batching import (
    collect_batch_numbers,
    partition_by_batch,
    assign_batch_numbers,
)
from lapsewise.operators.feature_checks import audit_label_leak, estimate_quantiles
from lapsewise.operators.labels import label_customers
from lapsewise.operators.point_in_time import build_point_in_time_dataset
from lapsewise.plans.inputs import (
    build_history_profile,
    resolve_output_dir,
    read_valid_history,
)
from lapsewise.schema import CUSTOMER, LABEL, MODEL_COLUMNS, MONEY_TOTAL
from lapsewise.sources.scratch import materialize, scratch_space
from lapsewise.sources.tables import read_table, save_table, table_path

BATCHES = 4
ROUND_TRIP_CHURN_DAYS = 180
STRICT_LOAD_RULES = LoadRules(time_formats=tuple(TIME_FORMATS), require_sales=True)

_STRICT_RUNS_SCHEMA = (
    "file_id bigint, status string, source_file_id bigint, customers bigint, "
    "churned_customers bigint, purchase_days bigint, net_total double, reference_ts timestamp_ntz"
)


def prepare_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the customer profile from CSV exports and write the profile, dataset and quarantine."""
    files_df = read_table(spark, data_dir, "export_files")
    return prepare.prepare_exports(
        spark, files_df, resolve_output_dir(spark, output_dir)
    )


def prepare_guarded_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the prepare job on each uploaded export in order, with all time formats enabled.

    All runs share one output directory. Returns one row per run with its status (published or
    the failure reason) and the totals of the profile stored after that run. A failed run leaves
    the previously published profile in place.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    blocks_df = partition_by_batch(
        read_table(spark, data_dir, "large_export_blocks"), "file_id"
    )
    runs, source_file_id = [], None
    for file_id in collect_batch_numbers(blocks_df, "file_id"):
        export_df = blocks_df.where(F.col("file_id") == file_id)
        try:
            with scratch_space(spark):
                prepare.prepare_exports(
                    spark, export_df, output_dir, rules=STRICT_LOAD_RULES
                )
            status, source_file_id = "published", file_id
        except UnusableInputError as exc:
            status = exc.status
        totals = (
            {} if source_file_id is None else _read_profile_totals(spark, output_dir)
        )
        runs.append(
            {
                "file_id": file_id,
                "status": status,
                "source_file_id": source_file_id,
                **totals,
            }
        )
    return spark.createDataFrame(runs, _STRICT_RUNS_SCHEMA)


def prepare_in_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the last-seen profile from batches of sales history and write it with its dataset."""
    batched_sales_df = assign_batch_numbers(
        read_table(spark, data_dir, "card_sales"), "seq", BATCHES
    )
    return prepare.prepare_batches(
        batched_sales_df, resolve_output_dir(spark, output_dir)
    )


def prepared_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the prepare job with a 180-day churn threshold, then read back and join its CSVs."""
    output_dir = resolve_output_dir(spark, output_dir)
    sales_df = read_table(spark, data_dir, "card_sales")
    prepare.prepare_sales(sales_df, output_dir, ROUND_TRIP_CHURN_DAYS)
    profile_df = prepare.read_profile(spark, f"{output_dir}/{prepare.PROFILE_FILES}")
    dataset_df, features = prepare.read_dataset(
        spark, f"{output_dir}/{prepare.DATASET_FILES}"
    )

    feature_cols = {
        feature.name: F.col(encoding.INPUTS)[i] for i, feature in enumerate(features)
    }
    indicator_cols = [
        feature_cols[feature.name] for feature in features if feature.level is not None
    ]
    dataset_fields_df = dataset_df.select(
        CUSTOMER,
        feature_cols["age"].alias("dataset_age"),
        feature_cols["spend_change"].alias("spend_change"),
        LABEL,
        F.size(F.array_remove(F.array(F.lit(0.0), *indicator_cols), 0.0)).alias(
            "indicators_set"
        ),
    )
    profile_fields_df = profile_df.select(
        CUSTOMER,
        "first_purchase_ts",
        "last_purchase_ts",
        "top_region",
        "sex",
        "age",
        "net_mean",
    )
    return profile_fields_df.join(dataset_fields_df, CUSTOMER)


def model_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training dataset in wide format and return it with one-hot indicator names."""
    profile_df = materialize(
        build_history_profile(spark, data_dir).select(*MODEL_COLUMNS), "profile"
    )
    features = encoding.fit_features(profile_df)
    path = f"{resolve_output_dir(spark, output_dir)}/{prepare.DATASET_FILES}"
    prepare.write_dataset(profile_df, features, path)
    return encoding.to_indicator_names(profile_df, features)


def category_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sex and region category levels, with customer counts and baseline levels."""
    levels_df = encoding.count_levels(build_history_profile(spark, data_dir))
    return save_table(
        levels_df, table_path(resolve_output_dir(spark, output_dir), "category_levels")
    )


def encode_with_saved_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode profiles with the saved models' features, one row per customer and feature."""
    encoded_df = encoding.encode(
        build_history_profile(spark, data_dir), read_features(spark, data_dir)
    )
    return encoding.unpivot_features(encoded_df, [CUSTOMER])


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to the training set or a 30% holdout, stratified by churn label."""
    return sampling.assign_split(_materialize_labels(spark, data_dir))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each customer so the churned and retained classes have equal total weight."""
    labels_df = _materialize_labels(spark, data_dir)
    return labels_df.withColumn(
        "weight", sampling.balanced_weight(sampling.class_sizes(labels_df))
    )


def point_in_time_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write leakage-free training rows for cutoffs 90, 180 and 270 days before the latest sale."""
    dataset_df = build_point_in_time_dataset(read_valid_history(spark, data_dir))
    return save_table(
        dataset_df, f"{resolve_output_dir(spark, output_dir)}/point_in_time"
    )


def label_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for label leakage by measuring how well each numeric feature alone predicts churn."""
    return audit_label_leak(build_history_profile(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each numeric feature by churn label."""
    return estimate_quantiles(build_history_profile(spark, data_dir))


def _read_profile_totals(spark: SparkSession, output_dir: str) -> dict:
    totals_df = prepare.read_profile(
        spark, f"{output_dir}/{prepare.PROFILE_FILES}"
    ).agg(
        F.count("*").alias("customers"),
        F.sum(LABEL).alias("churned_customers"),
        F.sum("purchase_days").alias("purchase_days"),
        F.sum(F.col("net_total").cast(MONEY_TOTAL)).cast("double").alias("net_total"),
        F.max("last_purchase_ts").alias("reference_ts"),
    )
    return totals_df.first().asDict()


def _materialize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(label_customers(read_valid_history(spark, data_dir)), "labels")
