"""Copy a run's CSV results with the Spanish headers that existing reports expect."""

from functools import partial

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lapsewise.execution import run_concurrently
from lapsewise.jobs.export import IMPORTANCE_FILES, PREDICTION_FILES, SHAP_FILES
from lapsewise.jobs.prepare import DATASET_FILES, PROFILE_FILES
from lapsewise.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from lapsewise.sources.csv_tables import read_csv, read_header, write_csv
from lapsewise.sources.filesystem import SharedPath
from lapsewise.sources.spanish_headers import to_spanish

_TABLES = (PROFILE_FILES, DATASET_FILES, PREDICTION_FILES, IMPORTANCE_FILES, SHAP_FILES)


def translate_results(
    spark: SparkSession, results_dir: str, output_dir: str
) -> list[str]:
    """Copy a run's CSV tables, translating only headers and feature names; return table names."""
    if SharedPath(spark, results_dir).uri() == SharedPath(spark, output_dir).uri():
        raise ValueError("The translated results need a folder of their own")
    tables = [
        table
        for table in _TABLES
        if SharedPath(spark, f"{results_dir}/{table}").exists()
    ]
    run_concurrently(
        spark,
        (
            partial(_translate_table, spark, f"{results_dir}/{t}", f"{output_dir}/{t}")
            for t in tables
        ),
    )
    return tables


def _translate_table(spark: SparkSession, source: str, target: str) -> None:
    header = read_header(spark, source)
    df = read_csv(spark, source, {f"column_{i}": "string" for i in range(len(header))})
    if header[0] == "feature":
        df = df.withColumn("column_0", _translate_feature_name(F.col("column_0")))
    write_csv(df, target, [to_spanish(name) for name in header])


def _translate_feature_name(name: Column) -> Column:
    for column in (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES):
        name = F.regexp_replace(name, rf"\A{column}", to_spanish(column))
    return name
