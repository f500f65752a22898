"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.execution import tuned
from lapsewise.sources.scratch import scratch_path, scratch_space
from lapsewise.sources.tables import save_table

_CALLER_PREFIX = "caller:"

# Every step writes its output to a table, after which its shuffle files can be cleaned up.
_WORKSPACE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 21


@contextmanager
def workspace(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a workspace for a multi-step job and delete its scratch tables on exit.

    Yields a function that writes the result table, the only table that outlives the context.
    """
    limit_arrow_batch_size(spark)
    result_path = scratch_path(spark, purpose)
    with scratch_space(spark), tuned(spark, _WORKSPACE_SETTINGS):
        yield lambda df: save_table(df, result_path)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Several copies of each batch are held outside the executor heap. The setting is not restored,
    because Spark only reads it when the caller triggers an action.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def wrap_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Add temporary columns and prefix the input columns to avoid name collisions."""
    prefixed_names = (_CALLER_PREFIX + name for name in df.columns)
    return df.select("*", *temp_columns.values()).toDF(*prefixed_names, *temp_columns)


def wrapped_column(name: str) -> Column:
    """Reference an input column of a wrapped DataFrame by its original name."""
    return F.col("`{}`".format((_CALLER_PREFIX + name).replace("`", "``")))


def unwrap_columns(wrapped: DataFrame, **results: Column) -> DataFrame:
    """Restore the input columns and add ``results``, replacing any columns with the same name."""
    names = [
        name.removeprefix(_CALLER_PREFIX)
        for name in wrapped.columns
        if name.startswith(_CALLER_PREFIX)
    ]
    columns = {name.lower(): wrapped_column(name).alias(name) for name in names}
    columns |= {name: column.alias(name) for name, column in results.items()}
    return wrapped.select(*columns.values())


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def text_variant() -> Column:
    """Return a hash that distinguishes rows with the same ``doc_id`` but different ``text``."""
    return F.xxhash64("text")
