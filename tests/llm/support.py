"""Small test corpora. All text, URLs and chat turns in this directory are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm.tables import TABLES
from lapsewise.sources.tables import table_path
from tests.support import get_data_dir, make_df

SAMPLE = "sf0.01"


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text with twelve words per line. Each seed gives different text."""
    rng = random.Random(seed)
    syllables = "an ble en er ha ing ly nd on ou ré sh st th ti wh".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, num_words, 12))


def make_corpus_df(spark: SparkSession, table: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with a corpus table's schema. Omitted trailing columns are null."""
    return make_df(
        spark, (dict(zip(TABLES[table], row)) for row in rows), TABLES[table]
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with IDs starting at 0."""
    return make_corpus_df(spark, "documents", enumerate(texts))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns plus one whose name needs escaping, each set to its own name."""
    return df.select("*", *(F.lit(name).alias(name) for name in (*names, "a.`b")))


def read_sample_rows(table: str) -> list[dict]:
    """Read a sample table without Spark."""
    return pq.read_table(table_path(get_data_dir(SAMPLE), table)).to_pylist()
