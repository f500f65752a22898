"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm import recipe
from lapsewise.llm.frames import workspace
from lapsewise.llm.jaccard_join import drop_near_duplicates
from lapsewise.llm.mixing import mix_sources
from lapsewise.llm.packing import pack_documents
from lapsewise.llm.quality import fit_quality_model, drop_low_quality_documents
from lapsewise.llm.suffix_dedup import remove_repeated_spans
from lapsewise.llm.tables import read_corpus


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or the isolation forest."""
    model = fit_quality_model(docs, read_corpus(spark, sf_dir, "labels"))
    return drop_low_quality_documents(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, recipe.DEDUP_SIMILARITY)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping the first occurrence of each."""
    deduplicated_df = remove_repeated_spans(docs, recipe.MIN_REPEAT_BYTES)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its mixture weight, and shuffle the documents."""
    return mix_sources(docs, recipe.MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into segments of fixed-length sequences."""
    return pack_documents(docs, recipe.tokenizer_file(), recipe.SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, materializing each as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with workspace(spark, name) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
