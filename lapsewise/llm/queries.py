"""Named queries that report each operator's results on the corpus in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm import recipe
from lapsewise.llm.frames import null_to_empty
from lapsewise.llm.jaccard_join import SimilarityConfig, find_similarity_clusters
from lapsewise.llm.licenses import scan_licenses
from lapsewise.llm.mixing import plan_mix
from lapsewise.llm.packing import pack_documents
from lapsewise.llm.quality import fit_quality_model, score_quality
from lapsewise.llm.site_style import extract_main_text
from lapsewise.llm.suffix_dedup import annotate_repeated_spans
from lapsewise.llm.tables import read_corpus

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=4, threshold=0.85)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, source size and target, and word count in the mixture."""
    return plan_mix(read_corpus(spark, data_dir, "documents"), recipe.MIXTURE)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    docs = read_corpus(spark, data_dir, "documents")
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_documents(docs, recipe.tokenizer_file(), recipe.SEQUENCE_LENGTH).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the Dice score of the best match."""
    scanned = scan_licenses(read_corpus(spark, data_dir, "documents"))
    return scanned.select("doc_id", "license", "dice", "licenses")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, anomaly score and quality filter result."""
    docs = read_corpus(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_corpus(spark, data_dir, "labels"))
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return score_quality(docs, model).select(
        "doc_id", *stat_cols, "base_failed", "kept", "anomaly"
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate cluster."""
    return find_similarity_clusters(
        read_corpus(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page, with site boilerplate removed."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated byte and span counts, and a hash of the remaining bytes."""
    n_bytes = F.octet_length(null_to_empty("text")).cast("long")
    return annotate_repeated_spans(
        read_corpus(spark, data_dir, "documents"), recipe.MIN_REPEAT_BYTES
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("remainder")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("remainder", 256).alias("kept_sha256"),
    )
