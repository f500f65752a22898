"""Pack documents into training sequences by concatenating and chunking their tokens.

The first pass tokenises each partition and records each document's offset within it. Prefix sums
over the partition totals then give every document its offset in a global token stream, which the
second pass splits into fixed-length sequences. Neither pass shuffles token data, and only the last
sequence can be incomplete.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapsewise.llm.frames import null_to_empty, workspace
from lapsewise.llm.token_ids import TokenEncoder

ID_TYPE = np.dtype("<u4")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, sequence_length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id`` and split into segments at sequence boundaries.

    Returns one boundary record per segment: ``doc_id``, ``start`` (token offset in the document),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in that sequence) and ``ids``
    (little-endian unsigned 32-bit integers). ``tokenizer_file`` is a ``tokenizers`` JSON file on
    the driver.

    Documents are concatenated in input partition and row order. Null or empty text produces only
    ``end_id``, and long texts span as many sequences as needed. Every row is packed, even if its
    id is null or duplicated. Other columns are ignored. Empty input produces empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    with workspace(docs.sparkSession, "tokens") as persist_result:
        tokenised = persist_result(
            _tokenise(docs, Path(tokenizer_file).read_text("utf-8"), end_id)
        )

    # One row per input partition, so the unpartitioned window and the broadcast stay small.
    partition_totals = tokenised.groupBy("part").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    partition_offset = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    partition_offsets = F.broadcast(
        partition_totals.select("part", partition_offset.alias("part_start"))
    )

    global_offset = F.col("part_start") + F.col("place")
    with_offsets = tokenised.join(partition_offsets, "part").withColumns(
        {"first": global_offset, "last": global_offset + F.col("doc_tokens") - 1}
    )
    sequence_ids = F.expr(
        f"sequence(first div {sequence_length}, last div {sequence_length})"
    )
    sequence_start = F.col("sequence_id") * sequence_length
    segment_start = F.greatest("first", sequence_start)
    offset_in_doc = segment_start - F.col("first")
    length = (
        F.least(F.col("last") + 1, sequence_start + sequence_length) - segment_start
    )
    byte_offset, byte_length = (
        (tokens * ID_TYPE.itemsize).cast("int") for tokens in (offset_in_doc, length)
    )
    return with_offsets.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        offset_in_doc.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        F.substring("ids", byte_offset + 1, byte_length).alias("ids"),
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with padded ``ids``, ``n_tokens`` and segment ``boundaries``.

    Training needs the boundaries to mask cross-document attention.
    """
    boundary_columns = ("offset", "length", "doc_id", "start")
    sequences = segments.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct(*boundary_columns, "ids"))).alias(
            "pieces"
        ),
        F.sum("length").alias("n_tokens"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, segment_ids: F.concat(acc, segment_ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    boundaries = F.transform("pieces", lambda segment: segment.dropFields("ids"))
    return sequences.select(
        "sequence_id",
        F.rpad(ids, sequence_length * ID_TYPE.itemsize, padding).alias("ids"),
        "n_tokens",
        boundaries.alias("boundaries"),
    )


def _tokenise(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Return each document's token ``ids``, partition and offset in that partition (``place``)."""
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end_bytes = np.array(end_id, ID_TYPE).tobytes()

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder, batch_offset = None, 0
        for batch in batches:
            encoder = encoder or TokenEncoder(tokenizer_broadcast.value)
            ids = [
                tokens.astype(ID_TYPE).tobytes() + end_bytes
                for tokens in encoder.encode(batch["text"])
            ]
            token_counts = np.fromiter(map(len, ids), np.int64) // ID_TYPE.itemsize
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": batch["part"],
                    "place": batch_offset + token_counts.cumsum() - token_counts,
                    "doc_tokens": token_counts,
                    "ids": pa.array(ids, pa.binary()),
                }
            )
            batch_offset += token_counts.sum()

    partition_id = F.spark_partition_id().alias("part")
    texts = docs.select("doc_id", partition_id, null_to_empty("text").alias("text"))
    token_schema = StructType.fromDDL(
        "part int, place long, doc_tokens long, ids binary"
    )
    return texts.mapInArrow(
        tokenise_partition, StructType([texts.schema["doc_id"], *token_schema])
    )
