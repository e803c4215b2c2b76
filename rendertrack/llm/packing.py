"""Pack documents into training sequences of a fixed length.

The token ids of all documents are taken as one long line and cut every
``length`` ids. All sequences are full but the last, so padding is next to
nothing; a document that crosses a cut has a piece on either side.

Two passes over the ids suffice. The first encodes the documents, notes where
each starts within its part (what one task wrote) and stores both. The part
totals then give each part's place in the whole line, and the second pass cuts
every document by itself; no rows are sorted or gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from rendertrack.llm.rows import ROWS_AT_ONCE, partition_offsets, to_batch, written
from rendertrack.llm.tokenizing import ID_TYPE, read_definition, text_encoder

SEQUENCE_LENGTH = 2048

ENCODED = "doc_id long, part int, place long, doc_tokens long, ids binary"


def encode_documents(docs: DataFrame, tokenizer: str | None, end_id: int) -> DataFrame:
    """``doc_id``, packed ``ids`` with the end id, their number, and the number
    of ids before them in the same part."""
    definition = read_definition(tokenizer)
    schema = to_arrow_schema(T.StructType.fromDDL(ENCODED))
    end = np.array([end_id], ID_TYPE).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(definition)
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(at, ROWS_AT_ONCE).columns)):
                    ids = encode(text or "") + end
                    count = len(ids) // ID_TYPE.itemsize
                    rows.append((doc_id, part, place, count, ids))
                    place += count
                yield to_batch(rows, schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ENCODED)


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, end_id: int = 1, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """One row per piece of a document in a sequence.

    ``start`` and ``length`` say which of the document's ``doc_tokens`` ids the
    piece holds, ``sequence_id`` and ``offset`` where they stand; ``ids`` are
    packed as little-endian unsigned 32-bit integers. A null text is an empty
    one, of which only the end id is packed. Repeated rows are packed each.
    """
    encoded = written(encode_documents(docs, tokenizer, end_id), "encoded-documents")
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("n"))
    placed = encoded.join(F.broadcast(partition_offsets(totals, "part", "n")), "part")
    placed = placed.withColumn("first", F.col("base") + F.col("place"))

    first, tokens = F.col("first"), F.col("doc_tokens")
    windows = F.sequence(F.floor(first / length), F.floor((first + tokens - 1) / length))
    pieces = placed.select("doc_id", first, tokens, "ids", F.explode(windows).alias("sequence_id"))

    opens = F.col("sequence_id") * length
    start = F.greatest(opens - first, F.lit(0))
    held = F.least(opens + length - first, tokens) - start
    width = ID_TYPE.itemsize
    return pieces.select(
        "doc_id",
        start.alias("start"),
        held.alias("length"),
        tokens,
        "sequence_id",
        (first + start - opens).alias("offset"),
        F.substring("ids", (start * width + 1).cast("int"), (held * width).cast("int")).alias("ids"),
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and packed ``ids``."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(ordered, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))
