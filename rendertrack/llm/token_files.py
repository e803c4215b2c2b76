"""A corpus as token ids on disk.

The ids of all documents stand one after another, in ascending order of
document id, and each document ends with an end id. A file set is a folder
with two Parquet tables:

* ``segments``: the ids in segments of about a million, each a whole number of
  documents. Beside the ids, a segment holds its document ids and the ends of
  its documents, coded by :mod:`rendertrack.llm.elias_fano`, so that a reader
  can jump to any document.
* ``parts``: how many ids stand before each part, a part being what one task
  wrote. A document's place in the whole corpus is the sum of the part's base,
  the segment's start in the part, and the document's start in the segment.

Ids take two bytes each where the tokenizer has at most 65,536 of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from rendertrack.llm import elias_fano
from rendertrack.llm.rows import map_rows, partition_offsets, to_batch
from rendertrack.llm.tokenizing import ID_TYPE, read_definition, text_encoder

#: A segment is closed once it holds this many ids.
SEGMENT_TOKENS = 1 << 20

SEGMENTS = """part int, segment int, start long, n_tokens long, id_bytes int,
    doc_ids binary, ends binary, ids binary"""
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 1) -> None:
    """Encode ``doc_id`` and ``text`` of all rows and write them under ``path``.

    A null text is an empty one and has the end id only. A null document id
    sorts first. Rows that repeat an id stand next to each other, ordered by a
    hash of their text. An empty table gives an empty file set.
    """
    definition = read_definition(tokenizer)
    schema = to_arrow_schema(T.StructType.fromDDL(SEGMENTS))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(definition)
        narrow = np.dtype("<u2") if encode.tokenizer.get_vocab_size() <= 1 << 16 else ID_TYPE
        end = np.array([end_id], narrow).tobytes()
        part, number, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, ends, ids, held = [], [], [], 0

        def segment() -> pa.RecordBatch:
            numbers = pa.array(doc_ids, pa.int64())
            nulls = numbers.null_count  # they come first
            known = numbers.drop_null().to_numpy().astype("<i8").tobytes()
            row = (
                part, number, start, held, narrow.itemsize, nulls.to_bytes(8, "little") + known,
                elias_fano.encode(np.array(ends), held), b"".join(ids),
            )
            return to_batch([row], schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                own = np.frombuffer(encode(text.as_py() or ""), ID_TYPE).astype(narrow)
                held += len(own) + 1
                doc_ids.append(doc_id.as_py())
                ends.append(held)
                ids += (own.tobytes(), end)
                if held >= SEGMENT_TOKENS:
                    yield segment()
                    number, start = number + 1, start + held
                    doc_ids, ends, ids, held = [], [], [], 0
        if doc_ids:
            yield segment()

    order = (F.col("doc_id"), F.xxhash64("text"))
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order)
    made = rows.sortWithinPartitions(*order).mapInArrow(segments, SEGMENTS)
    made.write.option("compression", "zstd").parquet(f"{path}/segments")

    totals = _segments(docs.sparkSession, path).groupBy("part").agg(F.sum("n_tokens").alias("n"))
    partition_offsets(totals, "part", "n").write.parquet(f"{path}/parts")


def _segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEGMENTS).parquet(f"{path}/segments")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids``, packed as little-endian unsigned 32-bit
    integers."""

    def documents(starts, id_bytes, doc_ids, ends, ids) -> Iterator[tuple]:
        for start, width, names, end, data in zip(starts, id_bytes, doc_ids, ends, ids):
            nulls = int.from_bytes(names[:8], "little")
            names = [None] * nulls + np.frombuffer(names, "<i8", offset=8).tolist()
            stops = elias_fano.Values(end).all().astype(np.int64).tolist()
            data = np.frombuffer(data, f"<u{width}")
            for name, a, b in zip(names, [0, *stops], stops):
                yield name, start + a, b - a, data[a:b].astype(ID_TYPE).tobytes()

    parts = spark.read.schema("part int, base long").parquet(f"{path}/parts")
    placed = _segments(spark, path).join(F.broadcast(parts), "part")
    columns = ((F.col("base") + F.col("start")).alias("start"), "id_bytes", "doc_ids", "ends", "ids")
    return map_rows(placed.select(*columns), documents, DOCUMENTS)


def read_document(segment: dict, i: int) -> np.ndarray:
    """The ids of the i-th document of one row of ``segments``, found through
    the coded ends alone."""
    ends = elias_fano.Values(segment["ends"])
    start = ends[i - 1] if i else 0
    return np.frombuffer(segment["ids"], f"<u{segment['id_bytes']}")[start : ends[i]]
