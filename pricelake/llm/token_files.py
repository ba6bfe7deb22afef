"""Token ids of a corpus in compact files that are read back in parallel.

Documents are written in ascending ``doc_id`` order as segments of about two
million tokens.  A file row is one segment: the ids and lengths of its
documents, a table of token frequencies, and entropy-coded blocks with a
checkpoint and a checksum each (see ``range_coder``).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm import corpus, range_coder
from pricelake.llm.tokens import token_lists, tokenizer_path
from pricelake.session import new_work_dir

END_ID = 2
SEGMENT_TOKENS = 1 << 21
# Stored arrays of a segment and their little-endian types.
ARRAYS = {"symbols": "<u2", "frequencies": "<u4", "states": "<u8", "offsets": "<i8",
          "checksums": "<i8", "words": "<u4"}
SCHEMA = ("segment long, first_doc long, n_tokens long, steps int, doc_ids binary, doc_tokens binary, "
          + ", ".join(f"{name} binary" for name in ARRAYS))


def _segment_row(number: int, doc_ids: list[int], lists: list[np.ndarray]) -> pa.RecordBatch:
    coded = range_coder.encode(np.concatenate(lists))
    row = {"segment": number, "first_doc": doc_ids[0], "n_tokens": coded.size, "steps": coded.steps,
           "doc_ids": np.array(doc_ids, "<i8").tobytes(),
           "doc_tokens": np.array([len(x) for x in lists], "<u4").tobytes()}
    row |= {name: getattr(coded, name).astype(kind).tobytes() for name, kind in ARRAYS.items()}
    types = [pa.int64()] * 3 + [pa.int32()] + [pa.binary()] * (len(row) - 4)
    return pa.RecordBatch.from_arrays(
        [pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], list(row))


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID,
                 segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Write the ids of every row of ``docs`` (``doc_id``, ``text``) to ``path``.

    Every document ends in ``end_id``; null and empty texts have only that.
    Rows with one ``doc_id`` are written each, in the order of their texts;
    rows without one could not be found again and are left out.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tasks have ranges of ids in order, so these numbers are unique and in order too.
        number = TaskContext.get().partitionId() << 32
        doc_ids, lists, size = [], [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(),
                                   token_lists(batch.column("text"), tokenizer, end_id),
                                   strict=True):
                doc_ids.append(doc_id)
                lists.append(ids)
                size += len(ids)
                if size >= segment_tokens:
                    yield _segment_row(number, doc_ids, lists)
                    number += 1
                    doc_ids, lists, size = [], [], 0
        if doc_ids:
            yield _segment_row(number, doc_ids, lists)

    (docs.selectExpr("cast(doc_id as long) doc_id", "text").where("doc_id is not null")
     .repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text").mapInArrow(segments, SCHEMA)
     .write.option("compression", "none").parquet(path))


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of the files at ``path`` with their place in the whole corpus.

    ``start`` counts the tokens of all documents before, ``ids_crc32`` is the
    checksum of the ids as 32-bit numbers; ``with_ids`` adds the ids.
    """
    files = spark.read.schema(SCHEMA).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = {k: np.frombuffer(row[k], kind) for k, kind in ARRAYS.items()}
                own["states"] = own["states"].reshape(-1, range_coder.LANES)
                ids = range_coder.decode(range_coder.Segment(row["n_tokens"], row["steps"], **own))
                sizes = np.frombuffer(row["doc_tokens"], "<u4").astype(np.int64)
                ends = np.cumsum(sizes)
                lists = np.split(ids.astype("<u4"), ends[:-1])
                columns = [pa.array(np.frombuffer(row["doc_ids"], "<i8")),
                           pa.array(row["before"] + ends - sizes), pa.array(sizes),
                           pa.array([zlib.crc32(x.tobytes()) for x in lists], pa.int64())]
                if with_ids:
                    columns.append(pa.array([x.astype(np.int32) for x in lists],
                                            pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    # One small row per segment is numbered here; the segments themselves stay apart.
    before = files.select("segment", (F.sum("n_tokens").over(
        Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1))).alias("before"))
    placed = files.join(before, "segment").withColumn("before", F.coalesce("before", F.lit(0)))
    return placed.mapInArrow(documents, ", ".join(
        f"{n} {'array<int>' if n == 'ids' else 'long'}" for n in names))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read back where each one lies."""
    path = f"{new_work_dir(spark, 'token-files')}/tokens"
    write_tokens(corpus.read(spark, folder, "documents"), tokenizer_path(), path)
    return read_tokens(spark, path, with_ids=False)
