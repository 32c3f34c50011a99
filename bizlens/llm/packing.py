"""Packing of documents into training sequences: concatenate and cut.

All documents form one stream of tokens, each followed by an end token, which is cut into
windows of a fixed length. Only the last window can need padding. Where a document's tokens
lie in the stream follows from two passes of prefix sums: tasks add up the tokens before
each of their documents, and the totals of the partitions then shift them to their global
place. No document is moved, and nothing is sorted.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.llm.hashing import slices
from bizlens.llm.tokens import encoder, tokenizer_path
from bizlens.sources.store import new_version_name, shared_dir

END_ID = 1


def token_stream(docs: DataFrame, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Token ids of each document with their place in the stream of all documents.

    ``docs`` needs ``doc_id`` and ``text``; a null text is empty and has the end token
    alone. Returns doc_id, ids (binary, 2 or 4 bytes each), width, n_tokens and place (the
    tokens before the document). The ids are written once to the session's shared folder,
    so that later passes and retries don't tokenize again.
    """
    path, spark = tokenizer_path(tokenizer), docs.sparkSession

    def encode(batches):
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            column, ids = batch.column("text"), batch.column("doc_id")
            for a, b in slices(column):
                code = encoder(path)
                end = np.array([end_id], code.dtype).tobytes()
                coded = [c + end for c in code.encode([t or "" for t in column[a:b].to_pylist()])]
                sizes = np.array([len(c) // code.dtype.itemsize for c in coded], np.int64)
                before = place + np.cumsum(sizes) - sizes
                place += int(sizes.sum())
                yield pa.record_batch([
                    pa.array([part] * (b - a), pa.int32()), ids[a:b], pa.array(coded, pa.binary()),
                    pa.array([code.dtype.itemsize] * (b - a), pa.int32()), pa.array(sizes), pa.array(before)],
                    names=["part", "doc_id", "ids", "width", "n_tokens", "before"])

    folder = f"{shared_dir(spark)}/token_ids/{new_version_name()}"
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(encode, "part int, doc_id long, ids binary, width int, n_tokens long, before long") \
        .write.option("compression", "zstd").parquet(folder)
    stream = spark.read.parquet(folder)
    # one row for each partition
    totals = stream.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("shift"))
    return stream.join(shifts, "part").select(
        "doc_id", "ids", "width", "n_tokens", (F.col("before") + F.col("shift")).alias("place"))


def pack(docs: DataFrame, length: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Documents cut into pieces that fill sequences of ``length`` tokens.

    Takes what ``token_stream`` takes. Returns one row for each piece: doc_id, start (its
    document's tokens before it), length, ids (little-endian 32-bit), doc_tokens,
    sequence_id, offset in the sequence, and two boundary marks: continued (the document
    began in an earlier sequence) and continues (it goes on in the next one). Rows that
    share an id are packed separately.
    """
    def cut(batches):
        for batch in batches:
            out: dict[str, list] = {k: [] for k in ("doc_id", "start", "length", "ids", "doc_tokens",
                                                    "sequence_id", "offset", "continued", "continues")}
            for doc_id, ids, width, total, place in zip(*(c.to_pylist() for c in batch.columns)):
                wide = np.frombuffer(ids, f"<u{width}").astype("<u4")
                start = 0
                while start < total:
                    sequence, offset = divmod(place + start, length)
                    size = min(length - offset, total - start)
                    row = (doc_id, start, size, wide[start:start + size].tobytes(), total,
                           sequence, offset, start > 0, start + size < total)
                    for values, value in zip(out.values(), row):
                        values.append(value)
                    start += size
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                        ("offset", pa.int64()), ("continued", pa.bool_()), ("continues", pa.bool_())])
    return token_stream(docs, tokenizer).mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
             "offset long, continued boolean, continues boolean")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece."""
    pieces = pack(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "continued", "continues")
