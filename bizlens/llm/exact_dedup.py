"""Exact duplicates, found by a Golomb-coded exchange of fingerprints.

Two texts are equal when they are identical after all white space (a blank and the bytes 9
to 13) is deleted. Of equal texts, the one with the most characters stays; among those, the
one with the smallest id.

Texts are long and most have no copy, so texts are not compared until there is reason to:

1. each bucket of documents sends its sorted short fingerprints, Golomb-coded, to the
   owners of the fingerprint space;
2. an owner replies with a bitmap that marks the fingerprints held more than once;
3. only marked documents are suspects. Their texts are shuffled and grouped byte by byte,
   so two texts that merely share a fingerprint stay apart.

Copies in a large group are combined before the shuffle, and the join that tells each copy
its group is an ordinary one, whose hot keys adaptive execution splits.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm import exchange as X
from bizlens.llm.golomb import decode, encode
from bizlens.llm.hashing import tally

SPACE = b" \t\n\r\x0b\x0c"
SENT = "bucket int, owner int, coded binary"


def duplicates(docs: DataFrame, fingerprint_bits: int = 44,
               bucket_bytes: int = X.BUCKET_BYTES) -> DataFrame:
    """The group of equal texts that each document belongs to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row for
    each input row: doc_id, keep_id (the document that stays), group_size, kept, and
    text_sha256 of the text without white space. A null text counts as empty. A null id
    loses against any other; rows that share an id are kept or dropped together.
    Fewer ``fingerprint_bits`` send less and make more suspects, never other results.
    """
    text, buckets = X.in_buckets(docs, bucket_bytes)
    owners, by_bucket = X.owners_for(buckets), text.groupBy("bucket")
    share = np.uint64(-(-(1 << fingerprint_bits) // owners))

    def plain(table: pa.Table) -> tuple[list[bytes], list[bytes], np.ndarray]:
        texts = [(t or "").encode().translate(None, SPACE) for t in table.column("text").to_pylist()]
        digests = [sha256(t).digest() for t in texts]
        short = np.frombuffer(b"".join(d[:8] for d in digests), ">u8").astype(np.uint64)
        return texts, digests, short >> np.uint64(64 - fingerprint_bits)

    def send(table: pa.Table) -> pa.Table:
        keys, _ = tally(plain(table)[2])
        cuts = np.searchsorted(keys, share * np.arange(owners + 1, dtype=np.uint64))
        rows = [(o, encode(keys[a:b] - share * np.uint64(o)))
                for o, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        return pa.table([pa.array([X.bucket_of(table)] * len(rows), pa.int32()),
                         pa.array([o for o, _ in rows], pa.int32()),
                         pa.array([c for _, c in rows], pa.binary())], names=["bucket", "owner", "coded"])

    def mark(rows: pa.Table) -> pa.Table:
        sent = [decode(c) for c in rows.column("coded").to_pylist()]
        keys, counts = tally(np.concatenate(sent))
        marks = [np.packbits(X.found(s, keys[counts > 1])).tobytes() for s in sent]
        return rows.set_column(2, "coded", pa.array(marks, pa.binary()))

    def suspects(table: pa.Table, bitmaps: pa.Table) -> pa.Table:
        texts, digests, short = plain(table)
        keys, counts = tally(short)
        marked = counts > 1
        cuts = np.searchsorted(keys, share * np.arange(owners + 1, dtype=np.uint64))
        for owner, bits in zip(bitmaps.column("owner").to_pylist(), bitmaps.column("coded").to_pylist()):
            a, b = cuts[owner], cuts[owner + 1]
            marked[a:b] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a).astype(bool)
        suspect = X.found(short, keys[marked]).tolist()
        lengths = [len(t or "") for t in table.column("text").to_pylist()]
        return pa.table([table.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(digests, pa.binary()),
                         pa.array([t if s else None for t, s in zip(texts, suspect)], pa.binary())],
                        names=["doc_id", "n_chars", "digest", "plain"])

    bitmaps = by_bucket.applyInArrow(send, SENT).groupBy("owner").applyInArrow(mark, SENT)
    checked = by_bucket.cogroup(bitmaps.groupBy("bucket")).applyInArrow(
        suspects, "doc_id long, n_chars long, digest binary, plain binary")
    groups = (checked.where(F.col("plain").isNotNull()).groupBy("digest", "plain")
              .agg(F.max(F.struct("n_chars", (-F.col("doc_id")).alias("order"))).alias("best"),
                   F.count(F.lit(1)).alias("group_size"))
              .select("digest", "plain", (-F.col("best.order")).alias("keep_id"), "group_size"))
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return checked.join(groups, ["digest", "plain"], "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of equal texts and the copy that stays."""
    return duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
