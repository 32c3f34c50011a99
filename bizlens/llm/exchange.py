"""Exchange of fingerprints between buckets of documents and their owners.

Several operators must know how often a fingerprint (of a window, a suffix, a word)
occurs in the whole corpus, and need the answer next to the text. One row for each
fingerprint would make the shuffle the largest part of the work, so this module sends
them in packed form:

1. documents lie in buckets of a few megabytes of text (by a hash of their id);
2. a bucket sends each distinct fingerprint once, with a number such as its count there,
   as one packed array for each *owner*; an owner is responsible for a share of the
   fingerprint space;
3. owners combine what they got and reply to each bucket;
4. the replies meet the text of their bucket in a cogroup.

A fingerprint that a third of all documents hold reaches its owner once for each bucket,
not once for each document, so hot values need no special case. The shuffled text is the
same exchange in every step, which Spark reuses within a query.

Fingerprints have 64 bits: among n distinct ones, about n^2 / 2^65 pairs coincide by
chance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BYTES = 8 << 20
BUCKETS_PER_OWNER = 4
ASK = "bucket int, owner int, keys binary, numbers binary"
ASK_SCHEMA = pa.schema([("bucket", pa.int32()), ("owner", pa.int32()),
                        ("keys", pa.binary()), ("numbers", pa.binary())])


def in_buckets(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> tuple[DataFrame, int]:
    """``doc_id`` and ``text`` with their bucket, and the number of buckets. Reads the
    text once to learn its size."""
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    buckets = max(1, math.ceil(size / bucket_bytes))
    return docs.select(
        F.pmod(F.xxhash64(F.col("doc_id")), F.lit(buckets)).cast("int").alias("bucket"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text")), buckets


def owners_for(buckets: int) -> int:
    return max(1, math.ceil(buckets / BUCKETS_PER_OWNER))


def in_order(table: pa.Table) -> pa.Table:
    """Documents of a bucket by id (nulls last); rows that share an id by text."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def bucket_of(table: pa.Table) -> int:
    return table.column("bucket")[0].as_py()


def ask(bucket: int, owners: int, keys: np.ndarray, numbers: np.ndarray) -> pa.Table:
    """Rows that carry sorted distinct ``keys`` and their ``numbers`` to the owners."""
    owner = (keys % np.uint64(owners)).astype(np.int32)
    order = np.argsort(owner, kind="stable")
    keys, numbers, owner = keys[order], numbers[order], owner[order]
    cuts = np.flatnonzero(np.diff(owner, prepend=-1))
    ends = np.append(cuts[1:], len(owner))
    return pa.table([
        pa.array([bucket] * len(cuts), pa.int32()), pa.array(owner[cuts], pa.int32()),
        pa.array([keys[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
        pa.array([numbers[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
    ], schema=ASK_SCHEMA)


def unpack(rows: pa.Table, dtype: type) -> list[tuple[np.ndarray, np.ndarray]]:
    """Keys and numbers of each row."""
    return [(np.frombuffer(k, np.uint64), np.frombuffer(n, dtype))
            for k, n in zip(rows.column("keys").to_pylist(), rows.column("numbers").to_pylist())]


def answered(asks: DataFrame, dtype: type,
             combine: Callable[[list[tuple[np.ndarray, np.ndarray]]],
                               Iterable[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """What the owners reply. ``combine`` gets the arrays that reached one owner, in a
    fixed order, and returns the keys and numbers to send back to each sender."""

    def own(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("bucket")
        replies = list(combine(unpack(rows, dtype)))
        return pa.table([rows.column("bucket"), rows.column("owner"),
                         pa.array([k.tobytes() for k, _ in replies], pa.binary()),
                         pa.array([n.tobytes() for _, n in replies], pa.binary())],
                        schema=ASK_SCHEMA)

    return asks.groupBy("owner").applyInArrow(own, ASK)


def merged(rows: pa.Table, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All replies to one bucket as sorted keys with their numbers (none, if the owners
    replied with keys alone)."""
    parts = unpack(rows, dtype)
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, dtype)
    keys = np.concatenate([k for k, _ in parts])
    order = np.argsort(keys)
    numbers = np.concatenate([n for _, n in parts])
    return keys[order], numbers[order] if len(numbers) else numbers


def found(keys: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which ``keys`` are in the sorted array ``among``. A small table over the lowest
    bits rules out most of the others before the search."""
    if not len(among):
        return np.zeros(len(keys), bool)
    low = np.uint64((1 << (8 * len(among)).bit_length()) - 1)
    table = np.zeros(int(low) + 1, bool)
    table[among & low] = True
    out = table[keys & low]
    likely = keys[out]
    at = np.minimum(np.searchsorted(among, likely), len(among) - 1)
    out[out] = among[at] == likely
    return out


def repeated_keys(arrays: list[tuple[np.ndarray, np.ndarray]]) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """For counts: reply with the keys that occur twice or more, and their totals."""
    keys, at = np.unique(np.concatenate([k for k, _ in arrays]), return_inverse=True)
    totals = np.bincount(at, weights=np.concatenate([n for _, n in arrays]),
                         minlength=len(keys)).astype(np.uint32)
    start = 0
    for sent, _ in arrays:
        total = totals[at[start:start + len(sent)]]
        start += len(sent)
        yield sent[total > 1], total[total > 1]
