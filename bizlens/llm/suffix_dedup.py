"""Removal of repeated byte strings, by hashes of substrings at sampled places.

A byte goes if a string of ``width`` bytes covers it that also starts anywhere else in the
corpus, in the same document or another. Matches never cross documents, and strings are
judged on the input.

No suffix array is built: indexing every suffix would take many times the space of the
text. The index holds hashes that begin at a sample of the suffixes: of the suffixes that
start inside a ``width``-byte string, the one whose first ``ANCHOR`` bytes have the smallest
hash. The choice depends on the string alone, so equal strings sample the same suffix
wherever they occur. Consecutive strings share their sampled suffix, which leaves about one
entry for every 80 bytes.

Each bucket of documents sends its sorted sample to the owners of the key space. An owner
keeps a family of sorted levels: a new sample is merged with levels of its own size or
less, so sizes grow geometrically and an entry is moved a logarithmic number of times.
Scanning a sample against the levels tells how often each of its entries occurs.

For a run of strings with one sampled suffix, two keys settle most cases: the *core*, which
all of them contain, and the *hull*, which contains them all. A hull that repeats makes
every string in it a repeat; a core that doesn't repeat rules all of them out. Only runs in
between, at the edges of repeats, are divided into blocks and at last into single strings.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm import exchange as X
from bizlens.llm.hashing import Substrings, flat, slices, sliding_min, tally

ANCHOR = 40
BLOCK = 16


class SuffixLevels:
    """Sorted key arrays with counts, each more than twice as long as the next."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        counts = counts.astype(np.int64)
        while self.levels and len(self.levels[-1][0]) <= 2 * len(keys):
            old, before = self.levels.pop()
            both = np.concatenate([old, keys])
            order = np.argsort(both, kind="stable")
            both, sums = both[order], np.concatenate([before, counts])[order]
            cuts = np.flatnonzero(np.append(True, both[1:] != both[:-1]))
            keys, counts = both[cuts], np.add.reduceat(sums, cuts)
        if len(keys):
            self.levels.append((keys, counts))

    def count(self, keys: np.ndarray) -> np.ndarray:
        """How often each of the sorted ``keys`` was added, over all levels."""
        out = np.zeros(len(keys), np.int64)
        for level, counts in self.levels:
            at = np.minimum(np.searchsorted(level, keys), len(level) - 1)
            out += np.where(level[at] == keys, counts[at], 0)
        return out


def _indexed(arrays: list[tuple[np.ndarray, np.ndarray]]) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """Reply with the keys that occur twice or more, and their totals."""
    index = SuffixLevels()
    for keys, counts in arrays:
        order = np.argsort(keys)
        index.add(keys[order], counts[order])
    for keys, _ in arrays:
        totals = index.count(keys)
        yield keys[totals > 1], totals[totals > 1].astype(np.uint32)


@dataclass
class Runs:
    """Runs of string starts ``first`` to ``last``, with the sampled suffix's start."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray

    def where(self, chosen: np.ndarray) -> Runs:
        return Runs(self.first[chosen], self.last[chosen], self.anchor[chosen])

    def divided(self, size: int) -> tuple[Runs, np.ndarray]:
        """Blocks of ``size`` starts, counted back from the sampled suffix so that equal
        strings fall into equal blocks; and each block's number."""
        low, high = (self.anchor - self.last) // size, (self.anchor - self.first) // size
        each = high - low + 1
        run = np.repeat(np.arange(len(each)), each)
        block = np.arange(len(run)) - np.repeat(np.cumsum(each) - each, each) + low[run]
        end = self.anchor[run] - block * size
        return Runs(np.maximum(self.first[run], end - size + 1),
                    np.minimum(self.last[run], end), self.anchor[run]), block


def _runs(strings: Substrings, offsets: np.ndarray, width: int) -> Runs:
    total = int(offsets[-1])
    if total < width:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none)
    places = np.arange(total - ANCHOR + 1, dtype=np.uint64)
    ranked = (strings.raw(ANCHOR) & np.uint64(0xFFFFFFFF00000000)) | places
    anchor = (sliding_min(ranked, width - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.append(True, anchor[1:] != anchor[:-1])
    inner = offsets[(offsets > 0) & (offsets < len(new))]
    new[inner] = True
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(new)) - 1
    # a string must end within its text
    end = offsets[np.searchsorted(offsets, first, side="right")]
    last = np.minimum(last, end - width)
    whole = last >= first
    return Runs(first[whole], last[whole], anchor[first[whole]])


def _search(strings: Substrings, offsets: np.ndarray, width: int, replies: list,
            ) -> tuple[np.ndarray, list[np.ndarray]]:
    """Follow the search as deep as there are replies: a byte mask of what repeats, and
    the keys to ask for next (none at the end)."""
    change = np.zeros(int(offsets[-1]) + 1, np.int32)
    runs, keys = _runs(strings, offsets, width), []
    for depth in range(3):
        if depth == 0:
            core = strings.hashes(runs.anchor, runs.anchor + ANCHOR, salt=1)
        elif depth == 1:
            runs, block = runs.divided(BLOCK)
            end = runs.anchor - block * BLOCK
            core = strings.hashes(end, end - BLOCK + 1 + width, salt=2)
        else:
            runs, _ = runs.divided(1)
            core = None
        hull = strings.hashes(runs.first, runs.last + width, salt=3 + depth)
        if depth == len(replies):
            keys = [hull] if core is None else [core, hull]
            break
        hulls = _count(hull, replies[depth])
        again = hulls > 1
        np.add.at(change, runs.first[again], 1)
        np.add.at(change, runs.last[again] + width, -1)
        if core is not None:
            runs = runs.where(_count(core, replies[depth]) > hulls)
    return np.cumsum(change[:-1]) > 0, keys


def _count(keys: np.ndarray, known: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Totals from the replies; a key without one occurs once."""
    out, there = np.ones(len(keys), np.int64), X.found(keys, known[0])
    out[there] = known[1][np.searchsorted(known[0], keys[there])]
    return out


def remove_repeats(docs: DataFrame, width: int = 200,
                   bucket_bytes: int = X.BUCKET_BYTES) -> DataFrame:
    """The bytes that are left of each document once repeated strings are gone.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row for
    each input row: doc_id, n_bytes, n_removed, n_spans (maximal runs removed) and kept
    (binary: a cut may fall within a character). A null text counts as empty. Repeated rows
    count as separate documents, so they remove each other. ``width`` must exceed 56.
    """
    if width < ANCHOR + BLOCK:
        raise ValueError(f"width must be at least {ANCHOR + BLOCK}")
    text, buckets = X.in_buckets(docs, bucket_bytes)
    owners, by_bucket = X.owners_for(buckets), text.groupBy("bucket")

    def known(rows: pa.Table, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
        step = np.asarray(rows.column("step"))
        return [X.merged(rows.filter(pa.array(step == k)), np.uint32) for k in range(depth)]

    def asked(table: pa.Table, replies: list) -> pa.Table:
        column, keys = table.column("text").combine_chunks(), []
        for a, b in slices(column):
            data, offsets = flat(column[a:b])
            keys += _search(Substrings(data), offsets, width, replies)[1]
        return X.ask(X.bucket_of(table), owners,
                     *tally(np.concatenate(keys) if keys else np.zeros(0, np.uint64)))

    def ask_runs(table: pa.Table) -> pa.Table:
        return asked(table, [])

    def ask_blocks(table: pa.Table, rows: pa.Table) -> pa.Table:
        return asked(table, known(rows, 1))

    def ask_strings(table: pa.Table, rows: pa.Table) -> pa.Table:
        return asked(table, known(rows, 2))

    def cut(table: pa.Table, rows: pa.Table) -> pa.Table:
        column, replies = table.column("text").combine_chunks(), known(rows, 3)
        sizes, removed, spans, kept = [], [], [], []
        for a, b in slices(column):
            data, offsets = flat(column[a:b])
            gone, _ = _search(Substrings(data), offsets, width, replies)
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                mask = gone[start:end]
                sizes.append(end - start)
                removed.append(int(mask.sum()))
                spans.append(int(np.count_nonzero(mask[1:] & ~mask[:-1]) + (end > start and mask[0])))
                kept.append(data[start:end][~mask].tobytes() if removed[-1] else data[start:end].tobytes())
        return pa.table([table.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                         pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                        names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    def answered(asks: DataFrame, step: int) -> DataFrame:
        return X.answered(asks, np.uint32, _indexed).withColumn("step", F.lit(step))

    replies = answered(by_bucket.applyInArrow(ask_runs, X.ASK), 0)
    for step, ask in ((1, ask_blocks), (2, ask_strings)):
        asks = by_bucket.cogroup(replies.groupBy("bucket")).applyInArrow(ask, X.ASK)
        replies = replies.unionByName(answered(asks, step))
    return by_bucket.cogroup(replies.groupBy("bucket")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document, how many of them repeat other text, and a digest of the rest."""
    left = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2(F.col("kept"), 256).alias("kept_sha256"))
