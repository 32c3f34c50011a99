"""Removal of repeated word sequences, by level-wise doubling.

A word goes if some window of ``window`` consecutive words covers it whose word sequence
also starts earlier in the corpus: in a document with a smaller id, or earlier in the same
document. Windows are judged on the input, not on what is left.

Most windows of a corpus repeat nowhere, so they are not compared at full length. The
search starts with short windows. Of those inside each longer window, the one with the
smallest hash stands for it; this picks the same place wherever the same text occurs.
Only windows that repeat at one length are extended to twice that length, until the full
length is reached or no candidates survive.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm import exchange as X
from bizlens.llm.hashing import (Words, first_places, sliding_min, slices, tally,
                                 window_hashes, words)

NO_ID = np.iinfo(np.int64).max
SHORTEST = 8


def lengths(window: int) -> list[int]:
    """The window lengths of the search: halves of ``window`` down to about ten words."""
    out = [window]
    while out[0] % 2 == 0 and out[0] // 2 >= SHORTEST:
        out.insert(0, out[0] // 2)
    return out


def _inside(w: Words, width: int) -> np.ndarray:
    """For each window of ``width`` words, whether it lies within one text."""
    left = np.repeat(w.first[1:], np.diff(w.first)) - np.arange(len(w.hashes))
    return left[:max(len(left) - width + 1, 0)] >= width


def _marks(w: Words, short: int) -> np.ndarray:
    """For each window of twice ``short`` words, the smallest hash of the short windows in it."""
    return sliding_min(window_hashes(w.hashes, short), short + 1)


def _candidates(w: Words, levels: list[int], known: np.ndarray) -> np.ndarray:
    """Which windows of ``levels[-1]`` words may repeat, given the hashes of all shorter
    windows that do."""
    if len(levels) == 1:
        return _inside(w, levels[0])
    repeats = _inside(w, levels[1]) & X.found(_marks(w, levels[0]), known)
    for half, width in zip(levels[1:], levels[2:]):
        repeats &= X.found(window_hashes(w.hashes, half), known)
        whole = _inside(w, width)
        repeats = whole & repeats[:len(whole)] & repeats[half:half + len(whole)]
    return repeats


def _joined(arrays: list[np.ndarray], dtype: type) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.zeros(0, dtype)


def remove_repeats(docs: DataFrame, window: int = 20,
                   bucket_bytes: int = X.BUCKET_BYTES) -> DataFrame:
    """The text that is left of each document once repeated windows are gone.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row for
    each input row: doc_id, n_words, n_removed, kept_text (the words left, joined by one
    blank). A null text has no words. A null id counts as larger than all others. Rows
    that share an id count as one document's parts, in order of their text.
    """
    text, buckets = X.in_buckets(docs, bucket_bytes)
    owners, levels = X.owners_for(buckets), lengths(window)
    by_bucket = text.groupBy("bucket")

    def ask_marks(table: pa.Table) -> pa.Table:
        """How often do the places occur that stand for longer windows?"""
        column, keys = table.column("text").combine_chunks(), []
        for a, b in slices(column):
            w = words(column[a:b])
            chosen, _ = tally(_marks(w, levels[0])[_inside(w, levels[1])])
            every = window_hashes(w.hashes, levels[0])
            keys.append(every[_inside(w, levels[0]) & X.found(every, chosen)])
        return X.ask(X.bucket_of(table), owners, *tally(_joined(keys, np.uint64)))

    def ask_windows(upto: list[int]):
        """How often do the candidates of ``upto[-1]`` words occur? At full length: does
        a smaller document have them?"""
        def run(table: pa.Table, replies: pa.Table) -> pa.Table:
            known, _ = X.merged(replies, np.uint32)
            table, keys, ids = X.in_order(table), [], []
            column = table.column("text").combine_chunks()
            doc_id = np.asarray(table.column("doc_id").combine_chunks().fill_null(NO_ID))
            for a, b in slices(column):
                w = words(column[a:b])
                chosen = np.flatnonzero(_candidates(w, upto, known))
                keys.append(window_hashes(w.hashes, upto[-1])[chosen])
                ids.append(np.repeat(doc_id[a:b], np.diff(w.first))[chosen])
            every = _joined(keys, np.uint64)
            if upto != levels:
                return X.ask(X.bucket_of(table), owners, *tally(every))
            unique, at = first_places(every)
            return X.ask(X.bucket_of(table), owners, unique, _joined(ids, np.int64)[at])
        return run

    def earlier(arrays: list[tuple[np.ndarray, np.ndarray]]):
        """Reply with the windows that a smaller document has, too."""
        keys, at = np.unique(_joined([k for k, _ in arrays], np.uint64), return_inverse=True)
        smallest = np.full(len(keys), NO_ID)
        np.minimum.at(smallest, at, _joined([n for _, n in arrays], np.int64))
        start = 0
        for sent, ids in arrays:
            late = smallest[at[start:start + len(sent)]] < ids
            start += len(sent)
            yield sent[late], ids[:0]

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        table, parts = X.in_order(table), []
        column = table.column("text").combine_chunks()
        for a, b in slices(column):
            w = words(column[a:b])
            starts = np.flatnonzero(_inside(w, window))
            parts.append((np.diff(w.first), starts, window_hashes(w.hashes, window)[starts]))
        hashes = _joined([h for _, _, h in parts], np.uint64)
        keys, counts = tally(hashes)
        late = X.found(hashes, keys[counts > 1])
        again = np.flatnonzero(late)
        late[again[first_places(hashes[again])[1]]] = False
        late |= X.found(hashes, X.merged(replies, np.int64)[0])
        texts, n_words, n_removed, kept_text = iter(column), [], [], []
        for counts, starts, _ in parts:
            late_starts, late = starts[late[:len(starts)]], late[len(starts):]
            change = np.zeros(counts.sum() + 1, np.int32)
            change[late_starts] += 1
            change[late_starts + window] -= 1
            kept, at = np.cumsum(change) == 0, 0
            for count in counts.tolist():
                mask, at = kept[at:at + count], at + count
                tokens = (next(texts).as_py() or "").encode().split()
                left = int(mask.sum())
                n_words.append(count)
                n_removed.append(count - left)
                kept_text.append(b" ".join(tokens if left == count else compress(tokens, mask.tolist())).decode())
        return pa.table([table.column("doc_id"), pa.array(n_words, pa.int64()),
                         pa.array(n_removed, pa.int64()), pa.array(kept_text, pa.string())],
                        names=["doc_id", "n_words", "n_removed", "kept_text"])

    if len(levels) > 1:
        known = X.answered(by_bucket.applyInArrow(ask_marks, X.ASK), np.uint32, X.repeated_keys)
    else:
        known = text.sparkSession.createDataFrame([], X.ASK)
    for upto in (levels[:k] for k in range(2, len(levels))):
        more = by_bucket.cogroup(known.groupBy("bucket")).applyInArrow(ask_windows(upto), X.ASK)
        known = known.union(X.answered(more, np.uint32, X.repeated_keys))
    full = by_bucket.cogroup(known.groupBy("bucket")).applyInArrow(ask_windows(levels), X.ASK)
    late = X.answered(full, np.int64, earlier)
    return by_bucket.cogroup(late.groupBy("bucket")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document, how many of them repeat earlier text, and a digest of the rest."""
    left = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))
