"""Benchmark decontamination: documents that contain an item of a benchmark.

A document is compared with an item window by window, each as long as the item; a document
shorter than the item is a single window. A window matches when its words' shingles reach a
weighted Jaccard similarity (repeated shingles count as often as they occur).

1. A filter of fixed size holds, for each hashed shingle of the benchmark, the lengths of the
   items that have it. Windows in which too few shingles belong to an item of their length
   cannot reach the similarity, and are dropped where the text lies.
2. The others get a SimHash fingerprint. An index over its five blocks lists each item under
   every block value within four bits, so that every item within a distance of 24 bits is
   found: one of the five blocks then differs in four bits or fewer. Each distinct
   fingerprint is looked up once, however many documents have it.
3. Candidates within that distance are confirmed by their exact weighted similarity.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.hashing import mix, slices, window_hashes, words

FILTER_BITS = 20
#: First bit and number of bits of each block of a fingerprint.
BLOCKS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]
FLIPS = 4
RADIUS = len(BLOCKS) * (FLIPS + 1) - 1
#: For each block, the masks that change up to FLIPS of its bits.
MASKS = [np.array([sum(1 << b for b in c) for k in range(FLIPS + 1) for c in combinations(range(size), k)])
         for _, size in BLOCKS]


def simhash(shingles: np.ndarray) -> int:
    """One bit for each of 64 directions: whether most shingles point that way."""
    bits = (mix(shingles)[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    ones = 2 * bits.sum(axis=0).astype(np.int64) > len(shingles)
    return int(np.packbits(ones, bitorder="little").view(np.int64)[0])


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles."""
    keys, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left = np.bincount(at[:len(a)], minlength=len(keys))
    right = np.bincount(at[len(a):], minlength=len(keys))
    return float(np.minimum(left, right).sum() / np.maximum(left, right).sum())


def nearby_keys(mark: int) -> np.ndarray:
    """The keys (block number and value) under which the index lists a fingerprint."""
    return np.concatenate([i << 13 | (mark >> at & (1 << size) - 1) ^ masks
                           for i, ((at, size), masks) in enumerate(zip(BLOCKS, MASKS))])


def _keys(mark: Column) -> Column:
    """A fingerprint's own key in each block."""
    return F.array(*[F.shiftrightunsigned(mark, at).bitwiseAND((1 << size) - 1) + (i << 13)
                     for i, (at, size) in enumerate(BLOCKS)])


def contaminated(docs: DataFrame, items: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """Every match of a benchmark item in a document, at its best window.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``. Returns
    doc_id, item_id, similarity, start_word and n_words of the window; documents without a
    match don't appear. Words are split at white space, and case is ignored in any script.
    Items shorter than a shingle, null texts and null ids match nothing.
    """
    # a window and an item at this similarity share at least this part of the sum of their shingles
    part = threshold / (1 + threshold) - 1e-9

    def read_items(batches):
        for batch in batches:
            texts, out = pc.utf8_lower(batch.column("text")), {"item_id": [], "n_words": [], "shingles": [], "mark": [], "keys": []}
            for i in range(len(texts)):
                w = words(texts[i:i + 1])
                own = window_hashes(w.hashes, shingle)
                if len(own):
                    out["item_id"].append(batch.column("item_id")[i].as_py())
                    out["n_words"].append(len(w.hashes))
                    out["shingles"].append(own.tobytes())
                    out["mark"].append(simhash(own))
                    out["keys"].append(nearby_keys(out["mark"][-1]))
            yield pa.RecordBatch.from_pydict(out, schema=item_schema)

    item_schema = pa.schema([("item_id", pa.int64()), ("n_words", pa.int32()),
                             ("shingles", pa.binary()), ("mark", pa.int64()), ("keys", pa.list_(pa.int64()))])
    known = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(read_items, "item_id long, n_words int, shingles binary, mark long, keys array<long>")

    def filtered(table: pa.Table) -> pa.Table:
        cells = {}
        for n, own in zip(table.column("n_words").to_pylist(), table.column("shingles").to_pylist()):
            for cell in (np.frombuffer(own, np.uint64) & np.uint64((1 << FILTER_BITS) - 1)).tolist():
                cells[cell] = cells.get(cell, 0) | 1 << n % 64
        return pa.table({"cell": pa.array(list(cells), pa.int32()),
                         "lengths": pa.array(np.array(list(cells.values()), np.uint64).view(np.int64))})

    # at most 2^FILTER_BITS cells, however large the benchmark
    cells = (known.select("n_words", "shingles", F.pmod(F.xxhash64("item_id"), F.lit(64)).alias("part"))
             .groupBy("part").applyInArrow(filtered, "cell int, lengths long")
             .groupBy("cell").agg(F.bit_or("lengths").alias("lengths")).toArrow())
    lengths_of = np.zeros(1 << FILTER_BITS, np.uint64)
    lengths_of[np.asarray(cells.column("cell"))] = np.asarray(cells.column("lengths")).view(np.uint64)
    sizes = [r.n_words for r in known.select("n_words").distinct().collect()]
    shortest = max(1, min(sizes, default=1) - shingle + 1)

    def windows(batches):  # n_words is that of the items to compare with
        for batch in batches:
            out = {"doc_id": [], "start_word": [], "n_words": [], "shingles": [], "mark": []}
            for a, b in slices(batch.column("text")):
                w = words(pc.utf8_lower(batch.column("text")[a:b]))
                every = window_hashes(w.hashes, shingle)
                held = lengths_of[every & np.uint64((1 << FILTER_BITS) - 1)]
                hits = np.append(0, np.cumsum(held != 0))
                last = np.minimum(np.maximum(w.first[1:] - shingle + 1, w.first[:-1]), len(every))
                begin = np.minimum(w.first[:-1], len(every))
                for i in np.flatnonzero(hits[last] - hits[begin] >= part * (shortest + np.minimum(last - begin, shortest))):
                    start, own = w.first[i], held[w.first[i]:last[i]]
                    for n in sizes:
                        wide = min(n - shingle + 1, len(own))
                        least = part * (n - shingle + 1 + wide)
                        if wide < least:
                            continue
                        fits = np.append(0, np.cumsum((own >> np.uint64(n % 64)) & np.uint64(1)).astype(np.int64))
                        for s in np.flatnonzero(fits[wide:] - fits[:-wide] >= least).tolist():
                            shingles = every[start + s:start + s + wide]
                            out["doc_id"].append(batch.column("doc_id")[a + i].as_py())
                            out["start_word"].append(s)
                            out["n_words"].append(n)
                            out["shingles"].append(shingles.tobytes())
                            out["mark"].append(simhash(shingles))
            yield pa.RecordBatch.from_pydict(out, schema=window_schema)

    window_schema = pa.schema([("doc_id", pa.int64()), ("start_word", pa.int64()), ("n_words", pa.int32()),
                               ("shingles", pa.binary()), ("mark", pa.int64())])
    marked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .where("doc_id is not null and text is not null") \
        .mapInArrow(windows, "doc_id long, start_word long, n_words int, shingles binary, mark long") \
        .checkpoint()

    index = known.select("item_id", "n_words", F.col("mark").alias("item_mark"), F.explode("keys").alias("key"))
    candidates = (marked.select("n_words", "mark").distinct()
                  .select("n_words", "mark", F.explode(_keys(F.col("mark"))).alias("key"))
                  .join(index, ["n_words", "key"])
                  .where(F.bit_count(F.col("mark").bitwiseXOR(F.col("item_mark"))) <= RADIUS)
                  .select("n_words", "mark", "item_id").distinct())
    near = (marked.join(candidates, ["n_words", "mark"])
            .join(known.select("item_id", "n_words", F.col("shingles").alias("item_shingles")), ["item_id", "n_words"]))

    def confirm(batches):
        for batch in batches:
            own = [np.frombuffer(a, np.uint64) for a in batch.column("shingles").to_pylist()]
            found = [similarity(a, np.frombuffer(b, np.uint64)) for a, b in zip(own, batch.column("item_shingles").to_pylist())]
            yield pa.record_batch([batch.column(c) for c in ("doc_id", "item_id", "start_word")]
                                  + [pa.array([len(a) + shingle - 1 for a in own], pa.int32()), pa.array(found, pa.float64())],
                                  names=["doc_id", "item_id", "start_word", "n_words", "similarity"])

    best = F.max(F.struct("similarity", (-F.col("start_word")).alias("before"), "n_words")).alias("best")
    return (near.select("doc_id", "item_id", "start_word", "shingles", "item_shingles")
            .mapInArrow(confirm, "doc_id long, item_id long, start_word long, n_words int, similarity double")
            .where(F.col("similarity") >= threshold).groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("start_word"), "best.n_words"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items and where they stand."""
    return contaminated(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                        spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
