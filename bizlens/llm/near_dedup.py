"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

A document is the set of its distinct shingles of ``SHINGLE`` words. Two documents are
linked when their sets' Jaccard similarity reaches a threshold; a document's group is
everything it can reach over links.

1. Each document is reduced to MinHash samples, their bands, and an *odd sketch*: a bitmap
   in which every sample flips one bit. The bits in which two sketches differ tell how many
   samples differ, most precisely where similarity is high.
2. Documents with equal sets are one node from here on. At a similarity of 0.8, two nodes
   share none of the 32 bands once in twenty million times.
3. Each band picks one of its nodes as hub, and each node joins the cells of the two hubs
   nearest to it by sketch. Nodes of a cell are compared on their full sets. A large cell is
   dealt into small ones, which suffices: a node needs one link to a group, not all, and
   its two cells tie the parts of a large group together.
4. Only bands whose nodes aren't all connected by then are compared in full, by sketches and
   sizes alone, in blocks if they are large. This ties nodes that can still be links between
   components into families. In each, the nodes outside its main component meet all others,
   again in cells.

So most texts move twice, however large their group is.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.components import components
from bizlens.llm.hashing import mix, slices, tally, window_hashes, words

BANDS, ROWS = 32, 4
SKETCH_BITS = 512
#: Sketches of documents at a similarity of 0.8 differ in about 46 bits, and in more than
#: this many with a probability of 2e-9.
FAR_BITS = 96
#: How many cells a node joins, and how many nodes a cell has at most (about).
HUBS, CELL_NODES = 2, 250
BLOCK_NODES, TASK_SHINGLES = 2000, 2_000_000

_RANDOM = np.random.Generator(np.random.PCG64(7))
_FLIP = _RANDOM.integers(0, 2**64 - 1, BANDS * ROWS, dtype=np.uint64)
_SCALE = _RANDOM.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, shingle: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text. Words are split at white space and
    A-Z folded; a text with fewer words than a shingle is one shingle."""
    w, out = words(texts, lower=True), []
    every = window_hashes(w.hashes, shingle)
    for a, b in zip(w.first[:-1].tolist(), w.first[1:].tolist()):
        own = every[a:b - shingle + 1] if b - a >= shingle else window_hashes(w.hashes[a:b], max(b - a, 1))
        out.append(tally(own)[0])
    return out


def _samples(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash samples, one row for each (non-empty) set."""
    flat, starts = np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]])
    return np.stack([np.minimum.reduceat((flat ^ f) * s, starts) for f, s in zip(_FLIP, _SCALE)], axis=1)


def _sketches(samples: np.ndarray) -> np.ndarray:
    """Odd sketches as rows of packed bits."""
    bit = (mix(samples ^ _FLIP) % np.uint64(SKETCH_BITS)).astype(np.int64)
    flips = np.bincount((np.arange(len(bit))[:, None] * SKETCH_BITS + bit).ravel(),
                        minlength=len(bit) * SKETCH_BITS)
    return np.packbits((flips & 1).astype(bool).reshape(len(bit), SKETCH_BITS), axis=1)


def _apart(one: pa.Array, other: pa.Array) -> np.ndarray:
    """In how many bits each two sketches differ."""
    a, b = (np.frombuffer(b"".join(c.to_pylist()), np.uint64).reshape(len(one), -1) for c in (one, other))
    return np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)


def cells(near: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Small sets of nodes that are likely alike: cell, doc_id and n_shingles."""
    def measure(batches):
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), batch.column("hub"),
                                   pa.array(_apart(batch.column("sketch"), batch.column("hub_sketch")))],
                                  names=["doc_id", "hub", "apart"])

    hubs = nodes.select(F.col("doc_id").alias("hub"), F.col("sketch").alias("hub_sketch"), F.col("n_shingles").alias("hub_shingles"))
    close = near.where("doc_id <> hub").select("doc_id", "hub").distinct().join(nodes, "doc_id").join(hubs, "hub") \
        .where(100 * F.least("n_shingles", "hub_shingles") >= percent * F.greatest("n_shingles", "hub_shingles")) \
        .select("doc_id", "hub", "sketch", "hub_sketch").mapInArrow(measure, "doc_id long, hub long, apart long") \
        .where(F.col("apart") <= FAR_BITS)
    best = F.slice(F.sort_array(F.collect_list(F.struct("apart", "hub"))), 1, HUBS)  # of at most one for each band
    joined = close.groupBy("doc_id").agg(best["hub"].alias("hubs")).select("doc_id", F.explode("hubs").alias("hub"))
    joined = joined.union(joined.select("hub", "hub")).distinct()
    parts = joined.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / CELL_NODES).alias("parts"))
    part = F.pmod(F.xxhash64("doc_id", "hub"), "parts")
    return joined.join(parts, "hub").select(F.xxhash64("hub", part).alias("cell"), "doc_id") \
        .join(nodes.select("doc_id", "n_shingles"), "doc_id").select("cell", "doc_id", "n_shingles")


def _ties(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Pairs that connect the same nodes as the pairs (one, other), but each node only once."""
    names, at = np.unique(np.append(one, other), return_inverse=True)
    a, b, root = at[:len(one)], at[len(one):], np.arange(len(names))
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            inner = root != np.arange(len(root))
            return np.stack([names[root[inner]], names[inner]])


def open_cells(near: DataFrame, nodes: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Cells (cell, doc_id, n_shingles) in which all nodes meet that share a band, aren't yet
    in one of the ``groups``, and may be similar enough."""
    named = groups.withColumnRenamed("node", "doc_id")
    placed = near.join(named, "doc_id", "left").select("band", "doc_id", "hub", F.coalesce("component", "doc_id").alias("component"))
    split = placed.groupBy("band").agg(
        F.count(F.lit(1)).alias("members"), F.min("component").alias("low"), F.max("component").alias("high"),
        F.max(F.when(F.col("doc_id") == F.col("hub"), F.col("component"))).alias("main")).where("low < high") \
        .select("band", "main", F.ceil(F.col("members") / BLOCK_NODES).cast("int").alias("blocks"), "members").checkpoint()
    tasks = -(-(split.agg(F.sum("members")).first()[0] or 0) // (10 * BLOCK_NODES)) or 1
    rows = placed.join(split, "band").join(nodes, "doc_id").select(
        "band", "doc_id", "component", "n_shingles", "sketch", (F.col("component") != F.col("main")).alias("asks"), "blocks",
        F.col("blocks").alias("ask_blocks"),
        F.pmod(F.xxhash64("band"), F.lit(tasks)).alias("task"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("band")
        band, node, group, size = (np.asarray(table.column(c)) for c in ("band", "doc_id", "component", "n_shingles"))
        asks = np.asarray(table.column("asks"))
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(band), -1)
        cuts, out = np.flatnonzero(np.append(True, band[1:] != band[:-1])), [np.zeros((2, 0), np.int64)]
        for start, end in zip(cuts.tolist(), [*cuts[1:].tolist(), len(band)]):
            one, other = start + np.flatnonzero(asks[start:end]), start + np.flatnonzero(~asks[start:end])
            small, large = np.minimum.outer(size[one], size[other]), np.maximum.outer(size[one], size[other])
            x, y = np.nonzero((group[one][:, None] != group[other]) & (100 * small >= percent * large))
            for a in range(0, len(x), 1 << 17):
                i, j = one[x[a:a + (1 << 17)]], other[y[a:a + (1 << 17)]]
                fits = np.bitwise_count(sketch[i] ^ sketch[j]).sum(axis=1, dtype=np.int64) <= FAR_BITS
                if fits.any():
                    out.append(_ties(node[i[fits]], node[j[fits]]))
        return pa.table(list(np.hstack(out)), names=["a", "b"])

    ties = _meeting(rows).groupBy("task", "i", "j").applyInArrow(compare, "a long, b long").distinct()
    family = components(ties).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    members = family.join(named, "doc_id", "left").select("family", "doc_id", F.coalesce("component", "doc_id").alias("component")).checkpoint()
    main = members.groupBy("family", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("family").agg(
        F.max_by("component", "n").alias("main"), F.ceil(F.sum("n") / (2 * CELL_NODES)).cast("int").alias("blocks"),
        F.ceil((F.sum("n") - F.max("n")) / (2 * CELL_NODES)).cast("int").alias("ask_blocks"))
    rows = members.join(main, "family").join(nodes.select("doc_id", "n_shingles"), "doc_id") \
        .withColumn("asks", F.col("component") != F.col("main"))
    return _meeting(rows).select(F.xxhash64("family", "i", "j").alias("cell"), "doc_id", "n_shingles").distinct()


def _meeting(rows: DataFrame) -> DataFrame:
    """Rows dealt to tasks (i, j), so that each one that ``asks`` meets all others: asking rows
    lie in one of ``ask_blocks`` rows of tasks, and all rows in one of ``blocks`` columns."""
    i, j = (F.pmod(F.xxhash64("doc_id"), n).cast("int") for n in ("ask_blocks", "blocks"))
    every_i, every_j = (F.explode(F.sequence(F.lit(0), F.col(n) - 1)) for n in ("ask_blocks", "blocks"))
    return rows.where("asks").select("*", i.alias("i"), every_j.alias("j")).unionByName(
        rows.withColumn("asks", F.lit(False)).select("*", every_i.alias("i"), j.alias("j")))


def _linked(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of the sets that reach ``percent`` similarity."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = np.array([[0, len(np.intersect1d(*sets, assume_unique=True))], [0, 0]])
    else:
        owner, common = np.repeat(np.arange(len(sets)), sizes), np.zeros((len(sets), len(sets)), np.float32)
        _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = often[column] > 1
        column, owner = (np.cumsum(often > 1) - 1)[column[shared]], owner[shared]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, [start, start + 4096])
            part = np.zeros((len(sets), min(4096, int(column[-1]) + 1 - start)), np.float32)
            part[owner[a:b], column[a:b] - start] = 1
            common += part @ part.T
        common = np.triu(common, 1).astype(np.int64)
    return np.nonzero((common > 0) & (100 * common >= percent * (np.add.outer(sizes, sizes) - common)))


def links_within(text: DataFrame, cells: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the same nodes as all pairs within a cell whose full shingle
    sets reach ``percent`` similarity. Many cells share a task, which is sized by their shingles."""
    tasks = -(-(cells.agg(F.sum("n_shingles")).first()[0] or 0) // TASK_SHINGLES) or 1
    dealt = cells.select("cell", "doc_id", F.pmod(F.xxhash64("cell"), F.lit(tasks)).alias("task"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("doc_id", "ascending"), ("text", "ascending")])
        cell, node = (np.asarray(table.column(c)) for c in ("cell", "doc_id"))
        first = np.append(True, (cell[1:] != cell[:-1]) | (node[1:] != node[:-1]))  # of rows that share an id
        table, cell, node = table.filter(pa.array(first)), cell[first], node[first]
        column, sets, out = table.column("text").combine_chunks(), [], []
        for a, b in slices(column):
            sets += shingle_sets(column[a:b], shingle)
        cuts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])).tolist()
        for start, end in zip(cuts, [*cuts[1:], len(cell)]):
            if end - start > 1:
                out.append(_ties(*node[start + np.stack(_linked(sets[start:end], percent))]))
        return pa.table(list(np.hstack([np.zeros((2, 0), np.int64), *out])), names=["a", "b"])

    return text.join(dealt, "doc_id").select("task", "cell", "doc_id", "text").groupBy("task").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row for
    each input row: doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links, its own included) and kept (whether that is itself). A text without words, or a
    null, has no shingles and no links. A null id is never another document's group.
    ``percent`` should be 80 or more: the bands are laid out for that.
    """
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def reduced(batches):
        for batch in batches:
            column, ids = batch.column("text"), batch.column("doc_id")
            for a, b in slices(column):
                sets = shingle_sets(column[a:b], shingle)
                full = [i for i, s in enumerate(sets) if len(s)]
                sizes = pa.array([len(s) for s in sets], pa.int64())
                digests, bands, sketches = [None] * len(sets), [None] * len(sets), [None] * len(sets)
                if full:
                    samples = _samples([sets[i] for i in full])
                    keys = samples.reshape(len(full), BANDS, ROWS)
                    band = mix(keys[..., 0] ^ _FLIP[:BANDS])
                    for r in range(1, ROWS):
                        band = mix(band ^ keys[..., r])
                    for i, k, s in zip(full, band.astype(np.int64), _sketches(samples)):
                        digests[i] = blake2b(sets[i].tobytes(), digest_size=16).digest()
                        bands[i], sketches[i] = k, s.tobytes()
                yield pa.record_batch([ids[a:b], sizes, pa.array(digests, pa.binary()),
                                       pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                                      names=["doc_id", "n_shingles", "digest", "bands", "sketch"])

    reduced_docs = text.mapInArrow(
        reduced, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary").checkpoint()
    nodes = (reduced_docs.where("digest is not null and doc_id is not null").groupBy("digest")
             .agg(F.min("doc_id").alias("node")))
    single = reduced_docs.join(nodes.withColumnRenamed("node", "doc_id"), ["digest", "doc_id"], "left_semi") \
        .dropDuplicates(["doc_id"]).checkpoint()
    nodes_of = single.select("doc_id", "n_shingles", "sketch")
    banded = single.select("doc_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min_by("doc_id", F.xxhash64("doc_id")).alias("hub"), F.count(F.lit(1)).alias("members"))
    near = banded.join(hubs.where("members > 1").drop("members"), "band").checkpoint()

    first = cells(near, nodes_of, percent).checkpoint()
    groups = components(links_within(text, first, shingle, percent))
    rest = open_cells(near, nodes_of, groups, percent).checkpoint()
    if not rest.isEmpty():
        links = links_within(text, rest, shingle, percent)
        groups = components(links.union(groups.where("node <> component").select("component", "node")))
    return (reduced_docs.select("doc_id", "n_shingles", "digest").join(nodes, "digest", "left")
            .join(groups, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates over shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle=4)
