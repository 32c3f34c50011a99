"""Clusters of vectors around centroids: Lloyd's method, sharded by dimension.

Vectors are cut into shards: a chunk of vectors times a block of their dimensions. A shard
only ever needs its own slice of the centroids, so wide vectors and many centroids stay
small in every task. In each round

1. each shard computes the exact squared distances within its block;
2. these are added up over a chunk's blocks, and the nearest centroid is taken;
3. the choice goes back to the shards, whose sums give each block its new centroid slice.

Components are integers, so sums don't depend on their order and repeated runs agree. The
shards are laid out once and stay in place: a round shuffles distances and choices, never
vectors. The driver holds the centroids alone.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Components within this range (after scaling) have exact 64-bit distances and sums.
LARGEST = 1 << 24
MOST_DIMS = 1 << 12


def whole_vectors(vectors: DataFrame, dims: int) -> DataFrame:
    """vec_id and embedding of the vectors with exactly ``dims`` components, all finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("embedding")) \
        .where((F.size("embedding") == dims) & finite)


def _integers(column: pa.Array, dims: int, scale: int) -> np.ndarray:
    """Vectors as rows of floor(scale * component)."""
    found = np.floor(np.asarray(column.flatten()).reshape(-1, dims) * scale)
    if len(found) and np.abs(found).max() > LARGEST:
        raise ValueError(f"components beyond {LARGEST / scale} have no exact distance")
    return found.astype(np.int64)


def clusters(vectors: DataFrame, dims: int, count: int = 8, rounds: int = 10, scale: int = 1024,
             seed: int = 3, block_dims: int = 32) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to the nearest of ``count`` centroids, and return both.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored. Vectors with
    another number of components than ``dims``, or with one that is null or not finite, are
    left out. Components count as floor(scale * x). The first centroids are the vectors
    whose ids, hashed with ``seed``, come first; a null id comes last. Each of ``rounds``
    assigns all vectors and moves each centroid to the floor of its vectors' mean; one
    without vectors stays. Ties go to the smaller number.

    Returns vec_id, cluster and distance (squared) for each vector, repeated rows included,
    and the centroids as rows of integers. With fewer vectors than ``count`` there are fewer
    centroids; without any, none. Components too large for exact distances raise an error.
    """
    if dims > MOST_DIMS:
        raise ValueError(f"more than {MOST_DIMS} dimensions")
    spark, kept = vectors.sparkSession, whole_vectors(vectors, dims)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "embedding").limit(count).select("embedding").toArrow()
    centroids = _integers(first.column("embedding").combine_chunks(), dims, scale)
    if not len(centroids):
        return kept.selectExpr("vec_id", "0 as cluster", "0L as distance"), centroids
    blocks = range(0, dims, block_dims)

    def cut(batches):
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            values = _integers(batch.column("embedding"), dims, scale).astype("<i4")
            ids = pa.array([batch.column("vec_id").to_pylist()] + [None] * (len(blocks) - 1), pa.list_(pa.int64()))
            yield pa.record_batch([
                pa.array([part << 32 | number] * len(blocks), pa.int64()), pa.array(blocks, pa.int32()), ids,
                pa.array([values[:, b:b + block_dims].tobytes() for b in blocks], pa.binary())],
                names=["chunk", "block", "ids", "components"])

    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = (kept.mapInArrow(cut, "chunk long, block int, ids array<long>, components binary").checkpoint()
              .repartition(spread, "chunk", "block").persist(StorageLevel.MEMORY_AND_DISK))

    def components(block: int, packed: bytes) -> np.ndarray:
        return np.frombuffer(packed, "<i4").reshape(-1, min(block_dims, dims - block)).astype(np.int64)

    def choices(centroids: np.ndarray, with_ids: bool = False) -> DataFrame:
        """For each chunk, its nearest centroids and distances, and if wanted its ids."""
        def distances(batches):
            for batch in batches:
                out = []
                for block, packed in zip(batch.column("block").to_pylist(), batch.column("components").to_pylist()):
                    own = components(block, packed)
                    out.append(np.stack([((own - c) ** 2).sum(axis=1) for c in centroids[:, block:block + block_dims]]).tobytes())
                yield pa.record_batch([batch.column("chunk"), batch.column("ids"), pa.array(out, pa.binary())],
                                      names=["chunk", "ids", "distances"])

        def nearest(table: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(d, np.int64) for d in table.column("distances").to_pylist())
            total = total.reshape(len(centroids), -1)
            ids = table.column("ids").drop_null() if with_ids else table.column("ids")[:1]
            return pa.table([table.column("chunk")[:1], ids,
                             pa.array([total.argmin(axis=0).astype(np.int32)], pa.list_(pa.int32())),
                             pa.array([total.min(axis=0)], pa.list_(pa.int64()))],
                            names=["chunk", "ids", "cluster", "distance"])

        ids = F.col("ids") if with_ids else F.lit(None).cast("array<long>").alias("ids")
        return (shards.select("chunk", "block", ids, "components")
                .mapInArrow(distances, "chunk long, ids array<long>, distances binary")
                .groupBy("chunk").applyInArrow(nearest, "chunk long, ids array<long>, cluster array<int>, distance array<long>"))

    def moved(centroids: np.ndarray) -> np.ndarray:
        def add(batches):
            sums = {}
            for batch in batches:
                for block, packed, chosen in zip(*(batch.column(c).to_pylist() for c in ("block", "components", "cluster"))):
                    own, chosen = components(block, packed), np.array(chosen)
                    members = np.arange(len(centroids))[:, None] == chosen
                    found = np.column_stack([members.sum(axis=1), members.astype(np.int64) @ own])
                    sums[block] = sums.get(block, 0) + found
            yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                  names=["block", "sums"])

        def update(table: pa.Table) -> pa.Table:
            block = table.column("block")[0].as_py()
            total = sum(np.frombuffer(s, np.int64) for s in table.column("sums").to_pylist()).reshape(len(centroids), -1)
            mean = total[:, 1:] // np.maximum(total[:, :1], 1)
            moved = np.where(total[:, :1] > 0, mean, centroids[:, block:block + block_dims])
            return pa.table([table.column("block")[:1], pa.array([moved.tobytes()], pa.binary())], names=["block", "centroids"])

        chosen = choices(centroids).select("chunk", "cluster", F.explode(F.array(*map(F.lit, blocks))).alias("block"))
        slices = (shards.join(chosen.hint("shuffle_hash"), ["chunk", "block"]).select("block", "components", "cluster")
                  .mapInArrow(add, "block int, sums binary")
                  .groupBy("block").applyInArrow(update, "block int, centroids binary"))
        found = sorted(slices.collect())  # one slice for each block of dimensions
        return np.hstack([np.frombuffer(s.centroids, np.int64).reshape(len(centroids), -1) for s in found])

    for _ in range(rounds):
        centroids = moved(centroids)
    result = choices(centroids, with_ids=True).select(F.inline(F.arrays_zip(
        F.col("ids").alias("vec_id"), "cluster", "distance"))).checkpoint()
    shards.unpersist()
    return result, centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every whole embedding with its cluster, how tight that is, and a digest of its centroid."""
    found, centroids = clusters(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), dims=64)
    digests = [(i, sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    # one row for each cluster
    tight = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(
        spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    inertia = found.agg(F.sum("distance")).scalar()
    return found.join(F.broadcast(tight), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", inertia.alias("inertia"), "centroid_sha256")
