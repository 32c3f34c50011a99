"""Shards of even size through fixed virtual slots.

Records hash into a fixed number of slots, and a map says which shard holds each slot. The
map starts from nothing but the slots' number. It is then edited by the bytes in each slot:
slots move from full shards to empty ones until no move evens them out further. A map is a
few thousand numbers, kept in versions, so a later rebalance (after new records, or with
more shards) moves only the slots it must, and every record's shard can be looked up as of
any version.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.sources.store import new_version_name, shared_dir

SLOTS = 4096


def slot_of(*columns: Column, slots: int = SLOTS) -> Column:
    """The slot of a record, by a hash of what tells it apart from others."""
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def rebalanced(shard_of: np.ndarray, sizes: np.ndarray, shards: int) -> np.ndarray:
    """An edited map with more even shards. ``shard_of`` and ``sizes`` go by slot.

    Each step takes the fullest and the emptiest shard and moves the slot, or swaps the two
    slots, that comes closest to closing half their gap. It ends when nothing narrows it.
    """
    shard_of, sizes = shard_of.copy(), sizes.astype(np.int64)
    load = np.bincount(shard_of, sizes, shards).astype(np.int64)
    while True:
        full, empty = int(load.argmax()), int(load.argmin())
        gap = int(load[full] - load[empty])
        out = np.flatnonzero((shard_of == full) & (sizes > 0))
        back = np.append(np.flatnonzero(shard_of == empty), -1)  # -1: nothing comes back
        weight = np.append(sizes[back[:-1]], 0)
        order = np.argsort(weight, kind="stable")
        back, weight = back[order], weight[order]
        at = np.searchsorted(weight, sizes[out] - gap // 2)
        out, at = np.tile(out, 2), np.concatenate([at - 1, at]).clip(0, len(back) - 1)
        change = sizes[out] - weight[at]
        fits = np.flatnonzero((change > 0) & (change < gap))
        if not len(fits):
            return shard_of
        best = fits[np.abs(2 * change[fits] - gap).argmin()]
        shard_of[out[best]] = empty
        if back[at[best]] >= 0:
            shard_of[back[at[best]]] = full
        load[full] -= change[best]
        load[empty] += change[best]


@dataclass
class SlotMaps:
    """The versions of a slot map, as Parquet files below one folder."""

    spark: SparkSession
    folder: str

    def save(self, version: int, shard_of: np.ndarray) -> DataFrame:
        """Store a version (it must be new) and return it: slot, shard."""
        rows = self.spark.createDataFrame(list(enumerate(shard_of.tolist())), "slot int, shard int")
        rows.coalesce(1).write.parquet(f"{self.folder}/version={version}")
        return self.load(version)

    def load(self, version: int) -> DataFrame:
        return self.spark.read.schema("slot int, shard int").parquet(f"{self.folder}/version={version}")

    def edit(self, version: int, sizes: DataFrame, shards: int) -> DataFrame:
        """Rebalance a version by ``sizes`` (slot, bytes) and store the result as the next one."""
        held = self.load(version).join(sizes, "slot", "left").orderBy("slot").toPandas()  # one row for each slot
        return self.save(version + 1, rebalanced(held["shard"].to_numpy(), held["bytes"].fillna(0).to_numpy(), shards))


def shard_documents(docs: DataFrame, shards: int, slots: int = SLOTS, folder: str | None = None) -> DataFrame:
    """Put documents into ``shards`` shards of nearly the same number of bytes.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row for
    each input row: doc_id, size (the text's UTF-8 bytes and one for its end; a null text has
    none), text_crc32, virtual_slot, shard, and place, the row's gapless position in its
    shard. Rows with the same id and text share a slot. The maps are stored in ``folder``, by
    default a new one in the session's shared folder: version 1 deals slots out evenly, and
    version 2 is edited by their bytes.
    """
    if not 0 < shards <= slots:
        raise ValueError("there must be at least one shard, and a slot for each")
    spark, text = docs.sparkSession, F.coalesce(F.col("text").cast("string"), F.lit(""))
    records = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        slot_of(F.col("doc_id").cast("long"), text, slots=slots).alias("virtual_slot")).checkpoint()
    maps = SlotMaps(spark, folder or f"{shared_dir(spark)}/slot_maps/{new_version_name()}")
    maps.save(1, np.arange(slots) % shards)
    held = records.groupBy(F.col("virtual_slot").alias("slot")).agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n_rows"))
    current = maps.edit(1, held.select("slot", "bytes"), shards)

    # one row for each slot, here and in the join below
    earlier = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = current.join(held, "slot").select(
        F.col("slot").alias("virtual_slot"), "shard", F.coalesce(F.sum("n_rows").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32"))
    return records.withColumn("within", within).join(F.broadcast(placed), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("before") + F.col("within") - 1).alias("place"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of even size; none is set aside for growth."""
    found = shard_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), shards=16)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
