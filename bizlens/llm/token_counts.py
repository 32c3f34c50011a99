"""Documents in flat token files, counted by a scan for separators.

A flat token file is nothing but little-endian token ids, each document followed by an end
id, with no index. The files are read in blocks, each by its own task, which finds all end
ids of its block at once. A document that crosses blocks is stitched together afterwards: a
running maximum over the blocks' last separators, one row for each block, gives each block
the last separator before it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def token_files(spark: SparkSession, folder: str, pattern: str = "*.bin") -> DataFrame:
    """path and length of the token files below a folder; contents are not read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", pattern).load(folder).select("path", "length"))


def open_file(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path)


def document_tokens(files: DataFrame, end_id: int, width: int = 2, block_bytes: int = 8 << 20) -> DataFrame:
    """The number of tokens of each document in flat token files.

    ``files`` needs ``path`` and ``length`` (in bytes); null paths are ignored, and so are
    incomplete ids at a file's end. Returns path, place (of the document in its file, from
    0), n_tokens (without the end id) and ended; tokens after a file's last end id form a
    document that has not ended. An empty file has no documents.
    """
    step = block_bytes // width * width

    def scan(batches):
        for batch in batches:
            found = []
            for path, start, size in zip(*(batch.column(c).to_pylist() for c in ("path", "start", "size"))):
                system, name = open_file(path)
                with system.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(size, start), f"<u{width}")
                found.append(np.flatnonzero(ids == end_id) + start // width)
            yield pa.record_batch([batch.column("path"), batch.column("start"), pa.array(found, pa.list_(pa.int64()))],
                                  names=["path", "start", "ends"])

    whole = files.where("path is not null").select("path", (F.floor(F.col("length") / width) * width).alias("length")) \
        .where("length > 0")
    blocks = whole.select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(step))).alias("start")) \
        .select("path", F.col("start").cast("long").alias("start"),
                F.least(F.lit(step), F.col("length") - F.col("start")).cast("long").alias("size"))
    ends = blocks.repartition("path", "start").mapInArrow(scan, "path string, start long, ends array<long>").checkpoint()
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    edges = ends.select("path", "start", F.array_max("ends").alias("last"), F.size("ends").alias("count")).select(
        "path", "start", F.coalesce(F.max("last").over(before), F.lit(-1)).alias("last"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    stitched = ends.join(edges, ["path", "start"])
    starts = F.concat(F.array("last"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0))))
    documents = stitched.where(F.size("ends") > 0).select(
        "path", "earlier", F.posexplode(F.arrays_zip(F.col("ends").alias("end"), starts.alias("start")))) \
        .select("path", (F.col("earlier") + F.col("pos")).alias("place"),
                (F.col("col.end") - F.col("col.start") - 1).alias("n_tokens"), F.lit(True).alias("ended"))
    rest = (whole.join(ends.groupBy("path").agg(F.max(F.array_max("ends")).alias("last"), F.sum(F.size("ends")).alias("place")), "path")
            .select("path", "place", (F.col("length") / width - F.coalesce("last", F.lit(-1)) - 1).cast("long").alias("n_tokens"),
                    F.lit(False).alias("ended")).where("n_tokens > 0"))
    return documents.unionByName(rest)
