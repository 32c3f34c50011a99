"""Structured Streaming jobs: ingest order lines, keep current plans, allocations and
balances up to date as files arrive.

All jobs read a folder of arriving Parquet files with a declared schema and keep their
progress in a checkpoint folder, so a stopped job resumes where it left off.

* Ingest appends cleaned rows through the file sink, whose commit log makes the output
  exactly-once: readers of the output folder see each input row once per occurrence.
* Upserts are stateful streaming aggregations (the state store holds one row per key).
  Each micro-batch appends the keys it changed to the table's change log; the current
  table is the latest row per key over that log. The merge rule is an idempotent,
  order-free maximum, so a replayed or half-written batch cannot change the result,
  and nothing is ever deleted.

Every job runs with ``availableNow``: it processes what has arrived and stops, which is
how it is scheduled; the same query with a processing-time trigger runs continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.plans.allocation import BankTables, typed_txns
from bizlens.plans.delivery import clean_lines
from bizlens.sources import SCHEMAS, read_table, shared_dir
from bizlens.sources.store import new_version_name


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_arrivals(spark: SparkSession, source: str, table: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` arriving at ``source``: either a folder of
    part files, or a folder in which files named ``<table>*.parquet`` arrive."""
    # Files are never skipped for their age: a late file with an old timestamp still
    # holds rows that must be counted (the source log remembers files it has seen).
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, f"{source.rstrip('/')}/{table}.parquet"):
        return reader.parquet(f"{source.rstrip('/')}/{table}.parquet")
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(source)


def _state_dir(spark: SparkSession, name: str, state_dir: str | None) -> str:
    if state_dir:
        return state_dir.rstrip("/")
    return f"{shared_dir(spark)}/streams/{name}/{new_version_name()}"


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_disk_backed_state(spark: SparkSession) -> None:
    """Keep per-key state in RocksDB (local disk, checkpointed) rather than on the JVM
    heap, unless the session already chose a provider. Spark records the provider in
    each query's checkpoint, so a restarted query keeps the one it started with."""
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def _run(writer, every: str | None = None):
    """Run to the end of the available input, or with ``every`` (e.g. '1 minute') keep
    running on that processing-time trigger: the call returns once what has arrived
    so far is processed, leaving the query running."""
    if every:
        query = writer.trigger(processingTime=every).start()
        query.processAllAvailable()
        return query
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# ---------------------------------------------------------------- ingest

def ingest_order_lines(spark: SparkSession, source: str, state_dir: str,
                       max_files_per_trigger: int | None = None,
                       every: str | None = None) -> DataFrame:
    """Clean arriving order-line files and append them to ``<state_dir>/table``.

    Nothing is dropped for lateness (no watermark). Returns the table as it stands
    (with ``every``, the query keeps running and the table grows as files arrive)."""
    lines = clean_lines(read_arrivals(spark, source, "pizza_orders", max_files_per_trigger))
    table = f"{state_dir}/table"
    _run(lines.writeStream.format("parquet").outputMode("append")
         .option("path", table).option("checkpointLocation", f"{state_dir}/checkpoint"),
         every)
    return spark.read.schema(lines.schema).parquet(table)


# ---------------------------------------------------------------- upserts
#
# A state folder holds checkpoint/ (the streaming query's progress and state store),
# changes/ (every micro-batch's changed keys as rows (customer_id, cur, batch_id),
# partitioned by batch_id) and snapshots/ (compacted winners, one folder per
# compaction, named after the last batch it covers). The winner of a key is the
# maximum of its ``cur`` struct, so merging is idempotent and order-free.

def _append_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("append").partitionBy("batch_id").parquet(path))
    return write


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _latest_snapshot(spark: SparkSession, state_dir: str) -> tuple[str | None, int]:
    """The newest complete snapshot folder and the last batch it covers (-1: none)."""
    root, fs = _fs(spark, f"{state_dir}/snapshots")
    if not fs.exists(root):
        return None, -1
    best, covered = None, -1
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        done = fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
            status.getPath(), "_SUCCESS"))
        if status.isDirectory() and name.startswith("upto=") and done:
            upto = int(name[len("upto="):].split("-", 1)[0])
            if upto > covered:
                best, covered = status.getPath().toString(), upto
    return best, covered


def _last_commit(spark: SparkSession, state_dir: str) -> int:
    """The last batch in the streaming query's commit log (-1: none)."""
    root, fs = _fs(spark, f"{state_dir}/checkpoint/commits")
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    return max((int(n) for n in names if n.isdigit()), default=-1)


def current_rows(spark: SparkSession, state_dir: str, schema) -> DataFrame:
    """The winning ``cur`` per customer: the newest snapshot plus the change batches
    after it (older batch partitions are pruned by folder)."""
    snapshot, covered = _latest_snapshot(spark, state_dir)
    changes_dir = f"{state_dir}/changes"
    parts = []
    if _is_dir(spark, changes_dir):
        parts.append(spark.read.parquet(changes_dir)
                     .where(F.col("batch_id") > covered).select("customer_id", "cur"))
    if snapshot is not None:
        parts.append(spark.read.parquet(snapshot).select("customer_id", "cur"))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return rows.groupBy("customer_id").agg(F.max("cur").alias("cur"))


def compact(spark: SparkSession, state_dir: str) -> str | None:
    """Write the current winners as a new snapshot covering every batch so far, so
    later reads skip the older change batches. Covers only batches that the stream has
    committed, so rows of a batch still being written are never skipped. An interrupted
    compaction leaves no _SUCCESS marker and is ignored."""
    changes_dir = f"{state_dir}/changes"
    if not _is_dir(spark, changes_dir):
        return None
    written = spark.read.parquet(changes_dir).agg(F.max("batch_id")).first()[0]
    covered = min(-1 if written is None else written, _last_commit(spark, state_dir))
    if covered <= _latest_snapshot(spark, state_dir)[1]:
        return None
    current = current_rows(spark, state_dir, None)
    path = f"{state_dir}/snapshots/upto={covered}-{new_version_name()}"
    current.write.mode("errorifexists").parquet(path)
    return path


def _upsert(spark: SparkSession, latest: DataFrame, state_dir: str,
            every: str | None = None) -> DataFrame:
    _use_disk_backed_state(spark)
    _run(latest.writeStream.outputMode("update")
         .foreachBatch(_append_changes(f"{state_dir}/changes"))
         .option("checkpointLocation", f"{state_dir}/checkpoint"), every)
    return current_rows(spark, state_dir, latest.schema)


def current_plans(spark: SparkSession, source: str, plans: DataFrame, state_dir: str,
                  max_files_per_trigger: int | None = None,
                  every: str | None = None) -> DataFrame:
    """One current row per subscriber: the event with the latest start_date (ties:
    largest plan id) among events of known plans."""
    events = read_arrivals(spark, source, "subscriptions", max_files_per_trigger)
    known = events.join(plans.select("plan_id", "plan_name"), "plan_id", "inner")
    best = F.max(F.struct("start_date", "plan_id", "plan_name")).alias("cur")
    current = _upsert(spark, known.groupBy("customer_id").agg(best), state_dir, every)
    return current.select("customer_id", "cur.plan_id", "cur.plan_name", "cur.start_date")


def current_allocations(spark: SparkSession, source: str, state_dir: str,
                        max_files_per_trigger: int | None = None,
                        every: str | None = None) -> DataFrame:
    """Each customer's stay with the latest start_date (ties: later end_date, larger
    node_id, larger region_id)."""
    stays = read_arrivals(spark, source, "customer_nodes", max_files_per_trigger)
    best = F.max(F.struct("start_date", "end_date", "node_id", "region_id")).alias("cur")
    current = _upsert(spark, stays.groupBy("customer_id").agg(best), state_dir, every)
    return current.select("customer_id", "cur.region_id", "cur.node_id", "cur.start_date",
                          "cur.end_date")


def current_balances(spark: SparkSession, source: str, state_dir: str,
                     max_files_per_trigger: int | None = None,
                     every: str | None = None) -> DataFrame:
    """Every customer's balance, transaction count and latest transaction date,
    updated as transactions arrive (late rows count like any other)."""
    txns = read_arrivals(spark, source, "customer_transactions", max_files_per_trigger)
    typed = typed_txns(BankTables(None, txns))
    # The state holds running totals; txn_count only grows, so it leads the struct
    # and the latest state of a key is its maximum.
    totals = typed.groupBy("customer_id").agg(F.struct(
        F.count(F.lit(1)).alias("txn_count"), F.sum("signed_amount").alias("balance"),
        F.max("txn_date").alias("last_txn_date")).alias("cur"))
    current = _upsert(spark, totals, state_dir, every)
    return current.select("customer_id", F.col("cur.balance").cast("bigint").alias("balance"),
                          "cur.txn_count", "cur.last_txn_date")


# DuckDB statements of the final tables, for tests.
CURRENT_PLAN_SQL = """
SELECT customer_id, plan_id, plan_name, start_date FROM (
  SELECT s.customer_id, s.plan_id, p.plan_name, s.start_date,
         ROW_NUMBER() OVER (PARTITION BY s.customer_id
                            ORDER BY s.start_date DESC, s.plan_id DESC) AS rn
  FROM subscriptions s JOIN subscription_plans p ON s.plan_id = p.plan_id)
WHERE rn = 1"""

CURRENT_ALLOCATION_SQL = """
SELECT customer_id, region_id, node_id, start_date, end_date FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY start_date DESC,
                                 end_date DESC, node_id DESC, region_id DESC) AS rn
  FROM customer_nodes)
WHERE rn = 1"""

CURRENT_BALANCE_SQL = """
SELECT customer_id,
       CAST(SUM(CASE WHEN lower(trim(txn_type)) = 'deposit' THEN COALESCE(txn_amount, 0)
                     WHEN lower(trim(txn_type)) IN ('purchase', 'withdrawal')
                       THEN -COALESCE(txn_amount, 0) ELSE 0 END) AS BIGINT) AS balance,
       COUNT(*) AS txn_count, MAX(txn_date) AS last_txn_date
FROM customer_transactions GROUP BY customer_id"""


# ---------------------------------------------------------------- jobs over a tables folder

def pizza_orders_stream_ingest(spark, tables_dir, state_dir=None):
    state = _state_dir(spark, "pizza_orders_ingest", state_dir)
    return ingest_order_lines(spark, tables_dir, state)


def subs_current_plan_upsert(spark, tables_dir, state_dir=None):
    state = _state_dir(spark, "subs_current_plan", state_dir)
    plans = read_table(spark, tables_dir, "subscription_plans")
    return current_plans(spark, tables_dir, plans, state)


def bank_allocation_upsert(spark, tables_dir, state_dir=None):
    state = _state_dir(spark, "bank_allocation", state_dir)
    return current_allocations(spark, tables_dir, state)


def bank_running_balance_stream(spark, tables_dir, state_dir=None):
    state = _state_dir(spark, "bank_balance", state_dir)
    return current_balances(spark, tables_dir, state)
