"""URL filters by dated lists: which captures were of listed hosts when they were fetched.

A list's history is a log of dated entries that add or remove a host. Each entry holds until
the next one for the same host, which makes it a validity interval. A capture is checked
against the entries active at its fetch time, for its host and all parent domains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, without user, port or a final dot; null without one."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def domains(host: Column) -> Column:
    """A host and its parent domains, down to two labels (a single label stands alone)."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def intervals(entries: DataFrame) -> DataFrame:
    """When each host was listed: host, since (inclusive) and until (exclusive, null: still).

    ``entries`` needs ``host``, ``changed_at`` and ``listed`` (true adds, false removes).
    Entries with a null are ignored. At the same time, adding wins over removing.
    """
    clean = (entries.select(F.lower("host").alias("host"), F.col("changed_at").alias("since"), "listed").dropna()
             .groupBy("host", "since").agg(F.max("listed").alias("listed")))
    following = F.lead("since").over(Window.partitionBy("host").orderBy("since"))
    return clean.withColumn("until", following).where("listed").select("host", "since", "until")


def listed_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture with the list entry that was active for it, if any.

    ``captures`` needs ``page_id``, ``url`` and ``fetched_at``. Returns one row for each
    input row: page_id, url, fetched_at, blocked, and the most specific ``listed_host``
    with its ``listed_since``. A capture without a host or a time is not blocked.

    Captures of one host at one time are decided once, so a host that holds a large share of
    all captures is combined before the join.
    """
    own = captures.select("page_id", "url", "fetched_at", host_of(F.col("url")).alias("host"))
    asked = own.select("host", "fetched_at").dropna().distinct().withColumn("name", F.explode(domains(F.col("host"))))
    active = asked.join(intervals(entries).withColumnRenamed("host", "name"), "name").where(
        (F.col("since") <= F.col("fetched_at")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until"))))
    decided = active.groupBy("host", "fetched_at").agg(
        F.max(F.struct(F.length("name").alias("n"), "name", "since")).alias("entry"))
    return own.join(decided, ["host", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", F.col("entry").isNotNull().alias("blocked"),
        F.col("entry.name").alias("listed_host"), F.col("entry.since").alias("listed_since"))
