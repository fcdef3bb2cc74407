"""Judge captured pages by dated block lists, as they stood when a page was fetched.

List entries are dated additions and removals of a domain.  Each addition holds
until the next entry for that domain, which gives validity intervals.  A capture
is looked up under its host and every parent domain, and an as-of join keeps the
intervals that were open at fetch time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.storage import broadcast_if_small, stored

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def intervals(entries: DataFrame) -> DataFrame:
    """Rows (list, domain, since, until) from entries (list, domain, at, listed).

    ``until`` is exclusive and NULL while an entry holds.  Of entries for the
    same moment an addition wins; repeated additions change nothing.
    """
    known = entries.where("domain is not null and at is not null").withColumn("domain", F.lower("domain"))
    moments = known.groupBy("list", "domain", "at").agg(F.max("listed").alias("listed"))
    following = F.lead("at").over(Window.partitionBy("list", "domain").orderBy("at"))
    return moments.withColumn("until", following).where("listed").select("list", "domain", F.col("at").alias("since"), "until")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Say for every capture whether a list had its domain when it was fetched.

    ``captures`` needs page_id, url and fetched_at; ``entries`` list, domain, at
    and listed (boolean).  Other columns are not read.  Returns ``page_id, url,
    fetched_at, blocked, lists``, one row per capture: the lists are sorted.  A
    capture without a host or a fetch time is not blocked.
    """
    host = F.lower(F.regexp_extract("url", HOST, 1))
    # One look-up per host and fetch time, however many pages share them.
    asked = captures.select(host.alias("host"), "fetched_at").where("host <> '' and fetched_at is not null").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    valid = broadcast_if_small(stored(intervals(entries), "list-intervals"), 120)
    during = (F.col("since") <= F.col("fetched_at")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    met = (
        asked.withColumn("domain", F.explode(parents))
        .join(valid, "domain")
        .where(during)
        .groupBy("host", "fetched_at")
        .agg(F.array_sort(F.collect_set("list")).alias("lists"))
    )
    met = broadcast_if_small(stored(met, "listed-hosts"), 120)
    return captures.select("page_id", "url", "fetched_at", host.alias("host")).join(met, ["host", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", F.col("lists").isNotNull().alias("blocked"), F.coalesce("lists", F.array().cast("array<string>")).alias("lists")
    )
