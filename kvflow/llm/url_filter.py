"""URL lists over time: which lists named a page's host on the day it was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvflow.llm.common import stored, unused_names

OPEN_END = "9999-12-31"
MOST_LABELS = 127  # a host name has no more


def host_of(url: Column) -> Column:
    """The lower-cased host of an absolute URL, without a final dot; null if there is none."""
    found = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^:/?#@]+)", 1)
    return F.nullif(F.regexp_replace(found, r"\.$", ""), F.lit(""))


def parent_domains(host: Column) -> Column:
    """The host and all domains above it."""
    labels = F.slice(F.split(host, r"\."), 1, MOST_LABELS)
    tails = F.sequence(F.lit(1), F.size(labels))
    return F.transform(tails, lambda i: F.array_join(F.slice(labels, i, MOST_LABELS), "."))


def validity(entries: DataFrame) -> DataFrame:
    """Dated list entries as intervals: `list, domain, valid_from, valid_to` (end excluded).

    An entry (`list`, `domain`, `day`, `listed`) adds or removes a domain from
    that day on. Of several entries on one day a removal wins. Entries with a
    null take no effect. A domain has one state a day at most, which bounds its
    rows, however often it is entered.
    """
    known = entries.select("list", F.lower("domain").alias("domain"), F.col("day").cast("date").alias("day"), "listed").dropna()
    daily = known.groupBy("list", "domain", "day").agg(F.min("listed").alias("listed"))
    by_day = Window.partitionBy("list", "domain").orderBy("day")
    changes = daily.withColumn("before", F.lag("listed", 1, False).over(by_day)).where("listed <> before")
    ends = F.coalesce(F.lead("day").over(by_day), F.lit(OPEN_END).cast("date"))
    return changes.withColumn("valid_to", ends).where("listed").select("list", "domain", F.col("day").alias("valid_from"), "valid_to")


def lists_at_fetch(captures: DataFrame, entries: DataFrame, url: str = "url", day: str = "fetched_on") -> DataFrame:
    """Every capture with `host` and `lists`: the sorted names of the lists that
    held its host, or a domain above it, on the day it was fetched.

    A capture without host or day gets an empty array. Columns with the new
    names are replaced. Each pair of host and day is looked up once, so a busy
    host costs no more than others; the join back spreads its captures.
    """
    columns = [c for c in captures.columns if c.lower() not in ("host", "lists")]
    host, on = unused_names(columns, "own_host", "own_day")
    rows = captures.select(*columns, host_of(F.col(url)).alias(host), F.col(day).cast("date").alias(on))
    asked = rows.select(F.col(host).alias("host"), F.col(on).alias("day")).dropna().distinct()
    asked = asked.withColumn("domain", F.explode(parent_domains(F.col("host"))))
    periods = stored(validity(entries), "validity")
    active = (asked["domain"] == periods["domain"]) & (asked["day"] >= periods["valid_from"]) & (asked["day"] < periods["valid_to"])
    found = asked.join(periods, active).groupBy("host", "day").agg(F.array_sort(F.collect_set("list")).alias("lists"))
    found = stored(found.withColumnsRenamed({"host": host, "day": on}), "active-lists")
    joined = rows.join(found, [host, on], "left")
    return joined.select(*columns, F.col(host).alias("host"), F.coalesce("lists", F.array().cast("array<string>")).alias("lists"))
