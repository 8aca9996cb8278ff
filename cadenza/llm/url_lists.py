"""Filter captures by dated URL lists, as the lists stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """Lower-cased host name of an absolute URL, without user, port and final dot; else null."""
    found = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)
    return F.nullif(F.lower(F.rtrim(found, F.lit("."))), F.lit(""))


def validity(entries: DataFrame) -> DataFrame:
    """The times in which each list held each domain: (list, domain, since, until).

    ``entries`` has list, domain, at (a time) and listed (true: added, false: taken off).
    A state lasts until the domain's next entry on that list; ``until`` is null for the last.
    Of entries of one moment, an addition wins. Entries with a null are ignored.
    """
    moments = entries.where("list is not null and domain is not null and at is not null and listed is not null").groupBy(
        "list", F.lower("domain").alias("domain"), "at").agg(F.max("listed").alias("listed"))
    later = Window.partitionBy("list", "domain").orderBy("at")
    return moments.withColumn("until", F.lead("at").over(later)).where("listed").select(
        "list", "domain", F.col("at").alias("since"), "until")


def match_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Which lists held a capture's host, or a domain above it, when it was fetched.

    ``captures`` has page_id (unique), url and fetched_at; other columns are ignored;
    ``entries`` as in :func:`validity`. Returns one row per capture: page_id, host, fetched_at,
    lists (sorted names of the lists that held it), domain (the longest entry that matched)
    and blocked (any list did). A capture without a host or a time matches nothing.
    """
    fetched = captures.select("page_id", host(F.col("url")).alias("host"), "fetched_at")
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parts = fetched.where("host is not null and fetched_at is not null").select(
        "page_id", "fetched_at", F.explode(above).alias("domain"))
    # One interval of a list and domain at most holds any moment.
    found = parts.join(validity(entries), "domain").where(
        (F.col("since") <= F.col("fetched_at")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until"))))
    by_page = found.groupBy("page_id").agg(
        F.sort_array(F.collect_set("list")).alias("lists"), F.max_by("domain", F.length("domain")).alias("domain"))
    return fetched.join(by_page, "page_id", "left").select(
        "page_id", "host", "fetched_at", F.coalesce("lists", F.array().cast("array<string>")).alias("lists"), "domain",
        F.col("domain").isNotNull().alias("blocked"))
