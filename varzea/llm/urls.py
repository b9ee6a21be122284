"""URL filter lists that change over time, applied to captures as of their date.

A list is kept as dated entries: on a day, a pattern is added or removed. A
page has to be judged by the entries that were active when it was fetched, not
by today's. So the entries of a pattern become validity intervals, and captures
join them on the pattern and on the time.

A pattern is a domain (``example.com`` covers its subdomains) or a host with a
path (``example.com/ads`` covers all below it). A capture looks up every pattern
that could cover it, so this is a plain equality join. A host with very many
pages is split by adaptive skew handling, because only the captures' side is
large. Everything runs as built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The host in lower case, without user, port and final dot; null if the
    text is no absolute URL."""
    host = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def covering_patterns(url: Column) -> Column:
    """Every pattern that covers ``url``: its host and parent domains, and its
    host with each leading part of the path."""
    host = host_of(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(url, r"^\s*[^/?#]+//[^/?#]*/([^?#]*)", 1)
    steps = F.array_remove(F.split(path, "/"), "")
    paths = F.transform(steps, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, 1, i + 1), "/")))
    return F.when(host.isNotNull(), F.array_distinct(F.concat(domains, paths)))


def normal_pattern(pattern: Column) -> Column:
    """A pattern as ``covering_patterns`` writes it. Only the host is lowered:
    paths differ by letter case."""
    parts = F.split(pattern, "/")
    host = F.rtrim(F.lower(F.get(parts, F.lit(0))), F.lit("."))
    return F.array_join(F.concat(F.array(host), F.array_remove(F.slice(parts, 2, F.size(parts)), "")), "/")


def validity(entries: DataFrame) -> DataFrame:
    """Intervals in which each pattern of a list is active, end exclusive, null
    for open ones.

    ``entries``: ``list``, ``pattern``, ``added`` (false: removed), ``at``.
    Entries without pattern or date are void. Repeated entries count once; of
    an addition and a removal at the same moment the removal holds."""
    dated = entries.filter("pattern IS NOT NULL AND at IS NOT NULL").withColumn("pattern", normal_pattern(F.col("pattern")))
    settled = dated.groupBy("list", "pattern", "at").agg(F.min(F.coalesce("added", F.lit(False))).alias("added"))
    until = F.lead("at").over(Window.partitionBy("list", "pattern").orderBy("at"))
    return settled.withColumn("until", until).filter("added").select("list", "pattern", F.col("at").alias("since"), "until")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """One row for every row of ``captures`` (``page_id``, ``url``,
    ``fetched_at``) with ``blocked``, the ``lists`` that block it and the
    longest ``pattern`` among them.

    Captures without host or date match nothing and are not blocked."""
    key = ["page_id", "url", "fetched_at"]
    fetched = captures.select(*key)
    asked = fetched.distinct().select(*key, F.explode(covering_patterns(F.col("url"))).alias("pattern"))
    active = (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    hits = asked.join(validity(entries), "pattern").filter(active)
    found = hits.groupBy(*key).agg(
        F.array_join(F.array_sort(F.collect_set("list")), ",").alias("lists"),
        F.max_by("pattern", F.struct(F.length("pattern"), "pattern")).alias("pattern"),
    )
    found = found.select(*[F.col(c).alias(f"_{c}") for c in key], "lists", "pattern")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    joined = fetched.join(found, same[0] & same[1] & same[2], "left")
    return joined.select(*key, F.col("pattern").isNotNull().alias("blocked"), F.coalesce("lists", F.lit("")).alias("lists"), "pattern")
