"""Filter web captures by block lists as they stood when each page was fetched.

A list is a log of dated entries: from a date on, a host or page is listed or no longer
listed. The entries become intervals of validity, and an as-of join finds those that were
active at a capture's fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoptide.llm.tables import written


def page_address(url: Column) -> Column:
    """A URL's host and path: lower-case host, no scheme, user, port, query or fragment.

    A path's last slash doesn't count. Null where the URL has no host.
    """
    parts = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1)
    path = F.regexp_extract(url, r"^[^?#]*?//[^/?#]*([^?#]*)", 1)
    return F.when(parts != "", F.concat(F.lower(F.rtrim(parts, F.lit("."))), F.regexp_replace(path, r"/+\s*$", "")))


def listed_keys(address: Column) -> Column:
    """What a list can name to cover a page: the page, its host and every parent domain."""
    host = F.substring_index(address, "/", 1)
    labels = F.split(host, r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    return F.array_distinct(F.concat(F.array(address), parents))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Each entry's history: entry, intervals (listed_from, listed_to, without the end).

    `entries` has `entry` (a host, domain or page), `dated` (a timestamp) and `listed` (a
    boolean: from then on, or no longer). Of entries with the same date, one that lists wins.
    Repeated entries count once; rows with a null in any of the three say nothing. A history
    has at most one interval for each date, however often a list repeats an entry.
    """
    clean = entries.where("entry is not null and dated is not null and listed is not null")
    key = F.coalesce(page_address(F.concat(F.lit("//"), F.trim("entry"))), F.lower(F.trim("entry")))
    changes = clean.groupBy(key.alias("entry"), "dated").agg(F.max("listed").alias("listed"))
    by_entry = Window.partitionBy("entry").orderBy("dated")
    spans = changes.withColumn("until", F.lead("dated").over(by_entry)).where("listed")
    span = F.struct(F.col("dated").alias("listed_from"), F.col("until").alias("listed_to"))
    return spans.groupBy("entry").agg(F.sort_array(F.collect_list(span)).alias("intervals"))


def filter_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """The captures with `blocked_by`: the entries active at fetch time that cover the URL.

    The array is sorted, and empty for a capture that no list blocked, has no valid URL or no
    fetch time. Rows that repeat stay repeated. `captures` must not have columns named
    `blocked_by` or `list_*`, and all its columns must allow grouping.
    """
    columns = captures.columns
    rows = captures.groupBy(*columns).agg(F.count(F.lit(1)).alias("list_copies"))
    pages = rows.select(F.col(url).alias("list_url"), F.col(fetched).alias("list_time")).distinct()
    keyed = pages.withColumn("list_entry", F.explode(listed_keys(page_address(F.col("list_url")))))
    # Written first: a join with a table can be split where a domain has very many pages.
    history = written(validity_intervals(entries).select(F.col("entry").alias("list_entry"), "intervals"), "histories")
    active = F.exists(
        "intervals",
        lambda i: (i["listed_from"] <= F.col("list_time"))
        & (i["listed_to"].isNull() | (F.col("list_time") < i["listed_to"])),
    )
    found = keyed.join(history, "list_entry").where(active).groupBy("list_url", "list_time")
    found = found.agg(F.sort_array(F.collect_set("list_entry")).alias("blocked_by"))
    same = (F.col(url) == F.col("list_url")) & (F.col(fetched) == F.col("list_time"))
    return rows.join(found, same, "left").select(
        *columns,
        F.coalesce("blocked_by", F.array().cast("array<string>")).alias("blocked_by"),
        F.explode(F.sequence(F.lit(1), F.col("list_copies"))).alias("list_copy"),
    ).drop("list_copy")
