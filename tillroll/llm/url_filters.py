"""Filter web captures by dated URL lists, as the lists were when each page was fetched.

A list's log of added and removed rules becomes one validity interval per stay of a
rule on the list. A rule is a domain, which covers its subdomains, or a domain with
the beginning of a path. Each capture looks up the few domains and path beginnings
that cover its URL, and an interval counts if it holds the time of the capture.

Tasks hold a bitmap of all rules and only send on what may be one, so domains that
nearly every capture has, such as "com", are looked up only if a list has them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.bitmaps import bitmap, held_in
from tillroll.llm.components import salted_join


def validity_intervals(log: DataFrame) -> DataFrame:
    """(rule, list, valid_from, valid_to) from a log of (list, rule, action, at), where action is `add` or `remove`.

    valid_to is excluded, and null while the rule is still listed. A rule added
    again while listed stays so; a removal of an unlisted rule changes nothing; of
    an addition and a removal at one time, the removal counts. Rows with a null
    are ignored.
    """
    times = (log.where("list IS NOT NULL AND rule IS NOT NULL AND at IS NOT NULL AND action IN ('add', 'remove')")
             .groupBy("list", F.lower("rule").alias("rule"), "at").agg(F.bool_and(F.col("action") == "add").alias("listed")))
    rule = Window.partitionBy("list", "rule").orderBy("at")
    changes = times.withColumn("before", F.lag("listed", 1, False).over(rule)).where("listed != before")
    return changes.withColumn("valid_to", F.lead("at").over(rule)).where("listed").select("rule", "list", F.col("at").alias("valid_from"), "valid_to")


RULE_BITS = 1 << 25


def _may_be_listed(rules: bytes):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(held_in(rules, pc.fill_null(batch.column("hash"), 0).to_numpy().view("u8"))))

    return keep


def match_captures(captures: DataFrame, intervals: DataFrame, id_col: str = "page_id", url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """(id, blocked, lists) for every capture: the lists with a rule that covered its URL when it was fetched.

    A null or malformed URL, or a null time, matches nothing. Rows that repeat an id
    are told as one. A host with many captures is dealt over several tasks.
    """
    url = F.lower(F.col(url_col))
    host = F.regexp_extract(url, r"^[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    path = F.regexp_extract(url, r"^[^:]+://[^/?#]*(/[^?#]*)", 1)
    domains = F.transform(F.sequence(F.lit(0), F.size(F.split("host", r"\.")) - 1), lambda i: F.array_join(F.slice(F.split("host", r"\."), i + 1, F.size(F.split("host", r"\.")) - i), "."))
    steps = F.filter(F.split("path", "/"), lambda x: x != "")
    beginnings = F.transform(F.filter(F.sequence(F.lit(0), F.size(steps)), lambda i: i > 0), lambda i: F.concat_ws("/", "host", F.array_join(F.slice(steps, F.lit(1), i), "/")))
    keys = (captures.select(F.col(id_col).alias("id"), F.col(time_col).alias("at"), F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
            .select("id", "at", F.explode(F.array_distinct(F.concat(domains, beginnings))).alias("rule")).withColumn("hash", F.xxhash64("rule")))
    listed = keys.mapInArrow(_may_be_listed(bitmap(intervals, F.xxhash64("rule"), RULE_BITS)), keys.schema)
    active = F.when((F.col("at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to"))), F.col("list"))
    found = salted_join(listed, intervals, "rule", "id").select("id", active.alias("list"))
    every = captures.select(F.col(id_col).alias("id"), F.lit(None).cast("string").alias("list"))
    return (found.unionByName(every).groupBy("id").agg(F.array_sort(F.collect_set("list")).alias("lists"))
            .select(F.col("id").alias(id_col), (F.size("lists") > 0).alias("blocked"), "lists"))
