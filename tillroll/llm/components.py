"""Connected components of a graph that may be far larger than one machine.

Links are contracted in rounds: each node sends its neighbours to the smallest
node it knows, first those above it, then those below it, until the links form
one star per component. A round is two aggregations and two joins; a node that
holds a large share of all links is dealt over `SALTS` tasks in each join, and
its minimum is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 8


def salted_join(rows: DataFrame, few: DataFrame, key: str, spread: str, how: str = "inner", salts: int = SALTS) -> DataFrame:
    """Join `rows` with `few` (one row per key) so that rows of one frequent key go to several tasks.

    Rows are dealt by `key` and a salt made from the column `spread`; `few` is repeated once per salt.
    """
    salt = F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int")
    copies = few.withColumn("_salt", F.explode(F.array(*[F.lit(i) for i in range(salts)])))
    return rows.withColumn("_salt", salt).join(copies, [key, "_salt"], how).drop("_salt")


def _towards_least(links: DataFrame) -> DataFrame:
    """Links (u, v) both ways round: every v above u is linked to the least of u and its neighbours instead."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return salted_join(both.where("v > u"), least, "u", "v").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _through_least(links: DataFrame) -> DataFrame:
    """Links (u, v) with u above v: u and its other neighbours below are linked to the least of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    below = salted_join(links, least, "u", "v").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return least.select("u", F.col("m").alias("v")).unionByName(below).distinct()


def components(links: DataFrame) -> DataFrame:
    """The least node reachable from each linked node.

    `links` has two columns of long node ids; direction, repeats and links of a
    node with itself don't matter, and rows with a null are ignored. Returns
    (node, component) with one row for each node that is linked with another and
    isn't the least of its component. No links give no rows.
    """
    a, b = links.columns
    now = (links.where(F.col(a) != F.col(b))
           .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint())
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        now = _through_least(_towards_least(now)).checkpoint()
