"""Different stock codes whose descriptions name the same product.

Descriptions are compared by their pieces of three characters. Two that share most
pieces must share one of their rarest, so each is looked up by these alone (prefix
filtering), and only such candidates are compared in full. No pair is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pieces(text: Column, size: int = 3) -> Column:
    """The distinct runs of `size` characters of a text; a shorter text is its own piece."""
    runs = F.transform(F.sequence(F.lit(1), F.length(text) - size + 1), lambda i: F.substring(text, i, F.lit(size)))
    return F.when(F.length(text) <= size, F.array(text)).otherwise(F.array_distinct(runs))


def renamed_products(sales: DataFrame, least_percent: int = 80) -> DataFrame:
    """Pairs of stock codes with descriptions that share at least `least_percent` of their pieces.

    Columns: product_a (first in code-point order), product_b and similarity, the
    highest among their descriptions. Case and repeated spaces don't count.
    """
    text = F.trim(F.regexp_replace(F.lower("description"), " +", " ")).alias("text")
    # Every later step starts from these few rows.
    named = sales.select("stock_code", "description").distinct().select("stock_code", text).filter("text != ''").distinct().checkpoint()
    # The codes of one description are found by it; its pieces are compared once.
    cut = named.select("text").distinct().withColumn("pieces", pieces(F.col("text")))
    single = cut.select("text", F.explode("pieces").alias("piece"))
    counts = single.groupBy("piece").agg(F.count("*").alias("n"))
    ordered = single.join(counts, "piece").groupBy("text").agg(F.transform(F.sort_array(F.collect_list(F.struct("n", "piece"))), lambda p: p.piece).alias("pieces"))
    size = F.size("pieces")
    # A partner shares at least this many pieces, so one of them is among the others and one more.
    shared = F.ceil(size * least_percent / 100).cast("int")
    listed = ordered.select("*", F.slice("pieces", F.lit(1), size - shared + 1).alias("rare"), size.alias("size")).select("*", F.posexplode("rare").alias("at", "piece"))
    one, two = (listed.select("piece", *[F.col(c).alias(f"{c}_{side}") for c in ("text", "pieces", "rare", "size", "at")]) for side in "ab")
    # From the first piece that both have, only the rest of each can be shared.
    most = F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b"))
    enough = most * (100 + least_percent) >= (F.col("size_a") + F.col("size_b")) * least_percent
    both = one.join(two, "piece").filter("text_a < text_b").filter(enough).filter(F.array_intersect("rare_a", "rare_b")[0] == F.col("piece"))
    common = F.size(F.array_intersect("pieces_a", "pieces_b"))
    either = F.size("pieces_a") + F.size("pieces_b") - common
    alike = both.filter(common * 100 >= either * least_percent).select("text_a", "text_b", (common / either).alias("similarity"))
    same = cut.select(F.col("text").alias("text_a"), F.col("text").alias("text_b"), F.lit(1.0).alias("similarity"))
    a, b = (named.select(F.col("stock_code").alias(f"code_{side}"), F.col("text").alias(f"text_{side}")) for side in "ab")
    pairs = alike.unionByName(same).join(a, "text_a").join(b, "text_b").filter("code_a != code_b")
    return pairs.groupBy(F.least("code_a", "code_b").alias("product_a"), F.greatest("code_a", "code_b").alias("product_b")).agg(F.max("similarity").alias("similarity"))
