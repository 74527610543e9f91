"""Customer clustering on standardised recency, frequency and monetary value.

The fit is MLlib k-means (distributed Lloyd iterations with a k-means||
start). Cluster ids carry no meaning by themselves, so after the fit the
assignment is settled (every customer sits in the cluster whose member mean
is nearest) and clusters are renumbered by descending mean monetary value,
which makes the numbering stable across partition layouts and reruns.
Only k centres ever reach the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exact import count_share_pct, div_half_up, money_ratio
from tillroll.sources.tables import ensure_checkpoint_dir
from tillroll.functions.frames import with_one_row

FEATURES = ("recency", "frequency", "monetary")
CLUSTER_NAMES = ("mega_vip", "active_vip", "regular", "inactive")


def standardized_rfm_features(rfm: DataFrame) -> DataFrame:
    """Add `features` = [z(recency), z(frequency), z(monetary)] with sample sd.

    Means and deviations are one global aggregate (a single row), joined by
    broadcast; z is 0 where the deviation is 0 or undefined.
    """
    stats = rfm.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in FEATURES],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"_s_{c}") for c in FEATURES],
    )
    joined = with_one_row(rfm, stats)

    def z(c: str) -> Column:
        sd = F.col(f"_s_{c}")
        value = (F.col(c).cast("double") - F.col(f"_m_{c}")) / sd
        return F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise(value)

    out = joined.withColumn("features", F.array(*[z(c) for c in FEATURES]))
    return out.drop(*[f"_m_{c}" for c in FEATURES], *[f"_s_{c}" for c in FEATURES])


def _distance(center: list[float]) -> Column:
    """The squared distance of a row's features from a centre."""
    return sum(((F.col("features")[i] - float(v)) ** 2 for i, v in enumerate(center)), F.lit(0.0))


def _nearest(centers: dict[int, list[float]]) -> Column:
    """Id of the nearest centre; ties go to the lower id."""
    return F.array_min(F.array(*[F.struct(_distance(c).alias("d"), F.lit(j).alias("j")) for j, c in centers.items()]))["j"]


def _member_means(assigned: DataFrame, dims: int) -> dict[int, list[float]]:
    """Mean point of each cluster that has members, by cluster id (k rows)."""
    rows = assigned.groupBy("cluster").agg(*[F.avg(F.col("features")[i]).alias(f"c{i}") for i in range(dims)]).orderBy("cluster").collect()
    return {r["cluster"]: [r[f"c{i}"] for i in range(dims)] for r in rows}


def _is_far(centers: dict[int, list[float]]) -> Column:
    """Whether a row's own cluster centre is clearly farther than the nearest one."""
    distances = {j: _distance(c) for j, c in centers.items()}
    own = F.coalesce(*[F.when(F.col("cluster") == j, d) for j, d in distances.items()])
    return own > 1.001 * F.array_min(F.array(*distances.values())) + 1e-9


def settle(assigned: DataFrame, dims: int = 3, max_rounds: int = 500) -> DataFrame:
    """Lloyd steps until no row is clearly nearer to another cluster's member mean.

    Raises an error, rather than return an unsettled clustering, if that takes
    more than `max_rounds` steps.

    Each step aggregates k means (driver sees k rows) and reassigns; the
    layout is checkpointed between steps so lineage stays short.
    """
    current = assigned
    for _ in range(max_rounds):
        centers = _member_means(current, dims)
        moved = current.withColumn("_next", _nearest(centers))
        if moved.filter(_is_far(centers)).limit(1).count() == 0:
            return current
        current = (
            moved.withColumn("cluster", F.col("_next")).drop("_next").checkpoint(eager=True)
        )
    raise RuntimeError(f"the clusters have not settled within {max_rounds} steps")


def renumber_by_monetary(assigned: DataFrame) -> DataFrame:
    """Cluster 0 has the highest mean monetary, then 1, ...; ties to the smallest member id."""
    order = (
        assigned.groupBy("cluster")
        .agg(F.avg("monetary").alias("_mean"), F.min("customer_id").alias("_first"))
        .withColumn(
            "_new",
            F.row_number().over(Window.orderBy(F.col("_mean").desc(), F.col("_first").asc())) - 1,
        )
        .select("cluster", "_new")
    )
    # k rows: a bounded broadcast.
    out = assigned.join(F.broadcast(order), "cluster")
    return out.withColumn("cluster", F.col("_new").cast("int")).drop("_new")


def rfm_kmeans_clusters(rfm: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 100,
                        tol: float = 0.0) -> DataFrame:
    """Add `cluster` (0..k-1) to every customer row of an RFM table.

    Other columns pass through, so the scored customer table can be clustered
    without a join. The features are laid out once (checkpoint) so that the
    iterations and the final assignment read identical partitions.
    """
    spark = rfm.sparkSession
    ensure_checkpoint_dir(spark)
    feats = standardized_rfm_features(rfm).checkpoint(eager=True)
    if feats.limit(1).count() == 0:
        return feats.withColumn("cluster", F.lit(None).cast("int")).drop("features")
    distinct_points = feats.select("features").distinct().limit(k).count()
    vectors = feats.withColumn("_vec", array_to_vector("features"))
    model = KMeans(
        k=min(k, distinct_points), seed=seed, maxIter=max_iter, tol=tol,
        featuresCol="_vec", predictionCol="cluster",
    ).fit(vectors)
    assigned = model.transform(vectors).drop("_vec").withColumn("cluster", F.col("cluster").cast("int"))
    settled = settle(assigned.checkpoint(eager=True), dims=len(FEATURES))
    return renumber_by_monetary(settled).drop("features")


def cluster_profile(segments: DataFrame) -> DataFrame:
    """Per cluster: size and mean recency, frequency, monetary and RFM score."""
    grouped = segments.filter(F.col("cluster").isNotNull()).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("recency").alias("_r"),
        F.sum("frequency").alias("_f"),
        F.sum("monetary").alias("_m"),
        F.sum("rfm_score").alias("_s"),
    )
    out = grouped.select(
        "cluster",
        "customers",
        div_half_up(F.col("_r"), F.col("customers"), 0).alias("avg_recency"),
        div_half_up(F.col("_f"), F.col("customers"), 1).alias("avg_frequency"),
        money_ratio(F.col("_m"), F.col("customers"), 2).alias("avg_monetary"),
        div_half_up(F.col("_s"), F.col("customers"), 1).alias("avg_rfm_score"),
    )
    return out.orderBy(F.col("avg_monetary").desc(), F.col("cluster").asc())


def named_cluster_profile(profile: DataFrame, names=CLUSTER_NAMES) -> DataFrame:
    """Name clusters by descending mean spend; ties to the lower cluster number."""
    rank = F.row_number().over(Window.orderBy(F.col("avg_monetary").desc(), F.col("cluster").asc()))
    named = profile.withColumn("name", F.element_at(F.array(*[F.lit(n) for n in names]), rank))
    return named.orderBy(F.col("avg_monetary").desc(), F.col("cluster").asc())


def cluster_type_crosstab(segments: DataFrame) -> DataFrame:
    """Customers per (cluster, customer_type) and their share of the cluster."""
    cells = segments.filter(F.col("cluster").isNotNull()).groupBy("cluster", "customer_type").agg(
        F.count(F.lit(1)).alias("customers")
    )
    # The window spans at most k × (number of types) rows.
    sized = cells.withColumn("_size", F.sum("customers").over(Window.partitionBy("cluster")))
    return sized.select(
        "cluster",
        "customer_type",
        "customers",
        count_share_pct(F.col("customers"), F.col("_size"), 1).alias("share_of_cluster_pct"),
    )
