"""Store segmentation: group stores that trade alike into k clusters.

Each stocked store gets six features (format code, median daily sales,
median price, assortment size, mean line spend, loyalty share), standardised
with the population deviation across stores and clustered with k-means.

The features are one row per store, so everything after the first two
aggregations is small. The k-means fit is MLlib's; it is followed by Lloyd
steps until no store changes cluster, so the published grouping is a true
fixed point: each store is nearest to its own cluster's mean. Cluster labels
are renumbered by each cluster's smallest store id so they do not depend on
the fit's random start.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.config import Segmentation
from shelfwise.functions.flags import format_code, is_loyalty
from shelfwise.operators.sizing import checked_broadcast, materialise
from shelfwise.session import checkpoint_root
from shelfwise.sources.feeds import ROW_ORD

FEATURES = ["format_code", "median_daily_sales", "median_price", "unique_items",
            "avg_basket", "loyalty_rate"]
SCALED = [f"z_{c}" for c in FEATURES]
PROFILE_COLUMNS = ["store_id", "format_desc", "region", "median_daily_sales", "median_price",
                   "unique_items", "format_code"]
CLUSTER_COLUMNS = ["store_id", "store_cluster_id", "format_desc", "region"]

# Accuracy of approximate medians: rank error at most n / accuracy.
APPROX_MEDIAN_ACCURACY = 10_000
# Medians of a store's stock and the columns they are of.
MEDIANS = {"median_daily_sales": "sales_365", "median_price": "price"}


def _first_present(c: str) -> Column:
    """The value of the group's first row (feed order) where ``c`` is not null."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(ROW_ORD)))


def exact_medians(stock: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per store, the exact median of each column of ``MEDIANS``, from ranges known to hold it.

    ``ranges`` has, per store and median, the values a little below and above
    the middle as a quantile sketch gives them. Only values inside keep their
    own count; all others are counted as below or above. So what is put in
    order for a store is a few ten-thousandths of its rows.
    """
    value, low, high = F.col("m.value"), F.col("m.range")[0], F.col("m.range")[1]
    placed = F.when(value < low, F.lit(float("-inf"))).when(value > high, F.lit(float("inf"))).otherwise(value)
    counts = (stock.join(ranges.select("store_id", *[F.col(m).alias(f"_{m}") for m in MEDIANS]), "store_id")
              .select("store_id", F.explode(F.array(*[
                  F.struct(F.lit(m).alias("median"), F.col(c).alias("value"), F.col(f"_{m}").alias("range"))
                  for m, c in MEDIANS.items()])).alias("m"))
              .where(value.isNotNull())
              .groupBy("store_id", F.col("m.median").alias("median"), placed.alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))
    values = Window.partitionBy("store_id", "median")
    ranked = counts.select("store_id", "median", "value", F.sum("n").over(values).alias("n"),
                           F.sum("n").over(values.orderBy("value")).alias("up_to"))
    # The two middle ranks; the same one for an odd count.
    middle = [F.min(F.when(F.col("up_to") >= F.floor((F.col("n") + i) / 2), F.col("value"))) for i in (1, 2)]
    medians = ranked.groupBy("store_id", "median").agg(((middle[0] + middle[1]) / 2.0).alias("value"))
    return medians.groupBy("store_id").agg(
        *[F.max(F.when(F.col("median") == m, F.col("value"))).alias(m) for m in MEDIANS])


def store_stock_profile(stock: DataFrame, approx: bool = False,
                        accuracy: int = APPROX_MEDIAN_ACCURACY) -> DataFrame:
    """Per store: format and region, median daily sales and price, assortment size.

    Medians are exact (the mean of the two middle values for an even count)
    and skip missing values: a first pass finds narrow ranges that hold them,
    a second one the values. With ``approx`` the first pass is all, and gives
    a value whose rank is off by at most a share of 1 / ``accuracy``.
    """
    # A sketched rank is off by 1 / accuracy at most; three times that on each side is sure to hold the middle.
    margin = 3.0 / accuracy
    at = F.lit(0.5) if approx else F.array(F.lit(0.5 - margin), F.lit(0.5 + margin))
    prof = (stock.where(F.col("store_id").isNotNull())
            .groupBy("store_id")
            .agg(_first_present("store_format").alias("format_desc"),
                 _first_present("region").alias("region"),
                 *[F.percentile_approx(c, at, accuracy).alias(m) for m, c in MEDIANS.items()],
                 F.count_distinct("item_id").alias("unique_items")))
    if not approx:
        prof = checked_broadcast(prof)
        prof = prof.drop(*MEDIANS).join(exact_medians(stock, prof), "store_id", "left")
    return prof.withColumn("format_code", format_code("format_desc")).select(*PROFILE_COLUMNS)


def store_txn_profile(txn: DataFrame) -> DataFrame:
    """Per store: mean spend per line, loyalty line share, lines with a basket id."""
    return (txn.where(F.col("store_id").isNotNull())
            .groupBy("store_id")
            .agg(F.avg("spend").alias("avg_basket"),
                 F.avg(is_loyalty("cc_flag").cast("int")).alias("loyalty_rate"),
                 F.count("transaction_uid").alias("txn_count")))


def store_features(stock_profile: DataFrame, txn_profile: DataFrame) -> DataFrame:
    """Six features per stocked store as doubles; anything missing is 0.

    Stores seen only in transactions are left out.
    """
    j = stock_profile.join(txn_profile, "store_id", "left")
    return j.select("store_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                  for c in FEATURES])


def store_features_scaled(features: DataFrame) -> DataFrame:
    """Z-scores with the population deviation; a constant feature scores 0.

    The twelve moments are one scalar subquery over the store rows, so no
    join is needed to bring them back.
    """
    moments = features.select(F.struct(
        *[F.avg(c).alias(f"m_{c}") for c in FEATURES],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES])).scalar()
    cols = []
    for c in FEATURES:
        mean, sd = moments.getField(f"m_{c}"), moments.getField(f"s_{c}")
        cols.append(F.when(sd == 0.0, F.lit(0.0)).otherwise((F.col(c) - mean) / sd).alias(f"z_{c}"))
    return features.select("store_id", *cols)


def _nearest(centers: list[list[float]], label: str) -> Column:
    """Index of the nearest center by squared Euclidean distance; on ties the present label stays."""
    return F.array_min(F.array(*[
        F.struct(sum(((F.col(z) - F.lit(float(c[i]))) ** 2 for i, z in enumerate(SCALED)), F.lit(0.0)).alias("d"),
                 (F.col(label) != j).alias("moves"), F.lit(j).alias("j"))
        for j, c in enumerate(centers)])).getField("j")


def _centers(assigned: DataFrame, label: str, k: int) -> list[list[float]] | None:
    rows = (assigned.groupBy(label).agg(*[F.avg(z).alias(z) for z in SCALED])
            .orderBy(label).collect())
    if len(rows) < k:
        return None
    return [[float(r[z]) for z in SCALED] for r in rows]


def fit_clusters(scaled: DataFrame, params: Segmentation = Segmentation(),
                 max_refinements: int = 1_000) -> DataFrame:
    """Assign each store to one of ``k`` clusters; returns ``store_id, cluster``.

    MLlib k-means gives the starting grouping; Lloyd steps then move stores
    to their nearest cluster mean until nothing changes. Only the ``k``
    cluster means travel to the driver between steps. Raises ``RuntimeError``
    if stores still move after ``max_refinements`` steps.
    """
    k = params.k
    n = scaled.count()
    if n < k:
        raise ValueError(f"store clustering: {n} store(s) for k = {k}")
    if k == 1:
        return scaled.select("store_id", F.lit(0).alias("cluster"))

    assembled = VectorAssembler(inputCols=SCALED, outputCol="_features").transform(scaled)
    model = KMeans(k=k, seed=params.seed, maxIter=params.max_iter,
                   featuresCol="_features", predictionCol="cluster").fit(assembled)
    # Steps are one row per store over already-written features: a checkpoint
    # is cheaper here than writing and listing a table per step.
    checkpoint_root(scaled.sparkSession)
    current = model.transform(assembled).select("store_id", *SCALED, "cluster").checkpoint()

    for _ in range(max_refinements):
        centers = _centers(current, "cluster", k)
        if centers is None:
            current = _reseed_empty(current, k)
            continue
        moved = current.withColumn("_next", _nearest(centers, "cluster"))
        changes = moved.where(F.col("_next") != F.col("cluster")).limit(1).count()
        if changes == 0:
            return current.select("store_id", "cluster")
        current = (moved.select("store_id", *SCALED, F.col("_next").alias("cluster"))
                   .checkpoint())
    raise RuntimeError(f"store clustering still moves stores after {max_refinements} steps")


def _reseed_empty(current: DataFrame, k: int) -> DataFrame:
    """Give an unused label to the store farthest from its cluster's mean, never to a cluster's only store."""
    used = {r["cluster"] for r in current.select("cluster").distinct().collect()}
    free = min(set(range(k)) - used)
    means = current.groupBy("cluster").agg(
        F.count("*").alias("_stores"), *[F.avg(z).alias(f"_m{z}") for z in SCALED]).where("_stores > 1")
    dist = sum(((F.col(z) - F.col(f"_m{z}")) ** 2 for z in SCALED), F.lit(0.0))
    far = (current.join(F.broadcast(means), "cluster")
           .withColumn("_d", dist).orderBy(F.col("_d").desc(), "store_id")
           .select("store_id").first()["store_id"])
    return (current.withColumn("cluster", F.when(F.col("store_id") == far, F.lit(free))
                               .otherwise(F.col("cluster")))
            .checkpoint())


def relabel_by_smallest_store(assigned: DataFrame) -> DataFrame:
    """Renumber clusters 0.. in ascending order of each cluster's smallest store id.

    The ranking runs over one row per cluster, so its single-partition
    window holds at most ``k`` rows.
    """
    firsts = assigned.groupBy("cluster").agg(F.min("store_id").alias("_first"))
    ranked = firsts.withColumn(
        "store_cluster_id", (F.row_number().over(Window.orderBy("_first")) - 1).cast("int"))
    return (assigned.join(F.broadcast(ranked.select("cluster", "store_cluster_id")), "cluster")
            .select("store_id", "store_cluster_id"))


def store_clusters(stock: DataFrame, txn: DataFrame,
                   params: Segmentation = Segmentation()) -> DataFrame:
    """Cluster every stocked store; returns store, cluster, format and region."""
    stock_prof = materialise(store_stock_profile(stock), "store-profile")
    features = store_features(stock_prof, store_txn_profile(txn))
    scaled = materialise(store_features_scaled(features).orderBy("store_id"), "store-features")
    labels = relabel_by_smallest_store(fit_clusters(scaled, params))
    return (labels.join(stock_prof.select("store_id", "format_desc", "region"), "store_id")
            .select(*CLUSTER_COLUMNS))


def segment_profile(stock: DataFrame, txn: DataFrame, cluster_map: DataFrame,
                    broadcast_map: bool = True) -> DataFrame:
    """Size each saved cluster by mapped stores, trading stores, stock rows and lines.

    Stores missing from the map, and lines without a store, fall into -1.
    Stock and lines are counted per store first, so only per-store rows meet
    the (small) map.
    """
    m = cluster_map.select("store_id", "store_cluster_id")
    m = F.broadcast(m) if broadcast_map else m
    mapped = cluster_map.groupBy("store_cluster_id").agg(F.count(F.lit(1)).alias("mapped_stores"))
    per_store_stock = (stock.groupBy("store_id").agg(F.count(F.lit(1)).alias("n"))
                       .join(m, "store_id", "left")
                       .withColumn("store_cluster_id",
                                   F.coalesce("store_cluster_id", F.lit(-1).cast("long"))))
    stock_side = per_store_stock.groupBy("store_cluster_id").agg(
        F.count("store_id").alias("trading_stores"), F.sum("n").alias("stock_rows"))
    per_store_txn = (txn.groupBy("store_id").agg(F.count(F.lit(1)).alias("n"))
                     .join(m, "store_id", "left")
                     .withColumn("store_cluster_id",
                                 F.coalesce("store_cluster_id", F.lit(-1).cast("long"))))
    txn_side = per_store_txn.groupBy("store_cluster_id").agg(F.sum("n").alias("txn_lines"))
    out = mapped.join(stock_side, "store_cluster_id", "full").join(txn_side, "store_cluster_id",
                                                                   "full")
    return out.select(
        "store_cluster_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ["mapped_stores", "trading_stores", "stock_rows", "txn_lines"]])


def cluster_map_drift(saved_map: DataFrame, fitted: DataFrame,
                      broadcast_map: bool = True) -> DataFrame:
    """Stores per (saved cluster, fitted cluster); stores missing from the saved map are -1."""
    j = fitted.select("store_id", F.col("store_cluster_id").cast("long").alias("fitted_cluster_id"))
    s = saved_map.select("store_id", F.col("store_cluster_id").alias("saved_cluster_id"))
    s = F.broadcast(s) if broadcast_map else s
    return (j.join(s, "store_id", "left")
            .withColumn("saved_cluster_id", F.coalesce("saved_cluster_id", F.lit(-1).cast("long")))
            .groupBy("saved_cluster_id", "fitted_cluster_id")
            .agg(F.count(F.lit(1)).alias("stores")))
