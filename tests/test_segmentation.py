"""Store profiles and clustering."""

from __future__ import annotations

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import stock, txn
from shelfwise.config import Segmentation
from shelfwise.operators import segmentation as seg
from shelfwise.sources.ingest import validate_cluster_map


# Formats with their stores and daily sales; stores of a format are alike.
FORMATS = {"HYPERMARKET": ((3, 8, 21), "70"), "SUPERMARKET": ((4, 9, 14, 30), "40"),
           "MINI SUPERMARKET": ((5, 6, 7, 11, 40), "12")}
STORES = [store for stores, _ in FORMATS.values() for store in stores]


def _stores(spark, with_lines=STORES):
    rows = [{"ITEM": "tea", "LOCATION": store, "FORMAT_DESC": name, "AVG_DAILY_SALES_365": sales}
            for name, (stores, sales) in FORMATS.items() for store in stores]
    lines = [{"store_id": store, "tpnd": "tea", "transaction_uid": f"{store}/{n}",
              "total_net_spend_amt": 8.4, "cc_flag": flag}
             for store in with_lines for n, flag in enumerate(["cc", "non_cc", "cc"])]
    return stock(spark, rows), txn(spark, lines)


def test_three_formats_give_three_clusters(spark):
    s, t = _stores(spark)
    got = {r["store_id"]: r["store_cluster_id"]
           for r in seg.store_clusters(s, t, Segmentation(k=3)).collect()}
    # numbered by smallest store
    assert got == {store: n for n, (stores, _) in enumerate(FORMATS.values()) for store in stores}


def test_stores_without_lines_are_kept(spark):
    s, t = _stores(spark, with_lines=STORES[:3])
    assert seg.store_clusters(s, t, Segmentation(k=3)).count() == len(STORES)


def test_fewer_stores_than_k_is_an_error(spark):
    s, t = _stores(spark)
    with pytest.raises(ValueError):
        seg.store_clusters(s, t, Segmentation(k=25))


def test_k_one_puts_every_store_in_cluster_zero(spark):
    s, t = _stores(spark)
    assert {r[0] for r in seg.store_clusters(s, t, Segmentation(k=1))
            .select("store_cluster_id").collect()} == {0}


def test_result_is_a_kmeans_fixed_point(spark, tables_small):
    from shelfwise.plans.inputs import Inputs
    src = Inputs.in_folder(spark, tables_small)
    clusters = seg.store_clusters(src.stock(), src.txn()).toPandas()
    z = seg.store_features_scaled(seg.store_features(
        seg.store_stock_profile(src.stock()), seg.store_txn_profile(src.txn()))).toPandas()
    z = z.merge(clusters, on="store_id")
    feats = z[seg.SCALED].to_numpy()
    labels = z.store_cluster_id.to_numpy()
    assert sorted(set(labels)) == list(range(5))
    means = np.stack([feats[labels == j].mean(0) for j in range(5)])
    dist = np.sqrt(((feats[:, None, :] - means[None]) ** 2).sum(-1))
    assert (dist[np.arange(len(labels)), labels] <= dist.min(1) + 1e-9).all()


def test_profile_first_present_format_and_medians(spark):
    rows = [{"LOCATION": 1, "FORMAT_DESC": None, "lasted_price": "1"},
            {"LOCATION": 1, "ITEM": "B", "FORMAT_DESC": "HYPERMARKET", "lasted_price": "2"},
            {"LOCATION": 1, "ITEM": "C", "FORMAT_DESC": "SUPERMARKET", "lasted_price": "NA"},
            {"LOCATION": 1, "ITEM": "D", "lasted_price": "-4"}]
    got = seg.store_stock_profile(stock(spark, rows)).collect()[0]
    assert got["format_desc"] == "HYPERMARKET" and got["format_code"] == 0
    assert got["median_price"] == 1.0 and got["unique_items"] == 4


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_medians_are_exact_for_any_range(spark, accuracy):
    """With a coarse sketch most values fall outside the range and are only counted."""
    rng = random.Random(accuracy)
    prices = {1: [rng.gauss(5, 20) for _ in range(3001)], 2: [float(rng.randrange(4)) for _ in range(2000)],
              3: [rng.paretovariate(0.5) for _ in range(900)], 4: [2.0, 7.0], 5: [-1.0], 6: []}
    rows = [(f"i{i}", store, p, None) for store, values in prices.items() for i, p in enumerate([*values, None])]
    df = spark.createDataFrame(rows, "item_id string, store_id long, price double, sales_365 double")
    df = df.repartition(7).select("*", *[F.lit(None).cast("string").alias(c) for c in ("store_format", "region")],
                                  F.monotonically_increasing_id().alias("row_ord"))
    got = {r.store_id: (r.median_price, r.median_daily_sales) for r in seg.store_stock_profile(df, accuracy=accuracy).collect()}
    assert got == {s: (statistics.median(v) if v else None, None) for s, v in prices.items()}


def test_cluster_map_validation(spark):
    with pytest.raises(ValueError, match="repeats"):
        validate_cluster_map(spark.createDataFrame([(1, 0), (1, 1)],
                                                   "store_id bigint, store_cluster_id bigint"))
    with pytest.raises(ValueError, match="store_cluster_id"):
        validate_cluster_map(spark.createDataFrame([(1, None)],
                                                   "store_id bigint, store_cluster_id bigint"))


def test_approximate_medians_stay_within_the_rank_allowance(spark, tables_small):
    import math

    from shelfwise.plans import segment_queries
    from shelfwise.plans.inputs import Inputs
    approx = segment_queries.store_profile_approx(spark, tables_small).toPandas()
    exact = segment_queries.store_stock_profile(spark, tables_small).toPandas()
    s = Inputs.in_folder(spark, tables_small).stock().select(
        "store_id", "sales_365", "price").toPandas()
    assert sorted(approx.store_id) == sorted(exact.store_id)
    for col, med in [("sales_365", "median_daily_sales"), ("price", "median_price")]:
        for _, r in approx.iterrows():
            values = sorted(s.loc[(s.store_id == r.store_id) & s[col].notna(), col])
            if not values:
                assert r[med] is None or math.isnan(r[med])
                continue
            n = len(values)
            allowed = math.ceil(0.01 * n)
            centre = (n - 1) / 2
            ranks = [i for i, v in enumerate(values) if v == r[med]]
            assert ranks and min(abs(i - centre) for i in ranks) <= allowed + 0.5
    keep = ["store_id", "format_desc", "region", "unique_items", "format_code"]
    assert approx[keep].sort_values("store_id").reset_index(drop=True).equals(
        exact[keep].sort_values("store_id").reset_index(drop=True))


def test_cluster_map_drift_covers_every_stocked_store_once(spark, tables_small):
    from shelfwise.plans import segment_queries
    drift = segment_queries.cluster_map_drift(spark, tables_small).toPandas()
    stores = segment_queries.store_stock_profile(spark, tables_small).count()
    assert int(drift.stores.sum()) == stores
    assert set(drift.fitted_cluster_id) <= set(range(5))


def test_equal_stores_use_every_label(spark):
    equal = spark.range(6).select(F.col("id").alias("store_id"), *[F.lit(0.0).alias(z) for z in seg.SCALED])
    got = seg.fit_clusters(equal, Segmentation(k=3))
    assert got.select("cluster").distinct().count() == 3
