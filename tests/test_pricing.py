"""Price bands, the blend and cent rounding on a hand-checked example."""

from __future__ import annotations

from shelfwise.operators import pricing as pr
from shelfwise.sources.ingest import empty_elasticity

SCORES = [  # item, score, tier, price
    ("milk", 100.0, "Super KVI", 2.0),
    ("oil", 80.0, "Traffic Driver", 12.0),
    ("jam", 50.0, "Background", 4.0),
    ("salt", 0.0, "Long-tail", 1.0),
    ("soap", 35.0, None, 5.0),
    ("sample", 35.0, "Background", 0.0),
]
FLAGS = [  # item, flag, depth, reason, doh, expected doh, cost
    ("milk", "ok", 0.0, "", 2.0, 3.0, 1.5),
    ("oil", "hold", 0.0, "replenish_signal", 4.0, 10.0, 11.0),
    ("jam", "markdown", 0.10, "seasonal_ramp_down", 60.0, 46.0, 2.0),
    ("salt", "markdown", 0.30, "clearance", 50.0, 20.0, 0.0),
    ("soap", "ok", 0.0, "", 9.0, 14.0, 3.0),
    ("sample", "ok", 0.0, "", 9.0, 14.0, 0.5),
]


def _recommend(spark, elasticity=None):
    scores = spark.createDataFrame(
        [(i, f"name {i}", 1, 0, s, t, p) for i, s, t, p in SCORES],
        "item_id string, item_name string, store_id bigint, store_cluster_id bigint, "
        "kvi_score double, kvi_tier string, price double")
    flags = spark.createDataFrame(
        [(i, 1, f, m, r, d, e, c) for i, f, m, r, d, e, c in FLAGS],
        "item_id string, store_id bigint, inventory_flag string, markdown_pct double, "
        "trigger_reason string, doh double, expected_doh double, cost double")
    el = elasticity if elasticity is not None else empty_elasticity(spark)
    rows = pr.pricing_rows(pr.scored_flags(pr.with_elasticity(scores, el), flags), "2026-04-01")
    return {r["item"]: r.asDict() for r in pr.recommendation_columns(rows).collect()}


def test_bands_and_recommended_prices(spark):
    got = _recommend(spark)
    # oil: 0.45 * 12.24 + 0.37 * 13.20 + 0.18 * 12 = 12.55, above its band
    # jam: 0.24 * 3.60 + 0.53 * 4 + 0.23 * 3.92; salt: 0.20 * 0.82 + 0.58 * 1 + 0.22 * 0.98
    expected = {"milk": (2.0, 2.0, 2.0), "oil": (11.28, 12.36, 12.36), "jam": (3.4, 4.3, 3.89),
                "salt": (0.7, 1.15, 0.96)}
    for item, (lo, hi, rec) in expected.items():
        r = got[item]
        assert (r["price_lower_bound"], r["price_upper_bound"], r["recommended_price"]) == \
            (lo, hi, rec), item
        assert r["elasticity_coeff"] == -1.2


def test_unpriced_rows_get_no_recommendation_and_null_tier_is_background(spark):
    got = _recommend(spark)
    assert "sample" not in got
    assert got["soap"]["kvi_tier"] == "Background"
    assert got["soap"]["price_lower_bound"] <= got["soap"]["recommended_price"] \
        <= got["soap"]["price_upper_bound"]


def test_listed_null_elasticity_leaves_markdown_uncapped(spark):
    el = spark.createDataFrame([("salt", 0, None)],
                               "item_id string, store_cluster_id bigint, elasticity_coeff double")
    got = _recommend(spark, el)["salt"]
    assert got["elasticity_coeff"] is None
    # the demand price is 0.70 instead of 0.82
    assert got["recommended_price"] == 0.94


def test_no_priced_rows_keeps_the_columns(spark):
    scores = spark.createDataFrame([("X", "x", 1, 0, 50.0, "Background", 0.0)],
                                   "item_id string, item_name string, store_id bigint, "
                                   "store_cluster_id bigint, kvi_score double, kvi_tier string, "
                                   "price double")
    flags = spark.createDataFrame([], "item_id string, store_id bigint, inventory_flag string, "
                                      "markdown_pct double, trigger_reason string, doh double, "
                                      "expected_doh double, cost double")
    rows = pr.pricing_rows(pr.scored_flags(
        pr.with_elasticity(scores, empty_elasticity(spark)), flags), "2026-04-01")
    out = pr.recommendation_columns(rows)
    assert out.columns == pr.RECOMMENDATION_COLUMNS and out.count() == 0


def test_scored_flags_fan_out_and_defaults(spark):
    scores = spark.createDataFrame(
        [("A", "a", 1, 0, 60.0, "Traffic Driver", 5.0, 999.0),
         ("B", "b", 1, None, None, None, None, 999.0)],
        "item_id string, item_name string, store_id bigint, store_cluster_id bigint, "
        "kvi_score double, kvi_tier string, price double, doh double")
    flags = spark.createDataFrame(
        [("A", 1, "markdown", 0.2, "zero_sales_risk", 3.0, 9.0, 1.0),
         ("A", 1, "ok", 0.0, "", 4.0, 9.0, 1.0)],
        "item_id string, store_id bigint, inventory_flag string, markdown_pct double, "
        "trigger_reason string, doh double, expected_doh double, cost double")
    rows = pr.scored_flags(scores, flags).select(*pr.SCORED_FLAG_COLUMNS).collect()
    a = sorted((r["inventory_flag"], r["doh"]) for r in rows if r["item_id"] == "A")
    assert a == [("markdown", 3.0), ("ok", 4.0)]
    b = [r.asDict() for r in rows if r["item_id"] == "B"][0]
    assert (b["inventory_flag"], b["markdown_pct"], b["trigger_reason"], b["doh"], b["cost"],
            b["price"], b["kvi_score"], b["kvi_tier"], b["store_cluster_id"]) == \
        ("ok", 0.0, "", 0.0, 0.0, 0.0, 0.0, "Background", -1)


def test_explain_reconstructs_each_recommendation(spark, tables_small):
    from shelfwise.functions.numbers import cents
    from shelfwise.plans.pricing_queries import recommendation_explain
    import pyspark.sql.functions as F
    ex = recommendation_explain(spark, tables_small)
    check = ex.select(
        (F.abs(F.col("w_demand") * F.col("p_demand") + F.col("w_margin") * F.col("p_margin")
               + F.col("w_category") * F.col("p_category") - F.col("blended")) < 1e-9)
        .alias("blend_ok"),
        (cents(F.when(F.col("clamped_to") == "lower", F.col("price_lower_bound"))
               .when(F.col("clamped_to") == "upper", F.col("price_upper_bound"))
               .otherwise(F.col("blended"))) == F.col("recommended_price")).alias("price_ok"),
        (F.abs(F.col("w_demand") + F.col("w_margin") + F.col("w_category") - 1.0) < 1e-9)
        .alias("weights_ok"))
    bad = check.where(~(F.col("blend_ok") & F.col("price_ok") & F.col("weights_ok"))).count()
    assert ex.count() > 0 and bad == 0
    assert {r[0] for r in ex.select("clamped_to").distinct().collect()} <= {"lower", "upper",
                                                                             "none"}


def test_recommendations_do_not_depend_on_partitioning(spark, tables_small):
    from compare import assert_same_rows
    from shelfwise.plans.pricing_queries import price_recommendations
    before = spark.conf.get("spark.sql.shuffle.partitions")
    aqe = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        few = price_recommendations(spark, tables_small).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        assert_same_rows(price_recommendations(spark, tables_small), few)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.enabled", aqe)
