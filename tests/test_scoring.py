"""KVI scores: worked example, tier edges and one-row clusters."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import cluster_map, one, stock, txn
from shelfwise.operators import scoring as sc
from shelfwise.operators.scoring import reports as sc_reports

ITEMS = {  # item: (365-day sales, 13-week sales, customers, legacy flag, lines, discounted lines)
    "rice": ("50", "50", "400", "N", 5, 0),
    "tea": ("45", "20", "100", "Y", 4, 1),
    "candle": ("10", "10", "0", "N", 0, 0),
}


def _inputs(spark):
    rows = [{"ITEM": item, "AVG_DAILY_SALES_365": year, "AVG_DAILY_SALES_13WK": quarter,
             "Unique_Customer": customers, "TOP300_KVI": legacy}
            for item, (year, quarter, customers, legacy, _, _) in ITEMS.items()]
    lines = [{"tpnd": item, "store_id": 1, "transaction_uid": f"{item} {n}", "cc_flag": "cc",
              "discount_amt": 0.75 if n < discounted else 0.0, "total_net_spend_amt": 6.5}
             for item, (*_, sold, discounted) in ITEMS.items() for n in range(sold)]
    return stock(spark, rows), txn(spark, lines), cluster_map(spark, [(1, 0)])


def test_worked_example_scores_and_tiers(spark):
    scores = sc.kvi_scores(*_inputs(spark))
    rice, tea, candle = (one(scores, item_id=k) for k in ITEMS)
    assert (rice["kvi_score"], rice["kvi_tier"]) == (100.0, "Super KVI")
    # 35 * 0.5 for sales, 25 * 0.25 for customers, 20 * 0.8 for purchases, 20 * 0.5 for discounts, 10 as legacy item
    assert (tea["kvi_score"], tea["kvi_tier"]) == (59.75, "Traffic Driver")
    assert (candle["kvi_score"], candle["kvi_tier"]) == (0.0, "Long-tail")
    assert tea["velocity_combined"] == 30.0


def test_tier_edges_fall_in_the_lower_tier(spark):
    df = spark.createDataFrame([(20.0,), (20.01,), (50.0,), (80.0,), (80.01,)], "s double")
    got = [r[0] for r in df.select(sc.kvi_tier(F.col("s"))).collect()]
    assert got == ["Long-tail", "Background", "Background", "Traffic Driver", "Super KVI"]


def test_single_row_cluster_scores_twenty_or_thirty_with_bonus(spark):
    s = stock(spark, [{"ITEM": "X", "LOCATION": 5, "TOP300_KVI": "N"},
                      {"ITEM": "Y", "LOCATION": 6, "TOP300_KVI": "Y"}])
    cmap = cluster_map(spark, [(5, 0), (6, 1)])
    scores = sc.kvi_scores(s, txn(spark, []), cmap)
    assert one(scores, item_id="X")["kvi_score"] == 20.0
    assert one(scores, item_id="Y")["kvi_score"] == 30.0


def test_unmapped_store_is_cluster_minus_one_and_first_row_wins(spark):
    s = stock(spark, [{"ITEM": "X", "LOCATION": 9, "lasted_price": "3"},
                      {"ITEM": "X", "LOCATION": 9, "lasted_price": "4"}])
    scores = sc.kvi_scores(s, txn(spark, []), cluster_map(spark, [(1, 0)]))
    got = one(scores, item_id="X")
    assert got["store_cluster_id"] == -1 and got["price"] == 3.0
    assert got["doh"] == 18.0


def test_missing_days_on_hand_report_999(spark):
    s = stock(spark, [{"ITEM": "X", "DOH": None}])
    got = one(sc.kvi_scores(s, txn(spark, []), cluster_map(spark, [(1, 0)])))
    assert got["doh"] == 999.0


def test_item_without_sales_takes_defaults(spark):
    s = stock(spark, [{"ITEM": "X"}])
    comp = one(sc.kvi_components(s, txn(spark, []), cluster_map(spark, [(1, 0)])))
    assert (comp["purchase_freq"], comp["discount_rate"]) == (0.0, 0.5)


def test_feed_order_spans_files_in_path_order(spark, tmp_path):
    from builders import raw_stock
    from shelfwise.sources.ingest import load_stock
    folder = str(tmp_path / "stock.parquet")
    first = raw_stock(spark, [{"ITEM": "X", "lasted_price": "1"}]).drop("row_ord")
    second = raw_stock(spark, [{"ITEM": "X", "lasted_price": "2"}]).drop("row_ord")
    first.coalesce(1).write.parquet(folder + "/part=a")
    second.coalesce(1).write.parquet(folder + "/part=b")
    s = load_stock(spark, folder)
    scores = sc.kvi_scores(s, txn(spark, []), cluster_map(spark, [(1, 0)]))
    assert one(scores, item_id="X")["price"] == 1.0


def test_tier_moves_compare_the_best_row_of_two_published_dates(spark):
    rows = [("2026-05-01", "rice", 1, "Background", 30.0), ("2026-06-01", "rice", 1, "Super KVI", 90.0),
            # the highest score of a date counts, and a missing one ranks lowest
            ("2026-05-01", "tea", 1, "Long-tail", float("nan")), ("2026-05-01", "tea", 1, "Background", 25.0),
            ("2026-06-01", "tea", 1, "Background", 26.0),
            ("2026-05-01", "salt", 1, "Background", None), ("2026-06-01", "salt", 1, "Long-tail", float("nan")),
            ("2026-06-01", "new", 1, "Background", 30.0), ("2026-04-01", "new", 1, "Long-tail", 3.0),
            ("2026-05-01", "untiered", 1, None, 30.0), ("2026-06-01", "untiered", 1, "Background", 30.0)]
    history = spark.createDataFrame(
        rows, "calendar_date string, item string, location bigint, kvi_tier string, kvi_score double")
    got = {tuple(r) for r in sc_reports.kvi_tier_moves(history).collect()}
    assert got == {("rice", 1, "Background", "Super KVI", 30.0, 90.0),
                   ("salt", 1, "Background", "Long-tail", None, None)}
    back = {tuple(r) for r in sc_reports.kvi_tier_moves(history, "2026-06-01", "2026-05-01").collect()}
    assert back == {(i, s, b, a, y, x) for i, s, a, b, x, y in got}
    assert sc_reports.kvi_tier_moves(history.where("calendar_date = '2026-05-01'")).count() == 0
