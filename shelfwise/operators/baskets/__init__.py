"""What shoppers buy together: companions of marked-down goods, the profit that key value items draw, and the
short list of items that reaches the most baskets.

A basket is a store and a transaction id, both known. Lines are reduced to one
row per basket and item first, so an id that stands on very many lines holds no
more rows than the catalogue has items.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from shelfwise.operators.scoring import first_per_key
from shelfwise.operators.sizing import checked_broadcast
from shelfwise.session import WorkTables

BASKET = ["store_id", "transaction_uid"]
# Fewest baskets that make two items companions.
MIN_BASKETS = 5
# Baskets with more items than this are compared in parts, each by its own task.
PART_ITEMS = 200
# Length of the list of core items.
CORE_ITEMS = 101
# Items weighed against each other per pass over the baskets; they can meet in at most 2^16 ways.
CANDIDATES = 16
KVI_TIERS = ["Super KVI", "Traffic Driver"]


def basket_lines(txn: DataFrame) -> DataFrame:
    return txn.where(F.col("store_id").isNotNull() & F.col("transaction_uid").isNotNull()
                     & F.col("item_id").isNotNull())


def markdown_companions(txn: DataFrame, marked_items: DataFrame, min_baskets: int = MIN_BASKETS,
                        part_items: int = PART_ITEMS) -> DataFrame:
    """Unmarked items found with a marked-down one in at least ``min_baskets`` baskets.

    ``lift`` compares the shared baskets with those expected by chance (1).
    Repeated lines change nothing.

    Items in fewer baskets than that cannot take part in any result and drop
    out before pairs are counted, and only pairs of a marked and an unmarked
    item are formed. In a basket with very many items the marked ones are dealt
    to several parts, each of which meets all the others.
    """
    tables = WorkTables(txn.sparkSession, "companions")
    held = tables.save(basket_lines(txn).select(*BASKET, "item_id").distinct(), "held")
    sizes = held.groupBy(*BASKET).agg(F.count(F.lit(1)).alias("_items"))
    n = sizes.count()
    counts = tables.save(
        held.groupBy("item_id").agg(F.count(F.lit(1)).alias("_baskets"))
        .where(F.col("_baskets") >= min_baskets)
        .join(marked_items.select("item_id", F.lit(True).alias("_marked")), "item_id", "left"), "counts")
    parts = checked_broadcast(sizes.where(F.col("_items") > part_items)
                              .select(*BASKET, F.ceil(F.col("_items") / part_items).alias("_parts")))
    frequent = (held.join(counts, "item_id").join(parts, BASKET, "left")
                .withColumn("_parts", F.coalesce("_parts", F.lit(1))))
    marked = frequent.where("_marked").select(
        *BASKET, F.col("item_id").alias("marked_id"), F.col("_baskets").alias("_a"),
        F.pmod(F.xxhash64("item_id"), F.col("_parts")).alias("_part"))
    others = frequent.where(F.col("_marked").isNull()).select(
        *BASKET, F.col("item_id").alias("companion_id"), F.col("_baskets").alias("_b"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)).alias("_part"))
    pairs = (marked.join(others, [*BASKET, "_part"])
             .groupBy("marked_id", "companion_id", "_a", "_b").agg(F.count(F.lit(1)).alias("baskets"))
             .where(F.col("baskets") >= min_baskets))
    return tables.finish(pairs.select(
        F.col("marked_id").alias("item_id"), "companion_id", "baskets",
        (F.col("baskets").cast("double") * n / (F.col("_a").cast("double") * F.col("_b"))).alias("lift")))


def latest_kvis(history: DataFrame, tiers: list[str] = KVI_TIERS) -> DataFrame:
    """Distinct (item_id, store_id) of these tiers on the latest published date."""
    latest = history.agg(F.max("calendar_date").alias("_latest"))
    return (history.join(F.broadcast(latest), F.col("calendar_date") == F.col("_latest"))
            .where(F.col("kvi_tier").isin(tiers))
            .select(F.col("item").alias("item_id"), F.col("location").alias("store_id")).distinct())


def _above_zero(c: str) -> Column:
    return F.when(F.col(c) > 0.0, F.col(c))


def kvi_basket_profit(txn: DataFrame, stock: DataFrame, history: DataFrame) -> DataFrame:
    """Per key value item and store, the profit of its own lines and its share of the rest of its baskets.

    What the other goods of a basket earn is shared equally by the distinct
    KVIs in it. A line earns its spend less its cost, which is the list price
    (spend and discount; a return gives its discount back) at the stock row's
    ratio of cost to price. Lines without a spend, cost or price earn nothing.

    Lines travel twice: to the facts of their item and store, then to their
    basket. On the second way only KVIs still carry their item, so the rest of
    a basket is one sum.
    """
    spend = F.col("spend")
    discount = F.greatest(F.coalesce("discount_amt", F.lit(0.0)), F.lit(0.0))
    listed = spend + F.when(spend < 0.0, -discount).otherwise(discount)
    lines = basket_lines(txn).select(*BASKET, "item_id", spend, listed.alias("_listed"))

    # Costs and KVIs have the same key, so they are put side by side before they meet the lines.
    first = first_per_key(stock.select("item_id", "store_id", "cost", "price", "row_ord"), ["item_id", "store_id"])
    facts = (first.select("item_id", "store_id", (_above_zero("cost") / _above_zero("price")).alias("_rate"))
             .join(latest_kvis(history).withColumn("_is_kvi", F.lit(True)), ["item_id", "store_id"], "full"))
    profit = F.coalesce(spend - F.col("_listed") * F.col("_rate"), F.lit(0.0))
    # The facts are as many as the stock rows, too many to send to every task.
    earned = lines.join(facts.hint("merge"), ["item_id", "store_id"], "left").select(
        *BASKET, F.when(F.col("_is_kvi"), F.col("item_id")).alias("item"), profit.alias("_profit"))
    held = earned.repartition(*BASKET).groupBy(*BASKET, "item").agg(F.sum("_profit").alias("_profit"))
    basket = Window.partitionBy(*BASKET)
    rest = F.coalesce(F.sum(F.when(F.col("item").isNull(), F.col("_profit"))).over(basket), F.lit(0.0))
    return (held.withColumns({"_rest": rest, "_kvis": F.count("item").over(basket)}).where(F.col("item").isNotNull())
            .groupBy("item", F.col("store_id").alias("location"))
            .agg(F.count(F.lit(1)).alias("baskets"), F.sum("_profit").alias("own_profit"),
                 F.sum(F.col("_rest") / F.col("_kvis")).alias("credited_profit")))


def next_core_items(meetings: list[tuple[list[str], int]], rival: Row | None, most: int) -> list[tuple[str, int]]:
    """The next picks, with the baskets each one adds, for as long as they are certain.

    ``meetings`` counts the open baskets by the candidates they hold. ``rival``
    is the best item that is no candidate. Its baskets can only become fewer,
    so a candidate that comes before it now comes before every other item.
    """
    picks: list[tuple[str, int]] = []
    while len(picks) < most:
        adds: Counter[str] = Counter()
        for items, n in meetings:
            adds.update(dict.fromkeys(items, n))
        best = min(((-n, item) for item, n in adds.items()), default=None)
        if best is None or (rival and best > (-rival.n, rival.item_id)):
            break
        picks.append((best[1], -best[0]))
        meetings = [(items, n) for items, n in meetings if best[1] not in items]
    return picks


def core_kvi_list(txn: DataFrame, k: int = CORE_ITEMS, candidates: int = CANDIDATES) -> DataFrame:
    """The items that together reach the most baskets, picked one after another.

    Each pick is the item in the most baskets that hold no earlier pick; of
    equals, the one whose id sorts first. ``reach`` is the share of all baskets
    that hold this or an earlier pick. The list ends early once every basket
    holds a pick.

    A pass over the baskets settles several picks: it counts how the most
    frequent items meet in the baskets still open, and only these counts, whose
    number is bounded, leave the cluster.
    """
    spark = txn.sparkSession
    tables = WorkTables(spark, "core-items")
    held = tables.save(basket_lines(txn).groupBy(*BASKET).agg(F.collect_set("item_id").alias("items")).select("items"), "held")
    picks: list[tuple[str, int]] = []

    def listed(items: list[str]) -> Column:
        return F.array(*map(F.lit, items)).cast("array<string>")

    def count_items(baskets: DataFrame) -> DataFrame:
        return baskets.select(F.explode("items").alias("item_id")).groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))

    while len(picks) < k:
        still_open = held.where(~F.arrays_overlap("items", listed([item for item, _ in picks])))
        top = count_items(still_open).orderBy(F.desc("n"), "item_id").limit(candidates + 1).collect()
        meetings = (still_open.select(F.array_intersect(listed([r.item_id for r in top[:candidates]]), "items").alias("met"))
                    .where(F.size("met") > 0).groupBy("met").agg(F.count(F.lit(1)).alias("n")).collect()) if top else []
        found = next_core_items([(r.met, r.n) for r in meetings], top[candidates] if len(top) > candidates else None,
                                k - len(picks))
        if not found:
            break
        picks += found

    total = held.count()
    baskets = {r.item_id: r.n for r in count_items(
        held.select(F.array_intersect("items", listed([item for item, _ in picks])).alias("items"))).collect()}
    tables.drop()
    reached, rows = 0, []
    for pick, (item, new) in enumerate(picks, 1):
        reached += new
        rows.append((item, pick, baskets[item], new, reached / total))
    return spark.createDataFrame(rows, "item_id string, pick int, baskets long, new_baskets long, reach double")
