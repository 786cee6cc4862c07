"""Reference prices for items that sell too little to price: the price of the most similar item that does not.

Names are compared by their words. Most shelves (the items of a subclass in a
store) hold few priced items, and an item is compared with each of them.

On a crowded shelf that would be too many pairs. The best match of an item shares
some set of its words. So every priced item is filed under each set of its own
words, and only the best one stays on file per set: the one with the fewest words,
whose likeness is so the greatest. An item then looks up the sets of its words.
No pairs are formed, however many items the shelf has.

Names with very many words have too many sets. They are looked up, and filed, by
single words instead, and compared one by one with what they meet there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.scoring import TIERS
from shelfwise.operators.sizing import checked_broadcast
from shelfwise.session import WorkTables

LONG_TAIL = TIERS[0]
# Words of a name of which every set is looked up; eight have 255.
SET_WORDS = 8
SHELF = ["store_id", "subclass"]
# A shelf with more priced items than this is crowded.
FEW_OFFERS = 40


def name_words(name: str) -> Column:
    """Sorted distinct words of a name, split at spaces, in lower case."""
    return F.array_sort(F.array_distinct(F.filter(F.split(F.lower(name), " "), lambda w: w != "")))


def word_sets(words: Column) -> Column:
    """Every set of one or more of the words, joined by spaces, with its size."""
    count = F.size(words)
    picked = lambda mask: F.filter(words, lambda w, i: F.get(F.lit([1 << k for k in range(SET_WORDS)]), i).bitwiseAND(mask) != 0)
    masks = F.when(count > 0, F.sequence(F.lit(1), F.get(F.lit([(1 << k) - 1 for k in range(SET_WORDS + 1)]), count)))
    return F.transform(masks, lambda mask: F.struct(
        F.array_join(picked(mask), " ").alias("words"), F.bit_count(mask).alias("shared")))


def _best(shared: Column, size: Column, offer: str) -> Column:
    """The likeness of two names and what decides between matches, least first."""
    likeness = shared / (size + F.col(f"{offer}.size") - shared)
    return F.struct((-likeness).alias("rank"), F.col(f"{offer}.low").alias("low"), F.col(f"{offer}.match").alias("match"),
                    F.col(f"{offer}.price").alias("price"))


def long_tail_reference_prices(rows: DataFrame, few_offers: int = FEW_OFFERS) -> DataFrame:
    """One row per long-tail item and store with its most similar priced item of the same store and subclass.

    ``rows`` are scored rows (item_id, item_name, store_id, subclass, price,
    kvi_score, kvi_tier). Similarity is the number of words in both names by
    that in either. Equal matches are decided by the higher score, then by the
    lower item id. An item without a match has nulls.
    """
    tables = WorkTables(rows.sparkSession, "reference-prices")
    # Scoring is costly, and its rows are read several times.
    rows = tables.save(rows.select(
        "item_id", *SHELF, "price", "kvi_score", "kvi_tier",
        F.coalesce(name_words("item_name"), F.array().cast("array<string>")).alias("words")), "scores")
    short = F.size("words") <= SET_WORDS
    offers = rows.where((F.col("kvi_tier") != LONG_TAIL) & (F.col("price") > 0.0)
                        & F.col("subclass").isNotNull() & F.col("store_id").isNotNull()).select(
        *SHELF, "words", short.alias("short"), F.struct(
            F.size("words").alias("size"), (-F.col("kvi_score")).alias("low"), F.col("item_id").alias("match"), "price").alias("offer"))
    wanted = rows.where(F.col("kvi_tier") == LONG_TAIL).select(
        "item_id", *SHELF, F.col("price").alias("own_price"), "words", short.alias("short"))

    crowded = checked_broadcast(offers.groupBy(*SHELF).agg(F.count(F.lit(1)).alias("_offers"))
                                .where(F.col("_offers") > few_offers).select(*SHELF))
    shared = F.size(F.array_intersect("words", "others"))
    # Joins merge sorted rows: exploded words take far more room than the files they come from, by which Spark would
    # judge whether a side is small enough to be sent to every task.
    by_pair = (wanted.join(crowded, SHELF, "left_anti")
               .join(offers.join(crowded, SHELF, "left_anti").select(*SHELF, "offer", F.col("words").alias("others"))
                     .hint("merge"), SHELF)
               .where(shared > 0).select("item_id", "store_id", _best(shared, F.size("words"), "offer").alias("best")))

    offers, asking = offers.join(crowded, SHELF, "left_semi"), wanted.join(crowded, SHELF, "left_semi")
    filed = (offers.where("short").select(*SHELF, "offer", F.explode(word_sets(F.col("words"))).alias("set"))
             .groupBy(*SHELF, F.col("set.words").alias("key")).agg(F.min("offer").alias("offer")))
    asked = asking.where("short").select(
        "item_id", *SHELF, F.size("words").alias("size"), F.explode(word_sets(F.col("words"))).alias("set"))
    by_set = asked.withColumn("key", F.col("set.words")).join(filed.hint("merge"), [*SHELF, "key"]).select(
        "item_id", "store_id", _best(F.col("set.shared"), F.col("size"), "offer").alias("best"))

    def by_word(askers: DataFrame, offered: DataFrame) -> DataFrame:
        """Matches of names that share a word, compared in full."""
        ask = askers.select("item_id", *SHELF, "words", F.explode("words").alias("key"))
        offer = offered.select(*SHELF, "offer", F.col("words").alias("others"), F.explode("words").alias("key"))
        return ask.join(offer.hint("merge"), [*SHELF, "key"]).select(
            "item_id", "store_id", _best(shared, F.size("words"), "offer").alias("best"))

    best = (by_pair.unionByName(by_set).unionByName(by_word(asking.where(~F.col("short")), offers))
            .unionByName(by_word(asking.where("short"), offers.where(~F.col("short"))))
            .groupBy("item_id", "store_id").agg(F.min("best").alias("best")))
    return tables.finish(wanted.join(best, ["item_id", "store_id"], "left").select(
        "item_id", "store_id", F.col("own_price").alias("price"), F.col("best.match").alias("match_item_id"),
        (-F.col("best.rank")).alias("similarity"), F.col("best.price").alias("reference_price")))
