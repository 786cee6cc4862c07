"""Merkle manifest of a dataset: one root digest vouches for all rows, a short path of digests for each.

Rows are leaves. Every few neighbours in order share a parent, whose digest is
that of their digests joined; so each group of rows gets a tree with its own
root, and the groups' roots are the leaves of one more tree. Who holds the root
can check any single row with its path, without the other rows.

Parents are found by a slot pivot: conditional aggregates spread the children of
a parent into one column per slot. All columns joined give the parent's digest,
and without a row's own slot they are its siblings. Rows are dealt by blocks of
neighbours, so one shuffle serves several levels, and a group with a third of
all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import WorkTables

FANOUT = 3
LEVELS_AT_ONCE = 6
BLOCK = FANOUT**LEVELS_AT_ONCE
# One row per group of rows and partition that holds it; beyond this many the join shuffles.
SEAT_BROADCAST_ROWS = 200_000


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values, each with its length in UTF-8 bytes; null is ``-``, so no two rows read alike."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step.before, step.after)), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to by its path; the true root only if the row is unchanged."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def height(leaves: Column) -> Column:
    """Levels above the leaves of a tree; 0 for a lone leaf."""
    return F.size(F.filter(F.lit([FANOUT**k for k in range(39)]), lambda most: most < leaves))


def in_order(rows: DataFrame, tables: WorkTables, name: str, *order: Column) -> DataFrame:
    """``rows`` with ``nth``, their place from 0 in this order, and ``part``, the range they fell into.

    Only the row counts of ranges meet in one task.
    """
    placed = tables.save(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("spot", F.monotonically_increasing_id()), name)
    # The id holds the partition above 33 bits and the row's number in it below.
    placed = placed.withColumns({"part": F.shiftright("spot", 33), "spot": F.col("spot").bitwiseAND((1 << 33) - 1)})
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.count("*").alias("rows")).select(
        "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    return placed.join(F.broadcast(parts), "part").withColumn("nth", F.col("before") + F.col("spot")).drop("before", "spot")


def _block_paths(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, at, height, digest) with ``path`` up to the top of their block, and that ``top``."""
    above = lambda level: F.floor(F.col("at") / FANOUT**level).cast("long")
    rows = (nodes.withColumns({f"at{k}": above(k) for k in range(LEVELS_AT_ONCE + 1)})
            .withColumns({"block": F.col(f"at{LEVELS_AT_ONCE}"), "top": F.col("digest")})
            .repartition("tree", "block"))
    for level in range(LEVELS_AT_ONCE):
        # The keys of a level begin with those of the next, so all levels share one sort.
        family = Window.partitionBy("tree", "block", *[f"at{k}" for k in range(LEVELS_AT_ONCE - 1, level, -1)])
        slot = F.pmod(F.col(f"at{level}"), F.lit(FANOUT))
        children = [F.col(f"child{i}") for i in range(FANOUT)]
        grows = F.col("height") > level
        rows = rows.withColumns({f"child{i}": F.max(F.when(slot == i, F.col("top"))).over(family) for i in range(FANOUT)})
        rows = rows.withColumns({
            f"step{level}": F.when(grows, F.struct(
                F.concat_ws("", *[F.when(slot > i, c) for i, c in enumerate(children)]).alias("before"),
                F.concat_ws("", *[F.when(slot < i, c) for i, c in enumerate(children)]).alias("after"))),
            "top": F.when(grows, F.sha2(F.concat_ws("", *children), 256)).otherwise(F.col("top"))})
    path = F.array_compact(F.array(*[F.col(f"step{k}") for k in range(LEVELS_AT_ONCE)]))
    return rows.select(*nodes.columns, "block", "top", path.alias("path"))


def _climbed(nodes: DataFrame, levels: int, tables: WorkTables,
             beyond: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``nodes`` with their ``path``, the top of their tree (``subroot``) and the ``root``.

    ``levels`` is the height of the tallest tree. ``beyond`` leads on from the
    tops of all trees; without it they are the root.
    """
    rows = _block_paths(nodes)
    if levels <= LEVELS_AT_ONCE and beyond is None:
        return rows.withColumns({"subroot": F.col("top"), "root": F.col("top")}).drop("block", "top")
    tops = tables.save(
        rows.filter(F.pmod("at", F.lit(BLOCK)) == 0).select(
            "tree", F.col("block").alias("at"), F.greatest(F.col("height") - LEVELS_AT_ONCE, F.lit(0)).alias("height"),
            F.col("top").alias("digest")), f"tops-{levels}")
    higher = _climbed(tops, levels - LEVELS_AT_ONCE, tables, beyond) if levels > LEVELS_AT_ONCE else beyond(tops)
    higher = higher.select("tree", F.col("at").alias("block"), F.col("path").alias("further"), "subroot", "root")
    return (rows.join(higher, ["tree", "block"]).withColumn("path", F.concat("path", "further"))
            .drop("block", "top", "further"))


def manifest(rows: DataFrame, content: Sequence[str], *, group: str, order: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row (``keep``, leaf, path, subroot, root) per row of ``rows``.

    ``leaf`` is the digest of the ``content`` columns. Rows with the same
    ``group`` form a tree in ``order``, ending in ``subroot``; the trees in the
    order of their group form another, ending in ``root``. Nulls come first,
    strings in byte order. Rows with the same order lie by digest, so repeated
    rows give the same manifest whatever their order. ``path`` has per level
    the siblings ``before`` and ``after``, from the leaf up to the root; it is
    empty where the whole table is one row. Further columns do not matter.
    """
    tables = WorkTables(rows.sparkSession, "manifest")
    leaves = rows.select(F.struct(*keep).alias("kept") if keep else F.struct(F.lit(0)).alias("kept"),
                         F.col(group).alias("group"), F.col(order).alias("order"),
                         row_digest(*[F.col(c) for c in content]).alias("digest"))
    # Saved first, so that the texts are read only once though ranges are found by sampling.
    leaves = in_order(tables.save(leaves, "leaves"), tables, "ordered",
                      F.col("group").asc_nulls_first(), F.col("order").asc_nulls_first(), F.col("digest"))
    groups = leaves.groupBy("group").agg(F.min("nth").alias("first"), F.count("*").alias("leaves"))
    groups = in_order(groups, tables, "groups", F.col("group").asc_nulls_first())
    size = groups.agg(height(F.count("*")).alias("groups"), F.coalesce(height(F.max("leaves")), F.lit(0)).alias("leaves")).first()
    # Groups meet leaves range by range, so that a large group is no single join key.
    seats = tables.save(
        leaves.select("part", "group").distinct().alias("l").join(
            groups.alias("g"), F.col("l.group").eqNullSafe(F.col("g.group")))
        .select("l.part", "l.group", "first", F.col("nth").alias("tree"), height(F.col("leaves")).alias("height")), "seats")
    side = F.broadcast(seats) if seats.count() <= SEAT_BROADCAST_ROWS else seats
    nodes = leaves.alias("l").join(side.alias("s"), (F.col("l.part") == F.col("s.part"))
                                   & F.col("l.group").eqNullSafe(F.col("s.group"))).select(
        "kept", "tree", (F.col("nth") - F.col("first")).alias("at"), "height", "digest")

    def over_groups(tops: DataFrame) -> DataFrame:
        roots = tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"),
                            F.lit(size["groups"]).alias("height"), "digest")
        return _climbed(roots, size["groups"], tables).select(
            F.col("at").alias("tree"), F.lit(0).cast("long").alias("at"), "path", F.col("digest").alias("subroot"), "root")

    found = _climbed(nodes, size["leaves"], tables, over_groups)
    return tables.finish(found.select(*[F.col(f"kept.`{c}`") for c in keep], F.col("digest").alias("leaf"),
                                      "path", "subroot", "root"))
