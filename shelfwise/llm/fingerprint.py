"""Document fingerprints: the k smallest hashes of a text's word shingles.

Such a bottom-k sketch is a uniform sample of the shingle set. Sketches of
parts merge into the sketch of the whole, and two of them estimate how alike
two texts are, how far one holds the other, and how many shingles a text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.text import WORD, whole_text

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
# Hashes keep 48 bits, 12 hexadecimal digits each in a fingerprint.
HASH_BITS = 48


def sketch(text: Column, words: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> Column:
    """The ``size`` smallest distinct shingle hashes, ascending; a shorter text is one shingle, an empty one none."""
    tokens = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    bits = F.lit((1 << HASH_BITS) - 1)

    def shingles(t: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(t) - words + 1, F.lit(1)))
        # try_element_at gives null past the end, which the hash skips.
        return F.transform(starts, lambda i: F.xxhash64(
            *[F.try_element_at(t, i + j) for j in range(words)]).bitwiseAND(bits))

    # A one-element transform names the token array, so that it is made once per text.
    hashes = F.element_at(F.transform(F.array(tokens), shingles), 1)
    return F.when(text.rlike(WORD), F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)).otherwise(
        F.array().cast("array<bigint>"))


def merged(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of both shingle sets together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated shared part of all shingles of two texts, 0 to 1; two texts without words are alike (1)."""
    union = merged(a, b, size)
    both = F.size(F.array_intersect(F.array_intersect(union, a), b))
    return F.when(F.size(union) == 0, 1.0).otherwise(both / F.size(union))


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles: exact below ``size``."""
    span = F.element_at(a, -1).cast("double") + 1
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(
        F.lit(float((size - 1) * (1 << HASH_BITS))) / span)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated part of the first text's shingles that the second has too, 0 to 1; 1 for a text without words."""
    shared = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def fingerprint(a: Column) -> Column:
    """A sketch as text: 12 hexadecimal digits per hash, ascending."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), HASH_BITS // 4, "0")), "")


def with_next(docs: DataFrame, ranges: int) -> DataFrame:
    """Documents in id order, cut into ``ranges`` ranges that also hold the first row of the next range.

    Adds ``range`` and ``guest`` (1 for the row lent by the next range). The
    last range borrows the first row of all. Null ids come first. Neighbours
    are so found within ranges, without one task that sees all rows.
    """
    least = -(1 << 63)
    ids = docs.select(F.coalesce("doc_id", F.lit(least)).alias("doc_id"))
    cuts = ids.agg(F.percentile_approx("doc_id", [i / ranges for i in range(ranges)], 10 * ranges).alias("c"),
                   F.min("doc_id").alias("least")).first()
    # Cuts are ids that occur; the least of them must be the first id of all.
    first_ids = sorted({*(cuts.c or []), cuts.least} - {None}) or [least]
    # Two levels, so that a lookup compares with about 2 * sqrt(ranges) cuts.
    step = max(1, int(len(first_ids) ** 0.5))
    groups = [first_ids[i:i + step] for i in range(0, len(first_ids), step)]
    key = F.coalesce("doc_id", F.lit(least))
    coarse = F.size(F.filter(F.lit([g[0] for g in groups]), lambda c: c <= key))
    fine = F.size(F.filter(F.element_at(F.array(*[F.lit(g) for g in groups]), coarse), lambda c: c <= key))
    place = (coarse - 1) * step + fine
    count = len(first_ids)
    starts_range = F.element_at(F.element_at(F.array(*[F.lit(g) for g in groups]), coarse), fine) == key
    own = F.struct(place.alias("range"), F.lit(0).alias("guest"))
    lent = F.struct((F.pmod(place - 2, F.lit(count)) + 1).alias("range"), F.lit(1).alias("guest"))
    return docs.withColumn("seat", F.explode(F.when(starts_range, F.array(own, lent)).otherwise(F.array(own)))).select(
        *docs.columns, "seat.range", "seat.guest")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness.

    The edit replaces the last quarter of a text by the start of the next
    document in id order (after the last comes the first).
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", whole_text().alias("text"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = Window.partitionBy("range").orderBy("guest", "doc_id", "text")
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    return (
        with_next(docs, ranges)
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn("next_text", F.lead("text").over(in_order))
        .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - quarter),
                                       F.substring("next_text", F.lit(1), quarter)))
        .withColumn("own", sketch(F.col("text")))
        .withColumn("next", F.lead("own").over(in_order))
        .filter("guest = 0")
        .withColumn("changed", sketch(F.col("edited")))
        .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                fingerprint(F.col("own")).alias("fingerprint"),
                fingerprint(F.col("changed")).alias("edited_fingerprint"),
                resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
                resemblance(F.col("own"), F.col("next")).alias("near_next"))
    )
