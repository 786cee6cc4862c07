"""Find secrets in every version of a text, scanning no content twice.

A text is addressed by the SHA-256 of its content. A ledger keeps, for every
content ever scanned, which rule versions have seen it and what they found. A
run scans only the pairs of content and rule version that the ledger lacks,
appends them, and joins the findings back to all paths that hold the content.
Copies of a text are so scanned once, and a new rule is the only one to run
over old content.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.text import whole_text
from shelfwise.session import new_work_dir


class SecretRule(NamedTuple):
    """A kind of secret: its pattern, and the least length of one group of a match.

    Matches are leftmost and non-overlapping; those too short are dropped
    after matching. Raise ``version`` with every change.
    """

    kind: str
    version: int
    pattern: str
    group: int
    least: int

    @property
    def label(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    SecretRule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    SecretRule("access", 1, r"AKIA[A-Z0-9]+", 0, 18),
    # A run of 16 or more is the same as any run, dropped when shorter.
    SecretRule("hex", 1, r"[0-9a-f]{16,}", 0, 16),
)
# A private key from its first line to its last. Without a last line it goes on as long as there are header lines
# and base64: long runs, padded ones, and those that end a line. Line breaks may be written as \n.
KEY_EDGE = r"[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
KEY_TO_END = r"[^-]*+(?:-(?!----)[^-]*+)*+-----END " + KEY_EDGE
KEY_LINES = (
    r"(?:(?:\s|\\+[nr])*+(?:(?:Proc-Type|DEK-Info|Version|Comment|Hash):(?:(?!\\+[nr])[^\r\n])*+"
    r"|[A-Za-z0-9+/]{32,}+=*+|[A-Za-z0-9+/]*+=++|[A-Za-z0-9+/]++(?=[\x20\t]*+(?:[\r\n\"']|\\+[nr]|\z))))*+")
RULES = BASE_RULES + (
    SecretRule("pem", 2, f"-----BEGIN {KEY_EDGE}(?:{KEY_TO_END}|{KEY_LINES})", 0, 1),
    SecretRule("jwt", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 1),
)
LEDGER = "blob string, rules array<string>, findings array<struct<start:long,place:int,end:long,kind:string>>"


def content_address(text: Column) -> Column:
    return F.sha2(text, 256)


def _pieces(rule: SecretRule) -> Column:
    """Per match of one rule: characters before it since the last match, its length, the judged group's length."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    lengths = lambda parts: F.transform(parts, lambda p: F.length(p))
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    due = F.array_contains("due", rule.label) & text.rlike(rule.pattern)
    return F.when(due, F.arrays_zip(
        lengths(F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(matches))).alias("gap"),
        lengths(matches).alias("length"), lengths(judged).alias("judged")))


def scan_contents(contents: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Ledger rows for ``contents`` (blob, text, due), one per row; ``due`` names the rule versions to apply.

    Positions count code points, the end exclusive.
    """
    found = F.array(*[F.struct(F.lit(i).alias("place"), F.lit(r.kind).alias("kind"), F.lit(r.least).alias("least"),
                               _pieces(r).alias("pieces")) for i, r in enumerate(rules)])
    up_to_here = Window.partitionBy("blob", "place").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    span = F.struct((F.col("reach") - F.col("length")).alias("start"), "place", F.col("reach").alias("end"), "kind")
    return (
        contents.select("blob", "due", F.explode_outer(
            F.filter(found, lambda f: F.size(f.pieces) > 0)).alias("f"))
        .select("blob", "due", "f.place", "f.kind", "f.least", F.posexplode_outer("f.pieces").alias("turn", "m"))
        .select("blob", "due", "place", "kind", "least", "turn", "m.gap", "m.length", "m.judged")
        .withColumn("reach", F.sum(F.col("gap") + F.col("length")).over(up_to_here))
        .groupBy("blob").agg(
            F.first("due").alias("rules"),
            F.sort_array(F.collect_list(F.when(F.col("judged") >= F.col("least"), span))).alias("findings"))
    )


def scan(versions: DataFrame, ledger_path: str, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Bring the ledger at ``ledger_path`` up to date with ``versions`` (text) and return it.

    The ledger is a Parquet folder, made when missing; each run adds rows in
    one write. Null texts count as empty. The result has one row per content:
    (blob, findings), with the findings of ``rules`` sorted by start and rule.
    """
    spark = versions.sparkSession
    texts = versions.select(whole_text().alias("text")).withColumn("blob", content_address(F.col("text")))
    current = F.array(*[F.lit(r.label) for r in rules])
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ledger_path)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        seen = (spark.read.schema(LEDGER).parquet(ledger_path).groupBy("blob")
                .agg(F.flatten(F.collect_set("rules")).alias("seen")))
        due = (texts.select("blob").distinct().join(seen, "blob", "left")
               .select("blob", F.array_except(current, F.coalesce("seen", F.array().cast("array<string>"))).alias("due"))
               .filter(F.size("due") > 0))
        texts = texts.join(due, "blob")
    else:
        texts = texts.withColumn("due", current)
    contents = texts.groupBy("blob").agg(F.first("text").alias("text"), F.first("due").alias("due"))
    scan_contents(contents, rules).write.mode("append").parquet(ledger_path)
    # A row's findings come from the rule versions it names; those of other versions no longer hold.
    label = F.create_map(*[F.lit(x) for r in rules for x in (r.kind, r.label)])
    holds = lambda f: F.array_contains("rules", F.try_element_at(label, f.kind))
    return (spark.read.schema(LEDGER).parquet(ledger_path)
            .withColumn("findings", F.filter("findings", holds))
            .groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("findings")))).alias("findings")))


def findings_by_path(versions: DataFrame, ledger: DataFrame) -> DataFrame:
    """``versions`` with the ``findings`` in its text, an empty list where there are none.

    ``row`` holds the columns of ``versions`` as a struct.
    """
    # Contents without a finding need no row, so the join's right side stays small.
    found = ledger.filter(F.size("findings") > 0)
    nothing = F.array().cast("array<struct<start:long,place:int,end:long,kind:string>>")
    return (versions.select(F.struct("*").alias("row"), content_address(whole_text()).alias("blob"))
            .join(found, "blob", "left")
            .select("row", "blob", F.coalesce("findings", nothing).alias("findings")))


def spans_text(findings: Column) -> Column:
    """``kind:start:end`` of every finding, comma-joined."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind, a digest of the base findings, and all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    ledger = scan(docs, new_work_dir(spark, "secret-ledger"))
    base = [r.kind for r in BASE_RULES]
    # Digests per content, before the join to all paths.
    digests = ledger.filter(F.size("findings") > 0)
    found = findings_by_path(docs, digests)
    count = lambda kind: F.size(F.filter("findings", lambda f: f.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "row.doc_id", *[count(k) for k in base],
        F.sha2(spans_text(F.filter("findings", lambda f: f.kind.isin(base))), 256).alias("base_sha256"),
        spans_text(F.col("findings")).alias("spans"))


def redacted_documents(docs: DataFrame, ledger_path: str) -> DataFrame:
    """``docs`` with every found secret replaced by ``[kind]``; other text and columns stay.

    Where findings overlap, the earlier one hides the start of the later.
    """
    found = findings_by_path(docs, scan(docs, ledger_path))
    text = F.col("row.text")
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))
    step = lambda acc, f: F.struct(
        F.when(f.end <= acc.at, acc.done).otherwise(F.concat(
            acc.done, F.substring(text, (acc.at + 1).cast("int"), F.greatest(f.start - acc.at, F.lit(0)).cast("int")),
            F.lit("["), f.kind, F.lit("]"))).alias("done"),
        F.greatest(acc.at, f.end).alias("at"))
    rest = lambda acc: F.concat(acc.done, F.substring(text, (acc.at + 1).cast("int"), F.length(text)))
    clean = F.when(F.size("findings") > 0, F.aggregate("findings", start, step, rest)).otherwise(text)
    columns = [F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    return found.withColumn("clean", clean).select(
        *[F.col("clean").alias("text") if c == "text" else column for c, column in zip(docs.columns, columns)])
