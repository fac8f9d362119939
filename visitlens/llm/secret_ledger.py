"""Find secrets in every version of every file, scanning each content once.

A history holds the same content under many paths and revisions. Contents are addressed
by their digest. A ledger, an append-only table, records for each content which rules
have looked at it and what they found. A run scans only those pairs of content and rule
version that the ledger lacks, then joins the findings back to all versions.
A rule's version is a digest of its definition, so a changed rule looks at everything again.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.common import in_slices, join_heavy
from visitlens.session import checkpoint
from visitlens.sources.versions import path_exists

# Up to so many unseen contents (about 4 MB of digests) are broadcast to leave out seen texts before they move.
BROADCAST_BLOBS = 20_000
FINDINGS = "array<struct<rule: string, start: int, end: int>>"
LEDGER = f"blob_id string, rules array<string>, found {FINDINGS}"


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern`, leftmost first and without overlap, whose `group` has at least `least` characters.

    A text without any of the strings in `signs` holds no match and is passed over.
    """

    kind: str
    pattern: str
    signs: tuple[str, ...]
    least: int = 1
    group: int = 0
    any_case: bool = False

    @property
    def version(self) -> str:
        return f"{self.kind}@{zlib.crc32(repr(self).encode()):08x}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        if any(sign in text for sign in self.signs) or not self.signs:
            # ASCII: letters beyond it, like the Kelvin sign, never stand for a letter of a keyword.
            for match in re.compile(self.pattern, re.ASCII | re.IGNORECASE * self.any_case).finditer(text):
                if match.end(self.group) - match.start(self.group) >= self.least:
                    yield match.span()


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", ("=", ":"), 6, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", ("AKIA",), 20),
    # The lower bound stands in the pattern: runs are maximal, and short ones are everywhere in prose.
    Rule("hex", r"[0-9a-f]{24,}", ()),
)
# Forms that issuers document for their own keys, and credentials that travel in addresses and headers.
ISSUED_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s:,]+|-(?!-))*+-----END [A-Z ]*PRIVATE KEY-----", ("PRIVATE KEY-----",)),
    Rule("code_host", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{50,}|glpat-[A-Za-z0-9_-]{20,})", ("gh", "glpat-")),
    Rule("chat", r"\bxox[abeoprs]-[A-Za-z0-9-]{20,}", ("xox",)),
    Rule("payment", r"\b[rs]k_live_[A-Za-z0-9]{16,}", ("k_live_",)),
    Rule("cloud_key", r"\bAIza[A-Za-z0-9_-]{35}(?![A-Za-z0-9_-])", ("AIza",)),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}", ("eyJ",)),
    Rule("address", r"://[^\s/:@]{1,256}:[^\s/:@]{3,256}@(?=[A-Za-z0-9])", ("://",)),
    Rule("bearer", r"\bBearer [A-Za-z0-9+/_.~-]{20,}=*", ("Bearer ",)),
)
RULES = (*BASE_RULES, *ISSUED_RULES)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger at a path; empty before the first scan."""
    return spark.read.schema(LEDGER).parquet(ledger) if path_exists(spark, ledger) else spark.createDataFrame([], LEDGER)


def scan(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows of blobs (blob_id, text, rules): what the rule versions named in `rules` find in the whole text."""
    by_version = {rule.version: rule for rule in rules}
    kinds = pa.schema([("blob_id", pa.string()), ("rules", pa.list_(pa.string())), ("found", pa.list_(
        pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [[{"rule": v, "start": a, "end": b} for v in versions for a, b in by_version[v].spans(text)]
                     for text, versions in zip(batch.column("text").to_pylist(), batch.column("rules").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("blob_id").cast(pa.string()), batch.column("rules").cast(kinds.field("rules").type),
                                              pa.array(found, kinds.field("found").type)], schema=kinds)

    return blobs.select("blob_id", "text", "rules").mapInArrow(look, LEDGER)


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of `versions` without its text, with `blob_id` and `found`, an array of (start, place, kind, end).

    `ledger` is a path that only this function appends to. A run that fails leaves it as it was,
    or with whole records that the next run uses; contents recorded twice count once. Offsets are
    code points, ends exclusive; `found` is sorted by start and then by the order of `rules`.
    NULL texts are empty ones. Repeated rows are returned as often as they come. Columns of the
    caller named `blob_id` or `found` are replaced.
    """
    spark = versions.sparkSession
    current = F.array(*[F.lit(rule.version) for rule in rules])
    texts = versions.withColumns({"text": F.coalesce("text", F.lit("")), "blob_id": F.sha2(F.coalesce("text", F.lit("")), 256)})
    rows = checkpoint(texts.drop("text", "found"))
    seen = read_ledger(spark, ledger).groupBy("blob_id").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    unseen = checkpoint(rows.select("blob_id").distinct().join(seen, "blob_id", "left")
                        .select("blob_id", F.array_except(current, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules"))
                        .where(F.size("rules") > 0))
    if unseen.count() <= BROADCAST_BLOBS:
        texts = texts.join(F.broadcast(unseen.select("blob_id")), "blob_id", "left_semi")
    # Copies are dropped within each task first, so a content that fills the table moves once from each.
    blobs = texts.groupBy("blob_id").agg(F.first("text").alias("text")).join(unseen, "blob_id")
    scan(blobs, rules).write.mode("append").parquet(ledger)

    place = F.array_position(current, F.col("f.rule")).cast("int")
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    findings = (read_ledger(spark, ledger).where(F.size("found") > 0).select("blob_id", F.explode("found").alias("f"))
                .where(place > 0)
                .groupBy("blob_id").agg(F.array_sort(F.collect_set(F.struct(
                    F.col("f.start").alias("start"), place.alias("place"), F.element_at(kinds, place).alias("kind"), F.col("f.end").alias("end"))))
                    .alias("found")))
    nothing = F.array().cast("array<struct<start: int, place: int, kind: string, end: int>>")
    return join_heavy(rows, findings, "blob_id").withColumn("found", F.coalesce("found", nothing))


def span_list(found: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
