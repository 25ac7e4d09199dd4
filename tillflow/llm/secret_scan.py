"""Incremental secret scanning across every stored version of every file.

A text is identified by its SHA-256 (``blob``) and a rule by a digest of its definition
(``version``). The ledger, an append-only Parquet directory, records which rule versions have run
on each blob and their findings, so nothing is scanned twice. It stores offsets, never secrets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow import filesystem
from tillflow.llm.rows import content_hash, pack_columns, text_or_empty, unpack_columns
from tillflow.scale.groups import get_top_n_per_key
from tillflow.scale.joins import fits_broadcast, lookup_join
from tillflow.session import get_shared_dir, checkpoint_to_parquet

LEDGER_SCHEMA = (
    "blob binary, versions array<string>, "
    "findings array<struct<version: string, start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class Rule:
    """A Java regex whose leftmost, non-overlapping, non-empty matches contain secrets.

    ``group`` captures the secret and must be at the end of the match. Matches whose secret is
    shorter than ``min_length`` are dropped. A finding spans only the secret, or the entire match
    if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A digest of all fields, so editing a rule triggers a rescan of every blob."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Values assigned to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus PEM private keys, JSON web tokens and passwords in URLs.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]+-----",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", group=1, min_length=3),
)


def scan_history(
    history: DataFrame,
    ledger: str | None = None,
    rules: Sequence[Rule] = RULES,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``blob`` hash and the ``spans`` of the secrets in its ``text``.

    ``history`` has one row per file version; ``carry`` names the identifying columns, such as path
    and revision. Only (blob, rule version) pairs missing from the ``ledger`` directory are scanned.
    Each ledger row is self-contained, so a retry after a failure scans only the remaining pairs.
    If no directory is given, the ledger lasts only for this application.

    A span has a ``kind``, a ``start`` and an exclusive ``end``, as zero-based code point offsets.
    Spans are sorted by start, then by rule order.

    Null text is treated as empty and has no spans. Long texts are not truncated. Every row gets a
    result, including duplicates and rows with null ids. Empty input returns no rows. Output columns
    replace passthrough columns of the same name.
    """
    spark = history.sparkSession
    ledger = ledger or filesystem.create_temp_dir(spark, get_shared_dir(spark))
    blobs = pack_columns(
        history, carry, text=text_or_empty(), blob=content_hash(text_or_empty())
    )
    blob_refs = checkpoint_to_parquet(blobs.drop("text"))

    unscanned = checkpoint_to_parquet(
        _find_unscanned_blobs(blob_refs, read_ledger(spark, ledger), rules)
    )
    if not unscanned.isEmpty():
        _scan(_fetch_distinct_texts(blobs.drop("row"), unscanned), rules).write.mode(
            "append"
        ).parquet(ledger)

    spans = checkpoint_to_parquet(_current_spans(read_ledger(spark, ledger), rules))
    with_spans = lookup_join(blob_refs, spans, ["blob"], ["row"], "left")
    return unpack_columns(
        with_spans, "blob", F.coalesce("spans", F.array()).alias("spans")
    )


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Read one row per blob scan, with the rule ``versions`` that ran and their ``findings``."""
    paths = [ledger] if filesystem.exists(spark, ledger) else []
    return spark.read.schema(LEDGER_SCHEMA).parquet(*paths)


def _find_unscanned_blobs(
    blob_refs: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the blobs not yet scanned by every rule, with their pending rule ``versions``."""
    scanned = ledger.groupBy("blob").agg(
        F.flatten(F.collect_list("versions")).alias("seen")
    )
    pending = F.array_except(
        F.lit([rule.version for rule in rules]), F.coalesce("seen", F.array())
    )
    return (
        blob_refs.select("blob")
        .distinct()
        .join(scanned, "blob", "left")
        .select("blob", pending.alias("versions"))
        .where(F.size("versions") > 0)
    )


def _fetch_distinct_texts(texts: DataFrame, unscanned: DataFrame) -> DataFrame:
    """Fetch the text of each unscanned blob, deduplicating before the shuffle."""
    if fits_broadcast(unscanned):
        return get_top_n_per_key(
            texts.join(F.broadcast(unscanned), "blob"), ["blob"], ["blob"], 1
        )
    return get_top_n_per_key(texts, ["blob"], ["blob"], 1).join(unscanned, "blob")


def _matches(rule: Rule) -> Column:
    """For a pending rule, return each match's span length and end offset from the previous end."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def measure_match(match: Column, index: Column) -> Column:
        length = F.length(match["whole" if rule.whole_match else "secret"])
        return F.struct(
            F.lit(rule.version).alias("version"),
            index.alias("place"),
            (F.length(match["gap"]) + F.length(match["whole"])).alias("advance"),
            F.when(F.length(match["secret"]) >= rule.min_length, length).alias(
                "length"
            ),
        )

    has_matches = F.array_contains("versions", rule.version) & text.rlike(rule.pattern)
    return F.when(has_matches, F.transform(matches, measure_match)).otherwise(F.array())


def _scan(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan texts into new ledger rows. The input is partitioned by blob, which avoids a shuffle."""
    matches = texts.select(
        "blob", "versions", F.inline_outer(F.concat(*map(_matches, rules)))
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy("blob", "version").orderBy("place")
    )
    finding = F.struct(
        "version", (F.col("end") - F.col("length")).alias("start"), "end"
    )
    return (
        matches.withColumn("end", end_offset)
        .groupBy("blob", "versions")
        .agg(
            F.collect_list(F.when(F.col("length").isNotNull(), finding)).alias(
                "findings"
            )
        )
    )


def _current_spans(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the sorted ``spans`` of each blob with findings from the given rule versions."""
    rank = F.array_position(F.lit([rule.version for rule in rules]), F.col("version"))
    kinds = F.lit([rule.kind for rule in rules])
    spans = F.transform(
        F.sort_array(F.collect_set(F.struct("start", "rank", "end"))),
        lambda span: F.struct(
            F.element_at(kinds, span["rank"]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return (
        ledger.select("blob", F.inline("findings"))
        .withColumn("rank", rank.cast("int"))
        .where(F.col("rank") > 0)
        .groupBy("blob")
        .agg(spans.alias("spans"))
    )
