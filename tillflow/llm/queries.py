"""Reports that apply each corpus operator, with its production settings, to a whole table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.decontamination import find_leaks
from tillflow.llm.extraction import extract_articles
from tillflow.llm.language import fit_language_model, identify_languages
from tillflow.llm.mixing import mix_curriculum
from tillflow.llm.quality import evaluate_quality
from tillflow.llm.rows import text_or_empty
from tillflow.llm.secret_scan import BASE_RULES, scan_history
from tillflow.llm.sharding import assign_shards
from tillflow.llm.simhash import near_duplicate_groups
from tillflow.llm.tables import read_table, repartition_small_scan
from tillflow.llm.token_counts import count_tokens
from tillflow.llm.toxicity import score_toxicity

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def _fold_id(folds: int) -> Column:
    """Assign a deterministic fold by hashing ``doc_id``. A null id gets a null fold."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Report each document's secret spans as ``kind:start:end``, with a count per base rule.

    ``base_sha256`` is a digest of the base rules' spans, used to compare two scans.
    With a ``ledger`` directory, later runs are incremental and scan only new texts.
    """
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return scan_history(read_table(spark, data_dir, "documents"), ledger).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's suitability for training by length, repetition and perplexity."""
    return evaluate_quality(_read_documents(spark, data_dir))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents, ordered by id, to 40 shards of roughly equal byte size.

    Each text's checksum (0 for null text) lets a reader verify a shard.
    """
    checksum = F.crc32(text_or_empty()).alias("text_crc32")
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", checksum
    )
    return assign_shards(documents, carry=["doc_id", "text_crc32"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.select("doc_id", fingerprint_hex, "component_id")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the 1,024-token context window.

    The tokenizer is loaded from ``tokenizer_dir``, or else the TOKENIZER_DIR environment variable.
    """
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to find {TOKENIZER_FILE}"
        )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts = count_tokens(
        _read_documents(spark, data_dir), Path(resolved_dir, TOKENIZER_FILE)
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination flag, leaked item count and closest match."""
    leaks = find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    best_match = F.get("leaks", 0)
    return leaks.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.zeroifnull(best_match["similarity"]).alias("similarity"),
        best_match["item_id"].alias("item_id"),
        best_match["first_word"].alias("first_word"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, training on two thirds of the labels.

    The remaining third is marked ``held_out`` for evaluation. Documents with a null id are in
    neither the training set nor the holdout set.
    """
    held_out = _fold_id(3).eqNullSafe(1)
    train_labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = score_toxicity(_read_documents(spark, data_dir), train_labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def mixture_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and first position in the curriculum."""
    curriculum = mix_curriculum(_read_documents(spark, data_dir))
    return curriculum.where(F.zeroifnull("epoch") == 0).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("showings")).alias("taken"),
        F.col("position").alias("first_position"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page, removing site boilerplate."""
    articles = extract_articles(
        repartition_small_scan(read_table(spark, data_dir, "pages"))
    )
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on four fifths of the documents.

    The remaining fifth is marked ``held_out`` for evaluation. Documents with a null id are in
    neither the training set nor the holdout set.
    """
    documents = _read_documents(spark, data_dir)
    predicted = identify_languages(
        documents, fit_language_model(documents.where(_fold_id(5) != 0))
    )
    held_out = _fold_id(5).eqNullSafe(0).alias("held_out")
    return predicted.select("doc_id", held_out, "lang_pred", "score")
