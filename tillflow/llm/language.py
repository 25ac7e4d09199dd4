"""Compression-based language identification using prediction by partial matching (PPM).

Each language has a byte context tree. A node stores the counts of the bytes that followed its
context, and its parent is the same context without the oldest byte. A byte is encoded at the
deepest node that has observed it, after an escape from each deeper node. The predicted language is
the one whose tree encodes the text in the fewest bits. The trees are static: encoding a text does
not update them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.byte_models import (
    ByteModel,
    ngram_context,
    count_ngrams,
    language_key,
    ngram_suffix,
    with_all_orders,
)
from tillflow.llm.rows import pack_columns, text_or_empty, unpack_columns
from tillflow.session import checkpoint_to_parquet

CONTEXT_BYTES = 3
UNDETERMINED = "und"
# More distinct labels than there are ISO 639-3 codes means the column is not a language label.
MAX_LANGUAGES = 10_000


@dataclass(frozen=True)
class LanguageModel:
    """PPM context ``trees`` and a ``languages`` mapping from name to key, sorted by name."""

    trees: ByteModel
    languages: dict[str, int]


def fit_language_model(
    labelled_df: DataFrame, context_bytes: int = CONTEXT_BYTES
) -> LanguageModel:
    """Fit one context tree per ``lang`` on the full ``text`` of every row, skipping nulls.

    Escape probabilities use method C (Moffat, 1990): a node with ``n`` observations of ``d``
    distinct bytes escapes with probability ``d / (n + d)``. After an escape, the node's observed
    bytes are excluded at its parent. The parent has also observed all of them, so exclusion scales
    its remaining probabilities by a single factor, which is stored in the child's escape weight.
    """
    training_df = labelled_df.select(
        F.col("text").cast("string"),
        F.col("lang").cast("string"),
        language_key(F.col("lang")).alias("language"),
    ).dropna()
    languages = (
        training_df.select("lang", "language")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")

    order, ngram = context_bytes + 1, F.col("gram")
    # Skew is bounded: at most 256 n-grams share a context, and at most 256 share a suffix.
    context_window = Window.partitionBy("language", "order", ngram_context(ngram))
    distinct_bytes = F.count("*").over(context_window)
    counts_df = checkpoint_to_parquet(
        with_all_orders(count_ngrams(training_df, order), order)
        .groupBy("language", "order", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("mass", F.sum("count").over(context_window) + distinct_bytes)
    )
    parents_df = counts_df.select(
        "language",
        (F.col("order") + 1).alias("order"),
        ngram.alias("suffix"),
        F.col("count").alias("parent_count"),
        F.col("mass").alias("parent_mass"),
    )
    # The root backs off to a uniform distribution over all 256 byte values.
    parent_mass = F.coalesce("parent_mass", F.lit(256))
    excluded_mass = F.sum(F.coalesce("parent_count", F.lit(1))).over(context_window)
    escape_weight = (
        distinct_bytes
        / F.col("mass")
        * F.try_divide(parent_mass, parent_mass - excluded_mass)
    )
    estimates_df = (
        counts_df.withColumn("suffix", ngram_suffix(ngram, F.col("order") - 1))
        .join(parents_df, ["language", "order", "suffix"], "left")
        .withColumn("probability", F.col("count") / F.col("mass"))
        .withColumn(
            "backoff", F.when(ngram == F.min(ngram).over(context_window), escape_weight)
        )
    )
    trees = ByteModel.from_estimates(estimates_df, order, interpolated=False)
    return LanguageModel(trees, dict(sorted(languages)))


def identify_languages(
    documents: DataFrame, model: LanguageModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict each row's ``lang_pred`` from its text alone, with its code length in ``bits``.

    ``score`` is the posterior probability of that language under a uniform prior. Ties are broken
    by language name.

    Null texts and texts without letters return ``und`` with score 0 and null bits, as do all texts
    if the model has no languages. Long texts are not truncated. Every row gets a result, including
    duplicates and rows with null IDs. Empty input returns no rows. Output columns overwrite
    ``carry`` columns of the same name.
    """
    is_classifiable = text_or_empty().rlike(r"\p{L}") & F.lit(bool(model.languages))
    packed_df = pack_columns(
        documents, carry, text=text_or_empty(), decidable=is_classifiable
    )
    scored_df = model.trees.with_code_lengths(packed_df, list(model.languages.values()))

    min_bits = F.col("best")
    language_names = F.lit(list(model.languages)).cast("array<string>")
    prediction = F.get(
        language_names, (F.array_position("bits", min_bits) - 1).cast("int")
    )
    normalizer = F.aggregate(
        "bits", F.lit(0.0), lambda acc, bits: acc + F.pow(2, min_bits - bits)
    )
    return unpack_columns(
        scored_df.withColumn("best", F.when(F.col("decidable"), F.array_min("bits"))),
        F.coalesce(prediction, F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(F.try_divide(F.lit(1.0), normalizer), F.lit(0.0)).alias("score"),
        min_bits.alias("bits"),
    )
