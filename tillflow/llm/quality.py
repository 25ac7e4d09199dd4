"""Filter out documents that are too short, too repetitive, or perplexity outliers per language."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.byte_models import (
    ByteModel,
    TextMetrics,
    ngram_context,
    count_ngrams,
    language_key,
    with_all_orders,
)
from tillflow.llm.rows import (
    content_hash,
    pack_columns,
    text_or_empty,
    unpack_columns,
    to_utf8_bytes,
)
from tillflow.scale.joins import lookup_join
from tillflow.session import checkpoint_to_parquet

ORDER = 5
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Discounts for counts of 1, 2 and 3 or more, used when the data is too sparse to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_NOT_WORD_CHARS = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
# Quartiles are estimated from a log-scale histogram with this many bins per doubling of bits/word.
_BINS_PER_DOUBLING = 512


@dataclass(frozen=True)
class PerplexityBand:
    """Thresholds for a language's accepted range of log perplexity.

    The band extends ``spreads`` interquartile ranges (IQR) beyond the quartiles and always covers
    ``low`` to ``high`` times the median. This avoids rejecting a fixed fraction of a clean corpus,
    and keeps the band from collapsing when heavy duplication drives the IQR to zero.
    """

    low: float = 0.5
    high: float = 1.3
    spreads: float = 3.0


def evaluate_quality(
    documents: DataFrame,
    model: ByteModel | None = None,
    band: PerplexityBand = PerplexityBand(),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute quality metrics for each row's text and flag passing rows as ``kept``.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words`` (words in a repeated word trigram). ``base_failed`` flags
    texts with fewer than 50 words, or with more than half of their words in repeated trigrams.

    The remaining texts are filtered on ``log_perplexity``: the code length in bits under the model
    for their ``lang``, divided by the number of words containing a letter or digit. It must be
    between ``band_low`` and ``band_high``, which are computed from all such texts in the language.

    If no ``model`` from a trusted corpus is given, documents are split into two folds by text hash.
    Each fold is scored by a model fitted on the other and gets its own bands. This prevents
    leakage: a model would memorize any gibberish or heavily duplicated text it was trained on.

    Null and empty texts have no words and fail. Null is treated as its own language, and a language
    with no text passing the base checks has no band. Long texts are not truncated. Every row gets a
    result, including duplicates and rows with null IDs, and identical texts in the same language
    get identical results. Empty input returns no rows. Output columns overwrite ``carry`` columns
    of the same name.
    """
    language = language_key(F.col("lang"))
    if model is None:
        fold = F.xxhash64(text_or_empty()) < 0
        model = _fit(documents, F.xxhash64(language, fold), ORDER)
        language = F.xxhash64(language, ~fold)
    packed_df = pack_columns(documents, carry, text=text_or_empty(), language=language)
    word_count = F.col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > word_count * MAX_REPEAT_PERCENT
    )
    bits_per_word = F.col("bits")[0] / F.greatest("n_spelt_words", F.lit(1))
    metrics = TextMetrics(
        [f"{name} bigint" for name in [*METRIC_COLUMNS, "n_spelt_words"]],
        _compute_metrics,
    )
    scored_df = checkpoint_to_parquet(
        model.with_code_lengths(packed_df, also=metrics).withColumns(
            {"base_failed": base_failed, "log_perplexity": bits_per_word}
        )
    )
    bands_df = checkpoint_to_parquet(
        _compute_perplexity_bands(scored_df.where(~F.col("base_failed")), band)
    )
    in_band = F.col("log_perplexity").between(F.col("band_low"), F.col("band_high"))
    return unpack_columns(
        lookup_join(scored_df, bands_df, ["language"], ["bits"], "left"),
        *METRIC_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & in_band).alias("kept"),
        "log_perplexity",
        "band_low",
        "band_high",
    )


def drop_low_quality(
    documents: DataFrame,
    model: ByteModel | None = None,
    band: PerplexityBand = PerplexityBand(),
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all input columns."""
    # The result depends only on text and language, so their hashes can serve as the join key.
    join_key = F.struct(content_hash(text_or_empty()), language_key(F.col("lang")))
    keyed_df = documents.select("text", "lang", join_key.alias("case"))
    evaluated_df = evaluate_quality(keyed_df, model, band, ["case"])
    rejected_df = checkpoint_to_parquet(
        evaluated_df.where(~F.col("kept")).select("case").distinct()
    )
    packed_df = pack_columns(
        documents, documents.columns, id=F.col("doc_id"), case=join_key
    )
    return unpack_columns(
        lookup_join(packed_df, rejected_df, ["case"], ["id"], "left_anti")
    )


def fit_kneser_ney(documents: DataFrame, order: int = ORDER) -> ByteModel:
    """Fit an unpruned, interpolated modified Kneser-Ney model for each ``lang``.

    Following Chen and Goodman (1998), lower-order n-grams use continuation counts (the number of
    distinct preceding bytes), and each order has three discounts, for counts of 1, 2 and 3 or more.
    """
    return _fit(documents, language_key(F.col("lang")), order)


def _fit(documents: DataFrame, language: Column, order: int) -> ByteModel:
    training_df = documents.select(
        text_or_empty().alias("text"), language.alias("language")
    )
    continuation_count = F.count_distinct("extended")
    adjusted_count = F.when(F.col("order") == order, F.sum("count")).otherwise(
        continuation_count
    )
    counts_df = checkpoint_to_parquet(
        with_all_orders(count_ngrams(training_df, order), order)
        .groupBy("language", "order", "gram")
        .agg(adjusted_count.alias("count"))
    )
    discount = F.element_at("discounts", F.least("count", F.lit(3)).cast("int"))
    # Window partitions stay small: a context has at most 256 n-grams.
    context_window = Window.partitionBy(
        "language", "order", ngram_context(F.col("gram"))
    )
    context_total = F.sum("count").over(context_window)
    is_first_ngram = F.col("gram") == F.min("gram").over(context_window)
    joined_df = lookup_join(
        counts_df, _compute_discounts(counts_df), ["language", "order"], ["gram"]
    )
    estimates_df = joined_df.withColumns(
        {
            "probability": (F.col("count") - discount) / context_total,
            "backoff": F.when(
                is_first_ngram, F.sum(discount).over(context_window) / context_total
            ),
        }
    )
    return ByteModel.from_estimates(estimates_df, order, interpolated=True)


def _compute_discounts(counts_df: DataFrame) -> DataFrame:
    """Estimate the three ``discounts`` per language and order from the counts of counts."""
    n = {k: F.count_if(F.col("count") == k) for k in (1, 2, 3, 4)}
    y = F.try_divide(n[1], n[1] + 2 * n[2])
    # Round to multiples of 2**-20, which sum exactly in any order, to keep the model deterministic.
    d1, d2, d3_plus = (
        F.rint((k - (k + 1) * y * F.try_divide(n[k + 1], n[k])) * 2**20) / 2**20
        for k in (1, 2, 3)
    )
    is_valid = (d1 > 0) & (d2 > 0) & (d3_plus > 0) & (n[4] > 0)
    discounts = F.when(is_valid, F.array(d1, d2, d3_plus)).otherwise(
        F.lit(list(FALLBACK_DISCOUNTS))
    )
    return counts_df.groupBy("language", "order").agg(discounts.alias("discounts"))


def _compute_perplexity_bands(scored_df: DataFrame, band: PerplexityBand) -> DataFrame:
    """Compute ``band_low`` and ``band_high`` for each language."""
    bin_value = F.pow(
        2, F.round(F.log2("log_perplexity") * _BINS_PER_DOUBLING) / _BINS_PER_DOUBLING
    )
    language_window = Window.partitionBy("language")
    cdf = F.sum("count").over(language_window.orderBy("edge")) / F.sum("count").over(
        language_window
    )

    def quantile(probability: float) -> Column:
        return F.min(F.when(F.col("share") >= probability, F.col("edge")))

    q1, median, q3 = map(quantile, (0.25, 0.5, 0.75))
    margin = (q3 - q1) * band.spreads
    return (
        scored_df.groupBy("language", bin_value.alias("edge"))
        .count()
        .withColumn("share", cdf)
        .groupBy("language")
        .agg(
            F.least(q1 - margin, median * band.low).alias("band_low"),
            F.greatest(q3 + margin, median * band.high).alias("band_high"),
        )
    )


def _compute_metrics(texts: pa.Array) -> list:
    """Compute each text's ``METRIC_COLUMNS`` and its count of words with a letter or digit."""
    tokens = pc.ascii_split_whitespace(texts)
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.not_equal(tokens.flatten(), "")
    doc_indices = (
        tokens.value_parent_indices().filter(is_word).to_numpy().astype(np.int64)
    )
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    has_alnum = pc.match_substring_regex(encoded.dictionary, r"[\pL\pN]").to_numpy(
        False
    )

    utf8_texts = to_utf8_bytes(texts)
    lines_per_doc = (
        list(filter(bytes.strip, text.split(b"\n"))) for text in utf8_texts
    )
    return [
        np.bincount(doc_indices, minlength=len(utf8_texts)),
        [len(text.translate(None, _NOT_WORD_CHARS)) for text in utf8_texts],
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in utf8_texts],
        [len(lines) - len(set(lines)) for lines in lines_per_doc],
        np.bincount(
            doc_indices[_in_repeated_window(doc_indices, word_ids)],
            minlength=len(utf8_texts),
        ),
        np.bincount(doc_indices[has_alnum[word_ids]], minlength=len(utf8_texts)),
    ]


def _in_repeated_window(doc_indices: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the words in any trigram that repeats within its document."""
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    ngram_ids = doc_indices[starts]
    # Extend the n-grams one word at a time, pruning those that occur only once.
    for offset in range(3):
        ngram_ids = pd.factorize(ngram_ids * len(word_ids) + word_ids[starts + offset])[
            0
        ]
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(word_ids), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask
