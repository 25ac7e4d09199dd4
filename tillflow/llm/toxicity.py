"""Toxicity scoring using a learned lexicon, fuzzy matching and context windows.

1. Words strongly associated with toxic training documents become the lexicon's terms.
2. Every word in the corpus within a small edit distance of a term is a *mention*.
3. A mention is down-weighted for each edit, and to zero if its spelling is common in clean
   documents. Its context window lowers the weight for quoted or reported speech and raises it for
   text that addresses the reader.
4. A logistic curve, fitted on the training documents, maps a document's evidence to its score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.fuzzy import FuzzyLexicon
from tillflow.llm.rows import (
    map_batches,
    pack_columns,
    slice_by_weight,
    text_or_empty,
    unpack_columns,
)
from tillflow.scale.joins import lookup_join
from tillflow.scale.partitions import with_pushdown_barrier
from tillflow.session import checkpoint_to_parquet

THRESHOLD = 0.7
# Bounds the model size: the lexicon keeps only this many of the most predictive terms.
MAX_TERMS = 5_000
MAX_TERM_CHARS = 40
WINDOW_TOKENS = 12

# Multipliers applied to a mention's weight for each edit and for each type of context.
PER_EDIT = 0.5
QUOTED = 0.1
REPORTED = 0.4
ADDRESSED = 1.5
# Reported-speech and second-person markers in English, German, French and Spanish.
REPORTING_WORDS = (
    "said says wrote writes called quoted word term slur "
    "sagte schrieb nannte wort dit écrit appelé mot dijo escribió llamó palabra"
).split()
SECOND_PERSON_WORDS = "you your yourself dich dein bist toi vous eres usted".split()

_OPENING, _CLOSING = "“", "”"
_LETTERS = r"\p{L}\p{M}\p{N}"
_TOKEN_PATTERN = (
    rf"[{_LETTERS}](?:[{_LETTERS}*@$!]*[{_LETTERS}])?|[{_OPENING}{_CLOSING}]"
)
# How often a term occurs in clean documents, relative to words in general.
_CLEAN_RATE = 0.1
# Prior expected number of terms, and the minimum probability for a word to count as a term.
_EXPECTED_TERMS, _MIN_CERTAINTY = 100, 0.5
_TOKEN_BATCH_SIZE = 2_000_000


@dataclass(frozen=True)
class _TermLogOdds:
    """Log odds that a word is a term: the prior and the update per document containing it."""

    prior: float
    per_toxic: float

    def of_counts(self, toxic_count: Column, clean_count: Column) -> Column:
        return toxic_count * self.per_toxic + clean_count * math.log(_CLEAN_RATE)


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float = THRESHOLD,
    max_terms: int = MAX_TERMS,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute each row's ``score`` (0 to 1), ``predicted`` (0 or 1) and contributing ``terms``.

    The model is trained on every document whose ``doc_id`` has a ``toxic`` label of 0 or 1, so pass
    only training labels. A score depends only on the text and the model.

    Null labels and labels with null ids are ignored; if an id has several, the highest is used.
    Null or empty text gets the same score as text with no mentions, as does every text if there
    are no toxic labels. Long texts are not truncated. Every input row produces a result, including
    duplicates and rows with null ids. Empty input returns no rows. Output columns overwrite
    ``carry`` columns of the same name.
    """
    doc_labels = checkpoint_to_parquet(
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.max("toxic").alias("label"))
    )
    texts = pack_columns(documents, carry, id=F.col("doc_id"), text=text_or_empty())
    training = lookup_join(texts.drop("row"), doc_labels, ["id"], ["id"])
    word_counts = checkpoint_to_parquet(_word_counts(_tokenize(training)))
    odds = _estimate_log_odds(word_counts)
    lexicon = _build_lexicon(word_counts, odds, max_terms)

    annotated = checkpoint_to_parquet(
        _with_mentions(_tokenize(texts), lexicon).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    annotated = lookup_join(annotated, doc_labels, ["id"], ["serial"], "left")
    evidence = annotated.join(
        checkpoint_to_parquet(_aggregate_evidence(annotated, word_counts, odds)),
        "serial",
        "left",
    )
    intercept, slope = _fit_calibration(evidence)
    score = _sigmoid(F.log1p(F.zeroifnull("evidence")) * slope + intercept)
    return unpack_columns(
        evidence,
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
        F.coalesce("terms", F.array()).alias("terms"),
    )


def context_factor(before: Column, after: Column) -> Column:
    """Return a mention's weight multiplier based on the tokens before and after it."""
    has_opening_quote = F.array_join(before, "").rlike(f"{_OPENING}[^{_CLOSING}]*$")
    has_closing_quote = F.array_join(after, "").rlike(f"^[^{_OPENING}]*{_CLOSING}")
    is_reported = F.arrays_overlap(before, F.lit(REPORTING_WORDS))
    is_addressed = F.arrays_overlap(F.concat(before, after), F.lit(SECOND_PERSON_WORDS))
    factor = (
        F.when(has_opening_quote | has_closing_quote, QUOTED)
        .when(is_addressed, ADDRESSED)
        .otherwise(1.0)
    )
    return factor * F.when(is_reported, REPORTED).otherwise(1.0)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _tokenize(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``tokens``: lowercase words and opening and closing quotation marks."""
    # Treat an ambiguous quotation mark as closing if it directly follows text.
    closing_normalized = F.regexp_replace(
        F.lower("text"), r'["“»](?<=»|[^\s(\[:].)', _CLOSING
    )
    normalized = F.regexp_replace(closing_normalized, '["„«]', _OPENING)
    tokens = F.regexp_extract_all(normalized, F.lit(_TOKEN_PATTERN), 0)
    return with_pushdown_barrier(texts, "tokens", tokens).drop("text")


def _word_counts(training: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` training documents that contain each ``word``.

    The toxic count is capped at the word's number of distinct contexts in toxic documents.
    Otherwise every rare word in a heavily duplicated toxic text would become a term.
    """
    tokens = F.col("tokens")
    is_toxic = F.col("label") == 1
    word_contexts = F.transform(
        tokens,
        lambda word, pos: F.struct(
            word.alias("word"),
            F.xxhash64(F.get(tokens, pos - 1), F.get(tokens, pos + 1)).alias(
                "surroundings"
            ),
        ),
    )
    empty_contexts = F.array().cast("array<bigint>").alias("surroundings")
    distinct_words = F.arrays_zip(
        F.array_distinct(tokens).alias("word"), empty_contexts
    )
    occurrences = F.when(is_toxic, F.concat(distinct_words, word_contexts)).otherwise(
        distinct_words
    )
    is_doc_level = F.col("surroundings").isNull()

    def count_documents(condition: Column) -> Column:
        return F.sum(F.when(is_doc_level & condition, F.col("count")).otherwise(0))

    return (
        training.select("label", F.inline(occurrences))
        .where(~F.col("word").isin(_OPENING, _CLOSING))
        .groupBy("word", "label", "surroundings")
        .count()
        .groupBy("word")
        .agg(
            F.least(count_documents(is_toxic), F.count("surroundings")).alias("toxic"),
            count_documents(~is_toxic).alias("clean"),
        )
    )


def _estimate_log_odds(word_counts: DataFrame) -> _TermLogOdds:
    vocab_size, toxic_total, clean_total = word_counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    base_rate = ((toxic_total or 0) + 1) / ((toxic_total or 0) + (clean_total or 0) + 2)
    term_rate = 1 - (1 - base_rate) * _CLEAN_RATE
    # Cap the prior at 1%, even for a small vocabulary.
    prior = _EXPECTED_TERMS / max(vocab_size, 100 * _EXPECTED_TERMS)
    return _TermLogOdds(math.log(prior), math.log(term_rate / base_rate))


def _build_lexicon(
    word_counts: DataFrame, odds: _TermLogOdds, max_terms: int
) -> dict[str, float]:
    """Return the top-scoring words, each mapped to its probability of being a term."""
    log_odds = odds.of_counts(F.col("toxic"), F.col("clean")) + odds.prior
    candidates = word_counts.where(
        (_sigmoid(log_odds) >= _MIN_CERTAINTY) & (F.length("word") <= MAX_TERM_CHARS)
    )
    top_terms = candidates.orderBy(log_odds.desc(), "word").limit(max_terms)
    return dict(top_terms.select("word", _sigmoid(log_odds)).collect())


def _with_mentions(tokenized: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """Replace ``tokens`` with their ``length`` and ``mentions``, including context windows."""

    def find_mentions(
        token_lists: pa.ListArray, automaton: FuzzyLexicon
    ) -> list[list[tuple]]:
        encoded = token_lists.flatten().dictionary_encode()
        words = encoded.dictionary.to_numpy(False)
        codes = encoded.indices.to_numpy()
        matches = list(map(automaton.closest, words))
        positions = np.flatnonzero(np.fromiter(map(bool, matches), bool)[codes])
        offsets = np.append(0, np.cumsum(token_lists.value_lengths()))
        mentions: list[list[tuple]] = [[] for _ in range(len(token_lists))]
        for pos, row in zip(
            positions, np.searchsorted(offsets, positions, side="right") - 1
        ):
            term, edits = matches[codes[pos]]
            before = words[codes[max(offsets[row], pos - WINDOW_TOKENS) : pos]]
            after = words[
                codes[pos + 1 : min(offsets[row + 1], pos + 1 + WINDOW_TOKENS)]
            ]
            mentions[row].append(
                (words[codes[pos]], term, lexicon[term], edits, before, after)
            )
        return mentions

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        automaton = FuzzyLexicon(lexicon)
        for batch in batches:
            for row_slice in slice_by_weight(
                batch["tokens"].value_lengths().to_numpy(), _TOKEN_BATCH_SIZE
            ):
                row, doc_id, tokens = (
                    batch[name][row_slice] for name in ("row", "id", "tokens")
                )
                yield [
                    row,
                    doc_id,
                    tokens.value_lengths(),
                    find_mentions(tokens, automaton),
                ]

    mention_schema = (
        "word: string, term: string, certainty: double, edits: int, "
        "before: array<string>, after: array<string>"
    )
    added_schema = f"length int, mentions array<struct<{mention_schema}>>"
    return map_batches(tokenized, match_batches, ["row", "id"], added_schema)


def _aggregate_evidence(
    annotated: DataFrame, word_counts: DataFrame, odds: _TermLogOdds
) -> DataFrame:
    """Sum mention weights per row, counting each spelling once in its highest-weighted context.

    False-positive matches grow in proportion to text length, so uncertain mentions are
    down-weighted further in long texts.

    ``fresh_evidence`` is the leave-one-out value, which excludes a training document's own counts.
    """
    avg_length = annotated.dropna(subset="label").agg(F.avg("length")).first()[0] or 1.0
    length_penalty = F.log((F.col("length") / avg_length + 1) / 2)
    mentions = annotated.select("serial", "label", "length", F.inline("mentions"))
    matched_counts = checkpoint_to_parquet(
        word_counts.join(mentions.select("word").distinct(), "word")
    )
    match_prob = F.col("certainty") * F.pow(PER_EDIT, F.greatest("edits", F.lit(0.5)))
    is_exact = F.col("word") == F.col("term")
    prior = F.when(is_exact, odds.prior).otherwise(F.log(match_prob / (1 - match_prob)))

    def max_weight(held_out_toxic: Column, held_out_clean: Column) -> Column:
        toxic_count = F.zeroifnull("toxic") - held_out_toxic
        clean_count = F.zeroifnull("clean") - held_out_clean
        weight = _sigmoid(
            prior + odds.of_counts(toxic_count, clean_count) - length_penalty
        ) * F.col("factor")
        # Cast to decimal so that the sum does not depend on row order.
        return F.max(weight).cast("decimal(12, 9)")

    label = F.col("label")
    return (
        lookup_join(mentions, matched_counts, ["word"], ["serial"], "left")
        .withColumn("factor", context_factor(F.col("before"), F.col("after")))
        .groupBy("serial", "word", "term")
        .agg(
            max_weight(F.lit(0), F.lit(0)).alias("weight"),
            max_weight(label, 1 - label).alias("fresh"),
        )
        .groupBy("serial")
        .agg(
            F.sum("weight").cast("double").alias("evidence"),
            F.sum("fresh").cast("double").alias("fresh_evidence"),
            F.sort_array(
                F.collect_set(F.when(F.col("weight") > QUOTED, F.col("term")))
            ).alias("terms"),
        )
    )


def _fit_calibration(evidence: DataFrame) -> tuple[float, float]:
    """Fit the logistic intercept and slope on a histogram of all training documents.

    Weak regularization toward a curve where one high-confidence mention is enough keeps the
    coefficients finite when the labels are few or perfectly separable.
    """
    evidence_bin = F.round(F.log1p(F.zeroifnull("fresh_evidence")), 2)
    histogram = evidence.dropna(subset="label").groupBy(evidence_bin, "label").count()
    bins, labels, counts = np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    inputs = np.column_stack([np.ones_like(bins), bins])
    prior_coefs = np.array([-3.0, 8.0])
    reg_param = 0.1
    # The logistic curvature is at most 1/4, so each step improves the fit (Böhning, 1988).
    step = np.linalg.inv(inputs.T * counts @ inputs / 4 + reg_param * np.eye(2))
    coefs = prior_coefs
    for _ in range(5_000):
        scores = (1 + np.tanh(inputs @ coefs / 2)) / 2
        coefs = coefs + step @ (
            counts * (labels - scores) @ inputs + reg_param * (prior_coefs - coefs)
        )
    return float(coefs[0]), float(coefs[1])
