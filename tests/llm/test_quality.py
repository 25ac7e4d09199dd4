"""Tests for quality metrics, the Kneser-Ney model and perplexity bands."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.llm.corpus import collect_dicts, make_document, generate_text, split_words
from tillflow.llm import byte_models
from tillflow.llm.quality import (
    METRIC_COLUMNS,
    ORDER,
    PerplexityBand,
    fit_kneser_ney,
    evaluate_quality,
)

_rng = random.Random(0)
# Synthetic low-quality texts, all long and varied enough to pass the base rules.
LOW_QUALITY_TEXTS = {
    "noise": " ".join("".join(_rng.choices("qwxz019%&", k=12)) for _ in range(80)),
    "table": " | ".join(generate_text("table", 80).split()),
    "foreign": generate_text("foreign", 80, "br"),
}
CLEAN_DOCUMENTS = [
    make_document(n, generate_text(n, 150, lang), lang)
    for n, lang in enumerate(["ka", "zh"] * 60)
]
ROWS = [
    *CLEAN_DOCUMENTS,
    *[
        make_document(200 + n, text)
        for n, text in enumerate(LOW_QUALITY_TEXTS.values())
    ],
    *[
        make_document(300 + n_words, generate_text(n_words, n_words))
        for n_words in (49, 50)
    ],
    *[
        make_document(
            400 + n,
            f"{generate_text(0, 15)} {generate_text(1, n)} {generate_text(0, 15)}",
        )
        for n in (29, 30)
    ],
    make_document(500, "a a a a"),
    *corpus.edge_case_documents(),
]


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, t in enumerate(trigrams)
        if counts[t] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def extract_ngrams(text):
    padded = b"\xff" * (ORDER - 1) + (text or "").encode() + b"\xfe"
    return [padded[i : i + ORDER] for i in range(len(padded) - ORDER + 1)]


def reference_kneser_ney(texts):
    """Return a function giving the textbook Kneser-Ney probability of an n-gram's last byte."""
    counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    counts_by_context = defaultdict(dict)
    discounts = {}
    for order in range(ORDER, 0, -1):
        n = Counter(counts.values())
        discounts[order] = [0, 0.5, 1, 1.5]
        if all(n[k] for k in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            if min(estimates) > 1e-6:
                discounts[order] = [0, *estimates]
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram] = count
        counts = Counter(ngram[1:] for ngram in counts)

    @cache
    def probability(ngram):
        if not ngram:
            return 1 / 256
        observed = counts_by_context[ngram[:-1]]
        discount = discounts[len(ngram)]
        if not observed:
            return probability(ngram[1:])
        count = observed.get(ngram, 0)
        backoff_mass = sum(discount[min(c, 3)] for c in observed.values())
        discounted_count = count - discount[min(count, 3)]
        return (discounted_count + backoff_mass * probability(ngram[1:])) / sum(
            observed.values()
        )

    return probability


@cache
def plain_model(lang):
    return reference_kneser_ney([row["text"] for row in ROWS if row["lang"] == lang])


def plain_bits(row):
    return -sum(
        math.log2(plain_model(row["lang"])(ngram))
        for ngram in extract_ngrams(row["text"])
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_kneser_ney(corpus.create_dataframe(spark, ROWS))


@pytest.fixture(scope="module")
def judged(spark, model):
    docs_df = corpus.create_dataframe(spark, ROWS)
    return collect_dicts(evaluate_quality(docs_df, model, carry=docs_df.columns))


def test_metrics_and_base_rules_match_reference(judged):
    assert Counter(row["doc_id"] for row in judged) == Counter(
        row["doc_id"] for row in ROWS
    )
    for row in judged:
        n_words, *_, n_repeated = expected = reference_metrics(row["text"])
        assert tuple(row[name] for name in METRIC_COLUMNS) == expected
        assert row["base_failed"] == (n_words < 50 or 2 * n_repeated > n_words)
        assert row["kept"] is False or (row["kept"] and not row["base_failed"])
    failed_by_id = {row["doc_id"]: row["base_failed"] for row in judged}
    assert [failed_by_id[doc_id] for doc_id in (349, 350, 429, 430)] == [
        True,
        False,
        True,
        False,
    ]
    corpus.assert_extra_columns_preserved(judged, replaced=["kept"])


def test_perplexities_match_reference(judged):
    for row in judged:
        n_alnum_words = sum(
            any(map(str.isalnum, word)) for word in split_words(row["text"])
        )
        assert row["log_perplexity"] == pytest.approx(
            plain_bits(row) / max(1, n_alnum_words), rel=1e-5
        )
    assert sum(
        plain_model("ka")(b" kak" + bytes([b])) for b in range(256)
    ) == pytest.approx(1)


def test_rejects_low_quality_and_keeps_clean_text_despite_duplicates(spark):
    docs_df = corpus.create_dataframe(spark, [*ROWS, *[CLEAN_DOCUMENTS[0]] * 70])
    by_text = {
        row["text"]: row
        for row in collect_dicts(evaluate_quality(docs_df, carry=["text"]))
    }
    assert all(by_text[row["text"]]["kept"] for row in CLEAN_DOCUMENTS)
    for row in map(by_text.get, LOW_QUALITY_TEXTS.values()):
        assert row["log_perplexity"] > row["band_high"] and not (
            row["kept"] or row["base_failed"]
        )


def test_perplexity_band_has_lower_and_upper_bounds_per_language(spark, model):
    iqr_band = PerplexityBand(low=1, high=1, spreads=0)
    rows = collect_dicts(
        evaluate_quality(
            corpus.create_dataframe(spark, CLEAN_DOCUMENTS), model, iqr_band, ["lang"]
        )
    )
    rows.sort(key=lambda row: row["log_perplexity"])
    for lang in ("ka", "zh"):
        kept_flags = [row["kept"] for row in rows if row["lang"] == lang]
        assert not any(kept_flags[:10] + kept_flags[-10:]) and all(kept_flags[20:40])


def test_unseen_text_scores_match_with_and_without_broadcast(spark, model, monkeypatch):
    monkeypatch.setattr(byte_models, "BLOCK_BYTES", 1000)
    langs = ["ka", "zh", "unknown"] * 3
    rows = [
        make_document(n, generate_text(-n, 9 * n, "br"), lang)
        for n, lang in enumerate(langs)
    ]
    language_col = byte_models.language_key(F.col("lang")).alias("language")
    texts_df = corpus.create_dataframe(spark, rows).select(
        "doc_id", "text", language_col
    )
    broadcast_rows, blockwise_rows = (
        collect_dicts(
            model.with_code_lengths(texts_df, max_broadcast_entries=limit).orderBy(
                "doc_id"
            )
        )
        for limit in (10**6, 0)
    )
    assert blockwise_rows == broadcast_rows
    assert [row["bits"][0] for row in broadcast_rows] == pytest.approx(
        list(map(plain_bits, rows)), rel=1e-5
    )
