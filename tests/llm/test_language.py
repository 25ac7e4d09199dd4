"""Tests for language identification using exact PPM code lengths."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm import corpus
from tests.llm.corpus import collect_dicts, make_document, generate_text
from tillflow.llm.language import CONTEXT_BYTES, fit_language_model, identify_languages
from tillflow.llm.queries import language_predictions
from tillflow.llm.rows import MAX_BATCH_BYTES


def count_transitions(text):
    padded = b"\xff" * CONTEXT_BYTES + text.encode() + b"\xfe"
    positions = range(CONTEXT_BYTES, len(padded))
    return Counter((padded[i - CONTEXT_BYTES : i], padded[i]) for i in positions)


def reference_context_tree(texts):
    tree = defaultdict(Counter)
    for text in texts:
        for (context, byte), count in count_transitions(text).items():
            for start in range(CONTEXT_BYTES + 1):
                tree[context[start:]][byte] += count
    return tree


def reference_probability(tree, context, byte):
    """Return the PPM probability of ``byte``, escaping to shorter contexts with exclusion."""
    probability, excluded = 1.0, set()
    for start in range(CONTEXT_BYTES + 1):
        if node := tree.get(context[start:]):
            total = sum(
                count for symbol, count in node.items() if symbol not in excluded
            ) + len(node)
            if byte in node:
                return probability * node[byte] / total
            probability *= len(node) / total
            excluded.update(node)
    return probability / (256 - len(excluded))


def test_code_lengths_match_reference(spark):
    langs = [*corpus.SYLLABLES] * 4
    train_rows = [
        make_document(n, generate_text(n, 40, lang), lang)
        for n, lang in enumerate(langs)
    ]
    model = fit_language_model(
        corpus.create_dataframe(spark, [*train_rows, make_document(50, None, "xx")])
    )
    trees = {
        lang: reference_context_tree(
            row["text"] for row in train_rows if row["lang"] == lang
        )
        for lang in sorted(corpus.SYLLABLES)
    }
    rows = [
        make_document(n, generate_text(-n, n, lang)) for n, lang in enumerate(langs)
    ]
    rows += [
        make_document(60, "12 + 3 😀"),
        make_document(61, "Q"),
        *corpus.edge_case_documents(),
    ]
    docs_df = corpus.create_dataframe(spark, rows)
    predictions = collect_dicts(identify_languages(docs_df, model, docs_df.columns))

    assert len(predictions) == len(rows)
    for row in predictions:
        actual = row["lang_pred"], row["score"], row["bits"]
        if not any(map(str.isalpha, row["text"] or "")):
            assert actual == ("und", 0.0, None)
            continue
        transitions = count_transitions(row["text"]).items()
        bits = {
            lang: -sum(
                count * math.log2(reference_probability(tree, *transition))
                for transition, count in transitions
            )
            for lang, tree in trees.items()
        }
        best_lang = min(bits, key=bits.get)
        posterior = 1 / sum(2 ** (bits[best_lang] - length) for length in bits.values())
        assert actual == (
            best_lang,
            pytest.approx(posterior),
            pytest.approx(bits[best_lang]),
        )
    corpus.assert_extra_columns_preserved(
        predictions, replaced=["score", "bits", "lang_pred"]
    )


def test_fits_and_scores_full_text_exceeding_batch_size(spark):
    text = "kato mi " * (MAX_BATCH_BYTES // 8) + generate_text("tail", 50, "br")
    docs_df = corpus.create_dataframe(spark, [make_document(1, text)])
    (row,) = collect_dicts(identify_languages(docs_df, fit_language_model(docs_df)))

    tree = reference_context_tree([text])
    transitions = count_transitions(text).items()
    bits = -sum(
        count * math.log2(reference_probability(tree, *transition))
        for transition, count in transitions
    )
    assert row["bits"] == pytest.approx(bits)


def test_held_out_documents_are_classified_but_excluded_from_training(spark, tmp_path):
    true_langs = dict(enumerate([*corpus.SYLLABLES] * 40))
    held_out_ids = {n for n in true_langs if zlib.crc32(str(n).encode()) % 5 == 0}
    rows = [
        make_document(
            n, generate_text(n, 8, lang), "hidden" if n in held_out_ids else lang
        )
        for n, lang in true_langs.items()
    ]
    predictions = collect_dicts(
        language_predictions(spark, corpus.write_table(tmp_path, rows))
    )
    assert {row["doc_id"]: row["lang_pred"] for row in predictions} == true_langs
    assert {row["doc_id"] for row in predictions if row["held_out"]} == held_out_ids
