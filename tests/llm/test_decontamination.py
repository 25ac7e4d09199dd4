"""Tests for leak detection against a brute-force comparison of every window and benchmark item."""

import math
import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from tests.llm import corpus
from tests.llm.corpus import collect_dicts, make_document, generate_text
from tillflow.llm.decontamination import LeakCriteria, find_leaks

STOCK_PHRASE = "which of the following answers is the right one"
# Synthetic benchmark items: regular items, items sharing a phrase, a repetitive item, edge cases.
BENCHMARK_ITEMS = [
    *[
        (n, generate_text(f"item {n}", n_words))
        for n, n_words in enumerate([5, 14, 30, 30, 120])
    ],
    *[(n, f"{STOCK_PHRASE} {generate_text(n, 12, 'br')}") for n in range(10, 14)],
    (20, "tick tock " * 10),
    *[(21, generate_text("twice", 20))] * 2,
    (None, generate_text("unnumbered", 20)),
    *[(22, None), (23, ""), (24, "too few words")],
]


def shingle_hashes(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    hashes = [42] * (len(words) - 4)
    for offset in range(5):
        hashes = [
            xxh64_intdigest(word.encode(), seed)
            for word, seed in zip(words[offset:], hashes)
        ]
    return hashes


def reference_leaks(text, criteria):
    items = [
        (item_id, shingle_hashes(item))
        for item_id, item in set(BENCHMARK_ITEMS)
        if shingle_hashes(item)
    ]
    item_freq = Counter(shingle for _, item in items for shingle in set(item))

    def compute_tf_idf(shingles):
        idf = {
            s: math.ceil(1000 * math.log1p(len(items) / (item_freq[s] or 1)))
            for s in shingles
        }
        return Counter({s: count * idf[s] for s, count in Counter(shingles).items()})

    def simhash(weights):
        votes = (
            sum(weight for s, weight in weights.items() if s >> bit & 1)
            for bit in range(64)
        )
        return [2 * vote > weights.total() for vote in votes]

    doc_shingles, leaks = shingle_hashes(text), set()
    for item_id, item in items:
        item_vec, matches = compute_tf_idf(item), []
        for start in range(
            max(1, len(doc_shingles) - len(item) + 1)
            if item_vec.keys() & doc_shingles
            else 0
        ):
            window_vec = compute_tf_idf(doc_shingles[start : start + len(item)])
            similarity = (window_vec & item_vec).total() / (
                window_vec | item_vec
            ).total()
            if similarity >= criteria.min_similarity:
                if (
                    sum(a != b for a, b in zip(simhash(window_vec), simhash(item_vec)))
                    <= criteria.radius
                ):
                    matches.append(
                        (
                            similarity,
                            item_id,
                            start,
                            min(len(item), len(doc_shingles)) + 4,
                        )
                    )
        leaks.update(sorted(matches, key=lambda leak: -leak[0])[:1])
    return leaks


def documents_with_leaks():
    rng = random.Random(0)
    texts = [generate_text(n, 60) for n in range(10)] + [
        f"{STOCK_PHRASE} {generate_text('clean', 40)}"
    ]
    for _, item in BENCHMARK_ITEMS[:-3]:
        words = item.split()
        edited = [*words]
        edited[rng.randrange(len(words))] = "edited"
        texts += [
            item,
            " ".join(words[:-2]),
            f"{generate_text(1, 9)} {', '.join(words).upper()}! {item}",
        ]
        texts += [
            f"{generate_text(2, 30)} {' '.join(part)} {generate_text(3, 30)}"
            for part in (edited, words[3:])
        ]
    texts.append(" ".join(item for _, item in BENCHMARK_ITEMS[:5]))
    rows = [make_document(*pair) for pair in enumerate(texts)]
    return [
        *rows,
        rows[-1],
        make_document(None, BENCHMARK_ITEMS[1][1]),
        *corpus.edge_case_documents(),
    ]


def assert_leaks_match_reference(spark, criteria):
    rows = documents_with_leaks()
    docs_df = corpus.create_dataframe(spark, rows)
    benchmark_df = corpus.create_dataframe(
        spark, [{"item_id": n, "text": t} for n, t in BENCHMARK_ITEMS], "benchmark"
    )
    actual = collect_dicts(find_leaks(docs_df, benchmark_df, criteria, docs_df.columns))

    assert Counter(row["doc_id"] for row in actual) == Counter(
        row["doc_id"] for row in rows
    )
    for row in actual:
        expected = reference_leaks(row["text"], criteria)
        assert Counter(tuple(leak.values()) for leak in row["leaks"]) == Counter(
            expected
        )
        assert row["contaminated"] == bool(expected)
    corpus.assert_extra_columns_preserved(actual, replaced=["leaks"])
    return {
        row["text"]: [leak["similarity"] for leak in row["leaks"]] for row in actual
    }


def test_detects_exact_and_near_matches_but_ignores_stock_phrases(spark):
    similarities = assert_leaks_match_reference(spark, LeakCriteria())
    assert all(similarities[item] == [1.0] for _, item in BENCHMARK_ITEMS[:-3])
    assert any(scores and scores[0] < 1 for scores in similarities.values())
    assert not similarities[f"{STOCK_PHRASE} {generate_text('clean', 40)}"]


def test_index_matches_reference_with_small_hamming_radius(
    spark, nothing_fits_broadcast
):
    assert_leaks_match_reference(
        spark, LeakCriteria(min_similarity=0.5, radius=11, blocks=4)
    )


@pytest.mark.parametrize(
    "setting", [{"min_similarity": 0}, {"shingle_words": 0}, {"blocks": 1}]
)
def test_rejects_invalid_criteria(setting):
    with pytest.raises(ValueError):
        LeakCriteria(**setting)
