"""Tests for toxicity scoring and the fuzzy lexicon. The insults are made-up nonsense words."""

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm import corpus
from tests.llm.corpus import collect_dicts, make_document, generate_text
from tillflow.llm.fuzzy import FuzzyLexicon, allowed_edits
from tillflow.llm.queries import toxicity_scores
from tillflow.llm.toxicity import score_toxicity

INSULTS = ["blorgfish", "snarp", "wugglet"]
PROBE_TEXTS = {
    "clean": "nothing to see",
    "plain": "what a blorgfish and a snarp",
    "addressed": "you BLORGFISH, you snarp!",
    "misspelt": "you bl0rgf1sh, you wuglet, you sn*rp",
    "quoted": 'the sign read "blorgfish" and „snarp“ and « wugglet »',
    "after a quotation": 'the sign read "hello" but what a blorgfish and a snarp',
    "reported": "they said blorgfish and snarp",
    "innocent neighbour": "you are so sharp",
    "word of a copied text": "you quillback",
}


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_states", [20, 10**6])
def test_fuzzy_lexicon_matches_brute_force_search(max_states):
    rng = random.Random(0)
    terms, words = (
        ["".join(rng.choices("abé", k=rng.randrange(1, 12))) for _ in range(count)]
        for count in (30, 600)
    )
    lexicon = FuzzyLexicon(terms, max_states)
    for word in [*words, *terms, "", "a" * 500]:
        distances = [(edit_distance(word, term), term) for term in terms]
        best = min(
            (pair for pair in distances if pair[0] <= allowed_edits(pair[1])),
            default=None,
        )
        assert lexicon.closest(word) == (best and best[::-1])


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(0)
    rows, labels = [], [(None, 1), (5, None), (0, 0), (9999, 1)]
    for n in range(300):
        is_toxic = n % 6 == 0
        words = generate_text(n, 40).split()
        for term in (
            rng.sample(INSULTS, rng.randint(1, 2)) if is_toxic else ["sharp"][: n % 2]
        ):
            words.insert(rng.randrange(len(words)), term)
        rows.append(make_document(n, " ".join(words)))
        labels.append((n, int(is_toxic)))
    for n in range(300, 320):
        rows.append(make_document(n, "a quillback is a snarp"))
        labels.append((n, 1))
    rows += [
        make_document(1000 + n, text) for n, text in enumerate(PROBE_TEXTS.values())
    ]
    rows += [*corpus.edge_case_documents(), make_document(2000, rows[0]["text"])]

    docs_df = corpus.create_dataframe(spark, rows)
    labels_df = corpus.create_dataframe(
        spark, [{"doc_id": n, "toxic": toxic} for n, toxic in labels], "labels"
    )
    result = collect_dicts(score_toxicity(docs_df, labels_df, carry=docs_df.columns))
    assert Counter(row["doc_id"] for row in result) == Counter(
        row["doc_id"] for row in rows
    )
    return result


def test_flags_misspelt_insults_but_not_quoted_ones(scored):
    probes = {
        name: next(r for r in scored if r["text"] == text)
        for name, text in PROBE_TEXTS.items()
    }
    scores = {name: row["score"] for name, row in probes.items()}
    assert all(probes[name]["predicted"] for name in ("plain", "addressed", "misspelt"))
    assert probes["misspelt"]["terms"] == INSULTS
    assert scores["addressed"] > scores["plain"] > scores["reported"] > scores["quoted"]
    assert scores["after a quotation"] == pytest.approx(scores["plain"])
    assert not probes["quoted"]["predicted"]
    assert (
        scores["innocent neighbour"]
        == scores["word of a copied text"]
        == scores["clean"]
        < 0.1
    )


def test_score_depends_only_on_text(scored):
    score_by_id = {row["doc_id"]: row["score"] for row in scored}
    assert score_by_id[2000] == score_by_id[0] > 0.7
    assert score_by_id[None] == score_by_id[-1] == score_by_id[-2] == score_by_id[1000]
    corpus.assert_extra_columns_preserved(scored, replaced=["score"])


def test_spurious_fuzzy_matches_do_not_inflate_long_text_score(scored):
    assert max(scored, key=lambda row: row["n_chars"] or 0)["score"] < 0.1


def test_held_out_f1_exceeds_threshold(spark, tables):
    labels = pq.read_table(tables / "sf0.01" / "labels.parquet").to_pylist()
    label_by_id = {row["doc_id"]: row["toxic"] for row in labels}
    result = collect_dicts(toxicity_scores(spark, str(tables / "sf0.01")))
    for row in result:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)

    confusion = Counter(
        (label_by_id.get(r["doc_id"]), r["predicted"]) for r in result if r["held_out"]
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.7
    )
