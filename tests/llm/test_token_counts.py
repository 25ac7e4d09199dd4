"""Tests that chunked token counts match the counts from encoding each full text."""

import os
import random
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.comparison import assert_rows
from tests.llm import corpus
from tests.llm.corpus import collect_dicts, make_document
from tillflow.llm.queries import TOKENIZER_FILE, token_counts
from tillflow.llm.token_counts import count_tokens

# Text sensitive to chunk boundaries: contractions, whitespace runs, special tokens, combining marks.
EDGE_CASE_FRAGMENTS = [
    *[
        "we",
        "'ll",
        "'",
        "l",
        "12",
        "...",
        "😀",
        "漢字",
        "e\u0301",
        "<|endoftext|>",
        "<|",
        "</s>",
    ],
    *[
        " ",
        " ",
        " ",
        "   ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2028",
        "\u180e",
    ],
]


@pytest.fixture(scope="module")
def tokenizers():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("set TOKENIZER_DIR to the folder of tokenizer files", pytrace=False)
    return Path(os.environ["TOKENIZER_DIR"])


def make_reference_token_counter(path):
    if path.suffix == ".model":
        model = SentencePieceProcessor(model_file=str(path))
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def edge_case_texts(count, fragment_limit):
    rng = random.Random(0)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(fragment_limit)))
        for _ in range(count)
    ]


def test_token_counts_match_reference_tokenizer(spark, tmp_path, tokenizers):
    texts = [*edge_case_texts(500, 60), " a" * 1024, " a" * 1025]
    rows = [
        make_document(*pair) for pair in enumerate(texts)
    ] + corpus.edge_case_documents()
    reference_count = make_reference_token_counter(tokenizers / TOKENIZER_FILE)
    expected = [
        (r["doc_id"], len((r["text"] or "").encode()), reference_count(r["text"]))
        for r in rows
    ]
    report_df = token_counts(spark, corpus.write_table(tmp_path, rows))
    assert_rows(
        report_df.drop("n_chunks"), [(*row, row[-1] > 1024) for row in expected]
    )


@pytest.mark.parametrize(
    "name", [TOKENIZER_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_small_chunks_give_exact_counts_and_expand_for_long_words(
    spark, tokenizers, name
):
    long_word = "a b " * 300 + "x" * 170 + " a b" * 300
    one_word = "y" * 3000
    texts = [*edge_case_texts(150, 900), long_word, one_word, " " * 900, None]
    docs_df = corpus.create_dataframe(
        spark, [make_document(n % 100, text) for n, text in enumerate(texts)]
    )
    result = collect_dicts(
        count_tokens(docs_df, tokenizers / name, 80, 80, docs_df.columns)
    )

    reference_count = make_reference_token_counter(tokenizers / name)
    assert Counter((row["text"], row["n_tokens"]) for row in result) == Counter(
        (text, reference_count(text)) for text in texts
    )
    chunk_counts = {row["text"]: row["n_chunks"] for row in result}
    assert (chunk_counts[long_word], chunk_counts[one_word]) == (4, 1) and max(
        chunk_counts.values()
    ) > 5
    corpus.assert_extra_columns_preserved(result, replaced=["n_tokens"])


def test_rejects_unsupported_tokenizer_file_and_invalid_overlap(spark, tokenizers):
    docs_df = corpus.create_dataframe(spark, [])
    with pytest.raises(ValueError, match="must end in"):
        count_tokens(docs_df, tokenizers / "vocabulary.txt")
    with pytest.raises(ValueError, match="overlap"):
        count_tokens(docs_df, tokenizers / TOKENIZER_FILE, overlap_chars=0)
