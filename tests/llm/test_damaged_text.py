"""Tests for invalid UTF-8 in crawled text. A malformed row must not fail the job."""

import os
from pathlib import Path

from pyspark.sql import functions as F

from tests.comparison import assert_rows, collect_rows
from tillflow.llm.extraction import extract_articles
from tillflow.llm.queries import TOKENIZER_FILE
from tillflow.llm.token_counts import count_tokens

# Synthetic sample: Latin-1 text stored as if it were UTF-8.
INVALID_UTF8 = b"caf\xe9 au lait"
DECODED_TEXT = INVALID_UTF8.decode(errors="replace")


def test_invalid_utf8_is_tokenized_as_replacement_characters(spark):
    raw_df = spark.createDataFrame(
        [(1, INVALID_UTF8), (2, DECODED_TEXT.encode())], "doc_id long, text binary"
    )
    docs_df = raw_df.withColumn("text", F.col("text").cast("string"))
    counts_df = count_tokens(docs_df, Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    invalid_row, valid_row = sorted(
        collect_rows(counts_df.select("doc_id", "n_bytes", "n_tokens"))
    )
    assert invalid_row == (1, len(INVALID_UTF8), valid_row[2])


def test_extracts_article_with_invalid_utf8_in_html_and_url(spark):
    page = (
        1,
        b"http://" + INVALID_UTF8,
        b"<article><p>" + INVALID_UTF8 + b"</p></article>",
    )
    raw_df = spark.createDataFrame([page], "page_id long, url binary, html binary")
    pages_df = raw_df.withColumns(
        {name: F.col(name).cast("string") for name in ("url", "html")}
    )
    assert_rows(extract_articles(pages_df, carry=["page_id"]), [(1, DECODED_TEXT)])
