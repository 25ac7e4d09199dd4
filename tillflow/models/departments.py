"""Predict a purchase's department from its item text using a decision list.

A known item gets its most frequent department. An unseen item is classified by its
highest-confidence word, falling back to the most frequent department overall if no word is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.scale.groups import select_unique_records
from tillflow.scale.joins import salted_join
from tillflow.session import checkpoint
from tillflow.sources.tables import read_purchases


def _explode_distinct_words() -> Column:
    words = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    return F.explode(F.array_distinct(words)).alias("word")


def _with_digest(texts: DataFrame) -> DataFrame:
    """Add the SHA-256 digest of each text as a 32-byte join key."""
    return texts.withColumn("digest", F.unhex(F.sha2("text", 256)))


def _top_label_per_feature(votes: DataFrame, *feature_cols: str) -> DataFrame:
    """Return the most frequent label and its confidence for each feature value.

    Adding one to the denominator keeps rare values from getting a high confidence.
    """
    top_label = F.max(F.struct("votes", "label"))
    confidence = top_label["votes"] / (F.sum("votes") + 1)
    prediction = F.struct(
        confidence.alias("confidence"), top_label["label"].alias("label")
    )
    label_counts = votes.groupBy(*feature_cols, "label").agg(
        F.sum("votes").alias("votes")
    )
    return label_counts.groupBy(*feature_cols).agg(prediction.alias("verdict"))


def predict_departments(purchases: DataFrame) -> DataFrame:
    """Give each record that has an item but no department a guess and its confidence."""
    with_item = purchases.where(F.col("item_purchased") != "")
    text = F.lower("item_purchased").alias("text")
    label = F.lower(F.trim("department"))
    votes = checkpoint(
        select_unique_records(with_item.where(label != ""), text, label.alias("label"))
        .groupBy("text", "label")
        .agg(F.count("*").alias("votes"))
    )
    by_text = _top_label_per_feature(votes, "text")
    # Count each item once per word, or a best seller would dominate the words in its brand name.
    by_word = _top_label_per_feature(
        by_text.select(
            _explode_distinct_words(), "verdict.label", F.lit(1).alias("votes")
        ),
        "word",
    )

    unlabelled = select_unique_records(
        with_item.where(F.isnull("department")), "item_purchased", text
    )
    # Key words by digest: repeating the full text for each word is quadratic in text length.
    words = _with_digest(unlabelled.select("text").distinct()).select(
        "digest", _explode_distinct_words()
    )
    word_predictions = (
        salted_join(words, by_word, ["word"], ["digest"])
        .groupBy("digest")
        .agg(F.max("verdict").alias("word_verdict"))
    )
    predictions = (
        _with_digest(by_text).drop("text").join(word_predictions, "digest", "full")
    )
    prediction = F.coalesce(
        "verdict", "word_verdict", _top_label_per_feature(votes).scalar()
    )
    return (
        salted_join(
            _with_digest(unlabelled), predictions, ["digest"], ["record_id"], "left"
        )
        .withColumn("verdict", prediction)
        .select(
            "record_id",
            "item_purchased",
            F.col("verdict.label").alias("predicted_department"),
            "verdict.confidence",
        )
    )


def missing_department_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing departments for purchases that could otherwise not be routed to a branch.

    Returns one row per record with an item but no department. Predictions use only the item text.
    """
    return predict_departments(read_purchases(spark, data_dir))
