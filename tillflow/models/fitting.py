"""Shared MLlib logistic regression and k-means helpers, with fallbacks for insufficient data."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.scale.partitions import get_shuffle_partitions
from tillflow.session import checkpoint, run_concurrently

K_MEANS_STARTS = 3
MIN_POINTS_PER_TASK = 2_000


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble numeric and boolean columns into an MLlib vector, replacing null and NaN with 0."""
    zero = F.lit(0.0)
    return array_to_vector(
        F.array(
            *[
                F.nanvl(F.coalesce(value.cast("double"), zero), zero)
                for value in features
            ]
        )
    )


def fit_binary_classifier(training: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fit a logistic regression of ``label`` on ``features`` and return a scoring function.

    The function adds the positive-class probability as ``score``. If either class is missing from
    the training data, every row gets the smoothed positive rate.
    """
    training = checkpoint(training.select("features", F.col("label").cast("double")))
    total, positives = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positives in (0, total):
        return lambda df: df.withColumn("score", F.lit((positives + 1) / (total + 2)))
    # With so few features, reweighted least squares needs far fewer passes than gradient descent.
    logistic = GeneralizedLinearRegression(
        family="binomial", regParam=1 / total, tol=1e-3, predictionCol="score"
    )
    return logistic.fit(training).transform


def with_clusters(
    points: DataFrame,
    key: str,
    num_clusters: int,
    output_col: str,
    starts: int = K_MEANS_STARTS,
) -> DataFrame:
    """Add the k-means cluster of each row's ``features``, using the best of ``starts`` runs.

    Centroid initialization depends on row order, so rows are first partitioned and sorted by their
    unique ``key``. This makes the clusters independent of the input file layout.
    """
    num_partitions = min(
        get_shuffle_partitions(points), math.ceil(points.count() / MIN_POINTS_PER_TASK)
    )
    if not num_partitions:
        return points.withColumn(output_col, F.lit(0))
    points = checkpoint(
        points.repartition(num_partitions, key).sortWithinPartitions(key)
    )
    # The default block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=num_clusters, maxIter=30, tol=0.01, solver="row", predictionCol=output_col
    )
    fit_jobs = [
        partial(k_means.copy().setSeed(seed).fit, points) for seed in range(starts)
    ]
    models = run_concurrently(points.sparkSession, fit_jobs)
    return min(models, key=lambda model: model.summary.trainingCost).transform(points)
