"""Tests for the models: accuracy on held-out data, data leakage and edge-case input."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.comparison import assert_rows, collect_rows
from tests.samples import make_purchase
from tillflow.models import (
    departments,
    forecast,
    recommendations,
    returns,
    segments,
    suspicion,
)
from tillflow.session import using
from tillflow.sources.tables import read_purchases, read_table


@pytest.fixture(scope="module", params=["planted", "sf0.1"])
def trade_dir(request, tables, tmp_path_factory):
    """Return a directory of tables with learnable signal: a small generated set, or sf0.1."""
    if request.param != "planted":
        return str(tables / request.param)
    folder = tmp_path_factory.mktemp("planted")
    purchases, reviews = samples.generate_training_data()
    samples.add_file(
        folder, "purchase_records", purchases + samples.edge_case_purchases(60)
    )
    samples.add_file(folder, "purchase_reviews", reviews)
    return str(folder)


def read_distinct_records(data_dir):
    return pd.read_parquet(f"{data_dir}/purchase_records.parquet").drop_duplicates(
        "record_id"
    )


def as_pandas(df, *index_cols):
    return (
        df.toArrow()
        .to_pandas()
        .set_index(list(index_cols), verify_integrity=True)
        .sort_index()
    )


def midnight(day):
    return pd.Timestamp(day, tz="UTC")


def roc_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def shuffled_bytes(plan):
    """Return the total uncompressed bytes moved by the exchanges in an executed plan."""
    size = plan.metrics().get("dataSize")
    children = plan.children()
    child_bytes = sum(shuffled_bytes(children.apply(n)) for n in range(children.size()))
    return child_bytes + (size.get().value() if size.isDefined() else 0)


def test_predicts_held_out_departments(spark, trade_dir):
    training_label = F.when(F.col("record_id") % 10 != 0, F.col("department"))
    purchases = read_purchases(spark, trade_dir).withColumn(
        "department", training_label
    )
    predictions = as_pandas(departments.predict_departments(purchases), "record_id")
    labels = (
        read_distinct_records(trade_dir)
        .set_index("record_id")
        .department.str.strip()
        .str.lower()
    )
    held_out = predictions.join(labels).dropna()
    assert (held_out.predicted_department == held_out.department).mean() > 0.85
    assert predictions.confidence.between(0, 1).all()


def test_unseen_items_are_classified_by_tokens(spark):
    labelled = [
        ("Oak Lamp", " Home "),
        ("Tin Lamp", "home"),
        *[("Dark Blend", "Coffee")] * 3,
    ]
    expected = {"OAK LAMP": "home", "glass lamp": "home", "\U0001f600": "coffee"}
    unlabelled = [(item, None) for item in [*expected, "", None]]

    def predict(pairs):
        rows = [
            make_purchase(n, item_purchased=i, department=d)
            for n, (i, d) in enumerate(pairs)
        ]
        predictions = departments.predict_departments(
            samples.create_dataframe(spark, "purchase_records", rows)
        )
        return predictions.select("item_purchased", "predicted_department")

    assert_rows(predict([*labelled, *unlabelled, ("Mug", " ")]), expected.items())
    assert_rows(predict(unlabelled), [(item, None) for item in expected])


def test_long_item_name_is_not_shuffled_once_per_token(spark):
    long_text = " ".join(f"word{n}" for n in range(2000))
    labelled = [("Oak Lamp", "home"), ("Kite", "toys"), *[("Dark Blend", "coffee")] * 3]
    pairs = [(f"{long_text} lamp", None), (f"{long_text} kite", None), *labelled]
    rows = [
        make_purchase(n, item_purchased=i, department=d)
        for n, (i, d) in enumerate(pairs)
    ]
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with using(spark, settings):
        predictions = departments.predict_departments(
            samples.create_dataframe(spark, "purchase_records", rows)
        )
        actual = sorted(predictions.collect())

    assert actual == [
        (0, f"{long_text} lamp", "home", 0.5),
        (1, f"{long_text} kite", "toys", 0.5),
    ]
    assert (
        0
        < shuffled_bytes(predictions._jdf.queryExecution().executedPlan())
        < 200 * len(long_text)
    )


def test_suspicion_scores_predict_held_out_review_labels(spark, trade_dir):
    scores = as_pandas(
        suspicion.suspicious_purchase_scores(spark, trade_dir), "record_id"
    )
    reviews = pd.read_parquet(f"{trade_dir}/purchase_reviews.parquet").dropna()
    latest_reviews = (
        reviews.sort_values(["reviewed_at", "review_id"]).groupby("record_id").last()
    )
    labelled = scores.join(latest_reviews, how="inner")
    assert roc_auc(labelled.score, labelled.suspicious.astype(bool)) > 0.75


def test_all_held_out_records_are_scored_without_label_leakage(spark, awkward_dir):
    cutoff = samples.noon_plus(days=1).date()
    records = read_distinct_records(awkward_dir)
    held_out_ids = sorted(records[records.arrived_at >= midnight(cutoff)].record_id)
    purchases = read_purchases(spark, awkward_dir)
    reviews = read_table(spark, awkward_dir, "purchase_reviews")
    with_holdout, without_holdout = (
        as_pandas(
            suspicion.score_purchases(purchases, input_reviews, cutoff), "record_id"
        )
        for input_reviews in (
            reviews,
            reviews.where(~F.col("record_id").isin(held_out_ids)),
        )
    )
    assert (
        list(with_holdout.index) == held_out_ids
        and with_holdout.score.between(0, 1).all()
    )
    np.testing.assert_allclose(with_holdout.score, without_holdout.score)


def test_segmentation_converges_to_compact_clusters(spark, trade_dir):
    accounts = as_pandas(
        segments.reward_customer_segments(spark, trade_dir), "reward_id"
    )
    log_features = np.log1p(accounts[list(segments.FEATURE_COLUMNS)].clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(accounts.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (sq_distances.argmin(axis=1) == accounts.segment).mean() > 0.95
    assigned_sq_distances = sq_distances[np.arange(len(accounts)), accounts.segment]
    assert assigned_sq_distances.sum() < 0.35 * (scaled_features.to_numpy() ** 2).sum()


def test_fewer_accounts_than_segments(spark):
    rows = [make_purchase(1), make_purchase(1), make_purchase(2, price=float("nan"))]
    rows += [
        make_purchase(
            3, last_name=None, quantity=-1, arrived_at=samples.noon_plus(days=-2.9)
        )
    ]
    rows += [make_purchase(4, card_number=None, arrived_at=samples.noon_plus(days=9))]
    accounts = segments.segment_accounts(
        samples.create_dataframe(spark, "purchase_records", rows)
    )
    assert_rows(
        accounts.drop("segment"), [("Voss,Ila", 0, 2, 12), ("null,Ila", 2, 1, -6)]
    )


def sales_around_cutoff(data_dir):
    """Return each customer's pre- and post-cutoff items, and the catalogue sorted by popularity."""
    records = read_distinct_records(data_dir).dropna(
        subset=["customer_id", "item_purchased"]
    )
    sales = records[records.quantity > 0]
    is_train = sales.arrived_at < midnight(recommendations.CUTOFF)
    train_items, held_out_items = (
        sales[mask].groupby("customer_id").item_purchased.agg(set)
        for mask in (is_train, ~is_train)
    )
    buyer_counts = sales[is_train].groupby("item_purchased").customer_id.nunique()
    return (
        train_items,
        held_out_items,
        list(
            buyer_counts[buyer_counts >= 3]
            .sort_values(ascending=False, kind="stable")
            .index
        ),
    )


def test_recommendation_hit_rate_beats_best_seller_baseline(spark, trade_dir):
    recs = recommendations.item_recommendations(spark, trade_dir).toArrow().to_pandas()
    recommended_items = recs.groupby("customer_id").item.agg(set)
    train_items, held_out_items, catalogue = sales_around_cutoff(trade_dir)
    hits = best_seller_hits = 0
    for customer in train_items.index.intersection(held_out_items.index):
        purchased = train_items[customer]
        best_sellers = [
            item for item in catalogue[: len(purchased) + 10] if item not in purchased
        ][:10]
        hits += not held_out_items[customer].isdisjoint(
            recommended_items.get(customer, ())
        )
        best_seller_hits += not held_out_items[customer].isdisjoint(best_sellers)
    assert hits > best_seller_hits


@pytest.mark.parametrize("items", [2, 60])
def test_recommendations_are_unpurchased_items_ranked_by_score(spark, tmp_path, items):
    rng = random.Random(0)
    interactions = [
        (f"buyer{rng.randrange(80)}", rng.randrange(items)) for _ in range(500)
    ]
    interactions += [("house", item) for item in range(1, items)] + [("loner", -1)]
    rows = [
        make_purchase(10_000 + n, customer_id=customer, item_purchased=f"item{item}")
        for n, (customer, item) in enumerate(interactions)
    ]
    samples.add_file(tmp_path, "purchase_records", rows + samples.edge_case_purchases())

    result = recommendations.item_recommendations(spark, str(tmp_path))
    recs = as_pandas(result, "customer_id", "place").reset_index()
    train_items, _, catalogue = sales_around_cutoff(tmp_path)
    for customer, purchased in train_items.items():
        customer_recs = recs[recs.customer_id == customer]
        candidates = set(catalogue) - purchased
        assert (
            len(customer_recs)
            == len(candidates.intersection(customer_recs.item))
            == min(10, len(candidates))
        )
        assert list(customer_recs.place) == list(range(1, len(customer_recs) + 1))
        assert customer_recs.score.is_monotonic_decreasing


def test_recommender_learns_from_long_tail_items(spark):
    baskets = {f"crowd{n}": [f"staple{item}" for item in range(330)] for n in range(8)}
    for category in ("kites", "rakes"):
        for n in range(6):
            baskets[f"{category}{n}"] = [
                "staple0",
                *[f"{category} {k}" for k in range(6) if k != n],
            ]
    interactions = [
        (customer, item) for customer, items in baskets.items() for item in items
    ]
    rows = [
        make_purchase(n, customer_id=c, item_purchased=item)
        for n, (c, item) in enumerate(interactions)
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(recommendations, "TASTES", 3)
        recs = recommendations.recommend_items(
            samples.create_dataframe(spark, "purchase_records", rows)
        )
    top_items = dict(
        collect_rows(recs.where("place = 1").select("customer_id", "item"))
    )
    assert (top_items["kites2"], top_items["rakes4"]) == ("kites 2", "rakes 4")


def test_recommendations_ignore_post_cutoff_purchases_and_row_order(spark):
    rows, _ = samples.generate_training_data(customers=100)
    train_rows = [
        row
        for row in rows[::-1]
        if row["arrived_at"] < midnight(recommendations.CUTOFF)
    ]
    with_holdout, without_holdout = (
        recommendations.recommend_items(
            samples.create_dataframe(spark, "purchase_records", input_rows)
        )
        for input_rows in (rows, train_rows)
    )
    assert_rows(with_holdout, collect_rows(without_holdout))


def test_forecast_beats_seasonal_naive_baseline(spark, trade_dir):
    forecasts = as_pandas(
        forecast.zip_demand_forecast(spark, trade_dir), "zip_code", "forecast_day"
    )
    records = read_distinct_records(trade_dir).dropna(
        subset=["card_number", "purchase_date"]
    )
    counts = (
        records.groupby(["zip_code", records.purchase_date.dt.date]).size().to_dict()
    )
    assert list(forecasts.actual_count) == [
        counts.get(key, 0) for key in forecasts.index
    ]
    baseline = [
        counts.get(
            (
                zip_code,
                forecast.CUTOFF + dt.timedelta((day - forecast.CUTOFF).days % 7 - 7),
            ),
            0,
        )
        for zip_code, day in forecasts.index
    ]
    model_sse, baseline_sse = (
        ((forecasts.actual_count - f) ** 2).sum()
        for f in (forecasts.forecast_count, baseline)
    )
    assert model_sse < 0.8 * baseline_sse


def test_forecast_has_no_leakage_from_forecast_horizon(spark, awkward_dir):
    cutoff = samples.noon_plus(days=1).date()
    purchases = read_purchases(spark, awkward_dir)
    train_purchases = purchases.where(
        F.col("purchase_date") < midnight(cutoff).to_pydatetime()
    )
    with_holdout, without_holdout = (
        as_pandas(
            forecast.forecast_demand(input_purchases, cutoff),
            "zip_code",
            "forecast_day",
        )
        for input_purchases in (purchases, train_purchases)
    )
    assert len(with_holdout) == 3 * 14 and (with_holdout.forecast_count >= 0).all()
    np.testing.assert_allclose(
        with_holdout.forecast_count, without_holdout.forecast_count
    )


def test_return_scores_rank_well_and_are_calibrated(spark, trade_dir):
    customers = as_pandas(
        returns.customer_return_scores(spark, trade_dir), "customer_id"
    )
    assert roc_auc(customers.score, customers.came_back) > 0.8
    assert abs(customers.score.mean() - customers.came_back.mean()) < 0.1

    before_cutoff = F.col("arrived_at") < midnight(returns.CUTOFF).to_pydatetime()
    without_holdout = returns.score_returns(
        read_purchases(spark, trade_dir).where(before_cutoff)
    )
    np.testing.assert_allclose(
        as_pandas(without_holdout, "customer_id").score, customers.score
    )


def test_return_scores_include_exact_features_and_labels(spark, awkward_dir):
    customers = as_pandas(
        returns.customer_return_scores(spark, awkward_dir), "customer_id"
    )
    records = read_distinct_records(awkward_dir).set_index("customer_id")
    age_days = (midnight(returns.CUTOFF) - records.arrived_at) / pd.Timedelta(days=1)
    pre_cutoff_ages = age_days[age_days > 0].groupby("customer_id")
    assert customers.purchase_count.to_dict() == pre_cutoff_ages.size().to_dict()
    assert customers.idle_days.to_dict() == pre_cutoff_ages.min().astype(int).to_dict()
    expected_labels = age_days.between(-28, 0, "right").groupby("customer_id").any()
    assert customers.came_back.to_dict() == expected_labels.to_dict()
    assert customers.score.between(0, 1).all()
