"""Test model quality on held-out days of the stored history, and model behavior on edge cases."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.support import HOUR, make_event, events, make_df, collect_rows
from tillstream.functions.clock import utc_start_of_day
from tillstream.functions.measures import IS_SHOPPING
from tillstream.models.automation import score_automation
from tillstream.models.classifier import evaluate_ranking
from tillstream.models.delay_risk import score_orders
from tillstream.models.forecast import forecast_week
from tillstream.models.propensity import score_sessions
from tillstream.models.recommendations import HitCounts, CategoryAffinityModel
from tillstream.models.similarity import find_similar_products
from tillstream.operators.trends import filter_interactions
from tillstream.plans import learning, trends
from tillstream.sources.tables import read_table
from tillstream.streaming.replay import split_at_timestamps


@pytest.fixture
def tables(data_dir):
    return f"{data_dir}/sf0.1"


@pytest.fixture
def awkward_events(spark, awkward_tables):
    return read_table(spark, awkward_tables, "shop_events")


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    concordant_pairs = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return concordant_pairs / (positives * negatives)


def collect_ranked_lists(df, key_col, item_col, score_col):
    """Return each key's ranked items, asserting consecutive positions and non-increasing scores."""
    ranked_lists = defaultdict(list)
    for key, position, item, score in sorted(
        collect_rows(df, key_col, "position", item_col, score_col)
    ):
        assert position == len(ranked_lists[key]) + 1 and np.isfinite(score)
        assert position == 1 or score <= ranked_lists[key][-1][1]
        ranked_lists[key].append((item, score))
    return {key: [item for item, _ in items] for key, items in ranked_lists.items()}


def test_auc_counts_ties_as_half(spark):
    scored_rows = [(0.1, False), (0.5, False), (0.5, True), (0.9, True)]
    metrics = evaluate_ranking(
        make_df(spark, "score DOUBLE, sold BOOLEAN", scored_rows), "score", "sold"
    )
    assert (metrics.rows, metrics.mean_score, metrics.area_under_roc) == (4, 0.5, 0.875)


def test_purchase_propensity_meets_auc_and_calibration_thresholds(spark, tables):
    scored_pdf = learning.purchase_propensity(spark, tables).toArrow().to_pandas()
    assert len(scored_pdf) >= 2000 and scored_pdf.score.between(0, 1).all()
    assert area_under_roc(scored_pdf.score, scored_pdf.purchased) >= 0.65
    assert scored_pdf.score.mean() == pytest.approx(
        scored_pdf.purchased.mean(), abs=0.03
    )


@pytest.mark.usefixtures("small_keys_are_hot")
def test_session_scores_do_not_leak_future_purchases(spark, data_dir):
    events_df = read_table(spark, f"{data_dir}/sf0.01", "shop_events")
    events_pdf = (
        events_df.dropna(subset=["session_id", "event_time"]).toArrow().to_pandas()
    )
    expected = {}
    for session, rows in events_pdf.sort_values(["event_time", "arrival_id"]).groupby(
        "session_id"
    ):
        action_times = rows.event_time[rows.event_type.isin(["click", "add_to_cart"])]
        if len(action_times) >= 3 and action_times.iloc[2] >= pd.Timestamp(
            "2025-03-24", tz="UTC"
        ):
            purchase_times = rows.event_time[rows.event_type == "purchase"]
            expected[session] = (
                action_times.iloc[2],
                (purchase_times > action_times.iloc[2]).any(),
            )
    scored_rows = collect_rows(score_sessions(events_df, "2025-03-24"))
    assert {
        session: (scored_at, purchased)
        for session, scored_at, purchased, _ in scored_rows
    } == expected

    is_future_purchase = (col("event_type") == "purchase") & (
        col("event_time") >= utc_start_of_day("2025-03-24")
    )
    scores_without_future = collect_rows(
        score_sessions(events_df.where(~is_future_purchase), "2025-03-24"),
        "session_id",
        "score",
    )
    assert dict(scores_without_future) == pytest.approx(
        {row[0]: row[3] for row in scored_rows}
    )


def test_shipment_delay_risk_meets_auc_threshold(spark, tables):
    scored_pdf = learning.shipment_delay_risk(spark, tables).toArrow().to_pandas()
    assert len(scored_pdf) >= 2000 and scored_pdf.risk.between(0, 1).all()
    assert area_under_roc(scored_pdf.risk, scored_pdf.delayed) >= 0.72


def test_order_scores_use_only_data_known_at_order_time(spark):
    def make_order_events(order_id, seconds, category, delayed_at=None):
        purchase = make_event("purchase", seconds, order_id=order_id, category=category)
        delay = make_event(
            "shipment_update",
            delayed_at or 0,
            order_id=order_id,
            shipping_status="delayed",
        )
        return [purchase, delay] if delayed_at else [purchase]

    after_cutoff = 100_000
    known_events = [
        *make_order_events("a", 0, "bulky", 9),
        *make_order_events("b", 0, "bulky", 9),
        *make_order_events("c", 0, "small"),
    ]
    known_events += [
        *make_order_events("x", after_cutoff, "bulky"),
        *make_order_events("y", after_cutoff, "small"),
    ]
    known_events += make_order_events("z", after_cutoff, None)
    future_events = make_order_events("y", after_cutoff + 1, "bulky", after_cutoff + 2)
    future_events += make_order_events("c", after_cutoff, "small", after_cutoff)
    risk_without_future = dict(
        collect_rows(
            score_orders(events(spark, known_events), "2025-03-11"), "order_id", "risk"
        )
    )
    scored = score_orders(
        events(spark, known_events + future_events), "2025-03-11"
    ).toArrow()
    assert (
        risk_without_future["x"] > risk_without_future["z"] > risk_without_future["y"]
    )
    assert dict(collect_rows(scored, "order_id", "risk")) == pytest.approx(
        risk_without_future
    )
    assert dict(collect_rows(scored, "order_id", "delayed")) == {
        "x": False,
        "y": True,
        "z": False,
    }


def test_order_scoring_avoids_join_skew_on_hot_category(spark, join_shares):
    categories = [f"c{n % 150}" if n % 3 else "hot" for n in range(900)]
    orders = [
        make_event("purchase", 100 * n, order_id=f"o{n}", category=category)
        for n, category in enumerate(categories)
    ]
    assert (
        score_orders(events(spark, orders), "2025-03-11").count()
        == 900 - 12 * HOUR // 100
    )
    assert join_shares["category"] < 0.25


def group_products_by_user(events_df):
    products_by_user = defaultdict(set)
    for user, product in collect_rows(
        events_df.where(IS_SHOPPING).select("user_id", "product_id").dropna()
    ):
        products_by_user[user].add(product)
    return products_by_user


def test_recommendations_beat_popularity_baseline(spark, tables):
    train_df, test_df = split_at_timestamps(
        read_table(spark, tables, "shop_events"), utc_start_of_day("2025-03-24")
    )
    train_products = group_products_by_user(train_df)
    test_products = group_products_by_user(test_df)
    user_counts = Counter(
        product for products in train_products.values() for product in products
    )
    by_popularity = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    model = CategoryAffinityModel(train_df)
    ranked_lists = collect_ranked_lists(
        model.recommendations, "user_id", "product_id", "score"
    )
    assert ranked_lists.keys() == train_products.keys()

    evaluated_users = model_hits = popularity_hits = 0
    for user, products in train_products.items():
        assert len(set(ranked_lists[user]) - products) == 10
        new_products = {
            product
            for product in test_products[user] - products
            if product in user_counts
        }
        popular_products = [
            p for p in by_popularity[: len(products) + 10] if p not in products
        ][:10]
        evaluated_users += bool(new_products)
        model_hits += bool(new_products.intersection(ranked_lists[user]))
        popularity_hits += bool(new_products.intersection(popular_products))
    assert model.hits(test_df) == HitCounts(
        evaluated_users, model_hits, popularity_hits
    )
    assert model_hits > 1.2 * popularity_hits


@pytest.mark.usefixtures("small_keys_are_hot")
def test_recommends_all_unseen_products_when_few_remain(awkward_events):
    products_by_user = group_products_by_user(awkward_events)
    all_products = set().union(*products_by_user.values())
    recommendations_df = CategoryAffinityModel(awkward_events).recommendations
    ranked_lists = collect_ranked_lists(
        recommendations_df, "user_id", "product_id", "score"
    )
    for user in products_by_user:
        recommended = ranked_lists.get(user, [])
        unseen = all_products - products_by_user[user]
        assert set(recommended) <= unseen and len(set(recommended)) == min(
            10, len(unseen)
        )


def test_similar_products_tend_to_share_category(spark, tables):
    similar_products = learning.similar_products(spark, tables).toArrow()
    ranked_lists = collect_ranked_lists(
        similar_products, "product_id", "similar_product_id", "similarity"
    )
    assert len(ranked_lists) >= 1000
    for product, neighbours in ranked_lists.items():
        assert len(set(neighbours) & ranked_lists.keys() - {product}) == 5
    assert np.mean(similar_products["same_category"].drop_null().to_pylist()) >= 0.5


def test_products_without_cooccurrence_get_full_similarity_lists(spark):
    session_counts = {"a": 5, "b": 6, "c": 7, "too rare": 4}
    single_click_sessions = [
        make_event(session_id=f"{p}{n}", product_id=p)
        for p in session_counts
        for n in range(session_counts[p])
    ]
    similar_df = find_similar_products(events(spark, single_click_sessions))
    ranked_lists = collect_ranked_lists(
        similar_df, "product_id", "similar_product_id", "similarity"
    )
    assert ranked_lists == {"a": ["b", "c"], "b": ["a", "c"], "c": ["a", "b"]}


def test_segments_have_low_within_cluster_variance(spark, tables):
    shoppers_pdf = learning.shopper_segments(spark, tables).toArrow().to_pandas()
    features = np.log1p(
        shoppers_pdf[["clicks", "add_to_cart", "purchases", "idle_days"]].to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert (
        set(shoppers_pdf.segment) == set(range(5)) and shoppers_pdf.idle_days.min() == 0
    )
    centroids = np.array(
        [features[shoppers_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == shoppers_pdf.segment).mean() >= 0.97
    assert (
        squared_distances[shoppers_pdf.index, shoppers_pdf.segment].sum()
        <= 0.3 * (features**2).sum()
    )


def test_forecast_beats_mean_baseline(spark, tables):
    forecast_pdf = learning.product_demand_forecast(spark, tables).toArrow().to_pandas()
    assert (forecast_pdf.groupby("product_id").day.nunique() == 7).all() and (
        forecast_pdf.forecast >= 0
    ).all()
    squared_errors = (
        (forecast_pdf[["forecast", "baseline"]].sub(forecast_pdf.actual, axis=0)) ** 2
    ).sum()
    assert squared_errors.forecast <= 0.6 * squared_errors.baseline


def test_forecast_does_not_leak_future_data(awkward_events):
    purchases_df = awkward_events.where(
        "event_type = 'purchase' AND product_id IS NOT NULL"
    )
    purchase_counts = Counter(
        (p, time.day)
        for p, time in collect_rows(purchases_df, "product_id", "ingest_time")
    )
    training_days = range(min(day for _, day in purchase_counts), 24)
    forecast_rows = collect_rows(forecast_week(awkward_events, "2025-03-24"))
    for product, day, actual, baseline, _ in forecast_rows:
        assert actual == purchase_counts[product, day.day]
        assert baseline == pytest.approx(
            np.mean([purchase_counts[product, day] for day in training_days])
        )
    train_df, _ = split_at_timestamps(awkward_events, utc_start_of_day("2025-03-24"))
    forecast_without_future = collect_rows(
        forecast_week(train_df, "2025-03-24"), "product_id", "day", "forecast"
    )
    assert sorted(forecast_without_future) == sorted(
        (row[0], row[1], row[4]) for row in forecast_rows
    )


def test_detects_crawler_that_rotates_user_ids(spark, tables):
    events_df = read_table(spark, tables, "shop_events")
    crawler_sessions = set(
        collect_rows(
            events_df.where("user_id = 'u-crawler'").select("session_id").dropna()
        )
    )
    rotation_condition = "user_id = 'u-crawler' AND pmod(hash(session_id), 2) = 0"
    rotated_ids_df = events_df.withColumn(
        "user_id", expr(f"if({rotation_condition}, session_id, user_id)")
    )
    flagged_sessions = set(
        collect_rows(score_automation(rotated_ids_df).where("automated"), "session_id")
    )
    assert len(flagged_sessions & crawler_sessions) >= 0.9 * len(crawler_sessions)
    assert len(flagged_sessions & crawler_sessions) >= 0.9 * len(flagged_sessions)


def test_training_on_labels_detects_bots_with_other_event_rates(spark, tables):
    labels_df = read_table(spark, tables, "session_labels")
    events_df = read_table(spark, tables, "promo_events")
    predictions_df = score_automation(events_df, labels_df.where("NOT held_out"))
    test_labels_df = (
        labels_df.where("held_out")
        .selectExpr("session_id", "automated AS truth")
        .dropna()
    )
    evaluation_pdf = (
        predictions_df.join(test_labels_df, "session_id").toArrow().to_pandas()
    )
    assert area_under_roc(evaluation_pdf.score, evaluation_pdf.truth) >= 0.9
    assert evaluation_pdf.truth[evaluation_pdf.automated].mean() >= 0.85
    assert evaluation_pdf.automated[evaluation_pdf.truth].mean() >= 0.7


def test_human_metrics_and_alerts_exclude_only_automated_sessions(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    predictions_df = learning.automated_traffic_detection(spark, tables)
    automated_sessions = set(
        collect_rows(predictions_df.where("automated"), "session_id")
    )
    clicks_df = read_table(spark, tables, "shop_events").where("event_type = 'click'")
    click_sessions = collect_rows(
        clicks_df.where("product_id IS NOT NULL"), "session_id"
    )
    human_clicks = sum(session not in automated_sessions for session in click_sessions)
    assert 0 < human_clicks < len(click_sessions)
    human_metrics_df = learning.human_daily_metrics(spark, tables)
    assert collect_rows(human_metrics_df.agg(F.sum("clicks"))) == [(human_clicks,)]

    window_counts = Counter()
    interactions_df = filter_interactions(read_table(spark, tables, "shop_events"))
    for session, product, time in collect_rows(
        interactions_df, "session_id", "product_id", "event_time"
    ):
        if (session,) not in automated_sessions:
            window_ends = (
                int(time.timestamp()) // 5 * 5 + offset for offset in (5, 10, 15, 20)
            )
            window_counts.update(f"{product}-{end * 1000}" for end in window_ends)
    human_alerts = dict(
        collect_rows(learning.human_trend_alerts(spark, tables), "row_key", "count")
    )
    assert human_alerts == {
        key: count for key, count in window_counts.items() if count >= 3
    }


def test_bot_with_short_sessions_is_detected_and_excluded_from_alerts(
    spark, data_dir, tmp_path
):
    # Simulate a bot that clicks once per second and rotates its IDs every seven clicks.
    bot_events = [
        make_event(
            seconds=n,
            product_id="pushed",
            user_id=f"guest{n // 7}",
            session_id=f"short{n // 7}",
        )
        for n in range(70)
    ]
    events_df = read_table(spark, f"{data_dir}/sf0.01", "shop_events")
    events_df.union(events(spark, bot_events, -100)).write.parquet(
        f"{tmp_path}/shop_events.parquet"
    )
    predictions_df = learning.automated_traffic_detection(spark, str(tmp_path))
    assert (
        collect_rows(predictions_df.where("session_id LIKE 'short%'"), "automated")
        == [(True,)] * 10
    )
    for plan, expect_alert in (
        (trends.trend_alerts, True),
        (learning.human_trend_alerts, False),
    ):
        assert (
            ("pushed",) in collect_rows(plan(spark, str(tmp_path)), "product_id")
        ) == expect_alert


def test_cooccurring_products_rank_first_even_when_far_apart_in_session(spark):
    sessions = [
        ["A", *(f"rare {n} {step}" for step in range(20)), "Z"] for n in range(6)
    ]
    sessions += [["b", "c"], ["c", "d"], ["d", "b"]] * 7
    clicks = [
        make_event(seconds=step, session_id=str(n), product_id=product)
        for n, session in enumerate(sessions)
        for step, product in enumerate(session)
    ]
    top_matches_df = find_similar_products(events(spark, clicks)).where(
        "position = 1 AND product_id < 'b'"
    )
    assert sorted(collect_rows(top_matches_df)) == [
        (a, 1, b, pytest.approx(1)) for a, b in ("AZ", "ZA")
    ]


def test_recommendations_avoid_join_skew_on_hot_ranks(spark, join_shares):
    clicks = [make_event(user_id=f"u{n}", product_id=f"p{n % 3}") for n in range(900)]
    assert (
        CategoryAffinityModel(events(spark, clicks), limit=2).recommendations.count()
        == 1800
    )
    assert join_shares["overall_rank"] < 0.25 > join_shares["category category_rank"]
