"""Test models for holdout performance against baselines, data leakage and edge-case handling."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from cartloom import schema
from cartloom.models import delivery_time, forecasting, repeat_purchase
from cartloom.models.review_text import ReviewTextModel
from cartloom.models.topics import discover_topics
from cartloom.models.training import compute_training_cutoff
from cartloom.operators import demand
from cartloom.plans.features.jobs import category_embeddings
from cartloom.plans.forecasts import jobs as forecasts
from cartloom.plans.geography.jobs import customer_demand_zones
from cartloom.plans.logistics.jobs import predict_delivery_time
from cartloom.plans.reviews import jobs as reviews
from cartloom.sources.exports import read_exports
from cartloom.sources.run_log import Run, RunLog
from tests.job_runs import assert_result_schema
from tests.support import (
    assert_same_rows,
    create_dataframe,
    rows_to_dicts,
    read_rows,
    run_reference_query,
    settings,
    write_exports,
)

DELIVERY_TABLES = (
    schema.ORDERS,
    schema.ITEMS,
    schema.CUSTOMERS,
    schema.SELLERS,
    schema.PRODUCTS,
    schema.GEOLOCATION,
)


def get_latest_run(warehouse):
    run = max(RunLog(warehouse).read().collect())
    return json.loads(run.params), json.loads(run.metrics)


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def create_time_series_df(spark, values):
    rows = [
        ("s", date(2024, 1, 1) + timedelta(i), float(value))
        for i, value in enumerate(values)
    ]
    return spark.createDataFrame(rows, "series string, date date, value double")


def test_run_log_increments_ids_and_defaults_timestamp(spark, warehouse):
    run_log = RunLog(warehouse)
    assert run_log.record(Run("first", time=datetime(2024, 1, 2, 3))) == [1]
    # The truncated JSON is synthetic test data.
    historical_runs = rows_to_dicts("run_id params", (7, "{}"), (9, '{"depth": '))
    assert (
        run_log.adopt(create_dataframe(spark, schema.MODEL_RUNS, historical_runs)) == 1
    )
    assert run_log.record(Run("a", {"depth": 2}), Run("b", metrics={"mae": 0.5})) == [
        8,
        9,
    ]
    first_run, _, run_a, run_b = sorted(run_log.read().collect())
    assert first_run == (1, "first", datetime(2024, 1, 2, 3), None, None)
    assert (json.loads(run_a.params), json.loads(run_b.metrics)) == (
        {"depth": 2},
        {"mae": 0.5},
    )
    assert abs(run_a.run_timestamp - datetime.now()) < timedelta(days=1)


@pytest.mark.parametrize(
    ("days", "cutoff"), [([1, 2, 3, 4, 5], 4), ([1, 1, 1, 9], 9), ([], None)]
)
def test_training_cutoff_covers_at_least_80_percent_of_rows(spark, days, cutoff):
    examples_df = spark.createDataFrame(
        [(date(2024, 1, day),) for day in days], "day date"
    )
    assert compute_training_cutoff(examples_df, "day") == (
        cutoff and date(2024, 1, cutoff)
    )


def test_forecast_reproduces_weekly_seasonality(spark):
    weekly_pattern = [9, 8, 7, 6, 5, 0, 2]
    forecast_df = forecasting.predict(
        forecasting.fit(create_time_series_df(spark, weekly_pattern * 6))
    ).orderBy("date")
    assert [row.forecast for row in forecast_df.collect()] == pytest.approx(
        weekly_pattern * 4
    )


def test_undamped_forecast_extrapolates_linear_trend(spark):
    undamped_params = forecasting.Hyperparameters(damping=1.0)
    models_df = forecasting.fit(
        create_time_series_df(spark, range(1000, 1210)), [undamped_params]
    )
    forecast = [
        row.forecast for row in forecasting.predict(models_df).orderBy("date").collect()
    ]
    assert forecast == pytest.approx(list(range(1210, 1238)), rel=0.005)


def test_forecast_ignores_outlier_but_preserves_intermittent_demand(spark):
    def compute_mean_forecast(values):
        forecast_df = forecasting.predict(
            forecasting.fit(create_time_series_df(spark, values))
        )
        return forecast_df.agg(avg("forecast")).first()[0]

    assert compute_mean_forecast([9, 11] * 50 + [500, 9, 11]) == pytest.approx(
        10, rel=0.02
    )
    assert compute_mean_forecast(([0] * 10 + [1] + [0] * 9) * 21) == pytest.approx(
        1 / 20, rel=0.1
    )


def test_holdout_values_do_not_leak_into_holdout_forecasts(spark, warehouse):
    def forecast_holdout(values):
        forecast_df = forecasting.forecast_and_test(
            warehouse, "forecasts", create_time_series_df(spark, values)
        )
        return (
            forecast_df.where("phase = 'holdout'")
            .select("forecast_date", "forecast")
            .collect()
        )

    history = Random(1).choices(range(50), k=28)
    assert len(forecast_holdout(history + [0] * 28)) == 28
    assert_same_rows(
        forecast_holdout(history + [0] * 28), forecast_holdout(history + [10**6] * 28)
    )
    assert (
        forecast_holdout(history + [0] * 27)
        == []
        == warehouse.read("forecasts").collect()
    )


def test_daily_forecasts_beat_recent_mean_baseline(spark, large_dir, warehouse):
    result_pdf = forecasts.forecast_daily_demand(
        spark, large_dir, warehouse.root
    ).toPandas()
    series_pdf = forecasts.daily_forecast_features(spark, large_dir).toPandas()
    assert list(result_pdf.groupby(["target", "phase"]).size()) == [28] * 4
    assert (result_pdf.actual.isna() == (result_pdf.phase == "future")).all()
    for target, holdout_pdf in result_pdf[result_pdf.phase == "holdout"].groupby(
        "target"
    ):
        values = (
            series_pdf[series_pdf.target == target]
            .sort_values("order_date")
            .value.to_numpy()
        )
        assert list(holdout_pdf.sort_values("forecast_date").actual) == list(
            values[-28:]
        )
        baseline = values[-56:-28].mean()
        assert (holdout_pdf.forecast - holdout_pdf.actual).abs().mean() < (
            baseline - holdout_pdf.actual
        ).abs().mean()
    logged_runs = RunLog(warehouse).read().collect()
    assert {run.model_name for run in logged_runs} == set(demand.DAILY_TARGETS)


def test_category_forecasts_beat_seasonal_naive_baseline(spark, large_dir, warehouse):
    result_pdf = forecasts.forecast_category_demand(
        spark, large_dir, warehouse.root
    ).toPandas()
    tables = read_exports(
        spark, large_dir, schema.ITEMS, schema.ORDERS, schema.PRODUCTS
    )
    series_pdf = demand.build_category_series(*tables).toPandas()
    units = series_pdf.pivot(index="date", columns="series", values="value").to_numpy()
    assert len(result_pdf) == units[-28:].size and (result_pdf.forecast >= 0).all()
    model_rmse = rmse(result_pdf.forecast - result_pdf.actual)
    assert model_rmse < rmse(np.tile(units[-35:-28], (4, 1)) - units[-28:])
    assert get_latest_run(warehouse)[1]["rmse"] == pytest.approx(model_rmse)


def test_tuning_logs_all_trials_and_saves_best_models(spark, sample_dir, warehouse):
    trials_pdf = forecasts.tune_forecast_models(
        spark, sample_dir, warehouse.root
    ).toPandas()
    assert len(trials_pdf) == 2 * len(forecasting.SEARCH_GRID)
    logged_runs = (
        RunLog(warehouse)
        .read()
        .where(col("params").contains("half_life_days"))
        .collect()
    )
    assert sorted(json.loads(run.metrics)["mae"] for run in logged_runs) == sorted(
        trials_pdf.mae
    )
    best_pdf = trials_pdf[trials_pdf.is_best]
    assert dict(zip(best_pdf.target, best_pdf.mae, strict=True)) == dict(
        trials_pdf.groupby("target").mae.min()
    )
    models_df = warehouse.read("daily_demand_models")
    assert_same_rows(
        (row[:3] for row in models_df.collect()), (row[:3] for row in best_pdf.values)
    )
    assert forecasting.predict(models_df).count() == 2 * forecasting.HORIZON_DAYS


@pytest.mark.parametrize(
    ("size", "min_f1", "max_error"), [("sample", 0.5, 1.0), ("large", 0.7, 0.75)]
)
def test_review_models_meet_holdout_metric_thresholds(
    spark, request, warehouse, size, min_f1, max_error
):
    data_dir = request.getfixturevalue(f"{size}_dir")
    predictions_pdf = reviews.classify_review_sentiment(
        spark, data_dir, warehouse.root
    ).toPandas()
    true_positives = predictions_pdf[
        predictions_pdf.sentiment == predictions_pdf.predicted
    ].sentiment.value_counts()
    f1_denominators = (
        predictions_pdf.sentiment.value_counts()
        + predictions_pdf.predicted.value_counts()
    )
    macro_f1 = (2 * true_positives / f1_denominators).sum() / 3
    assert macro_f1 >= min_f1 and get_latest_run(warehouse)[1][
        "macro_f1"
    ] == pytest.approx(macro_f1)
    assert predictions_pdf.confidence.between(0, 1).all()

    scores_pdf = reviews.predict_review_score(
        spark, data_dir, warehouse.root
    ).toPandas()
    examples_pdf = reviews.review_sentiment_labels(spark, data_dir).toPandas()
    assert 0.19 < len(scores_pdf) / len(examples_pdf) <= 0.2
    training_mean = examples_pdf[
        ~examples_pdf.review_id.isin(scores_pdf.review_id)
    ].review_score.mean()
    baseline_rmse = rmse(scores_pdf.review_score - training_mean)
    assert (
        rmse(scores_pdf.review_score - scores_pdf.predicted_score)
        < max_error * baseline_rmse
    )
    assert scores_pdf.predicted_score.between(1, 5).all()


def test_saved_review_model_normalizes_text_and_excludes_holdout_data(
    spark, warehouse, tmp_path
):
    # The review messages are synthetic test data.
    training_rows = [
        (score, text, "2024-01-01") for score, text in [(5, "otimo"), (1, "ruim")] * 10
    ]
    rows = [
        (str(i), *row)
        for i, row in enumerate(training_rows + [(1, "otimo novo", "2024-02-01")] * 5)
    ]
    columns = "review_id review_score review_comment_message review_creation_date"
    data_dir = write_exports(tmp_path, order_reviews=rows_to_dicts(columns, *rows))
    holdout_rows = reviews.classify_review_sentiment(
        spark, data_dir, warehouse.root
    ).collect()
    assert [row.predicted for row in holdout_rows] == ["positive"] * 5

    model = ReviewTextModel.load(spark, get_latest_run(warehouse)[0]["model_path"])
    messages = [("otimo",), (" ÓTIMO ",), ("o\u0301timo",), ("novo",), ("",)]
    predictions_df = model.predict(
        spark.createDataFrame(messages, "review_comment_message string")
    )
    scores = {row[:1]: row.predicted_score for row in predictions_df.collect()}
    plain, uppercase, decomposed, unseen, blank = map(scores.get, messages)
    assert plain == uppercase == decomposed > 4
    assert unseen == blank == pytest.approx(3)


def test_review_model_does_not_truncate_vocabulary(spark):
    # Each synthetic message is a single unique word.
    columns = [
        "concat('w', id) AS review_comment_message",
        "1 + id % 2 * 4 AS review_score",
    ]
    examples_df = spark.range(300_000).selectExpr(*columns)
    predictions_df = ReviewTextModel.train(examples_df).predict(examples_df)
    assert (
        predictions_df.where("(review_score - 3) * (predicted_score - 3) > 0").count()
        == 300_000
    )


def test_repeat_purchase_model_meets_auc_threshold_and_beats_constant_baseline(
    spark, large_dir, warehouse
):
    predictions_pdf = forecasts.predict_repeat_purchase(
        spark, large_dir, warehouse.root
    ).toPandas()
    labels = predictions_pdf.bought_again
    n_positives = predictions_pdf.bought_again.sum()
    mean_positive_rank = predictions_pdf.probability.rank()[labels].mean()
    auc = (mean_positive_rank - (n_positives + 1) / 2) / (
        len(predictions_pdf) - n_positives
    )
    assert auc >= 0.75 and get_latest_run(warehouse)[1]["roc_auc"] == pytest.approx(
        auc, abs=0.01
    )
    assert ((predictions_pdf.probability - labels) ** 2).mean() < labels.var(ddof=0)
    purchase_history_sql = """
        WITH purchases AS (
            SELECT customer_unique_id, order_purchase_timestamp::DATE AS day,
                   max(day) OVER () - 90 AS cutoff
            FROM shop_orders JOIN customers USING (customer_id)
            WHERE order_status NOT IN ('canceled', 'unavailable'))
        SELECT customer_unique_id, count(*) FILTER (day <= cutoff) AS n_orders,
               min(cutoff - day) FILTER (day <= cutoff), bool_or(day > cutoff)
        FROM purchases GROUP BY ALL HAVING n_orders > 0"""
    actual_rows = predictions_pdf.drop(columns="probability").itertuples(index=False)
    assert_same_rows(actual_rows, run_reference_query(purchase_history_sql, large_dir))


def test_post_cutoff_purchases_do_not_leak_into_probabilities(spark, warehouse):
    def predict_probabilities(post_cutoff):
        rows = [
            (f"p{n}", date(2024, 1, 1) + timedelta(day), 1, 9.0)
            for n, day in pre_cutoff + post_cutoff
        ]
        ddl = "customer_unique_id string, day date, n_orders bigint, spend double"
        predictions_df = repeat_purchase.train_and_test(
            warehouse, spark.createDataFrame(rows, ddl)
        )
        return [row.probability for row in sorted(predictions_df.collect())]

    rng = Random(1)
    pre_cutoff = [(rng.randrange(150), rng.randrange(271)) for _ in range(400)]
    all_customer_purchases = [
        (customer, 360 - customer % 90) for customer in range(200)
    ]
    assert predict_probabilities([(0, 360)]) == pytest.approx(
        predict_probabilities(all_customer_purchases), abs=1e-3
    )


def test_delivery_model_beats_median_baseline_without_leakage(
    spark, large_dir, warehouse
):
    result_df = predict_delivery_time(spark, large_dir, warehouse.root)
    params, metrics = get_latest_run(warehouse)
    delivery_intervals = [
        (
            order["order_purchase_timestamp"].date(),
            order["order_delivered_customer_date"].date(),
        )
        for order in read_rows(large_dir, schema.ORDERS)
        if order["order_status"] == "delivered"
        and order["order_delivered_customer_date"]
    ]
    cutoff = sorted(delivery_intervals)[(4 * len(delivery_intervals) - 1) // 5][0]
    training_durations = [
        (end - start).days
        for start, end in delivery_intervals
        if max(start, end) <= cutoff
    ]
    assert params["n_training"] == len(training_durations)
    result_pdf = result_df.toPandas()
    assert len(result_pdf) == sum(start > cutoff for start, _ in delivery_intervals)
    assert metrics["mae"] == pytest.approx(
        (result_pdf.predicted_days - result_pdf.actual_days).abs().mean()
    )
    assert (
        metrics["mae"]
        <= 0.92 * (result_pdf.actual_days - np.median(training_durations)).abs().mean()
    )

    orders_df, items_df, *lookup_dfs = read_exports(spark, large_dir, *DELIVERY_TABLES)
    holdout_df = orders_df.join(result_df, "order_id", "left_semi")
    as_of_purchase_df = holdout_df.select(schema.ORDERS.required_columns)
    features_df = delivery_time.build_order_features(
        as_of_purchase_df, items_df.drop("shipping_limit_date"), *lookup_dfs
    )
    rescored_df = delivery_time.DeliveryTimeModel.load(
        spark, params["model_path"]
    ).predict(features_df)
    assert_same_rows(
        *(
            df.select("order_id", "predicted_days").collect()
            for df in (rescored_df, result_df)
        )
    )


@pytest.mark.parametrize("size", ["sample", "large"])
def test_demand_zones_are_compact_converged_and_deterministic(spark, request, size):
    data_dir = request.getfixturevalue(f"{size}_dir")
    zones_pdf = (
        customer_demand_zones(spark, data_dir).toPandas().sort_values("zip_prefix")
    )
    points = zones_pdf[["lat", "lng"]].to_numpy()
    centroids = zones_pdf[["zone_lat", "zone_lng"]].to_numpy()
    weights = zones_pdf.n_customers.to_numpy()
    assert zones_pdf.zone.nunique() >= 18 and zones_pdf.zone.between(0, 19).all()
    sq_dist_to_assigned = ((points - centroids) ** 2).sum(axis=1)
    sq_dist_to_centroids = ((points[:, None] - np.unique(centroids, axis=0)) ** 2).sum(
        axis=2
    )
    assert sq_dist_to_assigned == pytest.approx(sq_dist_to_centroids.min(axis=1))
    sq_dist_to_global_mean = ((points - np.average(points, 0, weights)) ** 2).sum(
        axis=1
    )
    assert weights @ sq_dist_to_assigned <= 0.15 * weights @ sq_dist_to_global_mean
    for member_indices in zones_pdf.groupby("zone").indices.values():
        weighted_mean = np.average(points[member_indices], 0, weights[member_indices])
        assert np.linalg.norm(weighted_mean - centroids[member_indices[0]]) < 0.05

    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_pdf = (
            customer_demand_zones(spark, data_dir).toPandas().sort_values("zip_prefix")
        )
    assert list(rerun_pdf.zone) == list(zones_pdf.zone)


def test_co_purchased_categories_have_higher_cosine_similarity(spark, data_dir):
    products = read_rows(data_dir, schema.PRODUCTS)
    category_by_product = {
        product["product_id"]: product["product_category_name"] for product in products
    }
    baskets = defaultdict(set)
    for item in read_rows(data_dir, schema.ITEMS):
        baskets[item["order_id"]] |= {category_by_product.get(item["product_id"])} - {
            None
        }
    rows = category_embeddings(spark, data_dir).collect()
    assert {name: n for name, n, _ in rows} == Counter(
        c for b in baskets.values() for c in b
    )
    vectors = {name: np.array(embedding) for name, _, embedding in rows}
    assert all(v.shape == (8,) and v @ v == pytest.approx(1) for v in vectors.values())

    pairs = [basket for basket in baskets.values() if len(basket) == 2]
    if len(pairs) >= 200:
        co_purchase_similarity = np.mean([vectors[a] @ vectors[b] for a, b in pairs])
        baseline_similarity = np.mean(
            [vectors[a] @ vectors[b] for a, b in combinations(vectors, 2)]
        )
        assert co_purchase_similarity > baseline_similarity + 0.3


def test_topic_model_recovers_known_topics_and_excludes_sentiment_words(
    spark, warehouse
):
    # Each synthetic message has terms from one topic, a stop word and a sentiment word.
    rng = Random(1)
    rows = []
    for i in range(1500):
        topic_name, score = rng.choice(["box", "late", "size", "price"]), rng.choice(
            [1, 5]
        )
        terms = [f"{topic_name}{rng.randrange(12)}" for _ in range(4)]
        rows.append((str(i), score, " ".join(["the", *terms, f"mood{score}{i % 5}"])))
    columns = "review_id review_score review_comment_message"
    reviews_df = create_dataframe(spark, schema.REVIEWS, rows_to_dicts(columns, *rows))
    topics = discover_topics(warehouse, reviews_df).collect()
    topic_names = [
        {word.rstrip("0123456789") for word in topic.top_words.split()}
        for topic in topics
    ]
    assert sorted(map(sorted, topic_names)) == [["box"], ["late"], ["price"], ["size"]]
    assert sum(topic.n_reviews for topic in topics) == len(rows)
    assert sum(topic.review_share for topic in topics) == pytest.approx(1)


@pytest.mark.parametrize(("n_topics", "n_words"), [(12, 120), (40, 10)])
def test_topic_model_recovers_all_topics_and_terms_at_scale(
    spark, warehouse, n_topics, n_words
):
    # Each synthetic message has either terms from one topic or no informative terms.
    rng = Random(1)
    messages = ["", "unheard of", "?"] + [
        " ".join(f"t{i % n_topics}w{word}" for word in rng.sample(range(n_words), 6))
        for i in range(6000)
    ]
    rows = rows_to_dicts(
        "review_id review_comment_message",
        *((str(n), m) for n, m in enumerate(messages)),
    )
    topics_df = discover_topics(
        warehouse, create_dataframe(spark, schema.REVIEWS, rows)
    ).orderBy("topic")
    unassigned, *topics = topics_df.collect()
    assert unassigned[:4] == (None, "", 3, pytest.approx(3 / len(messages)))
    assert [topic.n_reviews for topic in topics] == [6000 // n_topics] * n_topics
    for topic in topics:
        assert len({word.split("w")[0] for word in topic.top_words.split()}) == 1
    assert get_latest_run(warehouse)[1]["n_words"] == n_topics * n_words


def test_shared_terms_do_not_merge_topics(spark, sample_dir):
    topics = (
        reviews.review_topics(spark, sample_dir).where("topic IS NOT NULL").collect()
    )
    assert len(topics) == 6 and min(topic.review_share for topic in topics) > 0.05


@pytest.fixture(scope="module")
def minimal_dir(tmp_path_factory):
    """Write five orders, all delivered after the last purchase, and one row per remaining table."""
    orders = [
        (f"o{day}", "delivered", f"2024-01-0{day}", "2024-02-01") for day in range(1, 6)
    ]
    columns = (
        "order_id order_status order_purchase_timestamp order_delivered_customer_date"
    )
    tables = {table.name: [{}] for table in schema.SOURCE_TABLES}
    tables["shop_orders"] = rows_to_dicts(columns, *orders)
    tables["order_reviews"] = [{"review_comment_message": ""}]
    return write_exports(tmp_path_factory.mktemp("minimal"), **tables)


@pytest.mark.parametrize("kind", ["awkward", "minimal", "empty"])
@pytest.mark.parametrize(
    ("job", "output"),
    [
        (forecasts.forecast_daily_demand, "forecast"),
        (forecasts.forecast_category_demand, "forecast"),
        (forecasts.tune_forecast_models, "mae"),
        (forecasts.predict_repeat_purchase, "probability"),
        (reviews.classify_review_sentiment, "confidence"),
        (reviews.predict_review_score, "predicted_score"),
        (reviews.review_topics, "review_share"),
        (predict_delivery_time, "predicted_days"),
        (customer_demand_zones, "zone"),
    ],
)
def test_output_is_finite_and_non_negative_for_edge_case_input(
    spark, request, kind, job, output
):
    result_df = job(spark, request.getfixturevalue(f"{kind}_dir"))
    assert_result_schema(job, result_df)
    rows = result_df.collect()
    assert all(0 <= row[output] < float("inf") for row in rows)
    assert kind != "empty" or not rows
