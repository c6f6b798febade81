"""Test sketches against exact results, and models against brute-force results or held-out data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from itertools import combinations, islice, product

import numpy as np
import pytest

from tests import samples
from tests.comparison import assert_matches_sql, connect
from tests.samples import make_message, make_sale
from tillhouse.analytics import queries as analytics
from tillhouse.analytics.sketches import build_buyer_sketches, estimate_distinct_buyers
from tillhouse.models import categories, customers, forecast, queries
from tillhouse.models.metrics import read_metrics, get_default_metrics_store
from tillhouse.models.products import fit_least_squares
from tillhouse.plain_sql import load_statement
from tillhouse.quality.matching import match_customers
from tillhouse.quality.queries import fuzzy_customer_matching
from tillhouse.session import create_small_dataframe
from tillhouse.warehouse.feed import read_feed
from tillhouse.warehouse.model import CUSTOMER


def fetch_exact_results(data_dir, statement_name):
    return connect(data_dir).execute(load_statement(statement_name)).fetchall()


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_buyers_are_within_five_percent(spark, data_dir):
    estimates = sorted(analytics.approx_distinct_buyers(spark, data_dir).collect())
    for estimate, (*group_key, exact_buyers) in zip(
        estimates,
        sorted(fetch_exact_results(data_dir, "exact_distinct_buyers")),
        strict=True,
    ):
        assert list(estimate[:3]) == group_key
        assert abs(estimate.approx_buyers - exact_buyers) <= max(0.05 * exact_buyers, 2)


def test_merged_sketches_are_accurate_at_high_cardinality(spark):
    purchases = spark.range(600_000).selectExpr(
        "'' AS store_country",
        "'' AS customer_first_name",
        "'' AS customer_last_name",
        "string(id % 250000) AS customer_email",
        "concat(id % 7 + 1, '/1/2022') AS sale_date",
    )
    overall = (
        estimate_distinct_buyers(build_buyer_sketches(purchases))
        .filter("period = 'all'")
        .first()
    )
    assert overall.approx_buyers == pytest.approx(250_000, rel=0.05)


def test_quantiles_are_observed_totals_within_rank_tolerance(spark, data_dir):
    estimates = sorted(analytics.approx_check_quantiles(spark, data_dir).collect())
    for estimate, (country, year, totals) in zip(
        estimates, sorted(fetch_exact_results(data_dir, "sorted_checks")), strict=True
    ):
        assert estimate[:3] == (country, year, len(totals))
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[3:], strict=True):
            assert value in totals
            assert bisect_left(totals, value) <= (quantile + 0.001) * len(totals) + 1
            assert bisect_right(totals, value) >= (quantile - 0.001) * len(totals) - 1


def test_volume_model_matches_numpy(spark, data_dir):
    points = np.array(fetch_exact_results(data_dir, "volume_points"), dtype=float)
    design_matrix = np.column_stack([np.ones(len(points)), points[:, :3]])
    fit = queries.sales_volume_model(spark, data_dir).collect()
    assert [row.term for row in fit] == ["intercept", "rating", "reviews", "price"]
    assert [row.coefficient for row in fit] == pytest.approx(
        np.linalg.lstsq(design_matrix, points[:, 3])[0], rel=1e-8
    )
    assert {row.product_count for row in fit} == {len(points)}


@pytest.mark.parametrize(
    "points",
    [
        [],
        [(1, 2, 3), (2, 1, 4)],
        [(n, 0.1, n * n) for n in range(9)],
        [(n, 0.3 * n + 0.1, n * n) for n in range(9)],
    ],
    ids=["empty", "too few", "constant", "collinear"],
)
def test_rank_deficient_fit_returns_no_coefficients(spark, points):
    df = create_small_dataframe(spark, points, "a double, b double, y double")
    assert fit_least_squares(df, ["a", "b"], "y") == (len(points), None)


def test_forecast_covers_holdout_period(spark, data_dir):
    forecasts = queries.category_revenue_forecast(spark, data_dir)
    assert_matches_sql(
        forecasts.drop("forecast_revenue"),
        connect(data_dir),
        load_statement("held_out_revenue"),
    )
    assert np.isfinite([row.forecast_revenue for row in forecasts.collect()]).all()


def test_forecast_beats_baseline(spark, large_dir):
    model_sse, baseline_sse = forecast.sum_squared_errors(
        forecast.backtest(read_feed(spark, large_dir))
    )
    assert model_sse < baseline_sse


def test_forecast_error_is_well_below_baseline_on_500k_rows(spark):
    """Use random synthetic sales over three years and eight categories, with 40% higher volume on weekends."""
    random_dates = spark.range(0, 640_000, numPartitions=8).selectExpr(
        "date_add('2021-01-01', int(rand(1) * 1096)) AS day"
    )
    sales = random_dates.filter("weekday(day) >= 5 OR rand(2) < 1 / 1.4").selectExpr(
        "date_format(day, 'M/d/yyyy') AS sale_date",
        "string(int(8 * pow(rand(3), 2))) AS product_category",
        "round(exp(3 + 0.7 * randn(4)), 2) AS sale_total_price",
    )
    assert sales.count() >= 500_000
    model_sse, baseline_sse = forecast.sum_squared_errors(forecast.backtest(sales))
    assert model_sse <= 0.8 * baseline_sse


def test_models_persist_evaluation_metrics(spark, given_dir):
    metrics = {
        row.metric: row.value
        for row in queries.model_quality(spark, given_dir).collect()
    }
    model_sse, baseline_sse = forecast.sum_squared_errors(
        forecast.backtest(read_feed(spark, given_dir))
    )
    accuracy = categories.accuracy(
        queries.product_category_prediction(spark, given_dir)
    )
    auc = customers.area_under_curve(
        queries.repeat_purchase_prediction(spark, given_dir)
    )
    expected = {
        "squared_error": model_sse,
        "baseline_squared_error": baseline_sse,
        "accuracy": accuracy,
    }
    assert metrics == pytest.approx(expected | {"area_under_curve": auc}, rel=1e-3)
    stored_metrics = read_metrics(
        get_default_metrics_store(spark), "product_category_prediction"
    )
    assert stored_metrics.orderBy("measured_at").collect()[-1].value == accuracy


def test_forecast_does_not_leak_holdout_data(spark):
    def run_backtest(holdout_total, holdout_copies):
        days = [date(2022, 1, 1) + timedelta(offset) for offset in range(100)]
        rows = [
            make_sale(day.weekday() + 1, sale_date=f"{day:%m/%d/%Y}")
            for day in days[:-28]
        ]
        rows += [
            make_sale(holdout_total, sale_date=f"{day:%m/%d/%Y}")
            for day in days[-28::9]
        ] * holdout_copies
        return [
            row.forecast_revenue
            for row in sorted(
                forecast.backtest(samples.make_feed(spark, rows)).collect()
            )
        ]

    assert run_backtest(1, 1) == pytest.approx(run_backtest(9000, 5))


def test_new_product_categories_beat_majority_class_baseline(spark, large_dir):
    predictions = queries.product_category_prediction(spark, large_dir)
    staged_labels = [
        row[2] for row in fetch_exact_results(large_dir, "merged_products")
    ]
    majority_class = max(set(staged_labels) - {""}, key=staged_labels.count)
    true_labels = [
        row.known_category
        for row in predictions.filter("is_new AND known_category != ''").collect()
    ]
    assert len(true_labels) >= 50
    assert (
        categories.accuracy(predictions)
        >= true_labels.count(majority_class) / len(true_labels) + 0.2
    )
    assert predictions.filter("NOT is_new").count() == staged_labels.count("")


def test_category_model_trains_on_staged_products_only(spark):
    def make_product(name, category, description):
        return {
            "product_name": name,
            "product_category": category,
            "product_description": description,
        }

    staged = [
        make_product("A", "Food", "crunchy"),
        make_product("B", "Food", "meaty"),
        make_product("C", "Toy", "squeaky bouncy"),
    ]
    staged += [make_product(None, None, None)]
    incoming = [
        make_product("C", "Zoo", "crunchy"),
        make_product("D", "Zoo", "filler " * 3000 + "Squeaky, bouncy!"),
    ]
    feed = samples.make_feed(spark, [make_sale(**row) for row in staged])
    arrivals = samples.make_arrivals(
        spark,
        [make_message(message_id, **row) for message_id, row in enumerate(incoming)],
    )
    predictions = categories.suggest_categories(feed, arrivals).drop("product_brand")
    assert sorted(predictions.collect()) == [
        ("", False, "", "Food"),
        ("D", True, "Zoo", "Toy"),
    ]


def test_category_model_keeps_rare_terms(spark):
    filler = " ".join(
        map("".join, islice(product("abcdefghijklmnopqrstuvwxyz", repeat=4), 270_000))
    )
    examples = [
        ("Food", f"{filler} crunchy"),
        ("Toy", f"{filler} squeaky"),
        (None, "squeaky"),
    ]
    staged = [
        make_sale(product_brand=label, product_category=label, product_description=text)
        for label, text in examples
    ]
    predictions = categories.suggest_categories(
        samples.make_feed(spark, staged), samples.make_arrivals(spark, [])
    )
    assert [row.predicted_category for row in predictions.collect()] == ["Toy"]


def test_repeat_purchase_scores_rank_repeat_buyers_higher_without_label_leakage(
    spark, given_dir
):
    scores = queries.repeat_purchase_prediction(spark, given_dir)
    expected_sql = (
        f"SELECT * EXCLUDE (spend) FROM ({load_statement('customer_habits')})"
    )
    assert_matches_sql(scores.drop("probability"), connect(given_dir), expected_sql)
    rows = sorted(scores.collect())
    positive_scores, negative_scores = (
        [row.probability for row in rows if row.bought_again == label]
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
    assert auc >= 0.65
    assert customers.area_under_curve(scores) == pytest.approx(auc, abs=0.01)
    scores_without_arrivals = customers.score_repeat_purchases(
        read_feed(spark, given_dir), samples.make_arrivals(spark, [])
    )
    assert [row.probability for row in sorted(scores_without_arrivals.collect())] == [
        row.probability for row in rows
    ]


def test_repeat_purchase_scores_without_training_history(spark):
    scores = customers.score_repeat_purchases(
        samples.make_feed(spark, [make_sale()]),
        samples.make_arrivals(spark, [make_message(1)]),
    )
    assert scores.collect() == [("Ann", "Lee", "ann@example.com", 1, 0, True, 0.5)]


def test_segmentation_converges_to_compact_clusters(spark, data_dir):
    segmented = queries.customer_segments(spark, data_dir)
    expected_sql = (
        f"SELECT * EXCLUDE (bought_again) FROM ({load_statement('customer_habits')})"
    )
    assert_matches_sql(segmented.drop("segment"), connect(data_dir), expected_sql)
    rows = np.array(
        segmented.select("order_count", "spend", "recency_days", "segment").collect()
    )
    points, segments = np.log1p(rows[:, :3].clip(0)), rows[:, 3].astype(int) - 1
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == {0, 1, 2, 3, 4}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.98
    assert ((points - centroids[segments]) ** 2).sum() <= (points**2).sum() / 2


@pytest.mark.parametrize(
    "totals", [[], [1], [1, 1, 2], [1, 1, 1.01, 1.02, 1.03, 9_000_000]]
)
def test_one_segment_per_distinct_point_up_to_cluster_count(spark, totals):
    feed = samples.make_feed(
        spark,
        [make_sale(total, customer_email=str(i)) for i, total in enumerate(totals)],
    )
    assert {row.segment for row in customers.segment_customers(feed).collect()} == set(
        range(1, len(set(totals)) + 1)
    )


def test_clustering_raises_when_not_converged(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(customers, "MAX_STEPS", 1)
    monkeypatch.setattr(customers, "MAX_STARTS", 1)
    with pytest.raises(customers.ConvergenceError):
        queries.customer_segments(spark, awkward_dir)


def make_customer_sale(
    first_name, last_name, email, age=40, postal_code="11111", pet_name="Rex"
):
    attributes = {
        "customer_age": age,
        "customer_postal_code": postal_code,
        "customer_pet_name": pet_name,
    }
    return make_sale(customer=(first_name, last_name, email), **attributes)


@pytest.fixture
def crowd():
    """Return sales for unrelated customers whose shared placeholder email must not cause a match."""
    placeholder_email = "none@example.com"
    return [
        make_customer_sale(
            f"{n**7:x}", f"{n**9:o}", placeholder_email, n % 70, f"{n**3}", f"{n**5:x}"
        )
        for n in range(99, 400)
    ]


def test_same_name_customers_do_not_match_or_mask_true_duplicate(spark, crowd):
    duplicates = [
        make_customer_sale("John", "Smith", email, age=25)
        for email in ("john@example.com", "smithy@example.org")
    ]
    older_relative = make_customer_sale("John", "Smith", "a.senior@example.net", age=70)
    same_name_rows = [
        make_customer_sale(
            "John", "Smith", f"k{n**9:x}@example.com", 30 + 5 * n, f"{n**8 + 7**9}"
        )
        for n in range(7)
    ]
    same_name_rows += [
        make_customer_sale(
            "John", "Smith", f"m{n**9:x}@example.com", 5 * n, f"{n**8 + 5**9}"
        )
        for n in range(16, 22)
    ]
    pairs = match_customers(
        samples.make_feed(spark, [*crowd, *duplicates, older_relative, *same_name_rows])
    )
    matches = pairs.filter("is_match").select("email_1", "email_2")
    assert matches.collect() == [("john@example.com", "smithy@example.org")]


def test_fuzzy_matching_tolerates_typos_without_false_positives(spark, crowd):
    duplicates = [
        make_customer_sale("Zoé", "Miller", "zm@example.com"),
        make_customer_sale(
            " ZOE\N{COMBINING ACUTE ACCENT} Ann", "Milelr", "ZM@example.com", age=41
        ),
        make_customer_sale("Zoe", "Ann Miller", None, age=999),
        make_customer_sale("Zoé", "Baker", "zoe.baker@example.org"),
    ]
    relative = make_customer_sale(
        "Joe", "Miller", "joe@example.net", age=12, pet_name="Bubbles"
    )
    pairs = match_customers(samples.make_feed(spark, [*crowd, *duplicates, relative]))
    matched_keys = {
        key
        for pair in pairs.filter("is_match").collect()
        for key in (pair[:3], pair[3:6])
    }
    assert matched_keys == {
        tuple(map(row.get, CUSTOMER.natural_key)) for row in duplicates
    }
    assert pairs.count() < len(crowd)


def test_skewed_bucket_scores_all_pairs_including_misspelled_keys(spark, crowd):
    # One synthetic customer with more keys than fit in a tile, plus two records with a typo and a null or mismatched age.
    skewed_rows = [
        make_customer_sale("Marianne", "Miller", f"m{n**9:x}@example.com")
        for n in range(20, 90)
    ]
    typo_rows = [
        make_customer_sale("Marianen", "Baker", "b@example.org", None),
        make_customer_sale("Mariane", "Cook", "cook@example.net", 41),
    ]
    pairs = match_customers(
        samples.make_feed(spark, [*crowd, *skewed_rows, *typo_rows]), review_from=0.0
    )
    scored_pairs = [
        frozenset(pair) for pair in pairs.select("email_1", "email_2").collect()
    ]
    emails = {row["customer_email"] for row in (*skewed_rows, *typo_rows)}
    relevant_pairs = [pair for pair in scored_pairs if pair <= emails]
    assert len(relevant_pairs) == 72 * 71 // 2
    assert set(relevant_pairs) == set(map(frozenset, combinations(emails, 2)))


def test_fuzzy_matches_agree_with_source_customer_ids(spark, large_dir):
    """Use each key's most frequent ``sale_customer_id`` as proxy ground truth, since the matcher never reads it."""
    id_cursor = connect(large_dir).execute(
        f"""SELECT customer_first_name, customer_last_name, customer_email, mode(sale_customer_id)
            FROM ({load_statement("conformed_feed")}) WHERE sale_customer_id > 1000 GROUP BY ALL"""
    )
    id_by_key = {row[:3]: row[3] for row in id_cursor.fetchall()}
    pairs = [
        (row[:3], row[3:6])
        for row in fuzzy_customer_matching(spark, large_dir)
        .filter("is_match")
        .collect()
    ]
    correct_by_pair = {
        pair: id_by_key[pair[0]] == id_by_key[pair[1]]
        for pair in pairs
        if pair[0] in id_by_key and pair[1] in id_by_key
    }
    _, key_counts = np.unique(list(id_by_key.values()), return_counts=True)
    true_positive_keys = {
        key
        for pair, is_correct in correct_by_pair.items()
        if is_correct
        for key in pair
    }
    assert np.mean(list(correct_by_pair.values())) >= 0.95
    assert len(true_positive_keys) >= 0.9 * key_counts[key_counts > 1].sum()
