"""Check models against brute-force results if the solution is unique, otherwise on held-out data."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickloom import Warehouse
from clickloom.models import classifiers, regressions, reranking, uplift
from clickloom.plans import models
from clickloom.plans.reviews import APPROVED, REVIEW_RATINGS_SQL
from clickloom.plans.search import CLICKED_IMPRESSIONS_SQL
from clickloom.plans.traffic import HAS_ORDERED, page_importance
from clickloom.sources.literals import create_literal_df
from tests.rows import (
    at,
    order_line,
    pageview,
    price,
    product_view,
    results_page,
    search,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, get_sample_dir


@pytest.fixture(params=["sample", "messy"])
def folder(request, messy_dir):
    return get_sample_dir("sf0.001") if request.param == "sample" else messy_dir


def compute_roc_auc(labels, scores):
    labelled_pdf = pd.DataFrame({"label": labels, "score": scores}).dropna()
    ranks = labelled_pdf.score.rank()
    is_positive = labelled_pdf.label == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.mark.parametrize(
    "job, least_area",
    [
        (models.bot_classifier, 0.78),
        (models.order_propensity, 0.6),
        (models.review_recommend_classifier, 0.8),
    ],
)
def test_classifier_meets_min_auc_on_held_out_rows(spark, job, least_area):
    keys, labels, scores = zip(
        *collect_sorted_rows(job(spark, get_sample_dir("sf0.1")))
    )
    assert len(set(keys)) == len(keys)
    assert all(key % 5 == 0 or label is None for key, label in zip(keys, labels))
    assert compute_roc_auc(labels, scores) >= least_area
    assert np.mean(scores) == pytest.approx(pd.Series(labels).mean(), abs=0.05)


def assert_same_scores(left_df, right_df):
    left_rows = collect_sorted_rows(left_df.drop("label"))
    right_rows = collect_sorted_rows(right_df.drop("label"))
    assert left_rows and all(0 <= score <= 1 for _, score in left_rows)
    assert dict(left_rows) == pytest.approx(dict(right_rows), abs=1e-6)


def test_bot_scores_ignore_held_out_labels(spark, messy_dir):
    warehouse = Warehouse.in_folder(spark, messy_dir)
    flipped_flag = F.expr(
        "if(session_key % 5 = 0, 1 - session_bot_flag, session_bot_flag)"
    )
    flipped_df = warehouse.sessions.withColumn("session_bot_flag", flipped_flag)
    assert_same_scores(
        classifiers.bot_scores(warehouse.pageviews, warehouse.sessions),
        classifiers.bot_scores(warehouse.pageviews, flipped_df),
    )


def test_order_scores_ignore_later_pages_and_held_out_orders(spark, messy_dir):
    warehouse = Warehouse.in_folder(spark, messy_dir)
    first_pages_df = warehouse.pageviews.where("clickstream_visit_page_num <= 3")
    assert_same_scores(
        classifiers.order_scores(warehouse.pageviews, warehouse.checkouts),
        classifiers.order_scores(
            first_pages_df, warehouse.checkouts.where("session_key % 5 != 0")
        ),
    )


def test_review_scores_ignore_case_and_held_out_labels(spark, messy_dir):
    reviews_df = Warehouse.in_folder(spark, messy_dir).reviews
    masked_flag = F.expr("if(sku_review_id % 5 = 0, 0, product_recommended_flag)")
    modified_df = reviews_df.withColumns(
        {"review_text": F.upper("review_text"), "product_recommended_flag": masked_flag}
    )
    assert_same_scores(
        classifiers.recommend_scores(reviews_df),
        classifiers.recommend_scores(modified_df),
    )


def test_single_class_training_data_falls_back_to_prior(spark, shop):
    views = [pageview(at("10:00"), session_key=key) for key in (1, 2, 5)]
    assert collect_sorted_rows(
        models.order_propensity(spark, shop(session_pageview=views))
    ) == [(5, 0, 0.25)]


def test_segments_are_compact_and_match_nearest_centroid(spark):
    visitors_pdf = models.visitor_segments(spark, get_sample_dir("sf0.01")).toPandas()
    log_features = np.log1p(
        visitors_pdf[["sessions", "page_views", "products", "order_count"]]
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(visitors_pdf.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.sum(axis=1).sort_values().index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == visitors_pdf.segment).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(points)), visitors_pdf.segment].sum()
        <= 0.35 * points.size
    )


def test_segments_count_distinct_activity(spark, messy_dir):
    expected = run_sql(
        messy_dir,
        """select visitor_key, count(distinct page.session_key),
                  count(distinct (page.session_key, clickstream_visit_page_num)),
                  count(distinct page.product), count(distinct order_id)
           from session_pageview page left join checkout_lines using (visitor_key)
           where visitor_key is not null group by all""",
    )
    assert_same_rows(
        collect_sorted_rows(models.visitor_segments(spark, messy_dir).drop("segment")),
        expected,
    )


def get_viewed_products(data_dir, comparison_op):
    return {
        visitor: set(products)
        for visitor, products in run_sql(
            data_dir,
            f"""select visitor_key, list(product) from session_pageview
                where page_template = 'prod_page' and visitor_key is not null
                  and product is not null and session_pageview_date_key {comparison_op} 20201014
                group by all""",
        )
    }


def collect_recommendations(spark, data_dir):
    recommendations = defaultdict(list)
    for visitor, *entry in collect_sorted_rows(
        models.product_recommendations(spark, data_dir)
    ):
        recommendations[visitor].append(entry)
    return recommendations


def test_recommendations_are_unseen_complete_and_sorted(spark, folder):
    history = get_viewed_products(folder, "<")
    recommendations = collect_recommendations(spark, folder)
    catalogue = set().union(*history.values())
    assert recommendations.keys() <= history.keys()
    for visitor, seen in history.items():
        ranks, products, scores = (
            zip(*recommendations[visitor]) if recommendations[visitor] else ((), (), ())
        )
        assert list(ranks) == list(range(1, min(10, len(catalogue - seen)) + 1))
        assert len(set(products) & (catalogue - seen)) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True)


def test_recommendations_beat_popularity_baseline_on_future_views(spark):
    data_dir = get_sample_dir("sf0.1")
    history = get_viewed_products(data_dir, "<")
    future_views = get_viewed_products(data_dir, ">=")
    recommendations = collect_recommendations(spark, data_dir)
    viewer_counts = Counter(product for seen in history.values() for product in seen)
    popularity_ranking = sorted(
        viewer_counts, key=lambda product: (-viewer_counts[product], product)
    )
    model_hits = baseline_hits = 0
    for visitor in history.keys() & future_views.keys():
        unseen = [
            product for product in popularity_ranking if product not in history[visitor]
        ]
        baseline_hits += not future_views[visitor].isdisjoint(unseen[:10])
        model_hits += not future_views[visitor].isdisjoint(
            product for _, product, _ in recommendations[visitor]
        )
    assert model_hits > 1.2 * baseline_hits


def test_position_bias_matches_per_impression_em_fit(spark, folder):
    impressions_pdf = pd.DataFrame(
        run_sql(folder, CLICKED_IMPRESSIONS_SQL),
        columns=["template", "slot", "product", "clicked"],
    )
    examination = attractiveness = pd.Series(0.5, impressions_pdf.index)
    for _ in range(20):
        no_click_prob = 1 - examination * attractiveness
        slot_posterior = (examination * (1 - attractiveness) / no_click_prob).mask(
            impressions_pdf.clicked, 1.0
        )
        product_posterior = (attractiveness * (1 - examination) / no_click_prob).mask(
            impressions_pdf.clicked, 1.0
        )
        examination = slot_posterior.groupby(impressions_pdf.slot).transform("mean")
        attractiveness = product_posterior.groupby(
            impressions_pdf["product"]
        ).transform("mean")
    slot_bias = examination.groupby(impressions_pdf.slot).first()
    expected = [
        (
            slot,
            len(slot_pdf),
            slot_pdf.clicked.sum(),
            slot_bias[slot],
            slot_bias[slot] / slot_bias[1],
        )
        for slot, slot_pdf in impressions_pdf.groupby("slot")
    ]
    assert_same_rows(
        collect_sorted_rows(models.slot_position_bias(spark, folder)), expected
    )


def test_removal_effects_match_reference_markov_chain(spark, folder):
    paths = run_sql(
        folder,
        f"""select list(page_template order by page, page_template), {HAS_ORDERED}
            from (select distinct session_key, clickstream_visit_page_num as page, page_template
                  from session_pageview where page_template is not null)
            group by session_key""",
    )
    transitions = defaultdict(Counter)
    for steps, converted in paths:
        for source, target in pairwise([None, *steps, converted]):
            transitions[source][target] += 1

    def compute_conversion_prob(removed_state):
        probs = defaultdict(float, {True: 1.0})
        for _ in range(2000):
            for state in transitions.keys() - {removed_state}:
                outgoing = transitions[state]
                probs[state] = (
                    sum(n * probs[next_state] for next_state, n in outgoing.items())
                    / outgoing.total()
                )
        return probs[None]

    base_prob = compute_conversion_prob("nothing")
    conversions = sum(converted for _, converted in paths)
    removal_probs = {
        template: compute_conversion_prob(template)
        for template in transitions
        if template is not None
    }
    effects = {
        template: 1 - prob / base_prob for template, prob in removal_probs.items()
    }
    expected = [
        (
            template,
            base_prob,
            removal_probs[template],
            effect,
            conversions * effect / sum(effects.values()),
        )
        for template, effect in effects.items()
    ]
    assert_same_rows(
        collect_sorted_rows(models.markov_attribution(spark, folder)), expected
    )


def test_attribution_is_null_without_orders(spark, shop):
    effects_df = models.markov_attribution(
        spark, shop(session_pageview=[pageview(at("10:00"))])
    )
    assert collect_sorted_rows(effects_df) == [("home", 0.0, 0.0, None, None)]


def test_page_importance_matches_stationary_distribution(spark, messy_rows, messy_dir):
    transitions = {
        (view["previous_page_name_key"], view["page_name_key"], view["session_key"])
        for view in messy_rows["session_pageview"]
    }
    pages = sorted(
        {page for transition in transitions for page in transition[:2]} - {None}
    )
    transition_matrix = pd.DataFrame(0.0, pages, pages)
    for source, target, _ in transitions:
        if None not in (source, target) and source != target:
            transition_matrix.loc[source, target] += 1
    transition_matrix = transition_matrix.div(
        transition_matrix.sum(axis=1), axis=0
    ).fillna(1 / len(pages))
    expected = np.linalg.matrix_power(
        0.85 * transition_matrix.to_numpy() + 0.15 / len(pages), 512
    )[0]
    assert_same_rows(
        collect_sorted_rows(page_importance(spark, messy_dir)), zip(pages, expected)
    )


def test_rating_regression_matches_numpy_least_squares(spark, folder):
    observations = run_sql(
        folder,
        f"""select 1, columns('_rating$'), max(review_rating_nbr)
            from {APPROVED} join ({REVIEW_RATINGS_SQL}) using (sku_review_id)
            where review_rating_nbr is not null and columns('_rating$') is not null
            group by sku_review_id, 2, 3, 4, 5""",
    )
    design_matrix = np.array(observations)[:, :-1]
    target = np.array(observations)[:, -1]
    weights, [rss], *_ = np.linalg.lstsq(design_matrix, target)
    fit_stats = (len(target), 1 - rss / (target.var() * len(target)))
    terms = ["intercept", "instructor", "skill", "expectations", "location"]
    expected = [(term, weight, *fit_stats) for term, weight in zip(terms, weights)]
    assert_same_rows(
        collect_sorted_rows(models.rating_drivers(spark, folder)), expected
    )


@pytest.mark.parametrize(
    "points, coefficients",
    [
        ([(1, 3, 1), (2, 5, 4), (4, 9, 2), (5, 11, 5)], [None, None, None]),
        ([(1, 2, 1), (2, 2, 4), (4, 2, 2), (5, 2, 5)], [None, None, None]),
        ([(1, 1, 4), (2, 5, 4), (4, 2, 4), (5, 3, 4)], [0.0, 0.0, 4.0]),
    ],
    ids=["dependent", "constant predictor", "constant target"],
)
def test_least_squares_is_null_where_undefined(spark, points, coefficients):
    df = create_literal_df(spark, points, "a int, b int, y int")
    actual = collect_sorted_rows(regressions.least_squares(df, ["a", "b"], "y"))
    terms = zip(["a", "b", "intercept"], coefficients)
    assert_same_rows(actual, [(*term, 4, None) for term in terms])


def test_reranker_corrects_position_bias_and_ranks_unpriced_product_last(spark, shop):
    rng = random.Random(4)
    noon = at("12:00")
    delay = timedelta(minutes=1)
    attractiveness = {
        "1": 0.4,
        "2": 0.3,
        "3": 0.3,
        "4": 0.3,
        "gem": 0.9,
        "unpriced": 0.9,
    }
    pages, views = [], []
    for key in range(1500):
        ranking = (
            list(attractiveness)
            if rng.random() < 0.6
            else rng.sample(list(attractiveness), len(attractiveness))
        )
        pages.append(
            results_page(
                noon, ",".join(f";{name}" for name in ranking), session_key=key
            )
        )
        views += [
            product_view(noon + delay, name, session_key=key, visitor_key=key, number=2)
            for slot, name in enumerate(ranking, 1)
            if rng.random() < attractiveness[name] / slot
        ]
    orders = [
        order_line(
            noon + 2 * delay, product=view["product"], visitor_key=view["visitor_key"]
        )
        for view in views
    ]
    data_dir = shop(
        session_pageview=pages + views,
        session_search=map(search, pages),
        checkout_lines=orders,
        sku_price=[
            price(product=name) for name in attractiveness if name != "unpriced"
        ],
    )
    ranked = collect_sorted_rows(
        models.search_reranker(spark, data_dir), "new_slot", "product", "clicked"
    )
    clicks = {product: click_count for _, product, click_count in ranked}
    assert clicks["1"] > clicks["gem"]
    assert (ranked[0][1], ranked[-1][1]) == ("gem", "unpriced")


def test_reranker_attractiveness_predicts_held_out_clicks(spark):
    warehouse = Warehouse.in_folder(spark, get_sample_dir("sf0.1"))
    is_held_out = F.col("session_key") % 5 == 0
    train_pdf = reranking.estimate_attractiveness(
        warehouse.pageviews.where(~is_held_out), warehouse.searches
    ).toPandas()
    test_pdf = reranking.estimate_attractiveness(
        warehouse.pageviews.where(is_held_out), warehouse.searches
    ).toPandas()
    predictions_pdf = train_pdf[["search_term", "product", "click_chance"]]
    joined_pdf = test_pdf.drop(columns="click_chance").merge(predictions_pdf)
    above_median = joined_pdf.click_chance > joined_pdf.groupby(
        "search_term"
    ).click_chance.transform("median")
    click_rates = (
        joined_pdf.groupby(above_median).clicked.sum()
        / joined_pdf.groupby(above_median).impressions.sum()
    )
    assert click_rates[True] > 1.3 * click_rates[False]


def test_reranker_assigns_consecutive_slots_in_score_order(spark, messy_dir):
    ranked_pdf = (
        models.search_reranker(spark, messy_dir).toPandas().sort_values("new_slot")
    )
    assert (
        len(ranked_pdf)
        and ranked_pdf[["click_chance", "order_chance"]].stack().between(0, 1).all()
    )
    for _, page_pdf in ranked_pdf.groupby("search_term"):
        assert list(page_pdf.new_slot) == list(
            range(1, page_pdf["product"].nunique() + 1)
        )
        assert page_pdf.score.round(9).is_monotonic_decreasing


def test_uplift_recovers_heterogeneous_treatment_effects(spark):
    rng, rows = random.Random(6), []
    for key in range(6000):
        is_mobile = key % 2
        is_treated = rng.random() < 0.5
        effect = (30 if is_mobile else -20) * is_treated
        noise = rng.random()
        arm = "TEST" if is_treated else "CONTROL"
        rows.append((key, arm, is_mobile, noise, rng.gauss(80 + effect, 40)))
    schema = "visitor_key bigint, experience string, mobile double, noise double, demand double"
    visitors_df = create_literal_df(spark, rows, schema)
    scored_pdf = uplift.estimate_uplift(visitors_df, ["mobile", "noise"]).toPandas()
    by_device = scored_pdf.groupby(scored_pdf.visitor_key % 2)
    assert list(by_device.uplift.mean()) == pytest.approx([-20, 30], abs=6)
    assert list(by_device.roll_out.mean()) == [0, 1]


def test_visitor_uplift_ignores_own_orders(spark, messy_rows, messy_dir, shop):
    before = {
        row[0]: row
        for row in collect_sorted_rows(models.experiment_uplift_model(spark, messy_dir))
    }
    visitor = min(before)
    large_order = order_line(
        at("23:59:59.5").replace(day=21), "9000.00", visitor_key=visitor
    )
    modified_dir = shop(
        **messy_rows | {"checkout_lines": [*messy_rows["checkout_lines"], large_order]}
    )
    after = {
        row[0]: row
        for row in collect_sorted_rows(
            models.experiment_uplift_model(spark, modified_dir)
        )
    }
    assert after[visitor][2] == pytest.approx(before[visitor][2] + 9000)
    assert after[visitor][3:] == pytest.approx(before[visitor][3:])
    assert any(after[key][4] != pytest.approx(before[key][4]) for key in before)
