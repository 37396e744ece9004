"""Test recommendations against brute-force scoring and held-out purchases."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from cartlake.operators.recommendations import (
    PRIOR_INTEREST,
    compute_interest_scores,
    recommend,
)
from tests.comparison import rows


def brute_force_scores(customer_ids, category_by_product, history):
    """For each customer, score every product with positive total interest that they do not own."""
    popularity = Counter()
    category_totals = Counter()
    affinities = defaultdict(Counter)
    valid_rows = [
        row
        for row in history
        if row[0] in customer_ids and row[1] in category_by_product
    ]
    for customer, product, interest, _ in valid_rows:
        popularity[product] += float(interest)
        category_totals[category_by_product[product]] += float(interest)
        affinities[customer][category_by_product[product]] += float(interest)
    owned = {
        (customer, product) for customer, product, _, is_owned in valid_rows if is_owned
    }
    total_interest = popularity.total()

    def score(affinity, product):
        share = (
            affinity[category_by_product[product]]
            / category_totals[category_by_product[product]]
        )
        prior = PRIOR_INTEREST / total_interest
        return (
            popularity[product] * (share + prior) / (affinity.total() + PRIOR_INTEREST)
        )

    return {
        customer: {
            p: score(affinities[customer], p)
            for p in +popularity
            if (customer, p) not in owned
        }
        for customer in customer_ids
    }


@pytest.mark.parametrize("name", ["shop", "odd_shop"])
def test_recommendations_match_brute_force_top_k(request, name):
    shop = request.getfixturevalue(name)
    history_df = compute_interest_scores(
        shop.orders, shop.items, shop.reviews, shop.read("app_log")
    )
    expected_scores = brute_force_scores(
        {row[0] for row in rows(shop.customers, "customer_id")},
        dict(rows(shop.products, "product_id", "category_id")),
        history_df.collect(),
    )
    actual_scores = defaultdict(dict)
    recs_df = recommend(shop.customers, shop.products, history_df)
    for customer, _, product, score in sorted(rows(recs_df)):
        actual_scores[customer][product] = score
    for customer, product_scores in expected_scores.items():
        top_scores = pytest.approx(sorted(product_scores.values(), reverse=True)[:5])
        assert list(actual_scores[customer].values()) == top_scores
        assert [
            product_scores[product] for product in actual_scores[customer]
        ] == top_scores


def test_personalized_recommendations_outperform_best_seller_baseline(shop):
    before_cutoff = col("order_date") < "2025-03-01"
    reviews_df = shop.reviews.filter("review_date < '2025-03-01'")
    clicks_df = shop.read("app_log").filter("event_time < '2025-03-01'")
    history_df = compute_interest_scores(
        shop.orders.filter(before_cutoff), shop.items, reviews_df, clicks_df
    )
    holdout_df = shop.items.join(shop.orders.filter(~before_cutoff), "order_id")

    def count_hits(products_df):
        recs_df = recommend(shop.customers, products_df, history_df)
        return recs_df.join(
            holdout_df, ["customer_id", "product_id"], "left_semi"
        ).count()

    # With a single category, each customer is recommended the best sellers they do not own.
    baseline_hits = count_hits(shop.products.withColumn("category_id", lit(0)))
    assert count_hits(shop.products) > 1.1 * baseline_hits
