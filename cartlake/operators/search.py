"""Batch semantic, hybrid and item-to-item similarity search.

Each request has a ``request_id`` and either a ``query_vector`` or the ID of an example row.
Ranking uses only the vectors; names and text columns are joined onto the hits afterwards.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    lit,
    lower,
    sort_array,
    struct,
    when,
)

from cartlake.functions.money import coalesce_zero
from cartlake.functions.ratings import countable_rating
from cartlake.functions.vectors import DIMENSION
from cartlake.operators import reports
from cartlake.operators.nearest import (
    to_search_items,
    to_search_queries,
    find_nearest_neighbours,
)
from cartlake.operators.ratings import customer_avg_rating
from cartlake.operators.skew import skew_aware_semi_join
from cartlake.sources.scratch import materialize

RatingKeywords = Mapping[tuple[int, ...], Sequence[str]]

# Maps each rating filter to the keywords that trigger it. The first matching entry wins.
RATING_KEYWORDS = {
    (3,): ("good", "average", "decent"),
    (4, 5): ("great", "excellent", "awesome", "best"),
    (1, 2): ("poor", "bad", "terrible", "worst"),
}
# Reviews are partitioned into one search cell per rating, with cell 0 for unrated reviews.
NUM_RATING_CELLS = 6

PRODUCT_DETAIL_COLUMNS = ("product_name", "product_description")
REVIEW_DETAIL_COLUMNS = ("review_text", "rating")
CUSTOMER_DETAIL_COLUMNS = ("first_name", "last_name", "city", "state")


def parse_rating_intent(
    phrase_col: str, words: RatingKeywords = RATING_KEYWORDS
) -> Column:
    """Return the ratings implied by a phrase, or null if no keyword occurs as a substring."""
    matches = (
        when(
            lower(phrase_col).rlike("|".join(map(re.escape, keywords))),
            lit(list(ratings)),
        )
        for ratings, keywords in words.items()
    )
    return coalesce(*matches)


def build_review_items(reviews: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Convert reviews to search items, using the rating as the cell."""
    return to_search_items(
        reviews,
        "review_id",
        "review_embedding",
        dimension,
        coalesce_zero(countable_rating()),
    )


def build_review_queries(
    requests: DataFrame,
    dimension: int = DIMENSION,
    words: RatingKeywords = RATING_KEYWORDS,
) -> DataFrame:
    """Convert requests to queries that probe the rating cells their phrase implies, or else all."""
    cells = coalesce(
        parse_rating_intent("phrase", words), lit(list(range(NUM_RATING_CELLS)))
    )
    return to_search_queries(requests, "request_id", "query_vector", dimension, cells)


def rename_hit_ids(hits: DataFrame, query_key: str, item_key: str) -> DataFrame:
    """Select the hit columns, renaming ``query_id`` and ``item_id`` to the given keys."""
    projected = hits.select("query_id", "hit_rank", "item_id", "similarity")
    return projected.withColumnsRenamed({"query_id": query_key, "item_id": item_key})


def join_hit_details(
    hits: DataFrame, df: DataFrame, key: str, detail_cols: Sequence[str]
) -> DataFrame:
    """Join ranked hits to ``df`` on ``key`` to add the detail columns."""
    renamed_hits = materialize(rename_hit_ids(hits, "request_id", key))
    return renamed_hits.join(df.select(key, *detail_cols), key).select(
        "request_id", "hit_rank", key, *detail_cols, "similarity"
    )


def _search_by_vector(
    df: DataFrame, entity: str, requests: DataFrame, k: int, dimension: int
) -> DataFrame:
    queries = to_search_queries(requests, "request_id", "query_vector", dimension)
    return find_nearest_neighbours(
        queries,
        to_search_items(df, f"{entity}_id", f"{entity}_embedding", dimension),
        k,
    )


def _search_by_example(
    df: DataFrame,
    entity: str,
    requests: DataFrame,
    k: int,
    dimension: int,
    decimals: int | None = None,
) -> DataFrame:
    key = f"{entity}_id"
    vector_col = f"{entity}_embedding"
    examples = requests.select("request_id", key).join(df.select(key, vector_col), key)
    queries = materialize(
        to_search_queries(examples, "request_id", vector_col, dimension, exclude=key)
    )
    return find_nearest_neighbours(
        queries, to_search_items(df, key, vector_col, dimension), k, decimals
    )


def search_products(
    products: DataFrame, requests: DataFrame, k: int = 5, dimension: int = DIMENSION
) -> DataFrame:
    """Return the ``k`` products nearest to each request's query vector."""
    hits = _search_by_vector(products, "product", requests, k, dimension)
    return join_hit_details(hits, products, "product_id", PRODUCT_DETAIL_COLUMNS)


def search_reviews(
    reviews: DataFrame,
    requests: DataFrame,
    k: int = 5,
    dimension: int = DIMENSION,
    words: RatingKeywords = RATING_KEYWORDS,
) -> DataFrame:
    """Return the ``k`` nearest reviews per request, pre-filtered by the phrase's rating intent."""
    hits = find_nearest_neighbours(
        build_review_queries(requests, dimension, words),
        build_review_items(reviews, dimension),
        k,
    )
    rating_filter = array_join(
        parse_rating_intent("phrase", words).cast("array<string>"), ","
    )
    filters = requests.select("request_id", rating_filter.alias("rating_filter"))
    return (
        join_hit_details(hits, reviews, "review_id", REVIEW_DETAIL_COLUMNS)
        .join(filters, "request_id")
        .select(
            "request_id",
            "hit_rank",
            "rating_filter",
            "review_id",
            *REVIEW_DETAIL_COLUMNS,
            "similarity",
        )
    )


def search_customers(
    customers: DataFrame, requests: DataFrame, k: int = 5, dimension: int = DIMENSION
) -> DataFrame:
    """Return the ``k`` customers nearest to each request's query vector."""
    hits = _search_by_vector(customers, "customer", requests, k, dimension)
    return join_hit_details(hits, customers, "customer_id", CUSTOMER_DETAIL_COLUMNS)


def similar_products(
    products: DataFrame, requests: DataFrame, k: int = 3, dimension: int = DIMENSION
) -> DataFrame:
    """Return the ``k`` products most similar to each requested product, excluding itself.

    Ranking uses the similarity percentage as displayed, rounded to two decimals.
    """
    hits = _search_by_example(products, "product", requests, k, dimension, decimals=2)
    return join_hit_details(hits, products, "product_id", ["product_name"])


def similar_customers(
    customers: DataFrame, requests: DataFrame, k: int = 5, dimension: int = DIMENSION
) -> DataFrame:
    """Return the ``k`` other customers most similar to each requested customer."""
    hits = _search_by_example(customers, "customer", requests, k, dimension)
    return join_hit_details(hits, customers, "customer_id", CUSTOMER_DETAIL_COLUMNS)


def enrich_customer_hits(
    hits: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Enrich customer hits with purchased categories, recent purchases and average rating.

    The large tables are filtered to the matched customers before any further joins or ranking.
    """
    hits = materialize(hits)
    customer_ids = hits.select("customer_id").distinct()
    matched_orders = materialize(
        skew_aware_semi_join(orders, customer_ids, "customer_id")
    )
    matched_items = materialize(skew_aware_semi_join(items, matched_orders, "order_id"))
    matched_reviews = skew_aware_semi_join(reviews, customer_ids, "customer_id")

    sorted_purchases = sort_array(collect_list(struct("purchase_rank", "product_name")))
    last_products = (
        reports.recent_purchases(matched_orders, matched_items, products)
        .groupBy("customer_id")
        .agg(array_join(sorted_purchases["product_name"], ", ").alias("last_products"))
    )
    purchase_categories = reports.categories_bought(
        matched_orders, matched_items, products, categories
    )
    return (
        hits.join(purchase_categories, "customer_id", "left")
        .join(last_products, "customer_id", "left")
        .join(customer_avg_rating(customer_ids, matched_reviews), "customer_id", "left")
        .select(*hits.columns, "purchase_categories", "last_products", "avg_rating")
    )
