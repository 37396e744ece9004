"""Exact and approximate vector search for batches of search requests, plus recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from cartlake.operators import recommendations, search
from cartlake.operators.encoders import Encoder, word_hash_encoder
from cartlake.operators.nearest import to_search_queries
from cartlake.plans import phrase_search
from cartlake.plans.embeddings import configured_encoder, train_shop_encoder
from cartlake.plans.vector_index import (
    VectorIndex,
    find_all_neighbours,
    refresh_product_index,
)
from cartlake.queries.embeddings import PRODUCT_TEXTS_SQL
from cartlake.queries.ratings import CUSTOMER_AVG_RATING_SQL
from cartlake.queries.reports import PURCHASE_CATEGORIES_SQL, RECENT_PURCHASES_SQL
from cartlake.queries.sql_parts import is_valid_vector_sql
from cartlake.schemas import SHOP_TABLES
from cartlake.sources.shop import Inputs
from cartlake.sources.store import Store

WORD_SLOTS = 768


def _read_search_requests(inputs: Inputs, target: str) -> DataFrame:
    return inputs.read("search_requests").filter(col("target") == target)


def _hits_sql(
    requests_sql: str,
    entity: str,
    k: int,
    condition: str = "true",
    score: str = "100 * cosine",
) -> str:
    """Build SQL that finds the top ``k`` rows per request by brute-force cosine similarity."""
    key = f"{entity}_id"
    vector_col = f"{entity}_embedding"
    return f"""
SELECT *, {score} AS similarity,
       (row_number() OVER (PARTITION BY request_id ORDER BY {score} DESC, {key}))::INT AS hit_rank
FROM (SELECT *, list_cosine_similarity(query_vector::DOUBLE[], {vector_col}::DOUBLE[]) AS cosine
      FROM (SELECT * FROM ({requests_sql}) WHERE {is_valid_vector_sql("query_vector")})
      JOIN (SELECT * FROM shop_{entity}s WHERE {is_valid_vector_sql(vector_col)}) ON {condition})
QUALIFY hit_rank <= {k}
"""


def _vector_requests_sql(target: str) -> str:
    return f"SELECT request_id, phrase, query_vector FROM search_requests WHERE target = '{target}'"


def _example_requests_sql(entity: str) -> str:
    return f"""
SELECT request_id, {entity}_id AS own_id, {entity}_embedding AS query_vector
FROM search_requests JOIN shop_{entity}s USING ({entity}_id) WHERE target = 'like_{entity}'
"""


def search_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest products for each product search request."""
    inputs = Inputs(spark, data_dir)
    return search.search_products(
        inputs.products, _read_search_requests(inputs, "products")
    )


SEARCH_PRODUCTS_SQL = f"""
SELECT request_id, hit_rank, product_id, product_name, product_description, similarity
FROM ({_hits_sql(_vector_requests_sql("products"), "product", 5)})
"""


def search_reviews_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest reviews that match the rating filter inferred from each phrase."""
    inputs = Inputs(spark, data_dir)
    return search.search_reviews(
        inputs.reviews, _read_search_requests(inputs, "reviews")
    )


_REVIEW_REQUESTS = f"""
SELECT *, CASE WHEN regexp_matches(lower(phrase), 'good|average|decent') THEN '3'
               WHEN regexp_matches(lower(phrase), 'great|excellent|awesome|best') THEN '4,5'
               WHEN regexp_matches(lower(phrase), 'poor|bad|terrible|worst') THEN '1,2'
          END AS rating_filter
FROM ({_vector_requests_sql("reviews")})
"""
_PASSES = (
    "rating_filter IS NULL OR list_contains(split(rating_filter, ','), rating::VARCHAR)"
)
SEARCH_REVIEWS_HYBRID_SQL = f"""
SELECT request_id, hit_rank, rating_filter, review_id, review_text, rating, similarity
FROM ({_hits_sql(_REVIEW_REQUESTS, "review", 5, _PASSES)})
"""


def search_lookalike_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest customers per profile description, enriched with purchase history."""
    inputs = Inputs(spark, data_dir)
    hits = search.search_customers(
        inputs.customers, _read_search_requests(inputs, "customers")
    )
    return search.enrich_customer_hits(
        hits,
        inputs.orders,
        inputs.items,
        inputs.products,
        inputs.categories,
        inputs.reviews,
    )


SEARCH_LOOKALIKE_CUSTOMERS_SQL = f"""
SELECT request_id, hit_rank, customer_id, first_name, last_name, city, state, similarity,
       purchase_categories, last_products, avg_rating
FROM ({_hits_sql(_vector_requests_sql("customers"), "customer", 5)})
JOIN ({PURCHASE_CATEGORIES_SQL}) USING (customer_id)
JOIN ({CUSTOMER_AVG_RATING_SQL}) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, string_agg(product_name, ', ' ORDER BY purchase_rank) AS last_products
    FROM ({RECENT_PURCHASES_SQL}) GROUP BY customer_id
) USING (customer_id)
"""


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three products most similar to each requested product."""
    inputs = Inputs(spark, data_dir)
    return search.similar_products(
        inputs.products, _read_search_requests(inputs, "like_product")
    )


_SIMILAR_PRODUCTS = _hits_sql(
    _example_requests_sql("product"),
    "product",
    3,
    "product_id <> own_id",
    "round(100 * cosine, 2)",
)
SIMILAR_PRODUCTS_SQL = f"""
SELECT request_id, hit_rank, product_id, product_name, similarity FROM ({_SIMILAR_PRODUCTS})
"""


def lookalikes_of_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five customers most similar to each requested customer."""
    inputs = Inputs(spark, data_dir)
    return search.similar_customers(
        inputs.customers, _read_search_requests(inputs, "like_customer")
    )


LOOKALIKES_OF_CUSTOMERS_SQL = f"""
SELECT request_id, hit_rank, customer_id, first_name, last_name, city, state, similarity
FROM ({_hits_sql(_example_requests_sql("customer"), "customer", 5, "customer_id <> own_id")})
"""


def search_products_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products per phrase by cosine similarity of hashed term frequencies."""
    inputs = Inputs(spark, data_dir)
    encoder = word_hash_encoder(WORD_SLOTS)
    requests = _read_search_requests(inputs, "products")
    return phrase_search.search_products_by_text(inputs, requests, encoder, decimals=4)


def _bucket_counts_sql(source_sql: str, key: str, text: str) -> str:
    return f"""
SELECT {key}, ('0x' || left(md5(lower(word)), 8))::BIGINT % {WORD_SLOTS} AS slot, count(*) AS n
FROM (SELECT {key}, unnest(regexp_extract_all({text}, '[A-Za-z0-9]+')) AS word FROM ({source_sql}))
GROUP BY ALL
"""


SEARCH_PRODUCTS_BY_TEXT_SQL = f"""
WITH p AS ({_bucket_counts_sql(PRODUCT_TEXTS_SQL, "product_id", "embed_text")}),
q AS ({_bucket_counts_sql(_vector_requests_sql("products"), "request_id", "phrase")}),
dots AS (
    SELECT request_id, product_id, sum(p.n * q.n) AS dot FROM p JOIN q USING (slot) GROUP BY ALL),
scores AS (
    SELECT request_id, product_id, round(100 * coalesce(dot, 0) / sqrt(pp * qq), 4) AS similarity
    FROM (SELECT product_id, sum(n * n) AS pp FROM p GROUP BY product_id)
    JOIN (SELECT request_id, sum(n * n) AS qq FROM q GROUP BY request_id) ON true
    LEFT JOIN dots USING (request_id, product_id))
SELECT request_id, (row_number() OVER best_first)::INT AS hit_rank, product_id, product_name,
       similarity
FROM scores JOIN shop_products USING (product_id)
WINDOW best_first AS (PARTITION BY request_id ORDER BY similarity DESC, product_id)
QUALIFY hit_rank <= 5
"""


def search_with_hosted_model(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Embed products, reviews, customers and phrases with the configured model, then search.

    Falls back to a model trained on the shop's own text if the session config has no hosted
    model. The ``encoder`` column records which model was used.
    """
    inputs = Inputs(spark, data_dir)
    encoder = encoder or configured_encoder(spark) or train_shop_encoder(inputs)
    store = Store.scratch(spark).adopt(inputs, *SHOP_TABLES)
    return phrase_search.embed_and_search(
        inputs.read("search_requests"), store, encoder
    )


def _read_indexed_products(index: VectorIndex) -> DataFrame:
    assignments = index.members().join(index.lists(), "list_id")
    return assignments.select(
        col("item_id").alias("product_id"), "list_id", "centre", "similarity"
    )


def build_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product vector index and return each product's inverted list and centroid."""
    index = VectorIndex(Store.scratch(spark)).build_for_products(
        Inputs(spark, data_dir).products
    )
    return _read_indexed_products(index)


def refresh_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply imported vectors and deletes to the product index without retraining its centroids."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark).adopt(inputs, "shop_products")
    index = VectorIndex(store.within("index")).build_for_products(store.products)
    previous_ids = (
        index.members().select("item_id", lit(True)).toDF("product_id", "was_indexed")
    )
    logs = inputs.read("app_log"), inputs.read("row_changes")
    changed_ids = refresh_product_index(index, *logs, store)
    changed_ids = changed_ids.select("item_id", lit(True)).toDF("product_id", "touched")
    outcome = when(isnull("was_indexed"), "added").when(col("touched"), "replaced")
    return (
        _read_indexed_products(index)
        .join(previous_ids, "product_id", "left")
        .join(changed_ids, "product_id", "left")
        .withColumn("outcome", outcome.otherwise("kept"))
        .select("product_id", "outcome", "list_id", "centre", "similarity")
    )


def search_products_indexed(
    spark: SparkSession, data_dir: str, probes: int | None = None
) -> DataFrame:
    """Return the approximate top five products per request, scanning ``probes`` inverted lists."""
    inputs = Inputs(spark, data_dir)
    index = VectorIndex(Store.scratch(spark)).build_for_products(inputs.products)
    queries = to_search_queries(
        _read_search_requests(inputs, "products"), "request_id", "query_vector"
    )
    return search.rename_hit_ids(
        index.search(queries, 5, probes), "request_id", "product_id"
    )


def search_reviews_indexed(
    spark: SparkSession, data_dir: str, probes: int | None = None
) -> DataFrame:
    """Search a vector index for the top five reviews that match each phrase's rating filter."""
    inputs = Inputs(spark, data_dir)
    index = VectorIndex(Store.scratch(spark)).build_for_reviews(inputs.reviews)
    hits = index.search(
        search.build_review_queries(_read_search_requests(inputs, "reviews")), 5, probes
    )
    return search.join_hit_details(hits, inputs.reviews, "review_id", ["rating"])


def similar_products_whole_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three approximate nearest neighbours for every product, using a vector index."""
    products = Inputs(spark, data_dir).products
    hits = find_all_neighbours(
        products, "product_id", "product_embedding", Store.scratch(spark)
    )
    return search.rename_hit_ids(hits, "product_id", "neighbour_id")


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products per customer based on purchases, ratings and browsing history."""
    inputs = Inputs(spark, data_dir)
    interest_scores = recommendations.compute_interest_scores(
        inputs.orders, inputs.items, inputs.reviews, inputs.read("app_log")
    )
    return recommendations.recommend(inputs.customers, inputs.products, interest_scores)
