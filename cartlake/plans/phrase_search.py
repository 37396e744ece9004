"""Semantic search by phrase, using the same encoder for queries and documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from cartlake.operators import search
from cartlake.operators.embeddings import embed_texts, product_texts
from cartlake.operators.encoders import QUERY, Encoder
from cartlake.operators.nearest import (
    to_search_items,
    to_search_queries,
    find_nearest_neighbours,
)
from cartlake.operators.refusals import filter_accepted, filter_rejected
from cartlake.operators.tables import union_by_name
from cartlake.plans.embeddings import SEARCHABLES, embed_table, for_each_table
from cartlake.plans.vector_index import VectorIndex
from cartlake.sources.scratch import materialize
from cartlake.sources.shop import Shop
from cartlake.sources.store import Store

_SEARCH_FUNCTIONS = {
    "products": search.search_products,
    "reviews": search.search_reviews,
    "customers": search.search_customers,
}
_DISPLAY_COLUMNS = {
    "products": ("product_name",),
    "reviews": ("review_text",),
    "customers": ("first_name", "last_name"),
}


def embed_phrases(requests: DataFrame, encoder: Encoder) -> DataFrame:
    """Return the requests that have a phrase, with its query-mode embedding as ``query_vector``.

    An encoding failure raises, since it would otherwise look like a search with no hits.
    """
    phrases = requests.filter("phrase <> ''").drop("query_vector")
    embedded = embed_texts(
        phrases.withColumn("embed_text", col("phrase")), encoder, QUERY
    )
    embedded = materialize(embedded.drop("embed_text"))
    if failure := filter_rejected(embedded).first():
        raise RuntimeError(
            f"The phrase {failure.phrase!r} was not encoded: {failure.reason}"
        )
    return filter_accepted(embedded).withColumnRenamed("embedding", "query_vector")


def search_stored(
    target: str, requests: DataFrame, shop: Shop, encoder: Encoder, k: int = 5
) -> DataFrame:
    """Search ``products``, ``reviews`` or ``customers`` already embedded with the same encoder."""
    hits = _search_target(
        target, embed_phrases(requests, encoder), shop, k, encoder.dimension
    )
    if target == "customers":
        hits = search.enrich_customer_hits(
            hits, shop.orders, shop.items, shop.products, shop.categories, shop.reviews
        )
    return hits.orderBy("request_id", "hit_rank")


def search_indexed(
    target: str,
    requests: DataFrame,
    shop: Shop,
    encoder: Encoder,
    index: VectorIndex,
    k: int = 5,
) -> DataFrame:
    """Search ``products`` or ``reviews`` using an approximate nearest neighbour index."""
    phrases = embed_phrases(requests, encoder)
    entity = SEARCHABLES[target].entity
    if target == "reviews":
        queries = search.build_review_queries(phrases, encoder.dimension)
    else:
        queries = to_search_queries(
            phrases, "request_id", "query_vector", encoder.dimension
        )
    hits = index.search(queries, k)
    results = search.join_hit_details(
        hits, shop.read(entity.table), entity.key, _DISPLAY_COLUMNS[target]
    )
    return results.orderBy("request_id", "hit_rank")


def embed_and_search(
    requests: DataFrame, store: Store, encoder: Encoder, k: int = 5
) -> DataFrame:
    """Re-embed all searchable tables, then run each request against its ``target``.

    All existing vectors are cleared, since embeddings from different models are not comparable.
    """
    phrases = embed_phrases(requests.filter(col("target").isin(*SEARCHABLES)), encoder)

    def embed_and_search_target(target: str) -> DataFrame:
        embed_table(SEARCHABLES[target], store, encoder, reset=True)
        target_requests = phrases.filter(col("target") == target)
        return _search_target(
            target, target_requests, store, k, encoder.dimension
        ).select(
            "request_id",
            lit(target).alias("target"),
            "hit_rank",
            col(SEARCHABLES[target].entity.key).alias("entity_id"),
            concat_ws(" ", *_DISPLAY_COLUMNS[target]).alias("found"),
            "similarity",
            lit(encoder.name).alias("encoder"),
        )

    return union_by_name(
        for_each_table(store.spark, embed_and_search_target, SEARCHABLES, encoder)
    )


def search_products_by_text(
    shop: Shop,
    requests: DataFrame,
    encoder: Encoder,
    k: int = 5,
    decimals: int | None = None,
) -> DataFrame:
    """Rank products for each phrase, embedding them on the fly. Best suited to a cheap encoder."""
    dimension = encoder.dimension
    queries = to_search_queries(
        embed_phrases(requests, encoder), "request_id", "query_vector", dimension
    )
    embedded = filter_accepted(
        embed_texts(product_texts(shop.products, shop.categories), encoder)
    )
    hits = find_nearest_neighbours(
        queries,
        to_search_items(embedded, "product_id", "embedding", dimension),
        k,
        decimals,
    )
    return search.join_hit_details(hits, shop.products, "product_id", ["product_name"])


def _search_target(
    target: str, requests: DataFrame, shop: Shop, k: int, dimension: int
) -> DataFrame:
    return _SEARCH_FUNCTIONS[target](
        shop.read(SEARCHABLES[target].entity.table), requests, k, dimension
    )
