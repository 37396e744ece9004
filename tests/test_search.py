"""Test exact search against brute force, and the invariants and recall of the vector index."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from cartlake.operators import clustering, search
from cartlake.operators import nearest as exact
from cartlake.operators.changes import get_deleted_keys
from cartlake.operators.matrices import to_matrix, to_vectors, unit_rows
from cartlake.operators.nearest import (
    to_search_items,
    to_search_queries,
    find_nearest_neighbours,
)
from cartlake.plans import vector_index
from cartlake.plans.vector_index import VectorIndex, find_all_neighbours
from cartlake.queries import search as queries
from cartlake.schemas import PRODUCT
from cartlake.sources.shop import Inputs
from tests.comparison import assert_same_rows, get_physical_plan, rows


@pytest.fixture(params=["sf0.001", "sf0.1", "odd"])
def any_shop(request, spark, data_root, odd_shop):
    return (
        odd_shop if request.param == "odd" else Inputs(spark, data_root / request.param)
    )


def brute_force_top_k(query_rows, item_rows, k, decimals=None):
    """Return the top k hits per query by scoring every eligible item in pure Python."""

    def dot(left, right):
        return math.fsum(a * b for a, b in zip(left.vector, right.vector, strict=True))

    hits = []
    for query in query_rows:
        scores = {
            item.item_id: 100
            * dot(query, item)
            / math.sqrt(dot(query, query) * dot(item, item))
            for item in item_rows
            if item.cell in query.cells and item.item_id != query.excluded_id
        }
        if decimals is not None:
            scores = {
                item_id: round(score, decimals) for item_id, score in scores.items()
            }
        top_k = sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]
        hits += [(query.query_id, rank, *hit) for rank, hit in enumerate(top_k, 1)]
    return sorted(hits)


@pytest.mark.parametrize("decimals", [None, 0])
@pytest.mark.parametrize("tiled", [False, True])
def test_nearest_neighbours_match_brute_force(spark, monkeypatch, tiled, decimals):
    if tiled:
        monkeypatch.setattr(exact, "BROADCAST_NUMBERS", 0)
        monkeypatch.setattr(exact, "TILE_NUMBERS", 200)
    vectors = np.random.default_rng(3).normal(size=(240, 7)).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors[5] = 0
    points_df = spark.createDataFrame(
        pa.table({"id": range(-2, 238), "v": to_vectors(vectors)})
    )
    items_df = to_search_items(
        points_df.repartition(5), "id", "v", 7, expr("least(abs(id) % 50, 3)")
    )
    cells = expr("slice(array(0, 1, 3, 9), 1 + int(abs(id) % 4), int(abs(id) % 3))")
    queries_df = to_search_queries(
        points_df.filter("id < 70"), "id", "v", 7, cells, exclude="id"
    )

    hits_df = find_nearest_neighbours(queries_df, items_df, 6, decimals)
    assert ("FlatMapCoGroupsInArrow" in get_physical_plan(hits_df)) == tiled
    hits = sorted(rows(hits_df, "query_id", "hit_rank", "item_id", "similarity"))
    expected = brute_force_top_k(queries_df.collect(), items_df.collect(), 6, decimals)
    assert [hit[:3] for hit in hits] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in hits] == pytest.approx(
        [hit[3] for hit in expected], abs=1e-10
    )


def test_parses_rating_intent_from_phrase(rows_of):
    expected = {
        "great but not good": [3],
        "The BEST": [4, 5],
        "name badge": [1, 2],
        "blue": None,
    }
    requests_df = rows_of(
        "search_requests", "phrase", *((phrase,) for phrase in expected)
    )
    assert (
        dict(rows(requests_df.select("phrase", search.parse_rating_intent("phrase"))))
        == expected
    )


def test_custom_rating_keywords_filter_hits(shop):
    requests_df = shop.read("search_requests").withColumn("phrase", lit("good"))
    hits_df = search.search_reviews(
        shop.reviews, requests_df, words={(4, 5): ("good",)}
    )
    assert set(rows(hits_df, "rating_filter", "rating")) == {("4,5", 4), ("4,5", 5)}


def test_index_assigns_items_to_nearest_converged_centroid(spark, any_shop):
    items_df = to_search_items(any_shop.products, "product_id", "product_embedding")
    assert_centroids_converged(
        queries.build_vector_index(spark, any_shop.folder), items_df
    )


def test_two_level_clustering_converges(spark, shop, monkeypatch):
    monkeypatch.setattr(clustering, "MIN_LISTS_PER_REGION", 5)
    items_df = to_search_items(shop.products, "product_id", "product_embedding")
    assert_centroids_converged(queries.build_vector_index(spark, shop.folder), items_df)


def test_index_refresh_applies_changes_without_retraining_centroids(
    shop, store, monkeypatch
):
    log_df = shop.read("app_log")
    changes_df = shop.read("row_changes")
    index = VectorIndex(store.within("index")).build_for_products(shop.products)
    centroids_df = index.lists().select("list_id", "centre")
    vector_index.refresh_product_index(
        index, log_df, changes_df, store.adopt(shop, "shop_products")
    )
    members_df = index.members()

    # Treat the centroids as too large to broadcast for the rest of the test.
    monkeypatch.setattr(clustering, "BROADCAST_NUMBERS", 0)
    vector_index.refresh_product_index(index, log_df, changes_df, store)
    assert_same_rows(index.members(), members_df)
    assert_same_rows(index.lists().select("list_id", "centre"), centroids_df)
    products_df = store.products.join(
        get_deleted_keys(changes_df, PRODUCT), "product_id", "left_anti"
    )
    items_df = to_search_items(products_df, "product_id", "product_embedding")
    assert_same_rows(members_df.select("item_id", "vector"), items_df.drop("cell"))
    queries_df = to_search_queries(
        shop.read("search_requests"), "request_id", "query_vector"
    )
    assert_same_rows(
        index.search(queries_df, 5, centroids_df.count()),
        find_nearest_neighbours(queries_df, items_df, 5),
    )


def assert_centroids_converged(index_df, items_df):
    table = index_df.join(
        items_df, col("product_id") == col("item_id"), "full"
    ).toArrow()
    unit_vectors, assigned_centroids = (
        unit_rows(to_matrix(table[name])) for name in ("vector", "centre")
    )
    _, first_indices, labels = np.unique(
        table["list_id"], return_index=True, return_inverse=True
    )
    centroids = assigned_centroids[first_indices]

    assert (
        math.sqrt(len(unit_vectors)) / 4
        <= len(centroids)
        <= 4 * math.sqrt(len(unit_vectors))
    )
    assert np.array_equal(assigned_centroids, centroids[labels])
    assert np.allclose(
        table["similarity"], (unit_vectors * assigned_centroids).sum(axis=1)
    )
    assert np.allclose(table["similarity"], (unit_vectors @ centroids.T).max(axis=1))
    means = unit_rows(
        np.array([unit_vectors[labels == i].sum(axis=0) for i in range(len(centroids))])
    )
    assert ((means * centroids).sum(axis=1)[labels] >= 0.99).mean() >= 0.95


def test_index_is_deterministic_reusable_and_exact_when_probing_all_lists(
    spark, shop, store, monkeypatch
):
    monkeypatch.setattr(vector_index, "BUCKET_NUMBERS", 64 * 30)
    first_build_df = VectorIndex(store).build_for_products(shop.products).members()
    VectorIndex(store).build_for_products(shop.products.repartition(3))
    index = VectorIndex(store)
    assert_same_rows(index.members(), first_build_df)
    assert len(index.unused_folders()) == 1
    embedding_count = shop.products.filter("product_embedding IS NOT NULL").count()
    assert (
        index.lists().first().unusable == embedding_count - first_build_df.count() > 0
    )

    queries_df = to_search_queries(
        shop.read("search_requests"), "request_id", "query_vector"
    )
    items_df = to_search_items(shop.products, "product_id", "product_embedding")
    assert_same_rows(
        index.search(queries_df, 5, index.lists().count()),
        find_nearest_neighbours(queries_df, items_df, 5),
    )
    single_probe_df = index.search(queries_df.orderBy("query_id").limit(1), 5, probes=1)
    index_files = set(index.members().inputFiles())
    assert (
        0 < len(index_files & set(single_probe_df.inputFiles())) < len(index_files) / 2
    )
    assert single_probe_df.count() == 5


def assert_valid_hits_and_recall(hits, queries_df, items_df, k):
    """Assert that results are complete, sorted and correctly scored, with at least 90% recall.

    A hit counts towards recall if it scores as high as the last exact hit, within a tolerance.
    """
    hits = sorted(rows(hits))
    exact_hits = sorted(
        rows(
            search.rename_hit_ids(
                find_nearest_neighbours(queries_df, items_df, k), "query", "item"
            )
        )
    )
    assert [hit[:2] for hit in hits] == [hit[:2] for hit in exact_hits]
    assert hits == sorted(hits, key=lambda hit: (hit[0], -hit[3], hit[2]))
    assert len({(hit[0], hit[2]) for hit in hits}) == len(hits)

    queries_by_id = {row.query_id: row for row in queries_df.collect()}
    items_by_id = {row.item_id: row for row in items_df.collect()}
    for query_id, _, item_id, similarity in hits:
        query = queries_by_id[query_id]
        item = items_by_id[item_id]
        query_vector, item_vector = unit_rows(np.array([query.vector, item.vector]))
        assert abs(similarity - 100 * query_vector @ item_vector) < 1e-9
        assert item.cell in query.cells and item_id != query.excluded_id

    min_exact_scores = {hit[0]: hit[3] for hit in exact_hits}
    assert np.mean([hit[3] >= min_exact_scores[hit[0]] - 1e-4 for hit in hits]) >= 0.9


def test_indexed_product_search(spark, any_shop):
    requests_df = any_shop.read("search_requests").filter("target = 'products'")
    assert_valid_hits_and_recall(
        queries.search_products_indexed(spark, any_shop.folder),
        to_search_queries(requests_df, "request_id", "query_vector"),
        to_search_items(any_shop.products, "product_id", "product_embedding"),
        k=5,
    )


def test_indexed_review_search(spark, any_shop):
    assert_valid_hits_and_recall(
        queries.search_reviews_indexed(spark, any_shop.folder).drop("rating"),
        search.build_review_queries(
            any_shop.read("search_requests").filter("target = 'reviews'")
        ),
        search.build_review_items(any_shop.reviews),
        k=5,
    )


def test_similar_products_for_whole_catalog(spark, any_shop):
    args = (any_shop.products, "product_id", "product_embedding")
    hits_df = queries.similar_products_whole_catalog(spark, any_shop.folder)
    assert_valid_hits_and_recall(
        hits_df,
        to_search_queries(*args, exclude="product_id"),
        to_search_items(*args),
        k=3,
    )


def test_recall_on_unclustered_data_with_duplicate_vectors(spark, store):
    vectors = np.random.default_rng(8).normal(size=(1500, 64)).astype(np.float32)
    vectors[::3] = vectors[1]
    points_df = spark.createDataFrame(
        pa.table({"id": range(1500), "v": to_vectors(vectors)})
    )
    hits_df = search.rename_hit_ids(
        find_all_neighbours(points_df, "id", "v", store), "id", "neighbour_id"
    )
    queries_df = to_search_queries(points_df, "id", "v", exclude="id")
    assert_valid_hits_and_recall(
        hits_df, queries_df, to_search_items(points_df, "id", "v"), k=3
    )


def test_near_duplicate_vectors_remain_searchable(spark, store):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(600, 64)).astype(np.float32)
    vectors[::3] = vectors[1] * rng.uniform(0.5, 2, size=(200, 1))
    points_df = spark.createDataFrame(
        pa.table({"id": range(600), "v": to_vectors(vectors)})
    )
    hits_df = search.rename_hit_ids(
        find_all_neighbours(points_df, "id", "v", store), "id", "neighbour_id"
    )
    assert VectorIndex(store).members().count() == 600
    queries_df = to_search_queries(points_df, "id", "v", exclude="id")
    assert_valid_hits_and_recall(
        hits_df, queries_df, to_search_items(points_df, "id", "v"), k=3
    )


def test_filtering_on_rare_label_returns_full_top_k(spark, shop, store):
    items_df = to_search_items(
        shop.products, "product_id", "product_embedding", 64, col("product_id") < 8
    )
    requests_df = shop.read("search_requests")
    queries_df = to_search_queries(
        requests_df, "request_id", "query_vector", cells=lit([1])
    )
    index = VectorIndex(store).build(items_df, 64, labels=2)
    assert_same_rows(
        index.search(queries_df, 5, probes=1),
        find_nearest_neighbours(queries_df, items_df, 5),
    )
