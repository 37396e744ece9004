"""A persisted inverted-file (IVF) index for approximate cosine similarity search.

Vectors are clustered around fitted centroids and stored by inverted list. A search compares each
query with the centroids, then runs an exact search within the nearest lists only. See Jégou, Douze
and Schmid (2011).
"""

import logging
import math
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    size,
    xxhash64,
)

from cartlake.functions.vectors import DIMENSION, is_valid_vector
from cartlake.operators import clustering
from cartlake.operators.changes import get_deleted_keys
from cartlake.operators.embeddings import STORED
from cartlake.operators.matrices import (
    aggregate_matrix,
    row_chunks,
    to_matrix,
    unit_rows,
)
from cartlake.operators.merge import delete_rows
from cartlake.operators.nearest import (
    to_search_items,
    to_search_queries,
    find_nearest_neighbours,
)
from cartlake.operators.search import NUM_RATING_CELLS, build_review_items
from cartlake.operators.tables import union_by_name
from cartlake.plans.embeddings import import_product_vectors
from cartlake.schemas import PRODUCT
from cartlake.sources.scratch import materialize
from cartlake.sources.store import Store
from cartlake.sources.table import Table

logger = logging.getLogger(__name__)

# Target bucket size in vector elements (64 MB of floats). Several lists can share a bucket.
BUCKET_NUMBERS = 16_000_000
# The default probe count is tuned to reach this recall on a sample of indexed vectors. It has a
# lower bound because text queries lie farther from the items than items do from each other.
TARGET_RECALL = 0.99
MIN_PROBES = 4
TEST_VECTORS = 200
TEST_NEIGHBOURS = 10


class VectorIndex:
    """An IVF index in a dedicated store. Items can have a small integer label for filtering."""

    def __init__(self, store: Store):
        self.store = store

    def build_for_products(
        self,
        products: DataFrame,
        dimension: int = DIMENSION,
        test_vectors: int = TEST_VECTORS,
    ) -> "VectorIndex":
        """Index the valid product vectors; see ``build``."""
        items = to_search_items(products, "product_id", "product_embedding", dimension)
        invalid_count = _count_invalid_vectors(products, "product", dimension)
        return self.build(items, dimension, 1, invalid_count, test_vectors)

    def build_for_reviews(
        self,
        reviews: DataFrame,
        dimension: int = DIMENSION,
        test_vectors: int = TEST_VECTORS,
    ) -> "VectorIndex":
        """Index the valid review vectors, labelled by rating; see ``build``."""
        items = build_review_items(reviews, dimension)
        invalid_count = _count_invalid_vectors(reviews, "review", dimension)
        return self.build(
            items, dimension, NUM_RATING_CELLS, invalid_count, test_vectors
        )

    def build(
        self,
        items: DataFrame,
        dimension: int,
        labels: int = 1,
        unusable: int = 0,
        test_vectors: int = TEST_VECTORS,
    ) -> "VectorIndex":
        """Build or replace the index. An item's ``cell`` is its label, in ``range(labels)``.

        The default probe count is tuned by running an exact search for ``test_vectors`` sampled
        items; a larger sample gives a more reliable estimate but a slower build. The ``lists``
        table points to the vectors table and is written last, so an interrupted build leaves the
        previous index intact.
        """
        items = materialize(items)
        if num_items := items.count():
            centroids = clustering.fit_centroids(items, num_items, dimension)
        else:
            zero_vector = array_repeat(lit(0.0), dimension).alias("centre")
            centroids = self.store.spark.range(1).select(
                lit(0).alias("list_id"), zero_vector
            )

        vectors_table = f"vectors-{uuid4().hex}"
        num_lists = centroids.count()
        members = _assign_to_lists(items, centroids, num_lists * dimension, labels)
        num_buckets = min(num_lists, max(1, num_items * dimension // BUCKET_NUMBERS))
        output_df = (
            members.sortWithinPartitions("cell") if num_buckets == 1 else members
        )
        stored_members = (
            self.store[vectors_table]
            .replace(output_df, key="list_id", buckets=num_buckets)
            .read()
        )
        metadata = {
            "vectors_table": vectors_table,
            "probes": _tune_probe_count(
                stored_members, centroids, dimension, test_vectors
            ),
            "unusable": unusable,
        }
        lists = centroids.withColumns(
            {name: lit(value) for name, value in metadata.items()}
        )
        self.store["lists"].replace(_with_list_sizes(lists, stored_members, labels))
        logger.info(
            "Indexed %d vectors in %d lists; %d unusable.",
            num_items,
            num_lists,
            unusable,
        )
        return self

    def update(self, ids: DataFrame, items: DataFrame) -> "VectorIndex":
        """Replace the indexed items whose ``item_id`` is in ``ids`` with ``items``.

        ``ids`` must include every id in ``items``; an id with no matching item is deleted. An empty
        index is built from scratch. Otherwise the centroids are unchanged and only the buckets of
        affected lists are rewritten. Updates are idempotent, so an interrupted one can be retried.
        """
        lists = self.lists()
        vectors_table = self._vectors()
        size_aggs = F.sum(size("centre")), F.max(size("centre")), F.max(size("sizes"))
        num_centroid_elements, dimension, labels = lists.agg(*size_aggs).first()
        if vectors_table.read().isEmpty():
            return self.build(items, dimension, labels)
        deletes = vectors_table.lookup(ids, "item_id").select("item_id", "list_id")

        def apply_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
            return union_by_name(
                [
                    delete_rows(existing, changes, "item_id"),
                    changes.dropna(subset="cell"),
                ]
            )

        inserts = _assign_to_lists(items, lists, num_centroid_elements, labels)
        vectors_table.merge(union_by_name([inserts, deletes]), "list_id", apply_changes)
        self.store["lists"].replace(
            _with_list_sizes(lists.drop("sizes"), vectors_table.read(), labels)
        )
        return self

    def lists(self) -> DataFrame:
        """Return one row per list with its centroid, item count per label and index metadata."""
        return self.store.read("lists")

    def members(self) -> DataFrame:
        """Return one row per indexed item with its list and cosine similarity to the centroid."""
        return self._vectors().read()

    def unused_folders(self) -> list[str]:
        """Return the vector table paths of earlier builds, for a retention policy to expire."""
        active_paths = (self.store["lists"].path, self._vectors().path)
        paths = (self.store[name].path for name in self.store.names())
        return [path for path in paths if path not in active_paths]

    def search(
        self, queries: DataFrame, k: int, probes: int | None = None, tiled: bool = False
    ) -> DataFrame:
        """Run ``find_nearest_neighbours`` over about ``probes`` lists per query.

        A query's ``cells`` column holds the labels to match. ``probes`` defaults to the value tuned
        at build time. Probing every list makes the search exact.
        """
        lists = self.lists()
        metadata = lists.first()
        routed_queries = materialize(
            clustering.select_probe_cells(queries, lists, probes or metadata.probes, k)
        )
        cells = routed_queries.select(explode("cells").alias("cell")).distinct()
        probed_list_ids = cells.selectExpr(
            f"INT(cell DIV {len(metadata.sizes)}) AS list_id"
        )
        candidates = self.store[metadata.vectors_table].lookup(
            probed_list_ids, "list_id"
        )
        return find_nearest_neighbours(routed_queries, candidates, k, tiled=tiled)

    def _vectors(self) -> Table:
        return self.store[self.lists().first().vectors_table]


def refresh_product_index(
    index: VectorIndex,
    log: DataFrame,
    changes: DataFrame,
    store: Store,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Import product vectors from the log, then apply them and any product deletes to the index.

    Returns the ``item_id`` of every product that received a vector or was deleted.
    """
    imported = import_product_vectors(log, store, dimension).filter(
        col("outcome") == STORED
    )
    deleted_keys = get_deleted_keys(changes, PRODUCT)
    changed_ids = materialize(
        union_by_name([imported.select(PRODUCT.key), deleted_keys]).distinct()
    )
    products = delete_rows(
        store[PRODUCT.table].lookup(changed_ids, PRODUCT.key), deleted_keys, PRODUCT.key
    )
    items = to_search_items(products, PRODUCT.key, "product_embedding", dimension)
    index.update(changed_ids.toDF("item_id"), items)
    return changed_ids.toDF("item_id")


def find_all_neighbours(
    rows: DataFrame,
    key: str,
    vector: str,
    store: Store,
    k: int = 3,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Find approximate nearest neighbours for each row with a valid vector, excluding self-matches.

    Every row is a query, but only the ``k + 1`` lowest ids are indexed for each set of identical
    vectors. The rest could never be returned, because ties are broken by lowest id. Near-duplicates
    are all indexed, and the resulting skewed list is searched in multiple tiles.
    """
    items = clustering.limit_duplicate_vectors(
        to_search_items(rows, key, vector, dimension), k + 1
    )
    index = VectorIndex(store).build(items, dimension)
    return index.search(
        to_search_queries(rows, key, vector, dimension, exclude=key), k, tiled=True
    )


def _count_invalid_vectors(rows: DataFrame, entity: str, dimension: int) -> int:
    vector = col(f"{entity}_embedding")
    return rows.filter(vector.isNotNull() & ~is_valid_vector(vector, dimension)).count()


def _assign_to_lists(
    items: DataFrame, centroids: DataFrame, num_centroid_elements: int, labels: int
) -> DataFrame:
    assigned = clustering.assign_lists(items, centroids, num_centroid_elements)
    return assigned.withColumn("cell", col("list_id") * labels + col("cell"))


def _with_list_sizes(lists: DataFrame, members: DataFrame, labels: int) -> DataFrame:
    label_counts = array(
        *(count_if(col("cell") % labels == label) for label in range(labels))
    )
    lists_with_sizes = lists.join(
        members.groupBy("list_id").agg(label_counts.alias("sizes")), "list_id", "left"
    )
    return lists_with_sizes.withColumn(
        "sizes", coalesce("sizes", array_repeat(lit(0), labels))
    )


def _tune_probe_count(
    members: DataFrame, centroids: DataFrame, dimension: int, sample_size: int
) -> int:
    """Return the number of lists to probe to reach ``TARGET_RECALL`` on a sample of the items."""
    sample = materialize(members.orderBy(xxhash64("item_id")).limit(sample_size))
    queries = to_search_queries(
        sample, "item_id", "vector", dimension, exclude="item_id"
    )
    true_neighbours = find_nearest_neighbours(
        queries, members.withColumn("cell", lit(0)), TEST_NEIGHBOURS
    )
    # Safe to broadcast: at most TEST_NEIGHBOURS rows per sampled vector.
    neighbour_lists = members.select("item_id", "list_id").join(
        broadcast(true_neighbours), "item_id"
    )
    pairs = (
        neighbour_lists.join(queries, "query_id")
        .join(centroids, "list_id")
        .select("vector", "centre")
    )
    if not len(pairs_table := pairs.toArrow()):
        return MIN_PROBES
    query_vectors = unit_rows(to_matrix(pairs_table["vector"]))
    thresholds = (query_vectors * unit_rows(to_matrix(pairs_table["centre"]))).sum(
        axis=1
    ) - 1e-12

    def count_closer_centroids(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in row_chunks(len(batch), len(query_vectors)):
            counts += (
                unit_rows(to_matrix(batch["centre"][chunk])) @ query_vectors.T
                >= thresholds
            ).sum(0)

    required_probes = aggregate_matrix(
        centroids, (1, len(query_vectors)), count_closer_centroids
    )
    return max(MIN_PROBES, math.ceil(np.quantile(required_probes, TARGET_RECALL)))
