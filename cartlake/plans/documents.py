"""Write the document collections: initial migration, activity profiles and specifications."""

import logging
from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from cartlake.concurrency import map_concurrently, run_concurrently
from cartlake.operators import activity, documents
from cartlake.operators.activity import ACTIVITY_LOG_COLUMN, PROFILE_KEY
from cartlake.operators.merge import latest_per_key
from cartlake.operators.refusals import filter_accepted, filter_rejected
from cartlake.plans.lineage import FAILURE, SUCCESS, TransferResult, record_lineage
from cartlake.sources.published import publish
from cartlake.sources.shop import Shop
from cartlake.sources.store import Store
from cartlake.sources.table import Table

logger = logging.getLogger(__name__)

ACTIVITY_COLLECTION = "customer_activity"


class CollectionSpec(NamedTuple):
    """A collection's source table and the function that builds its documents."""

    source: str
    build: Callable[[Shop], DataFrame]


COLLECTIONS = {
    "customer_profiles": CollectionSpec(
        "shop_customers", lambda shop: documents.customer_documents(shop.customers)
    ),
    "product_catalog": CollectionSpec(
        "shop_products",
        lambda shop: documents.build_product_documents(shop.products, shop.categories),
    ),
    "reviews": CollectionSpec(
        "shop_reviews", lambda shop: documents.review_documents(shop.reviews)
    ),
}


def write_documents(df: DataFrame, collection: Table) -> bool:
    """Overwrite a collection and return whether it was written.

    An existing collection is kept if ``df`` is empty, since that usually means a failed extract.
    """
    if collection.exists() and df.isEmpty():
        logger.warning("No documents for %s; the old ones stay.", collection.path)
        return False
    collection.replace(df)
    return True


def migrate_collection(name: str, shop: Shop, store: Store) -> bool:
    """Overwrite a collection with one document per source row; see ``write_documents``."""
    return write_documents(
        COLLECTIONS[name].build(shop).drop(ACTIVITY_LOG_COLUMN), store[name]
    )


def migrate_documents(shop: Shop, store: Store, run_time: datetime) -> DataFrame:
    """Migrate all collections, isolating failures, and return this run's lineage records."""

    def try_migrate(name: str) -> TransferResult:
        source = COLLECTIONS[name].source
        try:
            written = migrate_collection(name, shop, store)
            return TransferResult(
                source, name, store.read(name).count() if written else 0, SUCCESS
            )
        except Exception:
            logger.exception("The migration of %s failed.", name)
            return TransferResult(source, name, 0, FAILURE)

    return record_lineage(
        map_concurrently(store.spark, try_migrate, COLLECTIONS), store, run_time
    )


def export_collection(collection: Table, output_dir: str) -> None:
    """Publish a collection as JSON Lines for import into a document database."""
    publish(
        collection.spark,
        output_dir,
        documents.to_json_lines(collection.read()).write.text,
    )


def set_specifications(app_log: DataFrame, store: Store) -> None:
    """Replace the specifications of catalog documents and quarantine malformed requests."""
    edits = documents.extract_specification_edits(app_log)
    catalog = store["product_catalog"]
    quarantine = store["specifications_refused"]
    run_concurrently(
        store.spark,
        lambda: catalog.update(
            filter_accepted(edits), "product_id_sql", "spec_event_id"
        ),
        lambda: quarantine.append_new(
            filter_rejected(edits).distinct(), "spec_event_id"
        ),
    )


def build_activity_documents(
    customers: DataFrame, app_log: DataFrame, store: Store
) -> None:
    """Upsert each customer's profile with their time-ordered clicks and latest preferences.

    ``app_log`` is the full application log. Clicks already stored in a profile are skipped.
    """
    profiles = documents.customer_documents(customers).select(
        PROFILE_KEY, "full_name", "location", "registration_date"
    )
    preferences = latest_per_key(
        filter_accepted(documents.extract_preference_edits(app_log)),
        PROFILE_KEY,
        "preferences_event_id",
    )
    enriched = profiles.join(preferences, PROFILE_KEY, "left")
    store[ACTIVITY_COLLECTION].upsert(
        enriched.fillna({"customer_preferences": "{}"}), PROFILE_KEY
    )
    store[ACTIVITY_COLLECTION].push(activity.extract_click_events(app_log, profiles))
