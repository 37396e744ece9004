"""Schemas and keys of the input tables. Timestamps are timezone-naive and interpreted as UTC."""

from collections.abc import Mapping
from typing import NamedTuple

MONEY_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(38,2)"
MEAN_RATING_TYPE = "decimal(3,2)"
VECTOR_TYPE = "array<float>"

# The seven operational tables. The first column of each is its primary key.
SHOP_TABLES = {
    "shop_categories": {"category_id": "bigint", "category_name": "string"},
    "shop_suppliers": {
        "supplier_id": "bigint",
        "supplier_name": "string",
        "contact_email": "string",
    },
    "shop_customers": {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "registration_date": "date",
        "city": "string",
        "state": "string",
        "zipcode": "string",
        "phone_number": "string",
        "customer_embedding": VECTOR_TYPE,
    },
    "shop_products": {
        "product_id": "bigint",
        "product_name": "string",
        "price": MONEY_TYPE,
        "category_id": "bigint",
        "supplier_id": "bigint",
        "current_rating": MEAN_RATING_TYPE,
        "product_description": "string",
        "product_embedding": VECTOR_TYPE,
    },
    "shop_orders": {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "total_amount": MONEY_TYPE,
    },
    "shop_order_items": {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "price": MONEY_TYPE,
    },
    "shop_reviews": {
        "review_id": "bigint",
        "product_id": "bigint",
        "customer_id": "bigint",
        "rating": "int",
        "review_text": "string",
        "review_date": "date",
        "review_embedding": VECTOR_TYPE,
    },
}
# These columns are not in any feed; downstream jobs populate them.
POST_LOAD_COLUMNS = (
    "phone_number",
    "current_rating",
    "product_description",
    "customer_embedding",
    "product_embedding",
    "review_embedding",
)


class ForeignKey(NamedTuple):
    """A child table column that references the primary key of a parent table."""

    child: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("shop_products", "category_id", "shop_categories"),
    ForeignKey("shop_products", "supplier_id", "shop_suppliers"),
    ForeignKey("shop_orders", "customer_id", "shop_customers"),
    ForeignKey("shop_order_items", "order_id", "shop_orders"),
    ForeignKey("shop_order_items", "product_id", "shop_products"),
    ForeignKey("shop_reviews", "product_id", "shop_products"),
    ForeignKey("shop_reviews", "customer_id", "shop_customers"),
)


class Entity(NamedTuple):
    """A table tracked by change data capture (CDC), and the columns in its change log."""

    name: str
    table: str
    key: str
    logged: tuple[str, ...]


CUSTOMER = Entity(
    "customer",
    "shop_customers",
    "customer_id",
    (
        "first_name",
        "last_name",
        "email",
        "registration_date",
        "city",
        "state",
        "zipcode",
    ),
)
PRODUCT = Entity(
    "product",
    "shop_products",
    "product_id",
    ("product_name", "price", "category_id", "supplier_id", "current_rating"),
)
ORDER_ITEM = Entity(
    "order_item",
    "shop_order_items",
    "order_item_id",
    ("order_id", "product_id", "quantity", "price"),
)
REVIEW = Entity(
    "review",
    "shop_reviews",
    "review_id",
    ("product_id", "customer_id", "rating", "review_text", "review_date"),
)
ENTITIES = (CUSTOMER, PRODUCT, ORDER_ITEM, REVIEW)

TABLES = {
    **SHOP_TABLES,
    # Raw CSV feeds, one row per line. line_id is the arrival order across all files.
    "feed_lines": {
        "line_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    # CDC log: op is I, U or D; the old_ and new_ columns hold the before and after images.
    "row_changes": {
        "seq": "bigint",
        "changed_at": "timestamp_ntz",
        "entity": "string",
        "op": "string",
        **{entity.key: "bigint" for entity in ENTITIES},
        **{
            f"{prefix}_{column}": SHOP_TABLES[entity.table][column]
            for entity in ENTITIES
            for column in entity.logged
            for prefix in ("old", "new")
        },
    },
    # Outbox of changes to sync to the document collections.
    "sync_queue": {
        "queue_id": "bigint",
        "created_at": "timestamp_ntz",
        "entity": "string",
        "sync_status": "string",
        "product_id": "bigint",
        "customer_id": "bigint",
        "review_id": "bigint",
        "product_name": "string",
        "price": MONEY_TYPE,
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "city": "string",
        "state": "string",
        "zipcode": "string",
        "rating": MEAN_RATING_TYPE,
        "review_text": "string",
        "review_date": "date",
    },
    # Click events, edit requests and database statements. event_id is the arrival order.
    "app_log": {
        "event_id": "bigint",
        "event_time": "timestamp_ntz",
        "action": "string",
        "customer_id": "bigint",
        "product_id": "bigint",
        "category": "string",
        "order_item_id": "bigint",
        "quantity": "int",
        "user_host": "string",
        "payload": "string",
    },
    "search_requests": {
        "request_id": "bigint",
        "target": "string",
        "phrase": "string",
        "product_id": "bigint",
        "customer_id": "bigint",
        "query_vector": VECTOR_TYPE,
    },
}


def primary_key(table: str) -> str:
    """Return the primary key column of an operational table."""
    return next(iter(SHOP_TABLES[table]))


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
