"""Convert relational rows to nested documents, and query those documents.

Sub-documents with a fixed schema are structs. Objects whose keys and value types vary are stored
as JSON strings.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    format_string,
    lit,
    struct,
    substr,
    to_json,
    translate,
    when,
)

from cartlake.functions.dates import start_of_day
from cartlake.functions.json import (
    extract_comparable_variant,
    variant_contains_any,
    is_json_object,
    extract_json_value,
)
from cartlake.functions.text import full_name, strip
from cartlake.operators.activity import ACTIVITY_LOG_COLUMN, empty_log
from cartlake.operators.changes import filter_log_by_action
from cartlake.operators.refusals import with_rejection

FREE_FORM_FIELDS = ("specifications", "customer_preferences", "social_media_handles")
UNCATEGORIZED = "Uncategorized"
DEFAULT_SPECIFICATIONS = json.dumps(
    {"note": "No specifications have been recorded yet."}
)


def customer_documents(customers: DataFrame) -> DataFrame:
    """Build a profile per customer, with a nested location and empty activity and preferences."""
    zip_code = when(col("zipcode") != "", strip("zipcode"))
    return customers.select(
        col("customer_id").alias("customer_id_sql"),
        full_name().alias("full_name"),
        "email",
        struct("city", "state", zip_code.alias("zip")).alias("location"),
        start_of_day("registration_date").alias("registration_date"),
        empty_log().alias(ACTIVITY_LOG_COLUMN),
        lit("{}").alias("customer_preferences"),
        lit("{}").alias("social_media_handles"),
    )


def build_product_documents(
    products: DataFrame,
    categories: DataFrame,
    default_category: str | None = UNCATEGORIZED,
) -> DataFrame:
    """Build a catalog document per product, with default specifications. A 0 rating becomes null."""
    rating = col("current_rating")
    return products.join(categories, "category_id", "left").select(
        col("product_id").alias("product_id_sql"),
        col("product_name").alias("name"),
        col("price").cast("double"),
        coalesce("category_name", lit(default_category)).alias("category"),
        when(rating != 0, rating).cast("double").alias("sql_current_rating"),
        lit(DEFAULT_SPECIFICATIONS).alias("specifications"),
    )


def review_documents(reviews: DataFrame) -> DataFrame:
    """Build a document per review, initialized with no attachments and zero upvotes."""
    return reviews.select(
        col("review_id").alias("review_id_sql"),
        col("product_id").alias("product_id_sql"),
        col("customer_id").alias("customer_id_sql"),
        col("rating").cast("double"),
        "review_text",
        start_of_day("review_date").alias("review_date"),
        array().cast("array<string>").alias("media_attachments"),
        lit(0).alias("upvotes"),
    )


def _extract_json_object_edits(
    log: DataFrame, action: str, entity: str, field: str, version: str
) -> DataFrame:
    edits = filter_log_by_action(log, action).select(
        col(f"{entity}_id").alias(f"{entity}_id_sql"),
        col("payload").alias(field),
        col("event_id").alias(version),
    )
    return with_rejection(edits, when(~is_json_object(col(field)), "not_a_json_object"))


def extract_specification_edits(log: DataFrame) -> DataFrame:
    """Extract edits that replace a product's specifications, marking malformed ones as rejected."""
    return _extract_json_object_edits(
        log, "set_specifications", "product", "specifications", "spec_event_id"
    )


def extract_preference_edits(log: DataFrame) -> DataFrame:
    """Extract edits that replace a customer's preferences, marking malformed ones as rejected."""
    return _extract_json_object_edits(
        log,
        "set_preferences",
        "customer",
        "customer_preferences",
        "preferences_event_id",
    )


def to_json_lines(documents: DataFrame) -> DataFrame:
    """Serialize each document to a JSON line, with explicit nulls and free-form fields as objects."""
    fixed_columns = [name for name in documents.columns if name not in FREE_FORM_FIELDS]
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    # Embed free-form JSON without parsing it, to preserve number formatting. Replacing line breaks
    # is safe because valid JSON only has them between tokens.
    free_form_fragments = (
        format_string(f'"{name}":%s,', translate(name, "\r\n", "  "))
        for name in documents.columns
        if name in FREE_FORM_FIELDS
    )
    fixed_fragment = substr(to_json(struct(*fixed_columns), options), lit(2))
    return documents.select(
        concat(lit("{"), *free_form_fragments, fixed_fragment).alias("document")
    )


def get_free_form_value(path: str) -> Column:
    """Return the variant at a dotted path into a free-form field."""
    field, _, inner_path = path.partition(".")
    return extract_json_value(col(field), inner_path)


def find_documents(documents: DataFrame, path: str, values: Sequence) -> DataFrame:
    """The documents with one of the values at a dotted path, such as ``location.state``.

    Inside a free-form field, an array matches if one of its elements does.
    """
    field, _, inner_path = path.partition(".")
    if field in FREE_FORM_FIELDS and inner_path:
        return documents.filter(
            variant_contains_any(
                extract_comparable_variant(col(field), inner_path), values
            )
        )
    return documents.filter(col(path).isin(list(values)))


def count_documents_by(
    documents: DataFrame, path: str, count_column: str = "document_count"
) -> DataFrame:
    """Count documents per value of a fixed-schema field, sorted by descending count."""
    group_column = path.rpartition(".")[2]
    return (
        documents.groupBy(col(path).alias(group_column))
        .agg(count("*").alias(count_column))
        .orderBy(desc(count_column), group_column)
    )
