"""Schemas and validation rules for parsing the seven raw CSV feeds into typed rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, when

from cartlake.functions import parsing
from cartlake.functions.text import email_or_placeholder, strip
from cartlake.operators.refusals import with_rejection
from cartlake.operators.skew import reset_output_partitioning, with_min_duplicate_id
from cartlake.schemas import TABLES
from cartlake.sources.scratch import materialize

BAD_KEY = "bad_key"
BAD_NUMBER = "bad_number"
DUPLICATE_KEY = "duplicate_key"
# In order of precedence: a line is rejected with the first reason that applies.
REJECTION_REASONS = (BAD_KEY, BAD_NUMBER, DUPLICATE_KEY)

LINE_COLUMNS = tuple(TABLES["feed_lines"])


@dataclass(frozen=True)
class Field:
    """A CSV field. If ``rejected_as`` is set, a null from ``convert`` rejects the line."""

    name: str
    convert: Callable[[Column], Column] | None = None
    rejected_as: str | None = None
    required: bool = False
    max_length: int | None = None

    def typed(self) -> Column:
        raw_value = col(self.name)
        return self.convert(raw_value).alias(self.name) if self.convert else raw_value


@dataclass(frozen=True)
class Feed:
    """A feed's schema, with fields in file order. The first field is the primary key.

    ``extra_field`` names an optional field that is detected from each file's header. It is not
    loaded.
    """

    name: str
    fields: tuple[Field, ...]
    extra_field: str | None = None

    @property
    def table(self) -> str:
        return f"shop_{self.name}"

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields if field.name != self.extra_field]


def _id(name: str) -> Field:
    return Field(name, parsing.parse_id, BAD_KEY, required=True)


def _text(name: str, max_length: int) -> Field:
    return Field(name, required=True, max_length=max_length)


def _email_field(name: str) -> Field:
    return Field(name, email_or_placeholder, max_length=255)


_PRICE_FIELD = Field("price", parsing.parse_money, BAD_NUMBER, required=True)

CATEGORIES = Feed("categories", (_id("category_id"), _text("category_name", 255)))
SUPPLIERS = Feed(
    "suppliers",
    (
        _id("supplier_id"),
        _text("supplier_name", 255),
        Field("contact_name"),
        _email_field("contact_email"),
    ),
    extra_field="contact_name",
)
CUSTOMERS = Feed(
    "customers",
    (
        _id("customer_id"),
        _text("first_name", 100),
        _text("last_name", 100),
        _email_field("email"),
        Field("registration_date", parsing.parse_iso_date),
        _text("city", 100),
        _text("state", 10),
        _text("zipcode", 20),
    ),
)
PRODUCTS = Feed(
    "products",
    (
        _id("product_id"),
        _text("product_name", 255),
        _PRICE_FIELD,
        _id("category_id"),
        _id("supplier_id"),
    ),
)
ORDERS = Feed(
    "orders",
    (
        _id("order_id"),
        _id("customer_id"),
        Field("order_date", parsing.parse_mixed_date),
        Field("total_amount", parsing.parse_money),
    ),
)
ORDER_ITEMS = Feed(
    "order_items",
    (
        _id("order_item_id"),
        _id("order_id"),
        _id("product_id"),
        Field("quantity", parsing.parse_quantity, BAD_NUMBER, required=True),
        _PRICE_FIELD,
    ),
)
REVIEWS = Feed(
    "reviews",
    (
        _id("review_id"),
        _id("product_id"),
        _id("customer_id"),
        Field("rating", parsing.parse_rating),
        Field("review_text"),
        Field("review_date", parsing.parse_iso_date),
    ),
)
FEEDS = (CATEGORIES, SUPPLIERS, CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, REVIEWS)


def stage(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's data lines into one trimmed string column per field.

    Fields are mapped by position. Missing fields become empty strings and extra ones are ignored.
    """
    field_names = [field.name for field in feed.fields]
    feed_lines = lines.filter(col("feed") == feed.name)
    data_lines = feed_lines.filter("line_no <> 1").select(*LINE_COLUMNS)
    if feed.extra_field:
        is_extended_header = (col("line_no") == 1) & col("line_text").contains(
            feed.extra_field
        )
        extended_files = feed_lines.filter(is_extended_header).select(
            "file_name", lit(True).alias("_long")
        )
        extended_files = reset_output_partitioning(extended_files.distinct())
        data_lines = data_lines.join(extended_files, "file_name", "left")
    record = parsing.parse_csv_line(col("line_text"), field_names)
    # inline() is an optimizer barrier: without it, each downstream filter would re-parse the line.
    staged = data_lines.select("*", inline(array(record))).withColumns(
        {name: coalesce(strip(name), lit("")) for name in field_names}
    )
    return _align_layouts(staged, feed) if feed.extra_field else staged


def _align_layouts(staged: DataFrame, feed: Feed) -> DataFrame:
    """Shift trailing values one column right for files whose header lacks the extra field."""
    field_names = [field.name for field in feed.fields]
    trailing_names = field_names[field_names.index(feed.extra_field) :]
    shifted_values = [lit(""), *map(col, trailing_names[:-1])]
    aligned = {
        name: when(col("_long"), col(name)).otherwise(value)
        for name, value in zip(trailing_names, shifted_values, strict=True)
    }
    return staged.withColumns(aligned).select(*LINE_COLUMNS, *field_names)


def convert(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's data lines into typed columns, with a rejection ``reason`` if invalid."""
    typed = stage(lines, feed).select(
        *(field.typed() for field in feed.fields if field.name in feed.columns),
        *LINE_COLUMNS,
    )
    failure_reasons = (
        when(col(field.name).isNull(), reason)
        for reason in REJECTION_REASONS
        for field in feed.fields
        if field.rejected_as == reason
    )
    return typed.withColumn("reason", coalesce(*failure_reasons))


def normalize(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return a typed row per data line, marking all but the first valid line per key as rejected.

    The rejection holds the raw line and, for a duplicate, the id of the retained line. Typed rows
    are materialized first, so each line is parsed once even though deduplication takes two passes.
    """
    typed = materialize(convert(lines, feed))
    validated = with_min_duplicate_id(
        typed, [feed.key], "line_id", "first_good", "reason IS NULL"
    )
    is_duplicate = col("reason").isNull() & (col("first_good") < col("line_id"))
    reason = when(is_duplicate, DUPLICATE_KEY).otherwise(col("reason"))
    validated = validated.withColumn(
        "kept_line_id", when(is_duplicate, col("first_good"))
    )
    return with_rejection(validated, reason, *LINE_COLUMNS, "kept_line_id").drop(
        "first_good", "reason"
    )
