"""Average ratings at the company, product and customer level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit

from cartlake.functions.money import coalesce_zero
from cartlake.functions.ratings import mean_from_sum, mean_rating, countable_rating
from cartlake.operators.changes import filter_entity_changes
from cartlake.operators.merge import update_rows
from cartlake.operators.tables import union_by_name
from cartlake.schemas import MEAN_RATING_TYPE, PRODUCT, REVIEW


def company_avg_rating(reviews: DataFrame) -> DataFrame:
    """Return a single row with the average rating across all reviews."""
    return reviews.agg(mean_rating(countable_rating()).alias("avg_rating"))


def product_avg_rating(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the average rating of each product, or null if it has no ratings."""
    return _avg_rating_by("product_id", products, reviews)


def customer_avg_rating(customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the average rating given by each customer, or null if they have given none."""
    return _avg_rating_by("customer_id", customers, reviews)


def _avg_rating_by(key: str, entities: DataFrame, reviews: DataFrame) -> DataFrame:
    avg_ratings = reviews.groupBy(key).agg(
        mean_rating(countable_rating()).alias("avg_rating")
    )
    return entities.select(key).join(avg_ratings, key, "left")


def compute_rating_stats(
    products: DataFrame, reviews: DataFrame, count_zero: bool = False
) -> DataFrame:
    """Compute the rating count, sum and average for each product."""
    rating = countable_rating(count_zero)
    stats = reviews.groupBy("product_id").agg(
        count(rating).alias("rated_reviews"),
        F.sum(rating).alias("rating_sum"),
        mean_rating(rating).alias("current_rating"),
    )
    return (
        products.select("product_id")
        .join(stats, "product_id", "left")
        .withColumns(
            {name: coalesce_zero(name) for name in ("rated_reviews", "rating_sum")}
        )
    )


def update_rating_stats(
    stats: DataFrame, old_reviews: DataFrame, new_reviews: DataFrame
) -> DataFrame:
    """Incrementally update ``compute_rating_stats`` output from old and new review versions."""
    signed_reviews = union_by_name(
        [
            old_reviews.withColumn("sign", lit(-1)),
            new_reviews.withColumn("sign", lit(1)),
        ]
    )
    deltas = (
        signed_reviews.filter(countable_rating().isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum("sign").alias("reviews"),
            F.sum(col("sign") * col("rating")).alias("stars"),
        )
    )
    rating_count = col("rated_reviews") + coalesce_zero("reviews")
    rating_sum = col("rating_sum") + coalesce_zero("stars")
    return stats.join(deltas, "product_id", "left").select(
        "product_id",
        rating_count.alias("rated_reviews"),
        rating_sum.alias("rating_sum"),
        mean_from_sum(rating_sum, rating_count)
        .cast(MEAN_RATING_TYPE)
        .alias("current_rating"),
    )


def with_recomputed_ratings(
    products: DataFrame, reviews: DataFrame, count_zero: bool = False
) -> DataFrame:
    """Recompute each product's ``current_rating`` from its reviews.

    Products with only unrated reviews get a null rating; products with no reviews are unchanged.
    """
    avg_rating = mean_rating(countable_rating(count_zero)).alias("current_rating")
    return update_rows(
        products, reviews.groupBy("product_id").agg(avg_rating), "product_id"
    )


def get_affected_product_ids(changes: DataFrame) -> DataFrame:
    """Return the distinct product IDs affected by review changes.

    A review reassigned to another product affects both the old and the new product.
    """
    product_id = explode(array("old_product_id", "new_product_id")).alias("product_id")
    return filter_entity_changes(changes, REVIEW).select(product_id).dropna().distinct()


def fill_new_product_ratings(changes: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return all product inserts, defaulting null ratings to the company-wide average."""
    inserts = filter_entity_changes(changes, PRODUCT).filter("op = 'I'")
    new_products = inserts.select(
        "seq", "product_id", "new_product_name", "new_current_rating"
    )
    company_avg = company_avg_rating(reviews).scalar()
    return new_products.distinct().select(
        "seq",
        "product_id",
        col("new_product_name").alias("product_name"),
        coalesce("new_current_rating", company_avg).alias("current_rating"),
        col("new_current_rating").isNull().alias("defaulted"),
    )
