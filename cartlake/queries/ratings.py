"""Average rating reports, SQL functions and incremental maintenance of stored ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartlake.operators import ratings
from cartlake.plans import maintenance
from cartlake.plans.sql import register_rating_functions
from cartlake.queries.sql_parts import apply_changes_sql, mean_rating_2dp_sql
from cartlake.sources.shop import Inputs
from cartlake.sources.store import Store
from cartlake.streaming.derived import PRODUCT_RATINGS_TABLE, follow_product_ratings

_CURRENT_REVIEWS = apply_changes_sql("shop_reviews", "review", "product_id, rating")


def company_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company-wide average rating."""
    return ratings.company_avg_rating(Inputs(spark, data_dir).reviews)


COMPANY_AVG_RATING_SQL = (
    f"SELECT {mean_rating_2dp_sql()} AS avg_rating FROM shop_reviews"
)


def product_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rating of each product."""
    shop = Inputs(spark, data_dir)
    return ratings.product_avg_rating(shop.products, shop.reviews)


PRODUCT_AVG_RATING_SQL = f"""
SELECT product_id, {mean_rating_2dp_sql()} AS avg_rating
FROM shop_products LEFT JOIN shop_reviews USING (product_id) GROUP BY product_id
"""


def customer_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rating given by each customer."""
    shop = Inputs(spark, data_dir)
    return ratings.customer_avg_rating(shop.customers, shop.reviews)


CUSTOMER_AVG_RATING_SQL = f"""
SELECT customer_id, {mean_rating_2dp_sql()} AS avg_rating
FROM shop_customers LEFT JOIN shop_reviews USING (customer_id) GROUP BY customer_id
"""


def sql_rating_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the two SQL rating functions and call them on every review."""
    reviews = Inputs(spark, data_dir).reviews
    register_rating_functions(reviews)
    return reviews.selectExpr(
        "review_id",
        "product_id",
        "rating",
        "product_avg_rating(product_id) AS product_rating",
        "company_avg_rating() AS company_rating",
    )


SQL_RATING_FUNCTIONS_SQL = f"""
SELECT review_id, product_id, rating, product_rating, ({COMPANY_AVG_RATING_SQL}) AS company_rating
FROM shop_reviews
JOIN (SELECT product_id, {mean_rating_2dp_sql()} AS product_rating FROM shop_reviews GROUP BY product_id)
    USING (product_id)
"""


def backfill_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and store the rating of every product that has reviews."""
    store = Store.scratch(spark).adopt(
        Inputs(spark, data_dir), "shop_products", "shop_reviews"
    )
    maintenance.backfill_product_ratings(store)
    return _read_flagged_ratings(
        store, store.reviews.select("product_id").distinct(), "recomputed"
    )


BACKFILL_PRODUCT_RATINGS_SQL = f"""
SELECT product_id,
       if(count(review_id) > 0, {mean_rating_2dp_sql()}, any_value(current_rating)) AS current_rating,
       count(review_id) > 0 AS recomputed
FROM shop_products LEFT JOIN shop_reviews USING (product_id) GROUP BY product_id
"""


def maintain_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the review changes and recompute ratings for the affected products only."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark).adopt(inputs, "shop_products", "shop_reviews")
    affected_ids_df = maintenance.maintain_product_ratings(
        inputs.read("row_changes"), store
    )
    return _read_flagged_ratings(store, affected_ids_df, "touched")


MAINTAIN_PRODUCT_RATINGS_SQL = f"""
WITH named AS (
    SELECT DISTINCT unnest([old_product_id, new_product_id]) AS product_id, true AS is_named
    FROM row_changes WHERE entity = 'review' AND review_id IS NOT NULL AND op IN ('I', 'U', 'D')),
means AS (SELECT product_id, {mean_rating_2dp_sql()} AS mean FROM ({_CURRENT_REVIEWS}) GROUP BY product_id)
SELECT product_id, if(is_named, mean, current_rating) AS current_rating,
       is_named IS NOT NULL AS touched
FROM shop_products LEFT JOIN named USING (product_id) LEFT JOIN means USING (product_id)
"""


def stream_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the review changes as a stream and return each product's final rating."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    follow_product_ratings(
        inputs.stream("row_changes"), inputs, store
    ).awaitTermination()
    return store.read(PRODUCT_RATINGS_TABLE)


STREAM_PRODUCT_RATINGS_SQL = f"""
SELECT product_id, count(rating) AS rated_reviews, coalesce(sum(rating), 0)::BIGINT AS rating_sum,
       {mean_rating_2dp_sql()} AS current_rating
FROM shop_products
LEFT JOIN (SELECT * FROM ({_CURRENT_REVIEWS}) WHERE rating BETWEEN 1 AND 5) USING (product_id)
GROUP BY product_id
"""


def default_new_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return newly inserted products, defaulting null ratings to the company-wide average."""
    inputs = Inputs(spark, data_dir)
    return ratings.fill_new_product_ratings(inputs.read("row_changes"), inputs.reviews)


DEFAULT_NEW_PRODUCT_RATINGS_SQL = f"""
SELECT DISTINCT seq, product_id, new_product_name AS product_name,
       coalesce(new_current_rating, ({COMPANY_AVG_RATING_SQL})) AS current_rating,
       new_current_rating IS NULL AS defaulted
FROM row_changes WHERE entity = 'product' AND op = 'I' AND product_id IS NOT NULL
"""


def _read_flagged_ratings(
    store: Store, product_ids_df: DataFrame, flag_column: str
) -> DataFrame:
    ratings_df = store.products.select("product_id", "current_rating")
    flags_df = product_ids_df.withColumn(flag_column, lit(True))
    return ratings_df.join(flags_df, "product_id", "left").fillna({flag_column: False})
