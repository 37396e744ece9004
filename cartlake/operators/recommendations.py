"""Personalized recommendations from purchases, ratings and clickstream events.

Uses a mixture model: a customer picks a category by affinity, then a product by its popularity
within that category. Affinities are estimated from the customer's history and smoothed towards a
global prior, so cold-start customers get the best sellers. Fitting requires only aggregations,
and each customer's top products are found without scoring the full catalog.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cartlake.functions.ratings import countable_rating
from cartlake.operators.changes import filter_log_by_action
from cartlake.operators.skew import (
    BlockedWindow,
    top_n_per_key,
    skew_aware_semi_join,
    salted_join,
)
from cartlake.operators.tables import union_by_name
from cartlake.sources.scratch import materialize

# Signal weights. A review is weighted by its signed difference from three stars.
PURCHASE = 1.0
CART = 0.3
VIEW = 0.1
PER_STAR = 0.5
# Weight of the global prior, in the same units as a customer's interest scores.
PRIOR_INTEREST = 3.0


def compute_interest_scores(
    orders: DataFrame, items: DataFrame, reviews: DataFrame, activity_log: DataFrame
) -> DataFrame:
    """Compute ``interest`` and an ``owned`` flag for each customer-product pair with interactions.

    The summed signals are log-scaled so that a single customer cannot dominate product popularity.
    """
    key_cols = ("customer_id", "product_id")
    owned = lit(True).alias("owned")
    purchases = items.filter("quantity > 0").join(orders, "order_id")
    clicks = filter_log_by_action(activity_log, "add_to_cart", "view_product").select(
        *key_cols, "event_id", "action"
    )
    click_weight = when(col("action") == "add_to_cart", CART).otherwise(VIEW)
    signals = union_by_name(
        [
            purchases.select(*key_cols, lit(PURCHASE).alias("signal"), owned),
            reviews.select(
                *key_cols, ((countable_rating() - 3) * PER_STAR).alias("signal"), owned
            ),
            clicks.distinct().select(*key_cols, click_weight.alias("signal")),
        ]
    )
    total_signal = greatest(F.sum(col("signal").cast("decimal(6,3)")), lit(0))
    # Decimal sums are order-independent, which keeps ties and ranks deterministic.
    return signals.groupBy(*key_cols).agg(
        log1p(total_signal).cast("decimal(8,6)").alias("interest"),
        (count("owned") > 0).alias("owned"),
    )


def recommend(
    customers: DataFrame, products: DataFrame, interest_scores: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` products for each customer, excluding those they already own.

    ``interest_scores`` is the output of ``compute_interest_scores``, and ``score`` is the model's
    probability. Products rank the same within a category for all customers, so candidates are
    limited to the top ``k`` of each of the customer's categories and the global top ``k``, with
    each cutoff extended by one rank per owned product.
    """
    customer_interests = skew_aware_semi_join(interest_scores, customers, "customer_id")
    product_categories = products.select("product_id", "category_id")
    interest_scores = materialize(
        customer_interests.join(product_categories, "product_id")
    )
    ranked_products = materialize(_rank_products(interest_scores))
    candidate_ranks = _explode_candidate_ranks(
        materialize(_compute_category_affinities(customers, interest_scores)), k
    )

    category_candidates = (
        candidate_ranks.filter("category_id IS NOT NULL")
        .withColumnRenamed("place", "category_rank")
        .join(ranked_products, ["category_id", "category_rank"])
    )
    global_candidates = (
        candidate_ranks.filter("category_id IS NULL")
        .withColumnRenamed("place", "shop_rank")
        .join(ranked_products.drop("category_id"), "shop_rank")
    )
    affinity_term = col("taste") * col("category_share")
    score = (affinity_term + PRIOR_INTEREST * col("shop_share")) / (
        col("total") + PRIOR_INTEREST
    )
    scored = (
        union_by_name([category_candidates, global_candidates])
        .groupBy("customer_id", "product_id")
        .agg(F.max(score).alias("score"), F.min("shop_rank").alias("shop_rank"))
        .join(
            interest_scores.filter("owned"), ["customer_id", "product_id"], "left_anti"
        )
    )
    top_k = top_n_per_key(
        scored, "customer_id", [desc("score"), "shop_rank"], k, "hit_rank"
    )
    return top_k.select("customer_id", "hit_rank", "product_id", "score")


def _rank_products(interest_scores: DataFrame) -> DataFrame:
    """Compute category and global ranks and interest shares for products with positive interest."""
    popularity = materialize(
        interest_scores.groupBy("product_id", "category_id")
        .agg(F.sum("interest").alias("appeal"))
        .filter("appeal > 0")
    )
    category_totals = popularity.groupBy("category_id").agg(
        F.sum("appeal").alias("category_appeal")
    )
    global_total = popularity.agg(F.sum("appeal")).scalar()
    # Many products tie on popularity. A tiny hash-based jitter lets ties be split across blocks.
    jitter = pmod(xxhash64("product_id"), 10_000) * 1e-11
    ranked = popularity.withColumns(
        {"standing": jitter - col("appeal"), "shop": lit(0)}
    )
    window = BlockedWindow(ranked, "standing", "product_id")
    ranked = materialize(window.running_sum(ranked, "shop", lit(1), "shop_rank"))
    ranked = window.running_sum(ranked, "category_id", lit(1), "category_rank")
    product_total = col("appeal").cast("double")
    return salted_join(ranked, category_totals, "category_id", "product_id").select(
        "product_id",
        "category_id",
        "shop_rank",
        "category_rank",
        (product_total / col("category_appeal")).alias("category_share"),
        (product_total / global_total).alias("shop_share"),
    )


def _compute_category_affinities(
    customers: DataFrame, interest_scores: DataFrame
) -> DataFrame:
    """Aggregate interest by customer and category.

    Each customer also gets a row with a null category, used to generate global candidates.
    """
    per_category = interest_scores.groupBy("customer_id", "category_id").agg(
        F.sum("interest").alias("taste"), count_if("owned").alias("owned")
    )
    affinities = union_by_name([per_category, customers.select("customer_id")]).fillna(
        0, ["taste", "owned"]
    )
    customer_window = Window.partitionBy("customer_id")
    owned_count = when(
        col("category_id").isNull(), F.sum("owned").over(customer_window)
    )
    return affinities.withColumns(
        {
            "total": F.sum("taste").over(customer_window),
            "owned": owned_count.otherwise(col("owned")),
        }
    )


def _explode_candidate_ranks(
    affinities: DataFrame, k: int, chunk_size: int = 1000
) -> DataFrame:
    """Explode to one row per candidate rank, spreading long ranges across tasks in chunks."""
    max_rank = col("owned") + k
    chunk_start = col("first_place")
    return (
        affinities.withColumn(
            "first_place", explode(sequence(lit(1), max_rank, lit(chunk_size)))
        )
        .repartition("customer_id", "first_place")
        .withColumn(
            "place",
            explode(
                sequence(chunk_start, least(chunk_start + chunk_size - 1, max_rank))
            ),
        )
    )
