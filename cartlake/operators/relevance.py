"""Ranking metrics for comparing encoders against graded relevance judgments."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, explode, lit, log2, zeroifnull

from cartlake.operators.skew import top_n_per_key
from cartlake.operators.tables import union_by_name


def compute_ranking_metrics(
    hits_by_method: Mapping[str, DataFrame],
    judgments: DataFrame,
    k: int = 5,
    key: str = "product_id",
) -> DataFrame:
    """Compute precision@k, reciprocal rank and NDCG@k per method and request.

    Hits have ``request_id``, ``hit_rank`` and ``key`` columns. Judgments have one ``grade`` per
    request and key, where a grade above 0 means relevant. Every request with a relevant item is
    scored, and a method that retrieves none scores 0. DCG follows Järvelin and Kekäläinen (2002).
    """

    def dcg(rank_col: str) -> Column:
        return F.sum(col("grade") / log2(col(rank_col) + 1))

    relevant = judgments.filter("grade > 0").select("request_id", key, "grade")
    ideal_ranking = top_n_per_key(relevant, "request_id", [desc("grade")], k, "place")
    requests = (
        relevant.groupBy("request_id")
        .agg(count("*").alias("relevant_count"))
        .join(
            ideal_ranking.groupBy("request_id").agg(dcg("place").alias("ideal")),
            "request_id",
        )
        .withColumn("method", explode(lit(list(hits_by_method))))
    )
    hits = union_by_name(
        method_hits.select(lit(method).alias("method"), "request_id", "hit_rank", key)
        for method, method_hits in hits_by_method.items()
    )
    hit_stats = (
        hits.filter(col("hit_rank") <= k)
        .join(relevant, ["request_id", key])
        .groupBy("method", "request_id")
        .agg(count("*"), F.min("hit_rank"), dcg("hit_rank"))
        .toDF("method", "request_id", "n", "first", "got")
    )
    metrics = {
        f"precision_at_{k}": col("n") / k,
        "reciprocal_rank": 1 / col("first"),
        f"ndcg_at_{k}": col("got") / col("ideal"),
    }
    return requests.join(hit_stats, ["method", "request_id"], "left").select(
        "method",
        "request_id",
        "relevant_count",
        *(zeroifnull(metric).alias(name) for name, metric in metrics.items()),
    )


def average_ranking_metrics(metrics: DataFrame) -> DataFrame:
    """Return the number of scored requests and the average of each metric per method."""
    metric_cols = metrics.drop("method", "request_id", "relevant_count").columns
    avg_exprs = (avg(name).alias(name) for name in metric_cols)
    return metrics.groupBy("method").agg(count("*").alias("requests"), *avg_exprs)
