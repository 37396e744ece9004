"""Test search ranking metrics against a hand-computed example."""

from math import log2

import pytest

from cartlake.operators.relevance import (
    average_ranking_metrics,
    compute_ranking_metrics,
)
from tests.comparison import rows


def test_per_request_and_average_ranking_metrics(spark):
    grades = [(1, 10, 3), (1, 11, 1), (1, 12, 0), (2, 10, 1), (3, 10, 0)]
    judgments_df = spark.createDataFrame(
        grades, "request_id int, product_id int, grade int"
    )
    hits_df = spark.createDataFrame(
        [(1, 1, 12), (1, 2, 11), (1, 3, 10), (2, 6, 10), (3, 1, 10)],
        "request_id int, hit_rank int, product_id int",
    )
    metrics_df = compute_ranking_metrics(
        {"some": hits_df, "silent": hits_df.limit(0)}, judgments_df
    )
    ndcg = (1 / log2(3) + 3 / log2(4)) / (3 + 1 / log2(3))
    assert rows(metrics_df) == [
        ("silent", 1, 2, 0, 0, 0),
        ("silent", 2, 1, 0, 0, 0),
        ("some", 1, 2, 0.4, 0.5, pytest.approx(ndcg)),
        ("some", 2, 1, 0, 0, 0),
    ]
    assert rows(average_ranking_metrics(metrics_df))[1] == (
        "some",
        2,
        0.2,
        0.25,
        pytest.approx(ndcg / 2),
    )
