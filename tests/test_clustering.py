"""Test executor resource usage when fitting centroids."""

import numpy as np
import pyarrow as pa

from cartlake.operators import clustering
from cartlake.operators.matrices import sum_vectors, to_vectors
from cartlake.operators.nearest import to_search_items
from tests.comparison import get_physical_plan


def test_fit_iteration_uses_one_python_worker_per_task(spark, monkeypatch):
    plans = []

    def sum_vectors_spy(df, terms):
        plans.append(get_physical_plan(df))
        return sum_vectors(df, terms)

    monkeypatch.setattr(clustering, "sum_vectors", sum_vectors_spy)
    vectors = np.repeat(np.eye(4, dtype=np.float32), 4, axis=0)
    points_df = spark.createDataFrame(
        pa.table({"id": range(16), "v": to_vectors(vectors)})
    )
    centroids_df = clustering.fit_centroids(
        to_search_items(points_df.coalesce(2), "id", "v", 4), 16, 4
    )
    assert sorted(row.centre for row in centroids_df.collect()) == sorted(
        np.eye(4).tolist()
    )
    assert plans and not any("MapInArrow" in plan for plan in plans)
