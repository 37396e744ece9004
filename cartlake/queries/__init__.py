"""Predefined queries that run each job and report against a directory of input tables.

Each query is a function ``(spark, data_dir) -> DataFrame``. Queries that persist data write to a
new directory under ``spark.checkpoint.dir`` and return what they wrote; inputs are never modified.
Where the result can be expressed in SQL, a ``<NAME>_SQL`` constant next to the query holds the
reference DuckDB SQL, and the tests check that both produce the same result.
"""

from datetime import datetime

# Fixed current time for all queries, so results are reproducible. Jobs take it as an argument.
RUN_TIME = datetime(2026, 3, 15, 12)
