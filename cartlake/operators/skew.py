"""Skew-resistant joins and window operations for data with hot keys.

Plain aggregations don't need these helpers because Spark partially aggregates before the shuffle.
Nor do table-to-table joins, whose skewed partitions are split by adaptive query execution (AQE).
That leaves windows and joins to an aggregate on the same key, both of which would otherwise send
all rows for a key to a single task.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

MIN_SLICES = 16
MAX_SLICES = 16384
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 2**19

# Builds an aggregate expression from a value column and an ordering column.
_AggregateFn = Callable[[Column, Column | str], Column]


def _num_salt_buckets(rows: DataFrame) -> int:
    """Return the number of salt buckets per key, sized to cover all shuffle partitions."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max(2 * num_partitions, MIN_SLICES), MAX_SLICES)


def reset_output_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner without moving any rows.

    This adds no shuffle and preserves predicate pushdown and column pruning.
    """
    return rows.coalesce(2**31 - 1)


def skew_aware_semi_join(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Perform a left semi join in a form that lets AQE split skewed partitions.

    AQE can only do so if both sides are shuffled just for the join and no downstream operator
    relies on that partitioning. A ``keys`` side known to be small is still broadcast.
    """
    matched = rows.join(reset_output_partitioning(keys.select(key)), key, "left_semi")
    return reset_output_partitioning(matched.select(*rows.columns))


def split_by_candidate_keys(
    rows: DataFrame, keys: DataFrame, *key_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible key matches and definite non-matches.

    Only the possible matches then need an exact join. Uses a broadcast Bloom filter of bounded
    size that sets three bits in a single word per key. The false positive rate grows with the
    number of keys, but there are no false negatives.
    """
    if rows.select(*key_cols).dtypes != keys.select(*key_cols).dtypes:
        # Equal values of different types hash differently, so treat every row as a candidate.
        return rows, rows.limit(0)
    key_hash = xxhash64(*key_cols)
    bit_positions = (
        pmod(shiftright(key_hash, shift), 64).cast("int") for shift in (0, 6, 12)
    )
    a, b, c = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    word_index = pmod(shiftright(key_hash, 18), SIEVE_WORDS)
    bitmask = a.bitwiseOR(b).bitwiseOR(c)
    bloom_filter = broadcast(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        bitwise_not("_bits").bitwiseAND(bitmask) == 0
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, id_col: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key, salting to spread hot keys across tasks.

    Lookup rows are replicated only for the salts present for their key, so cold keys stay cheap.
    The salt is a hash of ``id_col`` rather than a random value, so task retries are deterministic.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(id_col), _num_salt_buckets(rows)))
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def with_min_duplicate_id(
    rows: DataFrame,
    key_cols: Sequence[str],
    id_col: str,
    name: str,
    condition: str = "true",
) -> DataFrame:
    """Add column ``name`` with the minimum ``id_col`` for duplicated keys, and null otherwise.

    Only rows matching ``condition`` are counted, and keys containing a null are never duplicates.
    A single aggregation over keys and IDs finds the duplicates and records which of 64 salts they
    use in a bitmask. Only the duplicated keys are joined back, replicated for those salts.
    """
    salted = rows.withColumn("_salt", pmod(F.hash(id_col), 64))
    eligible_id = when(expr(condition), F.col(id_col))
    duplicates = (
        salted.groupBy(*key_cols)
        .agg(
            F.min(eligible_id).alias(name),
            F.count(eligible_id).alias("_rows"),
            bit_or(expr("shiftleft(1L, _salt)")).alias("_salts"),
        )
        .filter("_rows > 1")
        .withColumn("_salt", explode(sequence(lit(0), lit(63))))
        .filter("getbit(_salts, _salt) = 1")
        .select(*key_cols, "_salt", name)
    )
    return salted.join(duplicates, [*key_cols, "_salt"], "left").select(
        *rows.columns, name
    )


def top_n_per_key(
    rows: DataFrame, key: str, order: Sequence[Column | str], count: int, rank_col: str
) -> DataFrame:
    """Return the top ``count`` rows per key, numbered from 1 in ``rank_col``.

    For small limits, Spark applies the limit in each task before the shuffle (WindowGroupLimit).
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= count)


class BlockedWindow:
    """Cumulative window functions that avoid putting a whole key in one window partition.

    The ``order`` column must be numeric, and either unique or accompanied by tiebreaker columns.
    Rows are bucketed by its quantiles into blocks of roughly equal size. One window runs within
    each block of a key, and a second, over per-block aggregates, carries values across blocks.
    Block boundaries affect load balancing but never the result.
    """

    def __init__(self, rows: DataFrame, order: str, *tiebreakers: str):
        num_blocks = _num_salt_buckets(rows)
        probabilities = [i / num_blocks for i in range(1, num_blocks)]
        boundaries = sorted(
            set(rows.approxQuantile(order, probabilities, 0.25 / num_blocks))
        ) or [0.0]
        self._order, self._ties = order, tiebreakers
        self._blocks = Bucketizer(
            splits=[-math.inf, *boundaries, math.inf],
            inputCol=order,
            outputCol="_block",
        )

    def previous(
        self, rows: DataFrame, key: str, value: Column, name: str
    ) -> DataFrame:
        """Add column ``name`` with the last non-null value in the key's preceding rows, if any."""

        def last_non_null(col: Column, order: Column | str) -> Column:
            order = F.col(order) if isinstance(order, str) else order
            return max_by(col, when(col.isNotNull(), order))

        partials = self._fold_earlier(rows, key, value, last_non_null)
        return partials.select(
            *rows.columns, coalesce("_within", "_before").alias(name)
        )

    def running_sum(
        self, rows: DataFrame, key: str, value: Column, name: str
    ) -> DataFrame:
        """Add column ``name`` with the running sum per key, including the current row."""
        partials = self._fold_earlier(rows, key, value, lambda col, _order: F.sum(col))
        preceding_sum = coalesce("_before", lit(0)) + coalesce("_within", lit(0))
        return partials.select(*rows.columns, (preceding_sum + value).alias(name))

    def _fold_earlier(
        self, rows: DataFrame, key: str, value: Column, agg_fn: _AggregateFn
    ) -> DataFrame:
        """Aggregate preceding rows into ``_within`` (same block) and ``_before`` (prior blocks)."""
        preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
        cross_block_window = preceding_frame.partitionBy(key).orderBy("_block")
        within_block_window = preceding_frame.partitionBy(key, "_block").orderBy(
            self._order, *self._ties
        )
        order = struct(self._order, *self._ties) if self._ties else self._order
        bucketed = self._blocks.transform(rows)
        prior_block_aggs = (
            bucketed.groupBy(key, "_block")
            .agg(agg_fn(value, order).alias("_before"))
            .withColumn(
                "_before", agg_fn(F.col("_before"), "_block").over(cross_block_window)
            )
        )
        within_block_aggs = bucketed.withColumn(
            "_within", agg_fn(value, order).over(within_block_window)
        )
        return within_block_aggs.join(prior_block_aggs, [key, "_block"])
