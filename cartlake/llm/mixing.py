"""Sample a corpus to match target token shares along several dimensions at once.

Documents with the same source, language and topic form a cell. Iterative proportional fitting,
or raking (Deming and Stephan, 1940), rescales the cell weights for one dimension at a time until
all marginal targets are met. The weights, capped at one, are the document sampling probabilities.
Only the cell table is iterated over; the corpus is scanned once before fitting and once after.
"""

import logging
import zlib
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    count_if,
    create_map,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    shiftrightunsigned,
    to_json,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from cartlake.llm import arrays
from cartlake.llm.frames import Workspace, stage, unique_column_name, utf8_bytes

# Cap the weight of cells with infeasible targets, which would otherwise grow without bound.
MAX_WEIGHT = 1e9
MIN_KEY_TERM_BYTES = 6

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TemperatureSampling:
    """Shares proportional to ``tokens ** exponent``: 1 keeps the current shares, 0 is uniform."""

    exponent: float


# Explicit weights need not sum to one. Unlisted values get zero weight; the key None matches null.
Target = Mapping[str | None, float] | TemperatureSampling


@dataclass(frozen=True)
class RakingConfig:
    """Stopping criteria for raking, and the maximum number of cells to fit on the driver."""

    tolerance: float = 1e-6
    max_sweeps: int = 200
    max_local_cells: int = 200_000


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    keep_share: float,
    *,
    seed: int = 0,
    raking: RakingConfig = RakingConfig(),
    id_column: str = "doc_id",
    tokens_column: str = "n_tokens",
) -> DataFrame:
    """Add each document's sampling ``probability`` and a ``selected`` flag.

    ``targets`` names the columns to balance. In expectation, the sample has ``keep_share`` of all
    tokens and the target share of each value. Sampling is without replacement, so a value with too
    few tokens is taken in full and its shortfall is redistributed proportionally among the others.
    If the dimensions conflict, a warning is logged and the first one takes precedence.

    Null is treated as a regular value, and null or negative token counts are treated as zero. The
    random draw depends only on the seed and the id, so duplicate rows get the same outcome. Empty
    input returns an empty DataFrame.
    """
    if not targets or not 0 < keep_share <= 1:
        raise ValueError(
            "Give at least one target, and a keep_share above 0 and at most 1."
        )
    cell_key = array(*(col(name).cast("string") for name in targets))
    tokens = greatest(col(tokens_column).cast("double"), lit(0.0))
    with Workspace(docs.sparkSession, "mixing") as workspace:
        cells = workspace.stage(
            docs.groupBy(cell_key.alias("cell")).agg(F.sum(tokens).alias("tokens"))
        )
        n_cells, total_tokens = cells.agg(
            count("*"), zeroifnull(F.sum("tokens"))
        ).first()
        cells = _with_marginal_targets(
            cells, list(targets.values()), keep_share * total_tokens, workspace
        )
        if n_cells <= raking.max_local_cells:
            fitted, max_error = _rake_locally(
                workspace.stage(cells), len(targets), raking
            )
        else:
            fitted, max_error = _rake_in_spark(cells, len(targets), raking, workspace)
        probabilities = stage(
            fitted.select("cell", least("weight", lit(1.0)).alias("chance"))
        )
    if max_error > raking.tolerance:
        log.warning("The mixture misses one of its targets by %.3g%%.", 100 * max_error)

    cell_column = unique_column_name(docs, "_cell")
    prob_column = unique_column_name(docs, "_chance")
    draw = shiftrightunsigned(xxhash64(lit(f"mix {seed}"), id_column), 11) / 2**53
    return (
        docs.join(
            probabilities.toDF(cell_column, prob_column), cell_key == col(cell_column)
        )
        .withColumns(
            {"probability": col(prob_column), "selected": draw < col(prob_column)}
        )
        .drop(cell_column, prob_column)
    )


def summarize_token_shares(
    mixture: DataFrame, dimension: str, tokens_column: str = "n_tokens"
) -> DataFrame:
    """Return the total, expected and selected token counts for each value of a dimension."""
    tokens = greatest(tokens_column, lit(0))
    return mixture.groupBy(dimension).agg(
        F.sum(tokens).alias("tokens"),
        F.sum(tokens * col("probability")).alias("expected_tokens"),
        F.sum(tokens * col("selected").cast("int")).alias("selected_tokens"),
    )


def with_tokens_and_topic(
    docs: DataFrame, n_topics: int, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and ``topic`` to a corpus that has neither.

    The token count is the word count plus one end-of-document token. The topic is a coarse proxy
    for a real label: the hash bucket of the text's most frequent long word, with ties broken by
    first occurrence. It is null if the text has no long word.
    """

    def compute_features(text: bytes) -> tuple[int, int | None]:
        words = text.lower().split()
        terms = Counter([word for word in words if len(word) >= MIN_KEY_TERM_BYTES])
        return len(words) + 1, (
            zlib.crc32(max(terms, key=terms.get)) % n_topics if terms else None
        )

    @arrow_udf("n_tokens long, topic int")
    def features_udf(texts: pa.Array) -> pa.Array:
        struct_type = pa.struct([("n_tokens", pa.int64()), ("topic", pa.int32())])
        return pa.array([compute_features(text.as_py()) for text in texts], struct_type)

    features_column = unique_column_name(docs, "_found")
    annotated = docs.withColumn(
        features_column, features_udf.asNondeterministic()(utf8_bytes(text_column))
    )
    columns = {name: col(features_column)[name] for name in ("n_tokens", "topic")}
    return annotated.withColumns(columns).drop(features_column)


def _with_marginal_targets(
    cells: DataFrame, targets: list[Target], token_budget: float, workspace: Workspace
) -> DataFrame:
    """Add each dimension's hashed value (``key``), token target (``goal``) and total (``supply``)."""
    exploded = cells.select("tokens", posexplode("cell").alias("axis", "value"))
    marginals = exploded.groupBy("axis", "value").agg(F.sum("tokens").alias("supply"))
    weight = when(col("supply") > 0, array(*map(_target_weight, targets))[col("axis")])
    marginals = workspace.stage(marginals.withColumn("weight", weight.otherwise(0.0)))
    target_tokens = lit(_compute_scale_factors(marginals, len(targets), token_budget))[
        col("axis")
    ] * col("weight")

    keyed_cells = cells.withColumn("number", xxhash64(to_json("cell")))
    for axis in range(len(targets)):
        # Wrap the join key in an array for a null-safe join: [null] equals [null], unlike bare nulls.
        axis_targets = marginals.filter(col("axis") == axis)
        axis_targets = axis_targets.select(
            array("value"), xxhash64("value"), target_tokens, "supply"
        )
        axis_targets = axis_targets.toDF(
            "value", f"key{axis}", f"goal{axis}", f"supply{axis}"
        )
        keyed_cells = keyed_cells.join(
            axis_targets, F.slice("cell", axis + 1, 1) == col("value")
        )
        keyed_cells = keyed_cells.drop("value")
    return keyed_cells


def _compute_scale_factors(
    marginals: DataFrame, n_axes: int, token_budget: float
) -> list[float]:
    """Return, for each dimension, the tokens per unit of weight needed to fill the budget.

    Each value is capped at its available tokens and the shortfall is redistributed among the
    others. That can push more values to their cap, so this repeats until none is added.
    """
    scales, n_capped = [0.0] * n_axes, None
    while True:
        is_capped = lit(scales)[col("axis")] * col("weight") >= col("supply")
        capped_tokens = when(is_capped, col("supply"))
        uncapped_weight = when(~is_capped, col("weight"))
        sums = (
            marginals.groupBy("axis")
            .agg(F.sum(capped_tokens), F.sum(uncapped_weight), count_if(is_capped))
            .collect()
        )
        if n_capped == (n_capped := sum(row[3] for row in sums)):
            return scales
        for axis, tokens, weights, _ in sums:
            scales[axis] = (
                (token_budget - (tokens or 0)) / weights if weights else scales[axis]
            )


def _target_weight(target: Target) -> Column:
    if isinstance(target, TemperatureSampling):
        return F.pow("supply", target.exponent)
    if any(weight < 0 for weight in target.values()):
        raise ValueError("Target weights must not be negative.")
    weight_by_value = {
        str(value): float(weight)
        for value, weight in target.items()
        if value is not None
    }
    weight_map = create_map(
        *(lit(item) for entry in weight_by_value.items() for item in entry)
    )
    mapped_weight = try_element_at(weight_map.cast("map<string, double>"), col("value"))
    return when(isnull("value"), target.get(None, 0.0)).otherwise(
        zeroifnull(mapped_weight)
    )


def _rake_locally(
    cells: DataFrame, n_axes: int, raking: RakingConfig
) -> tuple[DataFrame, float]:
    """Rake on the driver. Return the cells with ``weight`` and the last sweep's max relative error."""
    table = cells.drop("cell").toArrow().sort_by("number")
    keys = [
        arrays.dictionary_encode(table[f"key{axis}"].to_numpy())[0]
        for axis in range(n_axes)
    ]
    tokens = table["tokens"].to_numpy()
    weights = np.ones(len(table))
    for _ in range(raking.max_sweeps):
        max_error = 0.0
        for axis in reversed(range(n_axes)):
            expected = np.bincount(keys[axis], tokens * np.minimum(weights, 1))[
                keys[axis]
            ]
            target_tokens = table[f"goal{axis}"].to_numpy()
            factors = np.divide(
                target_tokens, expected, out=np.zeros(len(table)), where=expected > 0
            )
            weights = np.minimum(weights * factors, MAX_WEIGHT)
            feasible = np.minimum(target_tokens, table[f"supply{axis}"].to_numpy())
            max_error = np.abs(expected[feasible > 0] / feasible[feasible > 0] - 1).max(
                initial=max_error
            )
        if max_error <= raking.tolerance:
            break
    fitted = pa.table({"number": table["number"], "weight": weights})
    return cells.join(cells.sparkSession.createDataFrame(fitted), "number"), max_error


def _rake_in_spark(
    cells: DataFrame, n_axes: int, raking: RakingConfig, workspace: Workspace
) -> tuple[DataFrame, float]:
    """Run the same sweeps as ``_rake_locally`` in Spark, to scale to any number of cells."""
    cells = workspace.stage(cells.withColumn("weight", lit(1.0)))
    expected = F.sum(col("tokens") * least("weight", lit(1.0))).alias("drawn")
    for _ in range(raking.max_sweeps):
        cells = cells.withColumn("gap", lit(0.0))
        for axis in reversed(range(n_axes)):
            marginal = workspace.stage(cells.groupBy(f"key{axis}").agg(expected))
            factor = zeroifnull(try_divide(f"goal{axis}", "drawn"))
            feasible = least(f"goal{axis}", f"supply{axis}")
            updates = {
                "weight": least(col("weight") * factor, lit(MAX_WEIGHT)),
                "gap": greatest("gap", F.abs(try_divide("drawn", feasible) - 1)),
            }
            cells = workspace.stage(
                cells.join(marginal, f"key{axis}").withColumns(updates).drop("drawn")
            )
        max_error = cells.agg(F.max("gap")).first()[0]
        if max_error <= raking.tolerance:
            break
    return cells, max_error
