"""Embedding vector helpers: validation, cosine distance, and JSON array parsing and formatting."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    from_json,
    lit,
    size,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from cartlake.schemas import VECTOR_TYPE

DIMENSION = 64

_NON_FINITE_VALUES = (math.nan, math.inf, -math.inf)
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_JSON_NUMBER_PATTERN = rf"{_WHITESPACE_PATTERN}-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+{_WHITESPACE_PATTERN}"


def is_finite(vector: Column | str) -> Column:
    """Check that the vector is non-null and contains no null, NaN or infinity. Never returns null.

    ``array_contains`` returns null when it finds no match in an array that has nulls. Unlike
    ``forall``, it uses codegen rather than interpreted evaluation.
    """
    has_nan, has_pos_inf, has_neg_inf = (
        array_contains(vector, lit(value).cast("float")) for value in _NON_FINITE_VALUES
    )
    return (has_nan | has_pos_inf | has_neg_inf).eqNullSafe(False)


def is_valid_vector(vector: Column | str, dimension: int = DIMENSION) -> Column:
    """Check that the vector is searchable: finite, non-zero and of the expected dimension."""
    is_nonzero = (array_max(vector) > 0) | (array_min(vector) < 0)
    return (size(vector) == dimension) & is_finite(vector) & is_nonzero


def cosine_distance(left: Column | str, right: Column | str) -> Column:
    """Return 1 minus the cosine similarity, or null for a zero vector or mismatched dimensions."""

    def dot(u: Column | str, v: Column | str) -> Column:
        products = zip_with(u, v, lambda a, b: a.cast("double") * b)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    return 1 - try_divide(dot(left, right), sqrt(dot(left, left) * dot(right, right)))


def parse_vector(text: Column, dimension: int = DIMENSION) -> Column:
    """Parse a JSON array of exactly ``dimension`` numbers. Any other input returns null.

    Values outside the float range overflow to infinity; check the result with ``is_finite``.
    """
    pattern = rf"\A{_WHITESPACE_PATTERN}\[{_JSON_NUMBER_PATTERN}(?:,{_JSON_NUMBER_PATTERN}){{{dimension - 1}}}+\]{_WHITESPACE_PATTERN}\z"
    return from_json(when(text.rlike(pattern), text), VECTOR_TYPE)


def format_vector(vector: Column | str) -> Column:
    """A finite vector as ``[0.12500000,-0.30000001]``.

    Spark's ``format_string`` rounds the shortest decimal form instead of the exact binary value,
    and so differs on ties and on large numbers. This formats a whole batch with Arrow kernels.
    """

    @arrow_udf("string")
    def format_batch(vectors: pa.Array) -> pa.Array:
        # A 32-bit float times 10 ** 8 is exact as a double, so rint is the only rounding step.
        values = np.asarray(vectors.flatten(), dtype=np.float64)
        is_large = np.abs(values) >= 1e10
        scaled = np.rint(np.where(is_large, 0, np.abs(values)) * 1e8).astype(np.int64)
        digits = pc.ascii_lpad(pa.array(scaled).cast(pa.string()), 9, "0")
        signs = pc.if_else(np.signbit(values), "-", "")
        formatted = pc.binary_join_element_wise(
            signs, pc.binary_replace_slice(digits, -8, -8, "."), ""
        )
        formatted_large = pa.array(
            [f"{value:.8f}" for value in values[is_large]], pa.string()
        )
        offsets = pc.subtract(vectors.offsets, vectors.offsets[0])
        lists = pa.ListArray.from_arrays(
            offsets,
            pc.replace_with_mask(formatted, is_large, formatted_large),
            mask=vectors.is_null(),
        )
        return pc.binary_join_element_wise("[", pc.binary_join(lists, ","), "]", "")

    return format_batch(vector)
