"""Star ratings. Valid ratings are 1 to 5; null and 0 both mean that a review is unrated."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from cartlake.schemas import MEAN_RATING_TYPE


def countable_rating(include_zero: bool = False) -> Column:
    """Return the ``rating`` column, with values that are excluded from the mean set to null.

    ``include_zero`` also counts zeros (unrated), for comparison with systems that average them.
    """
    rating = col("rating")
    return when(rating.between(0 if include_zero else 1, 5), rating)


def mean_from_sum(rating_sum: Column, count: Column) -> Column:
    """Compute the mean to four decimal places in decimal arithmetic, or null if count is zero."""
    return try_divide(rating_sum.cast("decimal(20,0)"), count).cast("decimal(5,4)")


def precise_mean_rating(rating: Column) -> Column:
    """Aggregate ratings into a mean with four decimal places, or null if there are none."""
    return mean_from_sum(F.sum(rating), F.count(rating))


def mean_rating(rating: Column) -> Column:
    """Aggregate ratings into the stored mean, rounded half up to four decimals and then to two."""
    return precise_mean_rating(rating).cast(MEAN_RATING_TYPE)
