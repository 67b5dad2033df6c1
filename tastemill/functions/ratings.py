"""Column expressions for validating, ordering and averaging ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts")
LOWEST_STARS, HIGHEST_STARS = 0.5, 5.0
SECONDS_PER_DAY = 86_400
END_OF_YEAR_9999 = 253_402_300_799


def is_valid_rating(rating: Column) -> Column:
    """Check that ``rating`` is within the valid range. NaN is invalid."""
    return rating.between(LOWEST_STARS, HIGHEST_STARS)


def is_valid() -> Column:
    """Check that all four rating columns are non-null and the rating is in range. Never returns null."""
    condition = is_valid_rating(F.col("rating"))
    for name in RATING_COLUMNS:
        condition &= F.col(name).isNotNull()
    return condition


def recency_order() -> list[Column]:
    """Return the sort order for a user's ratings, latest first. Only exact duplicates tie."""
    return [F.desc("ts"), F.asc("movie_id"), F.desc("rating")]


def damped_mean(damping: Column | int) -> Column:
    """Compute ``rating_sum / (n_ratings + damping)``, the mean with ``damping`` extra zero-star ratings.

    A movie therefore needs both high ratings and many of them to score well. The sum is rounded so that equal totals
    of values like 3.3 still tie, regardless of floating-point summation order.
    """
    return F.try_divide(F.bround("rating_sum", 11), F.col("n_ratings") + damping)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division that stays exact beyond the 53-bit precision of a double."""
    return F.call_function("div", dividend, F.lit(divisor))


def epoch_day(ts: Column) -> Column:
    """Convert a non-negative Unix timestamp to whole days since the epoch."""
    return integer_divide(ts, SECONDS_PER_DAY)


def utc_date(ts: Column) -> Column:
    """Convert a Unix timestamp to a UTC date, ignoring the session time zone. Null outside the years 1970 to 9999."""
    return F.when(
        ts.between(0, END_OF_YEAR_9999),
        F.date_from_unix_date(epoch_day(ts).cast("int")),
    )


def utc_month(ts: Column) -> Column:
    """Format ``utc_date`` as a ``YYYY-MM`` string."""
    return F.substring(utc_date(ts).cast("string"), 1, 7)


def floor_power_of_two(count: Column) -> Column:
    """Round a positive ``count`` down to the nearest power of two."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.length(F.bin(count)) - 1
    )
