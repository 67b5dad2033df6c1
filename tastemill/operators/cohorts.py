"""Split users into train, validation and test cohorts of exact size.

Users are ordered by a seeded hash, and each cohort is a range of hash values. Range boundaries are computed
from histograms of hash prefixes, so users are never sorted or collected, and cohort assignment is a plain
column expression that needs no join.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.draws import DEFAULT_SEED, shuffle_key
from tastemill.operators.skew import count_rows_per_key

SPLIT_MODES = ("activity", "random")
DEFAULT_SPLIT_FRACTIONS = (0.6, 0.2, 0.2)

_DIGITS_PER_PASS = 3
_KEY_UPPER_BOUND = "g"


@dataclass(frozen=True)
class SplitConfig:
    """Configuration for selecting holdout users and the number of their latest ratings to hold out.

    In ``activity`` mode, validation and then test are sampled from users with at least ``frequent_from`` ratings,
    sized as fractions of all users, and the remainder goes to train. In ``random`` mode users are sampled
    uniformly: train and validation are sized by their fractions and the remainder goes to test.
    """

    mode: str = "activity"
    fractions: Sequence[float] = DEFAULT_SPLIT_FRACTIONS
    seed: int = DEFAULT_SEED
    held_out: int = 3
    frequent_from: int = 5

    def __post_init__(self) -> None:
        if self.mode not in SPLIT_MODES:
            raise ValueError(
                f"The mode must be one of {SPLIT_MODES}, not {self.mode!r}."
            )
        if (
            len(self.fractions) != 3
            or min(self.fractions) < 0
            or not math.isclose(sum(self.fractions), 1)
        ):
            raise ValueError(
                f"Train, val and test fractions must sum to 1, unlike {self.fractions}."
            )
        if self.held_out < 1:
            raise ValueError("At least one rating per user must be held out.")

    def sizes(self, n_users: int) -> list[int]:
        """Return cohort sizes using exact arithmetic: 0.29 of 100 is 29, whereas floats would truncate to 28."""
        return [
            int(Fraction(fraction).limit_denominator(10**9) * n_users)
            for fraction in self.fractions
        ]


def cohort_column(users: DataFrame, n_users: int, config: SplitConfig) -> Column:
    """Build an expression that assigns a cohort from ``user_id`` and the boolean ``frequent`` column.

    ``users`` must have both columns for each of the ``n_users`` users. It is scanned two to four times.
    """
    key = shuffle_key(F.col("user_id"), config.seed)
    n_train, n_val, n_test = config.sizes(n_users)
    if config.mode == "random":
        train_end, val_end = _find_cut_points(
            users.select(key.alias("key")), [n_train, n_train + n_val]
        )
        return (
            F.when(key < train_end, "train")
            .when(key < val_end, "val")
            .otherwise("test")
        )
    val_end, test_end = _find_cut_points(
        users.filter("frequent").select(key.alias("key")), [n_val, n_val + n_test]
    )
    return (
        F.when(~F.col("frequent") | (key >= test_end), "train")
        .when(key < val_end, "val")
        .otherwise("test")
    )


def assign_cohorts(
    ratings: DataFrame, config: SplitConfig = SplitConfig()
) -> DataFrame:
    """Return ``user_id, n_ratings, frequent, cohort`` for every user. ``ratings`` must already be validated."""
    user_counts = count_rows_per_key(ratings, "user_id")
    users = user_counts.frame.select(
        "user_id",
        F.col("n_rows").alias("n_ratings"),
        (F.col("n_rows") >= config.frequent_from).alias("frequent"),
    )
    return users.withColumn("cohort", cohort_column(users, user_counts.n_keys, config))


def _find_cut_points(keys: DataFrame, counts: Sequence[int]) -> list[str]:
    """For each count, find a boundary string with exactly that many of the distinct hex ``keys`` sorting before it.

    Each pass builds a histogram of the next three digits, restricted to prefixes that contain an unresolved cut
    point, so it collects at most 4,096 rows per cut point.
    """
    cut_points = [("", count) for count in counts]
    prefix_length = 0
    while unresolved_prefixes := [
        prefix for prefix, remaining in cut_points if remaining
    ]:
        matching_keys = keys.filter(
            F.substring("key", 1, prefix_length).isin(unresolved_prefixes)
        )
        prefix_length += _DIGITS_PER_PASS
        histogram = sorted(
            matching_keys.groupBy(F.substring("key", 1, prefix_length))
            .count()
            .collect()
        )
        cut_points = [
            _narrow_prefix(histogram, *cut_point) if cut_point[1] else cut_point
            for cut_point in cut_points
        ]
    return [prefix for prefix, _ in cut_points]


def _narrow_prefix(
    histogram: Sequence[tuple[str, int]], prefix: str, remaining: int
) -> tuple[str, int]:
    """Return the longer prefix that contains the cut point, and the number of its keys before the cut point."""
    for bucket_prefix, count in histogram:
        if bucket_prefix.startswith(prefix):
            if remaining < count:
                return bucket_prefix, 0 if bucket_prefix == prefix else remaining
            remaining -= count
    return _KEY_UPPER_BOUND, 0
