"""Hold out the latest ratings of validation and test users.

Their older ratings stay in the training set, so a model can learn their preferences before predicting what they
watch next. The split is therefore per user rather than at a global timestamp.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.ratings import RATING_COLUMNS, is_valid, recency_order
from tastemill.operators.blocks import parallelism_for_rows, estimate_num_tasks
from tastemill.operators.cohorts import SplitConfig, cohort_column
from tastemill.operators.ordering import add_cumulative_sum, top_k_per_group
from tastemill.operators.skew import KeyCounts, count_rows_per_key
from tastemill.session import get_resource_limits
from tastemill.workspace import materialize_with_metrics

_DUPLICATES_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class Split:
    """The training set, and the ``held_out`` rows with their ``recency_rank`` and ``split`` (``val`` or ``test``).

    Models only need aggregates of the training set, so ``ledger`` stores it as ratings with a signed count,
    ``copies``. A held-out row is retracted by appending it with a count of -1, which avoids shuffling the full
    history to remove it.
    """

    ledger: DataFrame
    held_out: DataFrame

    @classmethod
    def of_rows(cls, train: DataFrame, held_out: DataFrame) -> "Split":
        """Create a split from training rows that already exclude the held-out rows."""
        return cls(_with_copy_count(train, 1), held_out)

    def train_totals(self, *keys: str) -> DataFrame:
        """Compute ``n_ratings`` and ``rating_sum`` for each combination of ``keys`` in the training set."""
        totals = self.ledger.groupBy(*keys).agg(
            F.sum("copies").alias("n_ratings"),
            F.sum(F.col("copies") * F.col("rating")).alias("rating_sum"),
        )
        return totals.filter(F.col("n_ratings") > 0)

    @property
    def val(self) -> DataFrame:
        return self.held_out.filter(F.col("split") == "val")

    @property
    def test(self) -> DataFrame:
        return self.held_out.filter(F.col("split") == "test")


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the ratings that are valid for modeling. Duplicate rows and re-ratings are retained."""
    return ratings.filter(is_valid()).select(*RATING_COLUMNS)


def latest_ratings(ratings: DataFrame, n: int) -> DataFrame:
    """Return each user's ``n`` latest ratings with their ``recency_rank``."""
    return top_k_per_group(ratings, ["user_id"], recency_order(), n, "recency_rank")


def draw_split(ratings: DataFrame, config: SplitConfig = SplitConfig()) -> Split:
    """Split valid ratings as ``label_ratings`` does, shuffling only a few rows per user."""
    latest = latest_ratings(ratings, max(config.held_out, config.frequent_from))
    is_frequent = (
        F.count("*").over(Window.partitionBy("user_id")) >= config.frequent_from
    )
    rank = F.col("recency_rank")
    latest, metrics = materialize_with_metrics(
        latest.withColumn("frequent", is_frequent).filter(rank <= config.held_out),
        n_users=F.count_if(rank == 1),
    )
    cohort = cohort_column(latest.filter(rank == 1), metrics["n_users"], config)
    held_out = latest.select(*RATING_COLUMNS, rank, cohort.alias("split")).filter(
        F.col("split") != "train"
    )
    return Split(
        _with_copy_count(ratings, 1).unionByName(_with_copy_count(held_out, -1)),
        held_out,
    )


def label_ratings(ratings: DataFrame, config: SplitConfig = SplitConfig()) -> DataFrame:
    """Label every valid rating with its ``recency_rank``, its user's ``cohort`` and its assigned ``split``."""
    user_counts = count_rows_per_key(ratings, "user_id")
    is_frequent = F.col("n_rows") >= config.frequent_from
    cohort = cohort_column(
        user_counts.frame.withColumn("frequent", is_frequent),
        user_counts.n_keys,
        config,
    )
    ranked = (
        _rank_with_skew_handling(ratings, user_counts)
        .withColumn("frequent", is_frequent)
        .withColumn("cohort", cohort)
    )
    split = F.when(F.col("recency_rank") <= config.held_out, F.col("cohort")).otherwise(
        "train"
    )
    return ranked.select(
        *RATING_COLUMNS, "recency_rank", "cohort", split.alias("split")
    )


def rank_by_recency(ratings: DataFrame) -> DataFrame:
    """Rank each user's valid ratings from 1, newest first. Duplicate rows get consecutive ranks."""
    return _rank_with_skew_handling(
        ratings, count_rows_per_key(ratings, "user_id")
    ).drop("n_rows")


def _with_copy_count(ratings: DataFrame, copies: int) -> DataFrame:
    return ratings.select(*RATING_COLUMNS, F.lit(copies).alias("copies"))


def _rank_with_skew_handling(ratings: DataFrame, user_counts: KeyCounts) -> DataFrame:
    """Add ``recency_rank`` and the per-user count ``n_rows``. Users that are hot keys are ranked across many tasks."""
    n_tasks = estimate_num_tasks(ratings.sparkSession, user_counts.n_rows)
    hot_key_threshold = max(
        user_counts.n_rows // (2 * n_tasks),
        get_resource_limits(ratings.sparkSession).hot_key_rows,
    )
    hot_users = user_counts.above(min(user_counts.fair_share, hot_key_threshold))
    if hot_users is None:
        return _rank_with_window(ratings, n_tasks)
    # Safe to broadcast: there are at most two hot users per task or shuffle partition.
    non_hot_ranked = _rank_with_window(
        ratings.join(F.broadcast(hot_users), "user_id", "anti"), n_tasks
    )
    n_hot_rows = hot_users.agg(F.sum("n_rows")).first()[0]
    return non_hot_ranked.unionByName(
        _rank_with_range_partitions(
            ratings.join(F.broadcast(hot_users), "user_id"), n_hot_rows
        )
    )


def _rank_with_window(ratings: DataFrame, n_tasks: int) -> DataFrame:
    recency_window = Window.partitionBy("user_id").orderBy(*recency_order())
    unbounded_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return ratings.repartition(n_tasks, "user_id").select(
        *RATING_COLUMNS,
        F.row_number().over(recency_window).cast("long").alias("recency_rank"),
        F.count("*").over(unbounded_window).alias("n_rows"),
    )


def _rank_with_range_partitions(ratings: DataFrame, n_rows: int) -> DataFrame:
    """Rank ratings by recency using a range-partitioned cumulative sum.

    Range partitioning cannot split duplicate rows, so they are collapsed for ranking and then exploded in chunks.
    """
    deduplicated = ratings.groupBy(*RATING_COLUMNS, "n_rows").agg(
        F.count("*").alias("copies")
    )
    with parallelism_for_rows(ratings.sparkSession, n_rows):
        cumulative_counts = add_cumulative_sum(
            deduplicated, recency_order(), F.col("copies"), "last", within=["user_id"]
        )
    chunk_starts = F.sequence(
        F.col("last") - F.col("copies") + 1, "last", F.lit(_DUPLICATES_PER_CHUNK)
    )
    chunks = cumulative_counts.withColumn("first", F.explode(chunk_starts))
    chunks = chunks.repartition(
        estimate_num_tasks(ratings.sparkSession, n_rows), "user_id", "first"
    )
    ranks = F.sequence(
        "first", F.least("last", F.col("first") + _DUPLICATES_PER_CHUNK - 1)
    )
    return chunks.select(
        *RATING_COLUMNS, F.explode(ranks).alias("recency_rank"), "n_rows"
    )
