"""Evaluate recommendation lists against held-out ratings.

Every held-out movie counts as relevant, regardless of its rating. A *pairs* table has one row per user with the
array columns ``relevant`` and ``recommended``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions import ranking
from tastemill.operators.popularity import collect_recommendations

DEFAULT_K = 100
DEFAULT_CUTOFFS = (1, 5, 10, 20, 50, 100, 200)
# Differences within this tolerance are floating-point error from summation order and count as ties.
TIE_TOLERANCE = 1e-12


def metric_names(k: int = DEFAULT_K) -> list[str]:
    """Return the names of the per-user metric columns."""
    return ["ap", f"precision_at_{k}", f"ndcg_at_{k}"]


def build_ground_truth(held_out: DataFrame, *group_cols: str) -> DataFrame:
    """Collect each user's held-out movies, assumed to be few, into the distinct, ascending array ``relevant``."""
    return held_out.groupBy("user_id", *group_cols).agg(
        F.sort_array(F.collect_set("movie_id")).alias("relevant")
    )


def join_personalized_lists(truth: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Inner join the ground truth with personalized lists, dropping users missing from either side."""
    return truth.join(recommendations, "user_id")


def attach_shared_list(truth: DataFrame, shared_list: DataFrame) -> DataFrame:
    """Attach ``shared_list`` (``pos, movie_id``) to every user, as a scalar subquery that tasks see as a constant."""
    return truth.withColumn(
        "recommended", collect_recommendations(shared_list).scalar()
    )


def find_hits(pairs: DataFrame) -> DataFrame:
    """Add the relevant movie count ``n_truth`` and the hit positions ``hits`` to a pairs table."""
    hits = ranking.hit_positions(F.col("recommended"), F.col("relevant"))
    return pairs.withColumns(
        {"n_truth": F.size(F.array_distinct("relevant")).cast("long"), "hits": hits}
    )


def find_shared_hits(
    watched: DataFrame, shared_lists: DataFrame, group_col: str
) -> DataFrame:
    """Compute ``n_truth`` and ``hits`` per user, where all users in a ``group_col`` group share one list.

    ``watched`` must have distinct ``group_col, user_id, movie_id`` rows. These are counted rather than collected,
    so a user may have any number of them. ``shared_lists`` has ``group_col, pos, movie_id`` and is broadcast, so
    the number of groups must be known to be small.
    """
    with_positions = watched.join(
        F.broadcast(shared_lists.select(group_col, "movie_id", "pos")),
        [group_col, "movie_id"],
        "left",
    )
    return with_positions.groupBy(group_col, "user_id").agg(
        F.count("*").alias("n_truth"), F.sort_array(F.collect_list("pos")).alias("hits")
    )


def with_metrics(user_hits: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Add the ``metric_names(k)`` columns to rows with ``n_truth`` and ``hits``."""
    hits, n_truth = F.col("hits"), F.col("n_truth")
    metrics = (
        ranking.average_precision(hits, n_truth),
        ranking.precision_at(hits, k),
        ranking.ndcg_at(hits, n_truth, k),
    )
    return user_hits.withColumns(dict(zip(metric_names(k), metrics)))


def compute_user_metrics(pairs: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Add ``n_truth``, ``hits`` and the ``metric_names(k)`` columns to a pairs table."""
    return with_metrics(find_hits(pairs), k)


def mean_metrics(k: int = DEFAULT_K) -> list[Column]:
    """Return aggregate expressions over ``with_metrics`` output: ``mean_ap``, mean precision and mean NDCG."""
    return [
        F.avg(name).alias("mean_ap" if name == "ap" else name)
        for name in metric_names(k)
    ]


def summarize_metrics(
    user_metrics: DataFrame, *group_cols: str, k: int = DEFAULT_K
) -> DataFrame:
    """Compute ``n_users`` and ``mean_metrics`` per group, weighting all users equally."""
    return user_metrics.groupBy(*group_cols).agg(
        F.count("*").alias("n_users"), *mean_metrics(k)
    )


def ranking_report(
    truth: DataFrame, recommendations: DataFrame, *group_cols: str, k: int = DEFAULT_K
) -> DataFrame:
    """Average the metrics over the ``n_users`` with a personalized list, and count the rest as ``n_dropped``."""
    has_list = F.col("recommended").isNotNull()
    user_metrics = compute_user_metrics(
        truth.join(recommendations, "user_id", "left"), k
    )
    user_metrics = user_metrics.withColumns(
        {name: F.when(has_list, F.col(name)) for name in metric_names(k)}
    )
    return user_metrics.groupBy(*group_cols).agg(
        F.count_if(has_list).alias("n_users"),
        F.count_if(~has_list).alias("n_dropped"),
        *mean_metrics(k),
    )


def metrics_at_cutoffs(
    pairs: DataFrame, cutoffs: Sequence[int] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Compute mean precision, recall, NDCG and hit rate at each cutoff ``k``."""
    hits = F.col("hits")

    def summarize_cutoff(k: int) -> Column:
        return F.struct(
            F.lit(k).cast("long").alias("k"),
            F.count("*").alias("n_users"),
            F.avg(ranking.precision_at(hits, k)).alias("precision_at_k"),
            F.avg(ranking.recall_at(F.col("recommended"), F.col("relevant"), k)).alias(
                "recall_at_k"
            ),
            F.avg(ranking.ndcg_at(hits, F.col("n_truth"), k)).alias("ndcg_at_k"),
            F.avg(F.when(F.array_min(hits) <= k, 1.0).otherwise(0.0)).alias("hit_rate"),
        )

    return (
        find_hits(pairs)
        .agg(F.array(*map(summarize_cutoff, cutoffs)).alias("rows"))
        .select(F.inline("rows"))
    )


def evaluate_against_baseline(
    truth: DataFrame,
    recommendations: DataFrame,
    baseline: DataFrame,
    k: int = DEFAULT_K,
) -> DataFrame:
    """For each user with a personalized list, evaluate that list (``model``) and the shared baseline (``popular``)."""
    metrics = F.struct(*metric_names(k))
    model_metrics = compute_user_metrics(
        join_personalized_lists(truth, recommendations), k
    ).select("relevant", metrics.alias("model"))
    return compute_user_metrics(attach_shared_list(model_metrics, baseline), k).select(
        "model", metrics.alias("popular")
    )


def metric_differences(paired_metrics: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Compute model minus baseline for each metric and user in ``evaluate_against_baseline`` output."""
    return paired_metrics.select(
        *(
            (F.col("model")[name] - F.col("popular")[name]).alias(name)
            for name in metric_names(k)
        )
    )


def compare_recommenders(paired_metrics: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Summarize ``evaluate_against_baseline`` output as one row of mean metrics per recommender.

    ``n_wins`` counts the users for whom that recommender has the higher average precision.
    """

    def summarize_recommender(recommender: str, other: str) -> Column:
        return F.struct(
            F.lit(recommender).alias("recommender"),
            F.count("*").alias("n_users"),
            F.avg(f"{recommender}.ap").alias("mean_ap"),
            *(
                F.avg(f"{recommender}.{name}").alias(name)
                for name in metric_names(k)[1:]
            ),
            F.count_if(
                F.col(f"{recommender}.ap") - F.col(f"{other}.ap") > TIE_TOLERANCE
            ).alias("n_wins"),
        )

    rows = F.array(
        summarize_recommender("popular", "model"),
        summarize_recommender("model", "popular"),
    )
    return paired_metrics.agg(rows.alias("rows")).select(F.inline("rows"))
