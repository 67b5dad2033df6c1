"""A latent factor model and the functions that generate recommendations and predictions from it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.closeness import SimilarityMetric
from tastemill.functions.draws import uniform_hash
from tastemill.functions.ratings import damped_mean
from tastemill.functions.vectors import dot
from tastemill.operators.approximate import RECALL, approximate_matches
from tastemill.operators.matching import explode_matches, rank_targets, find_top_matches
from tastemill.operators.popularity import (
    DEFAULT_PRIOR,
    DEFAULT_LIST_LENGTH,
    aggregate_ratings,
)
from tastemill.operators.skew import skew_aware_join, measure_table_size
from tastemill.workspace import materialize


@dataclass(frozen=True)
class FactorModel:
    """User and movie vectors, each a stored or materialized table with a unique ``id`` and ``features``.

    The score of a user-movie pair is the dot product of their vectors. Scores are computed in double precision,
    and ties are broken by lower id.
    """

    users: DataFrame
    movies: DataFrame

    def sides(self) -> dict[str, DataFrame]:
        """Return both vector tables, keyed by ``user`` and ``movie``."""
        return {"user": self.users, "movie": self.movies}

    def for_users(self, users: DataFrame) -> "FactorModel":
        """Return the model filtered to the ``user_id`` values in ``users``. Users without a vector are ignored."""
        user_ids = users.select(F.col("user_id").alias("id")).distinct()
        return FactorModel(
            materialize(self.users.join(user_ids, "id", "semi")), self.movies
        )


def recommend(
    model: FactorModel,
    length: int = DEFAULT_LIST_LENGTH,
    users: DataFrame | None = None,
) -> DataFrame:
    """Return the top-scoring movies for all users, or only for ``users``. Seen movies are not excluded.

    Output columns: ``user_id, pos, movie_id, score``.
    """
    return _explode_recommendations(_find_top_movies(model, length, users))


def recommend_as_lists(
    model: FactorModel,
    length: int = DEFAULT_LIST_LENGTH,
    users: DataFrame | None = None,
) -> DataFrame:
    """Like ``recommend``, but return one row per ``user_id`` with a ``recommended`` array, best movie first."""
    top_matches = _find_top_movies(model, length, users)
    return top_matches.select(
        F.col("id").alias("user_id"), F.col("matches").alias("recommended")
    )


def recommend_approximate(
    model: FactorModel, length: int = DEFAULT_LIST_LENGTH, recall: float = RECALL
) -> DataFrame:
    """Like ``recommend``, but score each user only against the movies that score highly for similar users."""
    return _explode_recommendations(
        approximate_matches(
            model.users, model.movies, length, SimilarityMetric.SCORE, recall=recall
        )
    )


def recommend_unseen(
    model: FactorModel,
    ratings: DataFrame,
    length: int = DEFAULT_LIST_LENGTH,
    prior: int = DEFAULT_PRIOR,
) -> DataFrame:
    """Recommend unrated movies, falling back to popularity for cold-start users.

    ``origin`` is ``model`` for users with a vector and ``popular`` for users who only have ratings. Popularity is
    treated as a single-factor model, so both paths exclude seen movies in the same way.
    """
    raters = ratings.select(F.col("user_id").alias("id")).distinct()
    cold_start_users = raters.join(model.users, "id", "anti").withColumn(
        "features", F.array(F.lit(1.0))
    )
    popularity = (
        aggregate_ratings(ratings, "movie_id")
        .select("movie_id", F.array(damped_mean(prior)))
        .toDF("id", "features")
    )
    seen = ratings.select(
        F.col("user_id").alias("id"), F.col("movie_id").alias("match")
    )

    def recommend_from(source_model: FactorModel, origin: str) -> DataFrame:
        top_matches = find_top_matches(
            source_model.users,
            source_model.movies,
            length,
            SimilarityMetric.SCORE,
            barred=seen,
        )
        return _explode_recommendations(top_matches).withColumn("origin", F.lit(origin))

    return recommend_from(model, "model").unionByName(
        recommend_from(
            FactorModel(materialize(cold_start_users), materialize(popularity)),
            "popular",
        )
    )


def recommend_users_for_movies(
    model: FactorModel, ratings: DataFrame, length: int
) -> DataFrame:
    """For each movie, return the top-scoring users who have not rated it.

    Output columns: ``movie_id, pos, user_id, score``.
    """
    seen = ratings.select(
        F.col("movie_id").alias("id"), F.col("user_id").alias("match")
    )
    top_matches = find_top_matches(
        model.movies, model.users, length, SimilarityMetric.SCORE, barred=seen
    )
    return explode_matches(top_matches, "movie_id", "user_id", "score")


def predict(
    model: FactorModel, pairs: DataFrame, drop_unknown: bool = False
) -> DataFrame:
    """Add the unclipped ``prediction`` to ``user_id, movie_id`` rows. It is null if either has no vector."""
    with_vectors = _join_vectors(model, pairs, "inner" if drop_unknown else "left")
    return with_vectors.select(
        *pairs.columns, dot("user_vector", "movie_vector").alias("prediction")
    )


def compute_full_ranks(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Compute ``score``, ``full_rank`` and ``rank_share`` of each distinct pair's movie in its user's full ranking."""
    pairs = pairs.select("user_id", "movie_id").distinct()
    column_mapping = {
        "user_id": "id",
        "user_vector": "features",
        "movie_id": "target",
        "movie_vector": "target_features",
    }
    ranks = rank_targets(
        materialize(
            _join_vectors(model, pairs, "inner").withColumnsRenamed(column_mapping)
        ),
        model.movies,
    )
    return pairs.join(
        ranks.withColumnsRenamed({"id": "user_id", "target": "movie_id"}),
        pairs.columns,
        "left",
    )


def sample_vectors(
    vectors: DataFrame, fraction: float, seed: int, side: str
) -> DataFrame:
    """Sample each vector with probability ``fraction``, deterministically from ``seed``, ``side`` and its id."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A sample fraction must lie from 0 to 1, unlike {fraction}.")
    return vectors.filter(uniform_hash(F.col("id"), seed, f"{side} sample") < fraction)


def explode_factors(
    vectors: DataFrame, index_col: str = "dim", value_col: str = "factor_value"
) -> DataFrame:
    """Explode ``features`` into one row per element, with its 1-based position in ``index_col``."""
    other_cols = [name for name in vectors.columns if name != "features"]
    entries = vectors.select(
        *other_cols, F.posexplode("features").alias(index_col, value_col)
    )
    return entries.withColumns(
        {
            index_col: (F.col(index_col) + 1).cast("long"),
            value_col: F.col(value_col).cast("double"),
        }
    )


def _find_top_movies(
    model: FactorModel, length: int, users: DataFrame | None
) -> DataFrame:
    model = model if users is None else model.for_users(users)
    return find_top_matches(model.users, model.movies, length, SimilarityMetric.SCORE)


def _explode_recommendations(top_matches: DataFrame) -> DataFrame:
    return explode_matches(top_matches, "user_id", "movie_id", "score")


def _join_vectors(model: FactorModel, pairs: DataFrame, how: str) -> DataFrame:
    for side, vectors in model.sides().items():
        lookup = vectors.select(
            F.col("id").alias(f"{side}_id"), F.col("features").alias(f"{side}_vector")
        )
        pairs = skew_aware_join(
            pairs, measure_table_size(lookup, stored=True), f"{side}_id", how=how
        )
    return pairs
