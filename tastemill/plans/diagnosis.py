"""Diagnostic jobs for model exports: 2D maps of the latent factors, and tag term frequencies for hits and misses."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.draws import DEFAULT_SEED
from tastemill.functions.forces import Fuzzy, StudentT
from tastemill.functions.text import STOP_WORDS
from tastemill.operators import outcomes, profiles
from tastemill.operators.approximate import approximate_neighbors
from tastemill.operators.holdout import filter_valid_ratings
from tastemill.operators.layout import neighbor_layout
from tastemill.operators.pca import plane
from tastemill.operators.tags import compute_term_frequencies
from tastemill.plans.ingest import import_lists, import_vector_dump
from tastemill.sources import tables
from tastemill.sources.files import prepare_output_paths
from tastemill.workspace import materialize_as_parquet


def map_movies(
    spark: SparkSession,
    dump: str,
    popularity: str,
    movies: str,
    output: str,
    dimensions: int = 0,
    seed: int = DEFAULT_SEED,
    overwrite: bool = False,
    method: str = "pca",
    neighbors: int = 100,
    perplexity: float = 40.0,
    min_distance: float = 0.1,
) -> DataFrame:
    """Project the movies in a vector dump to 2D, annotating each with its popularity and one genre.

    Writes and returns ``map``. Also writes ``genre_counts``, which counts each projected movie under all its genres,
    and ``picked_genres``, which lists the genres for the legend. ``method`` is ``pca``, ``tsne`` (configured by
    ``neighbors`` and ``perplexity``) or ``umap`` (configured by ``neighbors`` and ``min_distance``).
    """
    project = _build_projector(method, neighbors, perplexity, min_distance, seed)
    movies_df = tables.read_movies(spark, movies)
    popularity_df = tables.read_popularity(spark, popularity)
    map_path, counts_path, legend_path = prepare_output_paths(
        spark, output, "map", "genre_counts", "picked_genres", overwrite=overwrite
    )
    points_df = project(
        import_vector_dump(spark, dump, output, "movie", dimensions, overwrite)
    )
    map_df = tables.write_parquet(
        profiles.describe_movies(points_df, popularity_df, movies_df, seed), map_path
    )
    by_genre = profiles.movie_genres(
        movies_df.join(map_df, "movie_id", "semi")
    ).groupBy("genre")
    tables.write_csv(by_genre.agg(F.count("*").alias("n_movies")), counts_path)
    tables.write_csv(profiles.genre_legend(map_df), legend_path)
    return map_df


def map_users(
    spark: SparkSession,
    dump: str,
    ratings: str,
    output: str,
    dimensions: int = 0,
    overwrite: bool = False,
    method: str = "pca",
    neighbors: int = 100,
    perplexity: float = 40.0,
    min_distance: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Project the users in a vector dump to 2D, with their mean rating and activity. Writes and returns ``map``.

    See ``map_movies`` for ``method`` and its parameters.
    """
    project = _build_projector(method, neighbors, perplexity, min_distance, seed)
    ratings_df = tables.read_ratings(spark, ratings)
    [map_path] = prepare_output_paths(spark, output, "map", overwrite=overwrite)
    points_df = project(
        import_vector_dump(spark, dump, output, "user", dimensions, overwrite)
    )
    return tables.write_parquet(
        profiles.describe_users(points_df, ratings_df), map_path
    )


def analyze_errors(
    spark: SparkSession,
    dump: str,
    truth: str,
    tags: str,
    output: str,
    depth: int = outcomes.DEFAULT_HIT_CUTOFF,
    stop_words: Sequence[str] = STOP_WORDS,
    latest: int = 0,
    overwrite: bool = False,
) -> DataFrame:
    """Compute tag term frequencies for the hits and misses in a text dump of recommendation lists.

    ``truth`` is the path to the ground-truth ratings. If it holds the full rating history, ``latest`` sets how many
    of each user's most recent ratings to use. Writes ``hit_terms`` and ``missed_terms`` as CSV, and returns both.
    """
    ratings_df = filter_valid_ratings(tables.read_ratings(spark, truth))
    tags_df = tables.read_tags(spark, tags)
    output_paths = prepare_output_paths(
        spark, output, "hit_terms", "missed_terms", overwrite=overwrite
    )
    lists_df = import_lists(spark, dump, output, overwrite)
    pairs_df = materialize_as_parquet(
        outcomes.join_latest_ratings(lists_df, ratings_df, latest, stored=True)
    )
    terms_df = compute_term_frequencies(
        tags_df,
        stop_words,
        hit=outcomes.get_hits(pairs_df, depth),
        missed=outcomes.get_misses(pairs_df),
    )
    for outcome, path in zip(("hit", "missed"), output_paths):
        tables.write_csv(
            terms_df.filter(F.col("outcome") == outcome).drop("outcome"), path
        )
    return terms_df


def _build_projector(
    method: str, neighbors: int, perplexity: float, min_distance: float, seed: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that projects a vector table to ``id, x, y`` using ``method``."""
    force_models = {"tsne": StudentT(perplexity), "umap": Fuzzy(min_distance)}
    if method == "pca":
        return plane
    if method not in force_models:
        raise ValueError(f"A map's method is pca, tsne or umap, not {method!r}.")

    def compute_layout(vectors_df: DataFrame) -> DataFrame:
        return neighbor_layout(
            vectors_df,
            approximate_neighbors(vectors_df, neighbors, seed=seed),
            force_models[method],
            seed=seed,
        )

    return compute_layout
